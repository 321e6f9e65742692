"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame that is
written before the next stage reads it.  All stages but the last return the
columns of ``docs``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm import exact_dedup, mixing, near_dedup, packing, queries, toxicity
from barforge.llm.steps import table
from barforge.plans.common import shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier chain does not reject."""
    chain = toxicity.train(docs, table(spark, folder, "labels"), queries.TOXIC_WORDS)
    rows = toxicity.score(docs.withColumn("_row", F.struct(*docs.columns)).select("_row", "text"), chain)
    return rows.where(F.element_at("toxicity", -1) < queries.TOXIC_FROM).select("_row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the target mix; one that is used in two epochs occurs twice."""
    tree = {"_domain": queries.domain("text"), "_lang": F.col("lang"), "_source": F.col("source")}
    weights = {f"_{level}": shares for level, shares in queries.LANGUAGE_WEIGHTS.items()}
    # A mix names its epochs in a column of its own, so one that docs already has steps aside.
    mixed = mixing.mix(docs.withColumnRenamed("epoch", "_own_epoch").withColumns(tree), list(tree), weights)
    return mixed.drop("epoch").withColumnRenamed("_own_epoch", "epoch").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of a document stands in training sequences."""
    return packing.pack(packing.tokenise(docs, queries.tokenizer_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet in the shared folder and read again."""
    docs = table(spark, folder, "documents")
    root = shared_dir(spark, f"corpus-{uuid.uuid4().hex}")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
