"""The text operators applied to whole tables, with the settings used in production."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm import exact_dedup, fill_in_middle, full_packing, importance, mixing, near_dedup, packing, quality, secret_scan, toxicity, warc
from barforge.llm.steps import kept, table
from barforge.plans.common import shared_dir

# Words that abuse a person, and words that dismiss someone or something.
TOXIC_WORDS = {
    "insult": ["clown", "idiot", "loser", "moron", "scum"],
    "contempt": ["disgusting", "pathetic", "stupid", "trash", "worthless"],
}
TOXIC_FROM = 0.5
# Half of the text in English; other languages share the rest as they come.
LANGUAGE_WEIGHTS = {"lang": {"en": 0.5}}
TREE = ["domain", "lang", "source"]


def domain(text: str) -> Column:
    """Texts with cells between bars are tables, all others prose."""
    return F.when(F.contains(F.col(text), F.lit(" | ")), F.lit("tables")).otherwise(F.lit("prose"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to use, and in which epochs, to reach the target weights."""
    docs = table(spark, folder, "documents").withColumn("domain", domain("text"))
    return mixing.mix(docs, TREE, LANGUAGE_WEIGHTS).select("doc_id", *TREE, "epoch")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, which one of its group of equal texts stays."""
    return exact_dedup.find_copies(table(spark, folder, "documents"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, give every record its own gzip member, and read the records back."""
    root = shared_dir(spark, f"archive-{uuid.uuid4().hex}")
    store, path = warc._store(root)
    store.create_dir(path)
    whole = kept(warc.write_archives(warc.mark_revisits(table(spark, folder, "pages")), root))
    # File names are small, so without a stated number adaptive execution would put all archives into one task.
    archives = max(1, whole.count())
    index = kept(warc.normalise_archives(whole.repartition(archives), root))
    records = warc.read_records(index.repartition(archives, "file", "run"), root)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents; a fifth of the labels, chosen by id, is held out of training."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = quality.score(docs, quality.train(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts by kind and where they stand."""
    found = secret_scan.find_secrets(table(spark, folder, "documents"))
    base = F.filter("spans", lambda x: x["kind"].isin([r.kind for r in secret_scan.BASE_RULES]))
    counts = [
        F.size(F.array_remove(F.transform(base, lambda x: x["kind"] == F.lit(r.kind)), False)).cast("long").alias(f"n_{r.kind}")
        for r in secret_scan.BASE_RULES
    ]
    return found.select(
        "doc_id", *counts, F.sha2(secret_scan.spans_text(base), 256).alias("base_sha256"), secret_scan.spans_text(F.col("spans")).alias("spans"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_dedup.near_classes(table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of each category, and whether the document is rejected."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    chain = toxicity.train(docs, table(spark, folder, "labels"), TOXIC_WORDS)
    scored = toxicity.score(docs, chain).select("doc_id", "toxicity")
    chances = [F.col("toxicity")[i].alias(f"{name}_score") for i, name in enumerate(chain.categories)]
    return scored.select("doc_id", *chances).withColumn("toxic", F.col("toxic_score") >= TOXIC_FROM)


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of a document stands in training sequences of 4096 tokens."""
    return packing.pack(packing.tokenise(table(spark, folder, "documents"), tokenizer_path()))


def infilling_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged for infilling, with digests of the new and of the restored text."""
    rows = fill_in_middle.fill_in_middle(table(spark, folder, "documents").select("doc_id", "text"))
    restored = fill_in_middle.restore(F.col("fim.form"), F.col("fim.output"))
    return rows.select(
        "doc_id", "fim.n", "fim.form", "fim.prefix_chars", "fim.middle_chars",
        F.sha2("fim.output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of the documents drawn by their likeness to the benchmark texts."""
    return importance.importance(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def unpadded_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of a document stands in training sequences of 2048 tokens."""
    return full_packing.pack_full(table(spark, folder, "documents"), tokenizer_path(), keep_ids=False)
