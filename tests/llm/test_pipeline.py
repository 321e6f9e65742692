"""The corpus pipeline, stage by stage, on small tables.  All texts, the abusive ones too, are made up for these tests."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, node long, epoch int, kept string"
WORDS = ["stone", "river", "lamp", "wind", "table", "green", "walk", "seven", "cloud", "paper", "under", "song"]


def sentence(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(50)) for _ in range(n))


def row(doc_id, text, lang="en"):
    return doc_id, text, lang, "web", None, "k", 1, 7, "no"


CLEAN = [row(i, sentence(i, 40), "en" if i % 3 else "de") for i in range(1, 121)]
TOXIC = [row(i, f"{sentence(i, 10)} you pathetic moron {sentence(i + 1, 10)} worthless scum") for i in range(200, 260)]
NEAR = sentence(999, 200)
ODD = [
    row(300, NEAR), row(301, NEAR + " end"), row(302, sentence(1, 40).replace(" ", "\n")), row(303, None), row(304, ""), row(305, " "),
    row(306, sentence(5, 9000), None), row(None, "no id at all"), row(307, "repeated row"), row(307, "repeated row"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("labels"))
    labels = [(r[0], 1, int(r in TOXIC)) for r in CLEAN + TOXIC if r[0] % 2] + [(None, None, 1), (301, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_each_stage_keeps_its_promise(spark, folder):
    docs = spark.createDataFrame(CLEAN + TOXIC + ODD, SCHEMA)
    found = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, folder)
        found[name] = result.collect()
        if name != "packing":
            assert result.columns == docs.columns
            docs = spark.createDataFrame(found[name], SCHEMA)
    ids = {name: [r.doc_id for r in rows] for name, rows in found.items()}
    assert sorted(ids["toxicity"], key=str) == sorted([r[0] for r in CLEAN + ODD], key=str)
    assert sorted(ids["exact_dedup"], key=str) == sorted({r[0] for r in CLEAN + ODD} - {302, 304}, key=str)
    assert set(ids["exact_dedup"]) - set(ids["near_dedup"]) == {301, 305}
    assert set(ids["mixing"]) <= set(ids["near_dedup"]) and len(ids["mixing"]) > 60
    assert all(r.epoch == 7 and r.kept == "no" for r in found["mixing"])
    sequences = {}
    for piece in sorted(found["packing"], key=lambda r: r.offset):
        assert piece.offset == sequences.get(piece.sequence_id, 0)
        sequences[piece.sequence_id] = piece.offset + piece.length
    assert max(sequences.values()) <= 4096
    assert sum(r.start == 0 for r in found["packing"]) == len(ids["mixing"])


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_an_empty_table_stays_empty(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).where(F.col("doc_id") > 0).isEmpty()
