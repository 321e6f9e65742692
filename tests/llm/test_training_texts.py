"""Infilling, importance resampling and packing without padding, against plain Python versions.

All texts are made up for these tests.
"""

import functools
import hashlib
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barforge.llm import fill_in_middle, full_packing, importance, packing, quality, toxicity

WORDS = ["stone", "river", "Lamp", "wind", "é", "naïve", "x1", "the", "of", "\U0001F600"]


def words(seed: int, n: int, gaps=(" ", "  ", "\n", "\t ", ", ", "-")) -> str:
    draw = random.Random(seed)
    return "".join(draw.choice(WORDS) + draw.choice(gaps) for _ in range(n))


ODD = [
    (1, "one two  three", "x"), (2, "", None), (3, None, "x"), (4, " \n ", "x"), (5, "a <M> mark", "x"), (6, "one", "x"), (7, words(1, 5000), "x"),
    (8, " wide space ", "x"), (8, " wide space ", "x"), (None, "no id at all", "x"), (9007199254740993, "large id", "x"), (-5, "x" * 300_000, "x"),
    *((20 + i, words(i, i % 60), "y") for i in range(300)),
]
SCHEMA = "doc_id long, text string, fim string"  # a column whose name clashes with results


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def plain_infilling(doc_id, text):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(h % (len(units) + 1) for h in draws[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if draws[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_equals_plain_python_and_is_restored(odd, empty):
    made = fill_in_middle.fill_in_middle(odd)
    assert made.columns == odd.columns
    rows = made.select("doc_id", "text", "fim", fill_in_middle.restore(F.col("fim.form"), F.col("fim.output")).alias("restored")).collect()
    assert Counter((r.doc_id, *r.fim) for r in rows) == Counter((i, *plain_infilling(i, text)) for i, text, _ in ODD)
    assert all(r.restored == (r.text or "") for r in rows)
    assert {r.fim.form for r in rows} == {"plain", "spm", "psm"}
    assert fill_in_middle.fill_in_middle(empty).count() == 0


def test_infilling_settings(odd):
    forms = fill_in_middle.fill_in_middle(odd, rate=100, suffix_first=0).groupBy("fim.form").count().collect()
    plain = sum(not text or "<M>" in text for _, text, _ in ODD)
    assert {r.form: r["count"] for r in forms} == {"plain": plain, "psm": len(ODD) - plain}


def plain_ngrams(text, longest):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(found), [" ".join(found[i : i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1)]


def plain_importance(docs, target, percent, longest, buckets, least_words, seed):
    def bucket(ngram):
        return zlib.crc32(ngram.encode()) % buckets

    own = Counter(bucket(g) for _, text in docs for g in plain_ngrams(text, longest)[1])
    wanted = Counter(bucket(g) for text in target for g in plain_ngrams(text, longest)[1])
    s, t = own.total() + buckets, wanted.total() + buckets
    rows = []
    for doc_id, text in docs:
        n, found = plain_ngrams(text, longest)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((own[b] + 1) * t))) for b in map(bucket, found))
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((n >= least_words, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), doc_id, len(found), weight))
    able = sorted((r for r in rows if r[0]), key=lambda r: (-r[1], r[2]))
    rank = {r: i + 1 for i, r in enumerate(able[: len(able) * percent // 100])}
    return {(r[2], r[3], r[4], r[1], rank.get(r)) for r in rows}


@pytest.mark.parametrize("longest, buckets", [(1, 10_000), (3, 97)])
def test_importance_equals_plain_python(spark, odd, longest, buckets):
    target = [None, "", *(words(i, 40).replace("river", "the") for i in range(900, 930))]
    found = importance.importance(odd, spark.createDataFrame([(x,) for x in target], "text string"), 10, longest, buckets, 20, 2024)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(ODD)
    assert set(rows) == plain_importance([(i, text) for i, text, _ in ODD], target, 10, longest, buckets, 20, 2024)


def test_drawn_documents_keep_their_columns(spark, odd, empty):
    target = spark.createDataFrame([("the the of of",)], "text string")
    drawn = importance.resample(odd, target, percent=20)
    assert drawn.columns == odd.columns
    able = sum(plain_ngrams(text, 1)[0] >= 20 for _, text, _ in ODD)
    assert drawn.count() == able * 20 // 100
    assert importance.importance(empty, target).count() == 0
    assert importance.importance(odd, target.limit(0)).count() == len(ODD)


def test_ngrams_with_one_hash_are_told_apart(monkeypatch):
    monkeypatch.setattr(importance.xxhash, "xxh64_intdigest", lambda data: 7)
    texts = ["stone river stone", "rivers lamplight-lamplights lamplight", "stone"]
    found = importance.ngrams(importance.pa.array(texts), 2)
    table = importance.intern(found)
    seen = [found.data[a:b] for a, b in zip(found.starts, found.ends)]
    assert Counter(seen) == {g: table.count[s] for g, s in zip(seen, table.slots.tolist())}
    assert len(set(table.slots.tolist())) == len(set(seen))


def test_closest_fill_equals_trying_all_multisets():
    draw = random.Random(3)
    for _ in range(300):
        counts = {draw.randrange(1, 40): draw.randrange(0, 4) for _ in range(5)}
        room = draw.randrange(0, 90)
        taken = full_packing.closest_fill(counts, room)
        assert all(0 < many <= counts[length] for length, many in taken.items())
        sums = (sum(x * n for x, n in zip(counts, many)) for many in itertools.product(*(range(n + 1) for n in counts.values())))
        assert sum(x * n for x, n in taken.items()) == max(s for s in sums if s <= room)


@functools.cache
def tokenizer_of(path):
    return packing.Tokenizer.from_file(path)


def plain_ids(tokenizer, text):
    return tokenizer_of(tokenizer).encode(text or "", add_special_tokens=False).ids + [packing.END_ID]


@pytest.mark.parametrize("length", [64, 100])
def test_packed_sequences_hold_every_id_without_padding(odd, tokenizer, length):
    rows = full_packing.pack_full(odd.where("doc_id != -5 or doc_id is null").coalesce(2), tokenizer, length).collect()
    documents, sequences = {}, {}
    for r in rows:
        assert len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4")) == r.ids_crc32
        documents.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for doc_id, text, _ in ODD:
        if doc_id in (-5, 8):
            continue
        pieces = sorted(documents[doc_id], key=lambda r: r.start)
        ids = plain_ids(tokenizer, text)
        assert [i for r in pieces for i in r.ids] == ids
        assert all(r.doc_tokens == len(ids) for r in pieces)
    assert len(documents[8]) % 2 == 0
    short = 0
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [0, *itertools.accumulate(r.length for r in pieces)][:-1]
        total = sum(r.length for r in pieces)
        assert total <= length and (total == length or total.bit_count() == 1)
        short += total < length
    assert short <= 2 * length.bit_length()
    cut = sum(len(documents[i]) > -(-len(plain_ids(tokenizer, text)) // length) for i, text, _ in ODD if i not in (-5, 8))
    assert cut < len(sequences) / 3  # documents laid end to end would be cut at nearly every boundary


def test_packing_of_pieces_that_never_fit_together():
    packer = full_packing.Packer(10)
    for doc_id in range(7):
        packer.add(full_packing.Piece(doc_id, 6, 0, np.full(6, doc_id, "<u4")))
    lengths = [sum(len(p.ids) for p in pieces) for pieces in packer.sequences(last=True)]
    assert lengths == [10, 10, 10, 10, 2]
    assert packer.tokens == 0 or not packer.waiting


def test_nothing_to_pack(empty, tokenizer):
    assert full_packing.pack_full(empty, tokenizer).count() == 0


def test_ids_of_letters_that_gain_a_mark_in_lower_case(spark, tokenizer):
    texts = ["İ. İ!", "Aİ, bİ;", "DİYARBAKIR: İ?"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in packing.tokenise(docs, tokenizer, keep_ids=True).collect():
        assert r.ids == plain_ids(tokenizer, texts[r.doc_id])


def test_large_ids_next_to_a_missing_one(odd, tokenizer):
    rows = odd.where("doc_id is null or doc_id > 1000").coalesce(1)
    large = {None, 9007199254740993}
    assert {r.doc_id for r in packing.pack(packing.tokenise(rows, tokenizer)).collect()} == large
    trees = quality.fit(np.zeros((0, quality.STATISTICS)), np.zeros(0))
    assert {r.doc_id for r in quality.score(rows, trees).collect()} == large


def test_toxicity_learned_from_toxic_rows_only(spark, odd):
    labels = spark.createDataFrame([(i, 1) for i in range(20, 60)], "doc_id long, toxic int")
    chain = toxicity.train(odd, labels, {"insult": ["stone"]})
    assert toxicity.score(odd, chain).count() == len(ODD)


def test_remembered_words_are_bounded(monkeypatch, tokenizer):
    """A worker forgets words it has not seen lately, and gives the same ids when they return."""
    monkeypatch.setattr(packing, "REMEMBERED", 10)
    coder = packing.WordCoder(tokenizer)
    texts = [f"common word{i}, Wort{i * i} {i}" for i in range(200)] * 2
    found = [ids.tolist() for ids in coder.encode(pa.array(texts))]
    assert found == [plain_ids(tokenizer, text)[:-1] for text in texts]
    assert len(coder.known) + len(coder.earlier) <= 20
