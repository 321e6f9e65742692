"""The text operators against brute-force versions and exact round trips.

All texts, including those that look like credentials or chat markup, are
made up for these tests.
"""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from barforge.llm import chat_format, exact_dedup, fingerprints, mixing, near_dedup, packing, quality, secret_scan, toxicity, warc

WORDS = [a + b for a in ("ba", "do", "ki", "lu", "me", "ra", "so", "ti") for b in ("na", "re", "lo", "mi", "st", "nd", "ck", "ve")]


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


ODD = [
    (1, "one two  three", "x"), (2, "one two three", "x"), (3, None, None), (4, "", "y"), (5, "one\ttwo\nthree", "x"),
    (6, prose(1, 4000), "y"), (7, "naïve \U0001F600 text", None), (7, "naïve \U0001F600 text", None), (None, "one two three", "x"), (None, "alone", "y"),
]
SCHEMA = "doc_id long, text string, kept string"  # a column whose name clashes with results


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies_of_odd_rows(odd, empty):
    rows = exact_dedup.find_copies(odd).collect()
    assert len(rows) == len(ODD)
    digest = {r.text_sha256 for r in rows if r.doc_id in (1, 2, 5)}
    assert digest == {hashlib.sha256(b"one two three").hexdigest()}
    assert {r.doc_id: (r.keep_id, r.group_size) for r in rows if r.doc_id} == {
        1: (1, 4), 2: (1, 4), 5: (1, 4), 3: (3, 2), 4: (3, 2), 6: (6, 1), 7: (7, 2)}
    assert sorted(str(r.doc_id) for r in rows if r.kept) == ["1", "3", "6", "7", "None"]
    kept = exact_dedup.drop_copies(odd)
    assert kept.columns == odd.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "6", "7", "None"]
    assert exact_dedup.find_copies(empty).count() == exact_dedup.drop_copies(empty).count() == 0


def test_exact_copies_equal_a_plain_grouping(spark):
    texts = [prose(random.Random(i).randrange(120), 3) for i in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    first = {}
    for i, text in enumerate(texts):
        first.setdefault(text, i)
    assert {r.doc_id: r.keep_id for r in exact_dedup.find_copies(docs).collect()} == {i: first[t] for i, t in enumerate(texts)}


def test_fingerprints(spark, odd, empty):
    base = prose(2, 300).split()
    moved = base[150:] + base[:150]
    texts = [" ".join(base), " ".join(base), " ".join(base[:200] + prose(3, 100).split()), prose(4, 300), " ".join(moved)]
    rows = fingerprints.add_fingerprint(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), "text", "p").select("id", "p")
    pairs = rows.alias("a").join(rows.alias("b"), F.col("a.id") < F.col("b.id"))
    near = {(r.a, r.b): r.near for r in pairs.select(
        F.col("a.id").alias("a"), F.col("b.id").alias("b"), fingerprints.likeness(F.col("a.p"), F.col("b.p")).alias("near")).collect()}
    assert near[0, 1] == 1
    assert near[0, 3] < 0.2 < near[0, 2] < near[0, 4] < 1  # moved text keeps its words, but not their order
    prints = [(r.doc_id, r.fingerprint) for r in fingerprints.fingerprints(odd).collect()]
    assert len(prints) == len(ODD) and all(len(p) >= 10 for _, p in prints)
    assert len({p for i, p in prints if i in (3, 4)}) == 1
    assert fingerprints.fingerprints(empty).count() == 0


def test_fingerprints_reflect_how_often_and_in_what_order_passages_repeat(spark):
    one, two = prose(5, 150), prose(6, 150)
    texts = [(" ".join([one] * 3), " ".join([one] * 200)), (" ".join([one, one, two, two]), " ".join([two, two, one, one]))]
    rows = spark.createDataFrame(texts, "a string, b string")
    rows = fingerprints.add_fingerprint(fingerprints.add_fingerprint(rows, "a", "p"), "b", "q")
    often, order = (r.near for r in rows.select(fingerprints.likeness(F.col("p"), F.col("q")).alias("near")).collect())
    assert often < 0.5 and order < 0.9


def test_trigram_queries():
    assert secret_scan.trigram_query("AKIA[A-Z0-9]+") == [{"aki", "kia"}]
    assert secret_scan.trigram_query("[0-9a-f]{32,}") == []
    assert secret_scan.trigram_query("(?:abcd|xyz)e?f") == [{"abc", "bcd", "cde", "def"}, {"abc", "bcd", "cdf"}, {"xyz", "yze", "zef"}, {"xyz", "yzf"}]
    assert secret_scan.trigram_query("ab(cd)*ef") == []


def test_secrets_equal_a_full_scan(spark, odd, empty):
    parts = ["password = 'hunter2hunter2'", "Token:short", "token: token:abcdefgh12", "api_key=abcdefgh/+", "AKIA" + "Q7" * 8, "AKIAQ",
             "0123456789abcdef" * 3, "deadbeef", "\x01", "é\U0001F600", "secret", "ghp_" + "a1" * 20, "passwd==x=y=z=12345"]
    rng = random.Random(5)
    texts = [rng.choice([" ", "", "\n"]).join(rng.choices(parts + WORDS, k=rng.randrange(12))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in secret_scan.find_secrets(docs).collect():
        expected = [
            (m.start(), place, m.end(), rule.kind) for place, rule in enumerate(secret_scan.BASE_RULES + secret_scan.FORMAT_RULES)
            for m in re.finditer(rule.pattern, texts[r.doc_id]) if len(m[rule.group]) >= rule.least]
        assert [(s.start, s.end, s.kind) for s in r.spans] == [(s, e, k) for s, _, e, k in sorted(expected)]
    assert secret_scan.find_secrets(odd).count() == len(ODD)
    assert secret_scan.find_secrets(empty).count() == 0


def test_chat_round_trip(spark):
    tricky = ["<|end|>", "<\\|turn|>", "a<", "|b", "", None, "x\\", "<|also|><\\\\|says|>", "naïve \U0001F600"]
    rows = [(c, t, random.Random(c * 31 + t).choice(["user", "assistant", None, "<|says|>"]), random.Random(c + t * 7).choice(tricky))
            for c in range(40) for t in range(c % 7 + 1)] + [(None, None, "user", "x"), (3, 0, "user", "again"), (3, 0, "user", "again")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    talks = chat_format.format_conversations(turns)
    found = talks.select("conv_id", "formatted", chat_format.read_turns("formatted").alias("turns"), chat_format.read_loss_text("formatted", "mask").alias("loss"))
    expected = {}
    for conv, turn, role, text in rows:
        expected.setdefault(conv, []).append((-1 if turn is None else turn, role or "", text or ""))
    results = found.collect()
    assert len(results) == len(expected)
    for r in results:
        said = [(role, text) for _, role, text in sorted(expected[r.conv_id])]
        assert [tuple(t) for t in r.turns] == said
        assert r.loss == "".join(text for role, text in said if role == "assistant")
    assert chat_format.format_conversations(turns.limit(0)).count() == 0


def test_budgets_go_to_siblings_first(spark):
    leaves = spark.createDataFrame(
        [("a", "x", 10), ("a", "y", 1000), ("b", "x", 1000), ("b", "y", 1000)], "top string, low string, tokens long")
    weights = {"top": {"a": 1.0, "b": 1.0}, "low": {"x": 1.0, "y": 1.0}}
    given = {(r.top, r.low): r.budget for r in mixing.leaf_budgets(leaves, ["top", "low"], weights, F.lit(800.0), 1).collect()}
    assert given == pytest.approx({("a", "x"): 10, ("a", "y"): 390, ("b", "x"): 200, ("b", "y"): 200})
    given = {(r.top, r.low): r.budget for r in mixing.leaf_budgets(leaves, ["top", "low"], weights, F.lit(2800.0), 1).collect()}
    assert given == pytest.approx({("a", "x"): 10, ("a", "y"): 1000, ("b", "x"): 895, ("b", "y"): 895})


def test_a_listed_weight_is_a_share_of_all_tokens(spark):
    leaves = spark.createDataFrame([("en", 700), ("de", 200), ("fr", 100)], "lang string, tokens long")
    given = {r.lang: r.budget for r in mixing.leaf_budgets(leaves, ["lang"], {"lang": {"en": 0.5}}, F.lit(600.0), 2).collect()}
    assert given == pytest.approx({"en": 300, "de": 200, "fr": 100})


def test_mix_fills_budgets_with_prefixes_of_epochs(spark, odd, empty):
    rows = [(i, prose(i, 10), "big" if i % 4 else "small") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(docs, ["source"], {"source": {"big": 1.0, "small": 1.0}}, budget=3000.0, max_epochs=3)
    counts = {(r.source, r.epoch): r["count"] for r in mixed.groupBy("source", "epoch").count().collect()}
    assert counts == {("big", 0): 150, ("small", 0): 100, ("small", 1): 50}
    assert mixing.mix(docs, ["source"], {}).count() == len(rows)
    assert {r.doc_id for r in mixing.mix(odd, ["kept"], {}).collect()} >= {1, 2, 5, 6, 7}
    assert mixing.mix(empty, ["kept"], {}).count() == 0


def test_near_copies_among_texts_that_quote_one_passage(spark):
    passage = prose(77, 150)
    texts = [f"{passage} {prose(i, 90)}" for i in range(10)]
    texts += [text + " " + prose(100 + i, 4) for i, text in enumerate(texts[6:])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_dedup.near_classes(docs).collect()}
    assert found == {i: i if i < 10 else i - 4 for i in range(14)}


def test_near_pairs_in_a_large_family_of_texts_with_one_passage(spark):
    passage = prose(78, 300)
    texts = [f"{passage} {prose(5000 + i % 100, 6)} {prose(6000 + i, 37)}" for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_dedup.near_classes(docs).collect()}
    assert found == {i: i % 100 for i in range(200)}


def test_near_copies_equal_all_pairs(spark, odd, empty):
    rng = random.Random(9)
    texts = [prose(i, rng.choice([3, 12, 60, 200])) for i in range(60)]
    for i in range(90):
        words = texts[rng.randrange(60)].split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(max(1, len(t.split()) - 4))} for t in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = near_dedup.near_classes(docs).collect()
    assert {r.doc_id: r.class_id for r in rows} == dict(enumerate(root))
    found = near_dedup.near_classes(odd).collect()
    assert len(found) == len(ODD)
    assert {r.doc_id: r.class_id for r in found} == {1: 1, 2: 1, 5: 1, 3: 3, 4: 3, 6: 6, 7: 7, None: None}
    assert near_dedup.drop_near_copies(odd).columns == odd.columns
    assert near_dedup.near_classes(empty).count() == near_dedup.drop_near_copies(empty).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_packing(spark, odd, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coder = Tokenizer.from_file(path)
    odd = odd.union(spark.createDataFrame([(8, "J̌ \tDON'T. x y—. <|endoftext|>! a_b ΑΣ, 42!", "z")], SCHEMA))
    pieces = packing.pack(packing.tokenise(odd, path, length=512, keep_ids=True), length=512).collect()
    texts = {r.doc_id: r.text or "" for r in odd.where("doc_id is not null").collect()}
    for doc_id, text in texts.items():
        ids = coder.encode(text, add_special_tokens=False).ids + [packing.END_ID]
        own = {r.piece: r for r in pieces if r.doc_id == doc_id}
        assert [x for _, r in sorted(own.items()) for x in r.ids] == ids
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in own.values())
    for sequence in {r.sequence_id for r in pieces}:
        end = 0
        for r in sorted((r for r in pieces if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 512
    assert packing.pack(packing.tokenise(empty, path)).count() == 0


def test_two_pieces_replace_the_smallest():
    counts = np.zeros(101, np.int64)
    counts[[60, 30, 25, 15]] = 1
    assert packing.plan_patterns(counts) == [([60, 25, 15], 1), ([30], 1)]


def test_archives(spark, tmp_path):
    pages = [(1, "http://a", "<p>é</p>"), (2, None, None), (3, "http://b", "<p>é</p>"), (4, "http://c", ""), (5, "x\r\ny", "a\r\n\r\nb" * 9)]
    marked = warc.mark_revisits(spark.createDataFrame(pages, "page_id long, url string, html string"))
    files = warc.write_archives(marked.coalesce(1), str(tmp_path))
    names = [r.file for r in files.collect()]
    index = warc.normalise_archives(spark.createDataFrame([(n,) for n in names], "file string"), str(tmp_path)).collect()
    assert len(index) == len(pages)
    rows = warc.read_records(spark.createDataFrame(index), str(tmp_path)).collect()
    assert {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in rows} == {
        1: ("response", None, 9), 2: ("response", None, 0), 3: ("revisit", 1, 9), 4: ("revisit", 2, 0), 5: ("response", None, 54)}
    assert all(bytes(r.payload).decode() == (dict((p[0], p[2]) for p in pages)[r.page_id] or "") for r in rows if r.record_type == "response")
    assert warc.write_archives(marked.limit(0), str(tmp_path)).count() == 0


def test_quality_on_held_out_rows(spark, odd, empty):
    rows = [(i, prose(i, 40) if i % 3 else " ".join(w + "###" for w in prose(i, 40).split()), int(i % 3 > 0)) for i in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 400] + [(None, 1), (7, None)], "doc_id long, label int")
    trees = quality.train(docs, labels)
    found = {r.doc_id: r.score for r in quality.score(docs, trees).collect()}
    assert np.mean([(found[i] > 0.5) == bool(y) for i, _, y in rows[400:]]) > 0.98
    assert all(0 <= r.score <= 1 for r in quality.score(odd, trees).collect())
    assert quality.score(empty, quality.train(empty, labels)).count() == 0


def test_toxicity_chain_on_held_out_rows(spark, odd, empty):
    rows = [(i, prose(i, 40) + (f" {['clown', 'worthless', 'grumpel' + WORDS[i % 64]][i // 4 % 3]}" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(800)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 500] + [(None, 1), (7, None)], "doc_id long, toxic int")
    chain = toxicity.train(docs, labels, {"insult": ["clown"], "contempt": ["worthless"]})
    found = {r.doc_id: r.toxicity for r in toxicity.score(docs, chain).collect()}
    assert np.mean([(found[i][-1] > 0.5) == bool(y) for i, _, y in rows[500:]]) > 0.98
    assert np.mean([(found[i][0] > 0.5) == ("clown" in t) for i, t, _ in rows[500:]]) > 0.98
    assert toxicity.score(odd, chain).count() == len(ODD)
    untrained = toxicity.train(empty, labels, {"insult": ["clown"]})
    assert all(r.toxicity[-1] <= 0.5 for r in toxicity.score(odd, untrained).collect())
