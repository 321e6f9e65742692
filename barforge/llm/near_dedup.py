"""Near-duplicate detection by Order MinHash, verified by banded alignment.

A text is its sequence of overlapping five-word shingles, each numbered by
its occurrence.  The hashes of numbered shingles fall into bins.  In each bin
the three smallest are selected and hashed as a tuple in text order; two
texts that share a tuple are candidates.  A candidate pair is aligned: distinct shingles
found in both texts are chained in the same order, within the band of offsets
that the threshold allows.  The similarity is the number of chained shingles
over the number of distinct shingles in either text.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.llm import block_filter
from barforge.llm.steps import byte_slices, join_group_facts, kept

SHINGLE = 5
SIMILARITY = 0.8
# Each text has a tuple of its TUPLE smallest shingles in each of BINS bins.
BIN_BITS = 5
BINS = 1 << BIN_BITS
TUPLE = 3
SLICE = 1 << 20  # bytes of text whose shingles are held at once
# Members compared with one hub in one task; larger groups are split and the hub is sent to each part.
PART = 256
# Members and shingles of one part when all pairs are compared, so that long texts make smaller parts.
PART_PAIRED = 1024
PART_SHINGLES = 1 << 20
# Shingles whose texts are counted at once when all pairs are compared.
COLUMNS = 4096

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Shingles:
    """The shingles of a batch of texts, one after another; ``ends`` has the end of each text."""

    ends: np.ndarray
    values: np.ndarray
    times: np.ndarray  # how often the same shingle stands before in its text
    texts: list[bytes]  # a digest of each text's words

    def __iter__(self) -> Iterator[slice]:
        return (slice(a, b) for a, b in zip(np.r_[0, self.ends[:-1]], self.ends, strict=True))


def _by_text(text: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A sort key: the text's number, then the leading bits of ``values``."""
    return (text.astype(np.uint64) << np.uint64(44)) | (values >> np.uint64(20))


def shingle(texts: pa.Array) -> Shingles:
    """Cut texts into shingles, ignoring case and white space; a text of fewer words than a shingle is one shingle."""
    lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(pc.fill_null(texts, ""))))
    coded = lists.flatten().dictionary_encode()
    distinct = np.fromiter(map(xxhash.xxh3_64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    words = distinct[coded.indices.to_numpy()]
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    digests = [xxhash.xxh3_128_digest(words[a:b].tobytes()) for a, b in zip(ends - sizes, ends, strict=True)]
    last = np.repeat(ends, sizes)
    place = np.arange(len(words))
    starts = place[(place + SHINGLE <= last) | (place == np.repeat(ends - sizes, sizes))]
    values, last = np.zeros(len(starts), np.uint64), last[starts]
    for i in range(SHINGLE):
        inside = starts + i < last
        following = words[np.minimum(starts + i, len(words) - 1)]
        values = np.where(inside, _mix(values + following * _ODD), values)
    counts = np.maximum(sizes - SHINGLE + 1, 1)
    key = _by_text(np.repeat(np.arange(len(sizes)), counts), values)
    order = np.argsort(key, kind="stable")
    ranked, rank = key[order], np.arange(len(key))
    first = np.maximum.accumulate(np.where(np.r_[True, ranked[1:] != ranked[:-1]][: len(rank)], rank, 0))
    times = np.empty(len(key), np.int64)
    times[order] = rank - first
    return Shingles(np.cumsum(counts), values, times, digests)


def order_minhash(found: Shingles) -> tuple[np.ndarray, np.ndarray]:
    """``(text, key)`` pairs: for each text and bin, a hash of its smallest numbered shingles in text order."""
    sizes = np.diff(np.r_[0, found.ends])
    text = np.repeat(np.arange(len(sizes)), sizes)
    numbered = _mix(found.values + found.times.astype(np.uint64) * _ODD)
    order = np.argsort(_by_text(text, numbered), kind="stable")
    # The leading bits of a hash are its bin, so bins lie together and start with their smallest hashes.
    group = text[order] * BINS + (numbered[order] >> np.uint64(64 - BIN_BITS)).astype(np.int64)
    least = np.r_[np.ones(TUPLE, bool), group[TUPLE:] != group[:-TUPLE]][: len(group)]
    group, place = group[least], order[least]
    in_text = np.lexsort((place, group))
    group, chosen = group[in_text], numbered[place[in_text]]
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]][: len(group)])
    sizes = np.diff(np.r_[starts, len(group)])
    keys = _mix((group[starts] % BINS).astype(np.uint64) + _ODD)
    for i in range(TUPLE):
        following = chosen[np.minimum(starts + i, len(chosen) - 1)] if len(chosen) else chosen
        keys = np.where(sizes > i, _mix(keys + following * _ODD), keys)
    return group[starts] // BINS, keys


def aligned_share(left: np.ndarray, right: np.ndarray, threshold: float = SIMILARITY) -> float:
    """Shingles that an alignment pairs, over all shingles of both texts; 0 if it cannot reach ``threshold``."""
    if not len(left) or not len(right):
        return float(len(left) == len(right))
    total = len(left) + len(right)
    _, i, j = np.intersect1d(left, right, assume_unique=True, return_indices=True)
    # Unpaired shingles are all that can shift the texts against each other.
    band = max(len(left), len(right)) - threshold * total / (1 + threshold)
    near = np.abs(i - j) <= band + 1
    i, j = i[near], j[near]
    if len(i) < threshold * (total - len(i)):
        return 0.0
    j = j[np.argsort(i)]
    if np.all(j[1:] > j[:-1]):
        chained = len(j)
    else:
        ends: list[int] = []
        for place in j.tolist():
            at = bisect_left(ends, place)
            ends[at : at + 1] = [place]
        chained = len(ends)
    return chained / (total - chained)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in byte_slices(batches, "text", SLICE):
        found = shingle(batch.column("text"))
        text, keys = order_minhash(found)
        offsets = np.searchsorted(text, np.arange(len(batch) + 1)).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.texts, pa.binary()), lists], names=["doc_id", "words", "keys"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive sorted, each hub before its members."""
    hub, shingles = None, np.empty(0, np.uint64)
    for batch in byte_slices(batches, "text", SLICE):
        found = shingle(batch.column("text"))
        links = []
        for at, part, node, own in zip(*(batch.column(c).to_pylist() for c in ("hub", "part", "node")), found, strict=True):
            distinct = found.values[own][found.times[own] == 0]
            if node == at:
                hub, shingles = (at, part), distinct
            elif hub == (at, part) and aligned_share(shingles, distinct) >= SIMILARITY:
                links.append((at, node))
        columns = list(zip(*links, strict=True)) or [(), ()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["hub", "node"])


def similar_pairs(texts: list[np.ndarray], roots: list[int]) -> list[tuple[int, int]]:
    """Pairs of places in ``texts`` that connect all similar ones; texts with equal ``roots`` are connected already.

    ``texts`` have distinct shingles in text order.  The shingles that each
    two texts share are counted exactly, and only pairs with enough of them
    are aligned.
    """
    sizes = np.array([len(t) for t in texts])
    owner = np.repeat(np.arange(len(texts)), sizes)
    _, column, found = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
    repeated = found[column] > 1
    owner, column = owner[repeated], (np.cumsum(found > 1) - 1)[column[repeated]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(texts), len(texts)))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [first, first + COLUMNS]))
        has = np.zeros((len(texts), COLUMNS), np.float32)
        has[owner[part], column[part] - first] = 1
        shared += has @ has.T
    able = np.triu(shared >= SIMILARITY * (sizes[:, None] + sizes - shared), 1)
    root, links = np.array(roots), []
    for i, j in np.argwhere(able).tolist():
        if root[i] != root[j] and aligned_share(texts[i], texts[j]) >= SIMILARITY:
            root[root == root[j]] = root[i]
            links.append((i, j))
    return links


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct shingles of each text, in text order."""
    for batch in byte_slices(batches, "text", SLICE):
        found = shingle(batch.column("text"))
        first = found.times == 0
        ends = np.r_[0, np.cumsum(first)[found.ends - 1]].astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(found.values[first].view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("node"), lists], names=["node", "shingles"])


def _compare_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the members of each group; the rows of a group arrive together."""
    group, nodes, roots, texts = None, [], [], []

    def links() -> pa.RecordBatch:
        pairs = similar_pairs(texts, roots) if len(texts) > 1 else []
        columns = [pa.array([nodes[pair[side]] for pair in pairs], pa.int64()) for side in (0, 1)]
        return pa.RecordBatch.from_arrays(columns, names=["hub", "node"])

    for batch in batches:
        lists = batch.column("shingles")
        for at, (*own, node, root) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("key", "low", "high", "node", "root")), strict=True)):
            if own != group:
                yield links()
                group, nodes, roots, texts = own, [], [], []
            nodes.append(node)
            roots.append(root)
            texts.append(lists[at].values.to_numpy().copy())
    yield links()


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``(hub, node)`` links; ``root`` is the smallest node it is connected to."""
    both = kept(links.select("hub", "node").union(links.select("node", "hub")).distinct())
    roots = kept(both.groupBy(F.col("hub").alias("node")).agg(F.min("node").alias("root")).select("node", F.least("node", "root").alias("root")))
    while True:
        near = both.join(roots, "node").groupBy(F.col("hub").alias("node")).agg(F.min("root").alias("near"))
        lower = roots.join(near, "node").select("node", F.least("root", "near").alias("root"), F.col("root").alias("old"))
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("top"))
        jumped = kept(lower.join(above, "root").select("node", F.least("root", "top").alias("root"), "old"))
        roots = jumped.select("node", "root")
        if jumped.where("root != old").isEmpty():
            return roots


def _texts_of(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, text`` of the documents in ``nodes``, and of a few others."""
    blocks = block_filter.blocks_for(nodes.count())
    texts = block_filter.flag_members(docs, "doc_id", kept(block_filter.filter_of(nodes, "node", blocks)), blocks, "wanted")
    return texts.where("wanted").select(F.col("doc_id").alias("node"), "text")


def _linked(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose texts are similar."""
    sizes = pairs.groupBy("hub").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    hubs = sizes.select("hub", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("hub").alias("node"))
    members = join_group_facts(pairs, sizes.withColumn("members", F.col("parts") * PART), "hub", "members", max(1, pairs.count()))
    members = members.select("hub", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int").alias("part"), "node")
    wanted = kept(hubs.unionByName(members))
    rows = wanted.join(_texts_of(docs, wanted.select("node")), "node").withColumn("follows", F.col("hub") != F.col("node"))
    rows = rows.repartition("hub", "part").sortWithinPartitions("hub", "part", "follows")
    return rows.select("hub", "part", "node", "text").mapInArrow(_verify, "hub long, node long")


def _labelled(rows: DataFrame, roots: DataFrame | None, node: str = "node", root: str = "root") -> DataFrame:
    """``rows`` with the root of each ``node``; a node without links is its own root."""
    if roots is None:
        return rows.withColumn(root, F.col(node))
    named = roots.select(F.col("node").alias(node), F.col("root").alias(root))
    return rows.join(named, node, "left").withColumn(root, F.coalesce(root, node))


def _unconnected(pairs: DataFrame, roots: DataFrame | None) -> DataFrame:
    labelled = _labelled(_labelled(pairs, roots, "hub", "hub_root"), roots)
    return kept(labelled.where("hub_root != root").select("hub", "node"))


def _with_hubs(buckets: DataFrame) -> DataFrame:
    """The rows of buckets whose members are not all connected, each with the smallest member as ``hub``."""
    hubs = kept(
        buckets.groupBy("key")
        .agg(F.min(F.struct("node", "root")).alias("first"), F.count("*").alias("members"), F.min("root").alias("a"), F.max("root").alias("b"))
        .where("a != b")
        .select("key", "members", F.col("first.node").alias("hub"), F.col("first.root").alias("hub_root"))
    )
    total = hubs.agg(F.sum("members")).first()[0] or 1
    return join_group_facts(buckets, hubs, "key", "members", total).select("key", "node", "root", "hub", "hub_root")


def _rare_shingles(shingles: DataFrame) -> DataFrame:
    """``key, node, size``: the shingles of each text by which any similar text can be found.

    Similar texts share at least ``SIMILARITY`` of the shingles of either.  If
    all texts put their shingles in one order, two similar ones therefore have
    one in common among the first few, the rest and one more.  The rarest come
    first, so that most texts meet nobody, and others only few.
    """
    single = shingles.select("node", F.xxhash64("shingles").alias("text"), F.size("shingles").alias("size"), F.explode("shingles").alias("key"))
    counts = kept(single.groupBy("key").agg(F.count("*").alias("texts")).where("texts > 1"))
    shared = join_group_facts(single, counts, "key", "texts", shingles.agg(F.sum(F.size("shingles"))).first()[0] or 1)
    text = Window.partitionBy("node", "text")
    # Shingles that no other text has come before all others.
    place = F.col("size") - F.count("*").over(text) + F.row_number().over(text.orderBy("texts", "key"))
    first = F.col("size") - F.ceil(F.col("size") * SIMILARITY - 1e-9) + 1
    return shared.select("key", "node", "size", place.alias("place"), first.alias("first")).where("place <= first").select("key", "node", "size")


def _linked_by_rare_shingles(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Links that connect all similar texts among ``nodes`` (``node, root``), however many there are.

    Texts that share one of their rarest shingles are compared with each
    other.  A group too large for one task is cut into parts, and each two
    parts are compared in a task of their own.
    """
    texts = _texts_of(docs, nodes.select("node"))
    texts = texts.withColumn("digest", F.xxhash64("text")).dropDuplicates(["node", "digest"]).select("node", "text")
    shingles = kept(texts.mapInArrow(_distinct, "node long, shingles array<long>"))
    rows = kept(_rare_shingles(shingles).join(nodes, "node").groupBy("key", "node", "root").agg(F.sum("size").alias("size")))
    sizes = rows.groupBy("key").agg(
        F.count("*").alias("members"), F.sum("size").alias("length"), F.min("root").alias("a"), F.max("root").alias("b"),
        F.bit_xor(F.xxhash64("node")).alias("x"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y"))
    # A passage has many shingles; groups of the same members are compared once.
    sizes = kept(
        sizes.where("a != b").dropDuplicates(["members", "x", "y"])
        .select("key", "members", F.ceil(F.greatest(F.col("members") / PART_PAIRED, F.col("length") / PART_SHINGLES)).cast("int").alias("parts")))
    placed = join_group_facts(rows, sizes, "key", "members", max(1, rows.count()))
    placed = placed.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).where("parts = 1 or part != other")
    placed = placed.select("key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "node", "root")
    groups = placed.join(shingles, "node").repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    return groups.select("key", "low", "high", "node", "root", "shingles").mapInArrow(_compare_all, "hub long, node long")


def near_classes(docs: DataFrame, turns: int = 2) -> DataFrame:
    """``doc_id, class_id, class_size, kept`` for each document; ``class_id`` is the smallest id of its class.

    Texts with the same words (ignoring case and white space) form one node,
    so copies cost no comparisons.  In each turn, the smallest member of a
    bucket is its hub: it is compared with all members it is not connected
    to, and then leaves the bucket.  A bucket is done when all its members
    are connected.  The turns connect large classes with few comparisons.
    The texts in buckets that are still open after ``turns`` turns are compared
    with all texts among them that share one of their rarest shingles, which
    misses no similar pair.  Classes are the connected components.

    Empty and NULL texts form one class.  A row with a NULL ``doc_id`` is
    kept and has no class.  Rows that repeat a ``doc_id`` share its decision.
    Other columns are ignored.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    sketches = kept(texts.mapInArrow(_sketch, "doc_id long, words binary, keys array<long>"))
    nodes = kept(
        sketches.groupBy("words").agg(F.min(F.struct("doc_id", "keys")).alias("first"), F.count("*").alias("copies"))
        .select("words", "copies", F.col("first.doc_id").alias("node"), F.col("first.keys").alias("keys"))
    )
    open_rows = nodes.select(F.explode("keys").alias("key"), "node", F.col("node").alias("root"))
    links, roots = None, None
    for _ in range(turns):
        open_rows = kept(_with_hubs(open_rows))
        pairs = kept(open_rows.where("root != hub_root").groupBy("hub", "node").agg(F.count("*").alias("shared")))
        if pairs.isEmpty():
            break
        # Most members of a class connect through the hub they share most tuples with; then few other pairs are left.
        likely = pairs.groupBy("node").agg(F.max(F.struct("shared", "hub")).alias("best")).select("best.hub", "node")
        for chosen in (likely, pairs.select("hub", "node")):
            found = kept(_linked(texts, _unconnected(chosen, roots)))
            if not found.isEmpty():
                links = found if links is None else links.unionByName(found)
                roots = components(links)
        open_rows = _labelled(open_rows.where("node != hub").select("key", "node"), roots)
    else:
        open_rows = kept(_with_hubs(open_rows))
        if not open_rows.isEmpty():
            found = kept(_linked_by_rare_shingles(texts, kept(open_rows.select("node", "root").distinct())))
            if not found.isEmpty():
                links = found if links is None else links.unionByName(found)
                roots = components(links)
    members = nodes.select("words", "copies", "node")
    if roots is not None:
        members = members.join(roots, "node", "left").withColumn("class_id", F.coalesce("root", "node"))
    else:
        members = members.withColumn("class_id", F.col("node"))
    sizes = members.groupBy("class_id").agg(F.sum("copies").alias("class_size"))
    facts = kept(members.join(sizes, "class_id").select("words", "copies", "class_id", "class_size"))
    found = join_group_facts(sketches.select("doc_id", "words"), facts, "words", "copies", sketches.count())
    unnamed = docs.where("doc_id is null").select(
        F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("long").alias("class_id"), F.lit(1).cast("long").alias("class_size"))
    return found.select("doc_id", "class_id", "class_size").unionByName(unnamed).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True)))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with the smallest ``doc_id`` of each class of near duplicates, all columns unchanged."""
    dropped = kept(near_classes(docs).where("not kept").select(F.col("doc_id").alias("_doc_id")))
    blocks = block_filter.blocks_for(dropped.count())
    rows = block_filter.flag_members(docs, "doc_id", kept(block_filter.filter_of(dropped, "_doc_id", blocks)), blocks, "_suspect")
    checked = rows.where("_suspect").join(dropped, F.col("doc_id") == F.col("_doc_id"), "left_anti")
    return rows.where("not _suspect").unionByName(checked).select(*docs.columns)
