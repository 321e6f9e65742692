"""Importance resampling: draw the documents that look most like a target corpus.

Every n-gram of words belongs to one of a fixed number of buckets.  The gain
of a bucket tells how much more frequent it is in the target than in the
documents; a document's weight is the sum of the gains of its n-grams.

Both passes over the texts intern the n-grams of a batch in an
open-addressed table of NumPy arrays.  A slot is found by the n-gram's
xxhash64 and taken only if all bytes agree.  It holds the bucket and the
count, so each distinct n-gram of a batch is assigned to its bucket once.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.llm.steps import byte_slices, kept

BUCKETS = 10_000
FULL = np.uint64(0xFFFFFFFFFFFFFFFF)

_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= ord("A")) & (_BYTES <= ord("Z")), _BYTES + 32, _BYTES).astype(np.uint8)
# Digits, lower-case letters and all bytes of characters beyond ASCII.
_IN_WORD = ((_BYTES >= ord("0")) & (_BYTES <= ord("9"))) | ((_BYTES >= ord("a")) & (_BYTES <= ord("z"))) | (_BYTES >= 0x80)


@dataclass
class Ngrams:
    """The n-grams of a batch of texts as places in ``data``, where one space follows each word."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray  # number of the text of each n-gram
    words: np.ndarray  # words of each text


def ngrams(texts: pa.Array, longest: int = 1) -> Ngrams:
    """All runs of 1 to ``longest`` consecutive words of each text; letters A to Z become lower case."""
    texts = pc.fill_null(texts, "")
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts), "\n")
    data = _LOWER[np.frombuffer(joined[0].as_py().encode(), np.uint8)]
    inside = np.r_[False, _IN_WORD[data], False]
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    sizes = ends - starts
    last = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    words = np.diff(np.r_[0, np.searchsorted(starts, last)])
    # Each word and the byte after it, which becomes a space.
    follows = np.r_[inside[1:-1], False] | inside[:-1]
    data = np.where(inside[1:], np.r_[data, np.uint8(32)], np.uint8(32))[follows].tobytes()
    starts = np.cumsum(sizes + 1) - sizes - 1
    ends, text = starts + sizes, np.repeat(np.arange(len(texts)), words)
    whole = [np.arange(len(text))]
    for n in range(1, longest):
        whole.append(np.flatnonzero(text[n:] == text[: len(text) - n]) if n < len(text) else whole[0][:0])
    first, final = np.concatenate(whole), np.concatenate([at + n for n, at in enumerate(whole)])
    return Ngrams(data, starts[first], ends[final], text[first], words)


def _same_bytes(found: Ngrams, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether the n-grams numbered ``left`` and ``right`` are equal, compared eight bytes at a time."""
    data = found.data + bytes(8)
    eights = np.ndarray(len(found.data) + 1, "<u8", data, strides=(1,))
    size = found.ends[left] - found.starts[left]
    same = size == found.ends[right] - found.starts[right]
    at, rest = np.flatnonzero(same), 0
    while len(at):
        unread = np.minimum(size[at] - rest, 8).astype(np.uint64)
        differ = eights[found.starts[left[at]] + rest] ^ eights[found.starts[right[at]] + rest]
        same[at] = differ & (FULL >> (np.uint64(64) - unread * np.uint64(8))) == 0
        rest += 8
        at = at[same[at] & (size[at] > rest)]
    return same


@dataclass
class Interned:
    """A table of distinct n-grams: the slot of each occurrence, and the bucket and count in each slot."""

    slots: np.ndarray
    bucket: np.ndarray
    count: np.ndarray


def intern(found: Ngrams, buckets: int = BUCKETS) -> Interned:
    """Give equal n-grams one slot of a table that is at most half full."""
    places = list(zip(found.starts.tolist(), found.ends.tolist(), strict=True))
    keys = np.fromiter((xxhash.xxh64_intdigest(found.data[a:b]) for a, b in places), np.uint64, len(places))
    size = 1 << max(4, (2 * len(keys)).bit_length())
    holder = np.full(size, -1)
    slots = (keys & np.uint64(size - 1)).astype(np.int64)
    waiting = np.arange(len(keys))
    while len(waiting):
        at = slots[waiting]
        free = holder[at] < 0
        holder[at[free]] = waiting[free]  # if several n-grams claim a slot, one of them gets it
        same = keys[holder[at]] == keys[waiting]
        same[same] = _same_bytes(found, holder[at][same], waiting[same])
        waiting = waiting[~same]
        slots[waiting] = (slots[waiting] + 1) % size
    bucket = np.zeros(size, np.int64)
    used = np.flatnonzero(holder >= 0)
    bucket[used] = [zlib.crc32(found.data[slice(*places[i])]) % buckets for i in holder[used].tolist()]
    return Interned(slots, bucket, np.bincount(slots, minlength=size))


def bucket_counts(docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket.  Every task sends one row per bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in byte_slices(batches, "text"):
            table = intern(ngrams(batch.column("text"), longest), buckets)
            total += np.bincount(table.bucket, table.count, buckets).astype(np.int64)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    for row in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in ``target`` to that in ``own``, both with one added."""
    all_own, all_target = float(own.sum() + len(own)), float(target.sum() + len(target))
    return np.array([
        math.floor(1000 * math.log((t + 1.0) * all_own / ((s + 1.0) * all_target))) for s, t in zip(own.tolist(), target.tolist(), strict=True)
    ], np.int64)


def _noise(seed: int) -> Column:
    """Thousandths of a Gumbel variate that ``seed`` and ``doc_id`` fix.

    Taking the highest sums of weight and noise is the same as drawing
    without replacement in proportion to the exponential weights.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000.0 * F.log(-F.log(share)))


def importance(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = BUCKETS, least_words: int = 20, seed: int = 2024,
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every row of ``docs``.

    ``rank`` numbers the ``percent`` of documents with the highest scores
    from 1 on; ties go to the smaller ``doc_id``.  It is NULL for all others,
    and for documents of fewer than ``least_words`` words, which don't count
    and are never drawn.

    NULL texts have no words.  Rows that repeat an id are drawn one by one,
    and a NULL id is drawn like an empty one.  Other columns are ignored.  An
    empty ``docs`` gives no rows; with an empty ``target``, rare words gain.
    """
    gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text"):
            found = ngrams(batch.column("text"), longest)
            table = intern(found, buckets)
            weight = np.bincount(found.text, gain[table.bucket][table.slots], len(batch)).astype(np.int64)
            features = np.bincount(found.text, minlength=len(batch))
            columns = [batch.column("doc_id"), *map(pa.array, (found.words, features, weight))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "words", "n_features", "weight"])

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(weigh, "doc_id long, words long, n_features long, weight long")
    rows = kept(rows).withColumn("score", F.col("weight") + _noise(seed)).withColumn("able", F.col("words") >= least_words)
    # Finding the ranges reads the rows once more, so their texts are weighed before.
    # Ranges of scores follow each other, so a rank is a place in a range after the sizes of the ranges before.
    order = [F.desc("able"), F.desc("score"), F.asc("doc_id")]
    rows = kept(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()))
    sizes = rows.groupBy("range").agg(F.count("*").alias("size"), F.count_if("able").alias("able_here"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # One row per partition of the shuffle above.
    sizes = sizes.select(
        "range", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"),
        F.floor(F.sum("able_here").over(everything) * percent / 100).alias("drawn"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("range").orderBy(*order))
    ranked = rows.join(F.broadcast(sizes), "range").withColumn("place", place)
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("able") & (F.col("place") <= F.col("drawn")), F.col("place")).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` that ``importance`` draws, with all their columns; rows that repeat an id come together."""
    drawn = importance(docs, target, **settings).where("rank is not null").select(F.col("doc_id").alias("_drawn")).distinct()
    return docs.join(drawn, F.col("doc_id").eqNullSafe(F.col("_drawn")), "left_semi")
