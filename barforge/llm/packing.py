"""Best-two-fit packing of tokenised documents into sequences of fixed length.

Lengths are whole numbers up to the sequence length, so the packing is
planned on the count of pieces of each length, which is small at any scale.
A sequence is first filled greedily.  Then its smallest piece is replaced by
two unpacked ones if they fill the gap it leaves more tightly.  Each such
pattern of lengths is repeated as often as the counts allow.  Finally every
piece looks up its sequence by its rank among the pieces of its length.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barforge.llm.steps import byte_slices, kept

LENGTH = 4096
END_ID = 1
# One length may hold most pieces, so the pieces of a length are ranked in parts: at least PARTS, more if they
# would exceed PART_PIECES.
PARTS = 64
PART_PIECES = 500_000
REMEMBERED = 100_000  # a worker keeps the ids of at most twice as many words, 40 MB
SLICE = 1 << 20  # bytes of text that are tokenised at once
MARKS = ".,;:!?|#$%&*"  # punctuation that often ends a word


class WordCoder:
    """Token ids of white-space-delimited words, remembered between batches of a worker.

    Texts repeat their words, so the tokenizer runs once per new word.  This
    holds for tokenizers that never join characters across white space, or
    letters with the punctuation after them.

    Workers outlive their tasks and serve other jobs later, so only words seen
    lately are kept: ``known`` becomes ``earlier`` when it is full, and words
    that are seen again move back.
    """

    _open: dict[str, WordCoder] = {}

    def __init__(self, path: str) -> None:
        self.coder = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    @classmethod
    def of(cls, path: str) -> WordCoder:
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def word(self, word: str) -> bytes:
        letters = word.rstrip(MARKS)
        # Lower case can add a combining mark to a letter, which the tokenizer joins with the punctuation.
        if letters and len(letters) < len(word) and letters[-1].isalpha() and letters.lower()[-1].isalpha():
            return self.part(letters) + self.part(word[len(letters) :])
        return self.part(word)

    def part(self, part: str) -> bytes:
        ids = self.known.get(part)
        if ids is None:
            ids = self.earlier.get(part)
            if ids is None:
                ids = self.tokenise(part)
            if len(self.known) >= REMEMBERED:
                self.earlier, self.known = self.known, {}
            self.known[part] = ids
        return ids

    def tokenise(self, part: str) -> bytes:
        if part.isascii() and part.isalpha():  # what the tokenizer's own splitting would pass to its model
            found = [token.id for token in self.coder.model.tokenize(part.lower())]
        else:
            found = self.coder.encode(part, add_special_tokens=False).ids
        return struct.pack(f"<{len(found)}I", *found)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, without an end mark."""
        lists = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = lists.flatten().dictionary_encode()
        ids = [self.word(word) for word in coded.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = np.cumsum(sizes) - sizes
        data, numbers = np.frombuffer(b"".join(ids), "<u4"), coded.indices.to_numpy()
        ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        for first, last in zip(np.r_[0, ends[:-1]], ends, strict=True):
            words = numbers[first:last]
            each = sizes[words]
            shift = starts[words] - (np.cumsum(each) - each)
            yield data[np.repeat(shift, each) + np.arange(each.sum())]


def tokenise(docs: DataFrame, tokenizer: str, length: int = LENGTH, keep_ids: bool = False) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` (and ``ids``): documents as pieces of at most ``length`` tokens.

    A document is its token ids followed by ``END_ID``.  ``tokenizer`` is the
    path of a tokenizer file that every worker can read; see ``WordCoder``
    for what it may do.  NULL counts as empty text, which is one piece of one
    token.  Repeated rows and NULL ids are tokenised like any other row.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordCoder.of(tokenizer)
        for batch in byte_slices(batches, "text", SLICE):
            rows = []
            texts = pc.fill_null(batch.column("text"), "")
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), coder.encode(texts), strict=True):
                ids = np.append(ids, np.uint32(END_ID)).astype("<u4")
                for piece, at in enumerate(range(0, len(ids), length)):
                    part = ids[at : at + length]
                    rows.append((doc_id, piece, at, len(part), zlib.crc32(part), part.astype(np.int32) if keep_ids else None))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + keep_ids]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t, _ in zip(columns, types, names, strict=False)], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)


def plan_patterns(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Patterns ``(lengths, times)`` that use up ``counts[length]`` pieces of each length."""
    counts = counts.copy()
    size = len(counts) - 1
    patterns = []
    for longest in range(size, 0, -1):
        while counts[longest]:
            lengths, gap = [], size
            left = counts.copy()
            while gap:
                fits = np.flatnonzero(left[1 : gap + 1])
                if not len(fits):
                    break
                best = int(fits[-1]) + 1
                many = min(int(left[best]), gap // best)
                lengths += [best] * many
                left[best] -= many
                gap -= best * many
            if gap and len(lengths) > 1:
                lengths = _replace_smallest(lengths, gap, left)
            used, each = np.unique(lengths, return_counts=True)
            times = int((counts[used] // each).min())
            counts[used] -= each * times
            patterns.append((lengths, times))
    return patterns


def _replace_smallest(lengths: list[int], gap: int, left: np.ndarray) -> list[int]:
    """``lengths`` with two unpacked pieces in place of its smallest one, if they fill more of the sequence."""
    smallest = lengths[-1]
    room = gap + smallest
    firsts = np.flatnonzero(left[: room // 2 + 1])
    if not len(firsts):
        return lengths
    # For each first piece, the largest second one that still fits.
    places = np.arange(room + 1)
    fitting = np.maximum.accumulate(np.where(left[: room + 1] > 0, places, 0))
    seconds = fitting[room - firsts]
    usable = (seconds > firsts) | ((seconds == firsts) & (left[firsts] > 1))
    sums = np.where(usable, firsts + seconds, 0)
    best = int(sums.argmax())
    if sums[best] <= smallest:
        return lengths
    return [*lengths[:-1], int(seconds[best]), int(firsts[best])]


def pack(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; offsets of a sequence are gapless from 0.

    Reads column ``length`` (1 to ``length``) and keeps all others.  Pieces
    of one length are interchangeable, so ties need no rule.  An empty table
    stays empty.
    """
    # Ranks must not change between tasks, so they follow from the kept rows.
    placed = kept(pieces)
    placed = placed.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(max(PARTS, placed.count() // PART_PIECES))))
    parts = placed.groupBy("length", "_part").agg(F.count("*").alias("here"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("here").over(before), F.lit(0)))
    counts = np.zeros(length + 1, np.int64)
    for row in parts.groupBy("length").agg(F.sum("here").alias("n")).collect():
        counts[row["length"]] = row["n"]
    slots = _slots(plan_patterns(counts))
    order = Window.partitionBy("length", "_part").orderBy("doc_id", "piece")
    ranked = placed.withColumn("_rank", F.row_number().over(order) - 1)
    own = parts.select(F.col("length").alias("_length"), F.col("_part").alias("_of"), "_before")
    # The ranks are already partitioned by both columns, so they don't move for this join.
    ranked = ranked.join(own, (F.col("length") == F.col("_length")) & (F.col("_part") == F.col("_of")))
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_before")).drop("_length", "_of", "_before", "_part")

    columns = [f for f in ranked.schema.fields if f.name != "_rank"]
    names = [f.name for f in columns]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy().astype(np.int64)
            key = lengths * (1 << 48) + batch.column("_rank").to_numpy()
            at = np.searchsorted(slots[0], key, side="right") - 1
            inside = key - slots[0][at]
            repeats = slots[1][at]
            found = [slots[2][at] + inside // repeats, slots[3][at] + inside % repeats * lengths]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), *map(pa.array, found)], names=[*names, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns)
    return ranked.mapInArrow(place, schema + ", sequence_id long, offset long")


def _slots(patterns: list[tuple[list[int], int]]) -> tuple[np.ndarray, ...]:
    """Lookup arrays by length and rank: first key, pieces of this length in a sequence, first sequence, first offset."""
    rows, sequence = [], 0
    taken: dict[int, int] = {}
    for lengths, times in patterns:
        offset = 0
        for size in sorted(set(lengths), reverse=True):
            many = lengths.count(size)
            rows.append(((size << 48) + taken.get(size, 0), many, sequence, offset))
            taken[size] = taken.get(size, 0) + many * times
            offset += many * size
        sequence += times
    rows.sort()
    return tuple(np.array(column, np.int64) for column in zip(*rows, strict=True)) if rows else (np.zeros(1, np.int64),) * 4
