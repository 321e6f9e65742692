"""Packing with minimum bin slack: sequences without padding, and few documents cut.

A sequence starts with the longest waiting piece.  Of all multisets of
waiting pieces, the one that comes closest to the rest of the sequence
follows it.  The sums that can be reached are the bits of one number, and
the bits before each length was added tell how many pieces of it are used.
Only if no multiset fills the sequence is a further piece cut.

Each task packs its own documents as it tokenises them, so nothing is
shuffled or planned for the whole corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.llm.packing import END_ID, WordCoder
from barforge.llm.steps import byte_slices

LENGTH = 2048
# Pieces that don't fill a sequence wait for later documents while they have fewer tokens than this.
WAITING_TOKENS = 1 << 20
# A task numbers its sequences from its own number times this.
TASK_SEQUENCES = 1 << 40


class Piece(NamedTuple):
    """A run of a document's token ids."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


def closest_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length to take for the greatest sum up to ``room``; ``counts`` has those there are."""
    reached, steps = 1, []
    within = (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        steps.append((length, reached))
        left, many = min(counts[length], room // length), 1
        while left > 0:  # 1, 2, 4, ... and a rest add up to any number of pieces
            many = min(many, left)
            reached |= reached << length * many & within
            left, many = left - many, many * 2
        if reached >> room:
            break
    total, taken = reached.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            taken[length] = taken.get(length, 0) + 1
    return taken


class Packer:
    """Packs pieces as they come; ``sequences`` takes out those that are ready."""

    def __init__(self, length: int = LENGTH) -> None:
        self.length = length
        self.waiting: dict[int, list[Piece]] = {}
        self.tokens = 0

    def add(self, piece: Piece) -> None:
        if len(piece.ids):
            self.waiting.setdefault(len(piece.ids), []).append(piece)
            self.tokens += len(piece.ids)

    def _take(self, length: int) -> Piece:
        pieces = self.waiting[length]
        piece = pieces.pop()
        if not pieces:
            del self.waiting[length]
        self.tokens -= length
        return piece

    def sequences(self, last: bool) -> Iterator[list[Piece]]:
        """Full sequences; after the ``last`` piece also what is left, cut to lengths that are powers of two."""
        while self.waiting:
            longest = max(self.waiting)
            counts = {length: len(pieces) for length, pieces in self.waiting.items()}
            counts[longest] -= 1
            taken = closest_fill(counts, self.length - longest)
            taken[longest] = taken.get(longest, 0) + 1
            slack = self.length - sum(length * many for length, many in taken.items())
            if slack and not last and self.tokens < max(WAITING_TOKENS, self.length):
                return
            times = 1 if slack else min(len(self.waiting[length]) // many for length, many in taken.items())
            for _ in range(times):
                filled = [self._take(length) for length, many in taken.items() for _ in range(many)]
                if slack and self.waiting:  # every piece that still waits is longer than the slack
                    part, rest = self._take(max(self.waiting)).cut(slack)
                    filled.append(part)
                    self.add(rest)
                elif slack:
                    yield from _powers_of_two(filled)
                    return
                yield filled


def _powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """The pieces in sequences whose lengths are the powers of two that add up to all tokens."""
    total, pieces = sum(len(p.ids) for p in pieces), pieces[::-1]
    while total:
        room = 1 << total.bit_length() - 1
        total, filled = total - room, []
        while room:
            part, rest = pieces.pop().cut(room)
            filled.append(part)
            room -= len(part.ids)
            if len(rest.ids):
                pieces.append(rest)
        yield filled


def pack_full(docs: DataFrame, tokenizer: str, length: int = LENGTH, keep_ids: bool = True) -> DataFrame:
    """``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset`` (and ``ids``) for each piece of a document.

    A document is its token ids followed by ``END_ID``.  Documents longer
    than a sequence give as many whole sequences as they fill.  All sequences
    have ``length`` tokens, but for the last few of each task, whose lengths
    are powers of two; these need no padding either.

    ``tokenizer`` is the path of a tokenizer file that every worker can read;
    see ``WordCoder`` for what it may do.  NULL counts as empty text, which is
    one piece of one token.  Repeated rows and NULL ids are packed like any
    other row.  Other columns are ignored, and an empty table gives no rows.
    Which documents share a sequence follows from the partitions of ``docs``,
    so store the result before it is used twice.
    """
    types = {"doc_id": "long", "start": "long", "length": "long", "ids_crc32": "long", "doc_tokens": "long", "sequence_id": "long", "offset": "long"}
    schema = ", ".join(f"{name} {kind}" for name, kind in types.items()) + ", ids array<int>" * keep_ids

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, packer = WordCoder.of(tokenizer), Packer(length)
        number = TaskContext.get().partitionId() * TASK_SEQUENCES

        def ready(last: bool) -> pa.RecordBatch:
            nonlocal number
            rows, ids = [], []
            for pieces in packer.sequences(last):
                offset = 0
                for p in pieces:
                    rows.append((p.doc_id, p.start, len(p.ids), zlib.crc32(p.ids), p.doc_tokens, number, offset))
                    ids.append(p.ids.astype(np.int32) if keep_ids else None)
                    offset += len(p.ids)
                number += 1
            columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] or [pa.array([], pa.int64())] * len(types)
            columns += [pa.array(ids, pa.list_(pa.int32()))] * keep_ids
            return pa.RecordBatch.from_arrays(columns, names=[*types, "ids"][: len(columns)])

        for batch in byte_slices(batches, "text"):
            texts = pc.fill_null(batch.column("text"), "")
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), coder.encode(texts), strict=True):
                ids = np.append(ids, np.uint32(END_ID)).astype("<u4")
                for start in range(0, len(ids), length):
                    packer.add(Piece(doc_id, len(ids), start, ids[start : start + length]))
            yield ready(last=False)
        yield ready(last=True)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, schema)
