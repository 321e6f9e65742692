"""Document fingerprints by Order MinHash, with built-in functions only.

The k-mers of a text are its overlapping pairs of words (split at single
spaces; the last word also stands alone).  Each is numbered by its
occurrence in the text, so that repeats count.  Their hashes fall into
``BINS`` bins.  In each bin the two smallest are selected, put back into
text order and hashed as a tuple.  Moving text around therefore changes a
fingerprint, although the set of words stays the same.

The order of words is exact in texts of up to 2**24 words; beyond that,
positions start again from 0.

The steps are nested column expressions, which the optimizer copies into any
filter on them.  Store the fingerprints before filtering by their likeness.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 64
# A selected k-mer is one long: 6 bits of bin and 34 further bits of hash, then 24 bits of word position.
POSITION_BITS = 24
POSITION = (1 << POSITION_BITS) - 1
HASH = ~POSITION


def _hash_part(value: Column) -> Column:
    return value.bitwiseAND(F.lit(HASH))


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 58)


def _occurrence(kmers: Column, value: Column, index: Column) -> Column:
    """How many equal k-mers stand before this one in the sorted array."""

    def same(distance) -> Column:
        return _hash_part(F.get(kmers, index - distance)) == _hash_part(value)

    # The run of equal values is contiguous, so halving steps find its start exactly.
    steps = F.array(*[F.lit(1 << n) for n in range(POSITION_BITS - 1, -1, -1)])
    run = F.aggregate(steps, F.lit(0), lambda found, step: F.when(
        (index >= found + step) & F.coalesce(same(found + step), F.lit(False)), found + step).otherwise(found))
    return F.when(~F.coalesce(same(2), F.lit(False)), F.lit(1)).otherwise(run)


def add_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """``rows`` with column ``name``: the fingerprint of ``text`` as an array of longs.

    Each element holds a bin and the 32-bit hash of its tuple; bins without
    k-mers are left out.  Equal texts have equal fingerprints.  NULL counts
    as empty text, whose fingerprint is that of one empty word.
    """
    words, kmers, numbered, least = (F.col(f"_{step}") for step in ("words", "kmers", "numbered", "least"))

    def repeated(x: Column, i: Column) -> Column:
        return F.coalesce(_hash_part(F.get(kmers, i - 1)) == _hash_part(x), F.lit(False))

    def position(x: Column) -> Column:
        return x.bitwiseAND(F.lit(POSITION))

    def tuple_hash(first: Column, second: Column) -> Column:
        paired = F.coalesce(_bin(second) == _bin(first), F.lit(False))
        in_order = position(first) < position(second)
        digest = F.when(~paired, F.xxhash64(_hash_part(first))).when(
            in_order, F.xxhash64(_hash_part(first), _hash_part(second))
        ).otherwise(F.xxhash64(_hash_part(second), _hash_part(first)))
        return F.shiftleft(_bin(first), 32).bitwiseOR(digest.bitwiseAND(F.lit(0xFFFFFFFF)))

    starts = F.filter(
        F.transform(least, lambda x, i: F.when(
            (i == 0) | (_bin(F.get(least, i - 1)) != _bin(x)), tuple_hash(x, F.get(least, i + 1)))),
        lambda x: x.isNotNull(),
    )
    return (
        rows.withColumn("_words", F.split(F.coalesce(F.col(text), F.lit("")), " "))
        .withColumn("_kmers", F.sort_array(F.transform(words, lambda x, i: _hash_part(
            F.xxhash64(x, F.get(words, i + 1))).bitwiseOR(position(i.cast("long"))))))
        .withColumn("_numbered", F.sort_array(F.transform(kmers, lambda x, i: F.when(
            repeated(x, i), _hash_part(F.xxhash64(_hash_part(x), _occurrence(kmers, x, i))).bitwiseOR(position(x))).otherwise(x))))
        .withColumn("_least", F.filter(numbered, lambda x, i: (i < 2) | (_bin(F.get(numbered, i - 2)) != _bin(x))))
        .withColumn(name, starts)
        .drop("_words", "_kmers", "_numbered", "_least")
    )


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as one string of hex digits, ten for each bin."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 10, "0")), "")


def likeness(left: Column, right: Column) -> Column:
    """About the share of k-mers that two texts have in common, from 0 to 1.

    This is the square root of the share of equal tuples, since two k-mers
    must agree for a tuple to be the same.
    """

    def bins(prints: Column) -> Column:
        return F.transform(prints, lambda x: F.shiftrightunsigned(x, 32))

    return F.sqrt(F.size(F.array_intersect(left, right)) / F.size(F.array_union(bins(left), bins(right))))


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` for each row of ``docs``; repeated rows and NULL ids are kept as they are."""
    prints = add_fingerprint(docs.select("doc_id", "text"), "text", "prints")
    return prints.select("doc_id", as_text(F.col("prints")).alias("fingerprint"))
