"""Bloom filters as DataFrames, built and tested with built-in functions only.

A filter is a table ``(block, mask)`` of 64-bit blocks.  A key sets two bits
of one block, so that testing a row is one lookup of its block.  The number
of blocks follows the number of keys up to ``MAX_BLOCKS``, which bounds a
filter to about 64 MB and makes it safe to broadcast.  A filter that is too
full lets more rows through, but it never misses a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BLOCKS = 1 << 22
KEYS_PER_BLOCK = 4


def blocks_for(keys: int) -> int:
    """A power of two with about ``KEYS_PER_BLOCK`` keys in each block, at most ``MAX_BLOCKS``."""
    return min(MAX_BLOCKS, 1 << max(4, (keys // KEYS_PER_BLOCK).bit_length()))


def _block(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(blocks))


def _bits(key: str) -> tuple[Column, Column]:
    """Two different bit numbers, from parts of the hash that do not choose the block."""
    digest = F.xxhash64(F.col(key))
    first = F.shiftrightunsigned(digest, 58).cast("int")
    step = F.pmod(F.shiftrightunsigned(digest, 40), F.lit(63)).cast("int")
    return first, F.pmod(first + step + F.lit(1), F.lit(64))


def _bit(number: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), number)


def filter_of(keys: DataFrame, key: str, blocks: int) -> DataFrame:
    """The filter of all values of ``key``."""
    first, second = _bits(key)
    return (
        keys.select(_block(key, blocks).alias("block"), _bit(first).bitwiseOR(_bit(second)).alias("mask"))
        .groupBy("block")
        .agg(F.bit_or("mask").alias("mask"))
    )


def filter_of_repeated(keys: DataFrame, key: str, blocks: int) -> DataFrame:
    """The filter of bits that at least two rows set, which holds every repeated value of ``key``."""
    return (
        keys.select(_block(key, blocks).alias("block"), F.explode(F.array(*_bits(key))).alias("bit"))
        .groupBy("block", "bit")
        .count()
        .where("count > 1")
        .groupBy("block")
        .agg(F.bit_or(_bit(F.col("bit"))).alias("mask"))
    )


def flag_members(rows: DataFrame, key: str, members: DataFrame, blocks: int, flag: str) -> DataFrame:
    """``rows`` with a boolean column ``flag``: false only if ``key`` is surely not in the filter.

    No row moves: the filter is broadcast.
    """
    first, second = _bits(key)
    wanted = _bit(first).bitwiseOR(_bit(second))
    lookup = F.broadcast(members.select(F.col("block").alias("_filter_block"), F.col("mask").alias("_filter_mask")))
    return (
        rows.withColumn("_filter_block", _block(key, blocks))
        .join(lookup, "_filter_block", "left")
        .withColumn(flag, F.coalesce(F.col("_filter_mask").bitwiseAND(wanted) == wanted, F.lit(False)))
        .drop("_filter_block", "_filter_mask")
    )
