"""Exact deduplication: two passes of a Bloom filter find texts that may repeat, and only those shuffle.

Texts are equal if they are identical after every run of blanks, tabs and
line ends is replaced by one space.  NULL counts as empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.llm import block_filter
from barforge.llm.steps import join_group_facts, kept


def text_digest(text: str) -> Column:
    """Lower-case SHA-256 of the normalised text."""
    return F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), "[\\x20\\x09-\\x0D]+", " "), 256)


def _suspects(docs: DataFrame) -> tuple[DataFrame, DataFrame, int, int]:
    """Digests of all rows, the filter of repeated ones, its size and the number of rows."""
    digests = kept(docs.select("doc_id", F.unhex(text_digest("text")).alias("digest")))
    rows = digests.count()
    blocks = block_filter.blocks_for(rows)
    repeated = kept(block_filter.filter_of_repeated(digests, "digest", blocks))
    return digests, repeated, blocks, rows


def find_copies(docs: DataFrame) -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Pass one counts the bits that the texts' digests set in a filter; pass
    two lets every row through whose bits were set only once.  The other
    rows are grouped by their full digest, so the result is exact.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  The row with
    the smallest ``doc_id`` stays; a NULL ``doc_id`` stays only if its group
    has no other.  Of rows that repeat a ``doc_id`` and its text, one stays.
    Other columns of ``docs`` are ignored, and an empty table gives an empty
    result.
    """
    digests, repeated, blocks, total = _suspects(docs)
    flagged = block_filter.flag_members(digests, "digest", repeated, blocks, "suspect")
    alone = flagged.where(~F.col("suspect")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest"
    )
    members = flagged.where("suspect").groupBy("digest", "doc_id").agg(F.count("*").alias("times"))
    groups = kept(
        flagged.where("suspect").groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    grouped = (
        join_group_facts(members, groups, "digest", "group_size", total)
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("times"))))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1))
        .select("doc_id", "keep_id", "group_size", "kept", "digest")
    )
    return alone.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, chosen as in ``find_copies``.

    Rows whose text surely occurs once pass straight through with all their
    columns; only the others are shuffled.
    """
    digests, repeated, blocks, _ = _suspects(docs)
    stay = (
        block_filter.flag_members(digests, "digest", repeated, blocks, "suspect")
        .where("suspect")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("_keep_id"))
        .withColumnRenamed("digest", "_digest")
    )
    rows = docs.withColumn("_digest", F.unhex(text_digest("text")))
    rows = block_filter.flag_members(rows, "_digest", repeated, blocks, "_suspect")
    first = (
        rows.where("_suspect")
        .join(stay, (rows["_digest"] == stay["_digest"]) & rows["doc_id"].eqNullSafe(stay["_keep_id"]), "left_semi")
        .dropDuplicates(["doc_id", "_digest"])
    )
    return rows.where(~F.col("_suspect")).unionByName(first).select(*docs.columns)
