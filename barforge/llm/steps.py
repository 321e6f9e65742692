"""Helpers the text operators share: reading tables, kept intermediate results, hot groups, batches of bounded size."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.plans.common import shared_dir

# A group with more than 1/HOT_SHARE of all rows is hot, so there are fewer than HOT_SHARE of them.
HOT_SHARE = 1000
SLICE = 4 << 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def kept(df: DataFrame) -> DataFrame:
    """``df``, computed once into a table in the shared checkpoint folder and read from there.

    Later reads survive lost executors, and neither the plan before it nor
    what the optimizer has inferred from that plan is carried along.  The
    table stays in the folder, like other checkpoints of the cluster.
    """
    path = shared_dir(df.sparkSession, f"step-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_group_facts(rows: DataFrame, facts: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Inner join of ``rows`` to one fact row per group, without sending a hot group to one task.

    ``size`` counts the rows of a group, out of ``total``.  The facts of hot
    groups, fewer than ``HOT_SHARE`` rows at any scale, are broadcast; all
    other groups are joined by a shuffle.
    """
    hot = F.broadcast(facts.where(F.col(size) * HOT_SHARE > total))
    others = facts.where(F.col(size) * HOT_SHARE <= total)
    cold = rows.join(hot.select(key), key, "left_anti")
    return rows.join(hot, key).unionByName(cold.join(others, key))


def byte_slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text in ``column``, which bounds the arrays made from them.

    Memory that Arrow holds for reuse goes back to the system after each one.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // size
        cuts = np.r_[0, np.flatnonzero(np.diff(part)) + 1, len(part)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b > a:
                yield batch.slice(a, b - a)
                pa.default_memory_pool().release_unused()
