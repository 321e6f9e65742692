"""Join helpers that only broadcast a side whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension-like side may have and still be shipped to every task.
BROADCAST_MAX_ROWS = 2_000_000


def fits_in_rows(df: DataFrame, max_rows: int) -> bool:
    """True if ``df`` has at most ``max_rows`` rows.

    Counts at most ``max_rows + 1`` rows, so the check stays cheap even
    when the side turns out to be large.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join a large table to a small one, broadcasting the small side only if it is small.

    Beyond ``max_rows`` the join is left to the planner (a shuffle join,
    which adaptive execution may still turn into a broadcast at run time).
    """
    if fits_in_rows(dim, max_rows):
        return fact.join(F.broadcast(dim), on, how)
    return fact.join(dim, on, how)
