"""Turn landed provider fetches into one clean bar per symbol and trading day.

A fetch returns a symbol's history; later fetches re-send recent days with
revised values and fill days that earlier fetches missed.  For every
``(Symbol, Date)`` the clean bar comes from the latest fetch holding it
(greatest ``fetched_at``, then greatest ``fetch_id``).  Exact copies count
once.  If that fetch holds rows for the day that differ in any column
(a partial intraday bar next to the final one), the day is quarantined and
has no bar; earlier fetches are not used for it.

The whole decision is ONE hash-partitioned aggregation on
``(Symbol, Date)`` with map-side partial aggregation:

* ``hi = max(struct(fetched_at, fetch_id, fingerprint, row))`` is the
  latest fetch's row with the greatest fingerprint;
* ``lo = min(struct(-fetched_at, -fetch_id, fingerprint))`` carries the
  latest fetch's smallest fingerprint.

The latest fetch is consistent iff both fingerprints are equal.  A symbol fetched
over and over (an index refetched with overlapping windows) only lengthens
its per-day groups, which partial aggregation collapses before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions.columns import calendar_date, nan_to_null
from barforge.operators.joins import join_dimension

PRICE_COLUMNS = ["Open", "High", "Low", "Close"]
VALUE_COLUMNS = ["Open", "High", "Low", "Close", "Volume", "Dividends", "Splits"]
CLEAN_COLUMNS = ["Symbol", "Date", *VALUE_COLUMNS, "fetch_id", "fetched_at"]

# Quarantine reasons.
BAD_DATE = "date"
CONFLICT = "conflict"


def parse_bars(raw: DataFrame) -> DataFrame:
    """Landed bars with ``Day``, the calendar date parsed from the ``Date`` text."""
    return raw.withColumn("Day", calendar_date(F.col("Date")))


def restrict_days(raw: DataFrame, first: dt.date | None, last: dt.date | None) -> DataFrame:
    """Keep landed rows whose date text lies in ``[first, last]``.

    The text starts with ``YYYY-MM-DD``, so plain string bounds select the
    same rows as the parsed date and are pushed down to the Parquet scan.
    """
    if first is not None:
        raw = raw.where(F.col("Date") >= F.lit(first.isoformat()))
    if last is not None:
        raw = raw.where(F.col("Date") < F.lit((last + dt.timedelta(days=1)).isoformat()))
    return raw


def row_fingerprint() -> F.Column:
    """96-bit fingerprint of a landed row's date text and values (two independent hashes).

    NaN counts as NULL.  Spark's hashes skip NULLs, so it also covers which
    values are missing.
    """
    values = [F.col(c) if c == "Volume" else nan_to_null(c) for c in VALUE_COLUMNS]
    cols = [F.col("Date"), *values, *[v.isNull() for v in values]]
    return F.struct(F.xxhash64(*cols).alias("x"), F.hash(*cols).alias("m"))


def latest_fetch_aggregates(parsed: DataFrame, by=("Symbol", "Day")) -> DataFrame:
    """Per ``(Symbol, Day)``, or other keys: the latest fetch's greatest row ``hi`` and the fingerprints ``lo``.

    ``hi = max(struct(fetched_at, fetch_id, fingerprint, row))`` and
    ``lo = min(struct(-fetched_at, -fetch_id, fingerprint))``.  Both order
    by the fetch first, so within the latest fetch ``hi`` holds the greatest
    fingerprint and ``lo`` the smallest: the fetch's rows agree exactly when
    they are equal (up to a 96-bit hash collision).  Both are declarative
    aggregates, so they merge partially before the shuffle and also serve
    as streaming state.
    """
    ts = F.unix_micros(F.col("fetched_at"))
    row = F.struct(F.col("Date").alias("text"), *[F.col(c) for c in VALUE_COLUMNS])
    fp = row_fingerprint()
    return (
        parsed.where(F.col("Day").isNotNull())
        .groupBy(*by)
        .agg(
            F.max(F.struct(ts.alias("t"), F.col("fetch_id").alias("f"), fp.alias("h"), row.alias("v"))).alias("hi"),
            F.min(F.struct((-ts).alias("t"), (-F.col("fetch_id")).alias("f"), fp.alias("h"))).alias("lo"),
        )
    )


def consistent() -> F.Column:
    """True where the latest fetch's rows for the day agree."""
    return F.col("hi.h") == F.col("lo.h")


def clean_values() -> list[F.Column]:
    """The values of the row in ``hi``; NaN prices become NULL."""
    return [(nan_to_null(F.col(f"hi.v.{c}")) if c in PRICE_COLUMNS else F.col(f"hi.v.{c}")).alias(c) for c in VALUE_COLUMNS]


def _latest_fetch_per_day(parsed: DataFrame) -> DataFrame:
    return latest_fetch_aggregates(parsed).withColumn("conflict", ~consistent())


def clean_bars(raw: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """One clean bar per ``(Symbol, Date)``; see the module docstring.

    NaN prices become NULL; NULLs, zero prices and High below Low are kept
    as given.  ``Symbol`` is kept as written.  ``first``/``last`` optionally
    bound the trading days read.
    """
    parsed = parse_bars(restrict_days(raw, first, last))
    if first is not None:
        parsed = parsed.where(F.col("Day") >= F.lit(first))
    if last is not None:
        parsed = parsed.where(F.col("Day") <= F.lit(last))
    best = _latest_fetch_per_day(parsed).where(~F.col("conflict"))
    return best.select(
        "Symbol",
        F.col("Day").alias("Date"),
        *clean_values(),
        F.col("hi.f").alias("fetch_id"),
        F.timestamp_micros(F.col("hi.t")).alias("fetched_at"),
    )


def latest_fetch_rows(raw: DataFrame) -> DataFrame:
    """The landed rows that decide the clean bars and the quarantine, copies once.

    These are the rows of each day's latest fetch and those without a valid
    date.  Rows of a day's earlier fetches can never matter again.  The rows
    are shuffled once, by symbol and day: copies meet there, too.
    """
    parsed = parse_bars(raw)
    fetch, day = F.struct("fetched_at", "fetch_id"), Window.partitionBy("Symbol", "Day")
    dated = parsed.where(F.col("Day").isNotNull()).withColumn("_latest", F.max(fetch).over(day))
    decisive = dated.where(fetch == F.col("_latest")).drop("_latest").dropDuplicates()
    undated = parsed.where(F.col("Day").isNull()).dropDuplicates()
    return decisive.unionByName(undated).select(*raw.columns)


def may_be_rejected(landed: DataFrame) -> DataFrame:
    """Landed rows without a valid date, or of a day with several rows; a day's only row cannot conflict."""
    parsed = parse_bars(landed)
    days = parsed.where(F.col("Day").isNotNull()).groupBy("Symbol", "Day").agg(F.count(F.lit(1)).alias("_n"))
    repeated = join_dimension(parsed, days.where(F.col("_n") > 1).drop("_n"), ["Symbol", "Day"], "left_semi")
    return repeated.unionByName(parsed.where(F.col("Day").isNull())).select(*landed.columns)


def quarantined_bars(raw: DataFrame) -> DataFrame:
    """Landed rows that give no clean bar, with a reason.

    ``date``: the text does not start with a valid date.  ``conflict``:
    the row belongs to the latest fetch of a day whose rows disagree.  Exact
    copies appear once, and NaN is returned as NULL.
    """
    parsed = parse_bars(raw.withColumns({c: nan_to_null(c) for c in VALUE_COLUMNS if c != "Volume"}))
    bad = parsed.where(F.col("Day").isNull()).drop("Day").withColumn("reason", F.lit(BAD_DATE))
    conflicts = (
        _latest_fetch_per_day(parsed)
        .where(F.col("conflict"))
        .select("Symbol", "Day", F.col("hi.f").alias("fetch_id"))
    )
    conflicting = (
        parsed.join(conflicts, ["Symbol", "Day", "fetch_id"], "left_semi")
        .drop("Day")
        .withColumn("reason", F.lit(CONFLICT))
    )
    return bad.unionByName(conflicting).dropDuplicates()
