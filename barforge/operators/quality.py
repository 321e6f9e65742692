"""Data-quality and monitoring reports over landed and clean bars.

All reports are grouped aggregations or per-series windows; the windows
partition by symbol, whose clean history is bounded (one bar per trading
day), and the calendar tables are bounded by the number of days in the
data span, which is what makes broadcasting them safe.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions import schemas as S
from barforge.functions.columns import calendar_date
from barforge.operators.joins import join_dimension

# Ticker of the world composite index, the busiest series and the trading calendar.
WORLD_INDEX = "^WLDX"


def bar_quality_report(clean: DataFrame) -> DataFrame:
    """Per-symbol counts of suspicious values over the clean bars."""
    w = Window.partitionBy("Symbol").orderBy("Date")
    prev_open = F.lag("Open").over(w)
    flagged = clean.select(
        "Symbol",
        "Date",
        F.col("Open").isNull().alias("null_open"),
        F.col("Volume").isNull().alias("null_volume"),
        (F.col("Open") == 0).alias("zero_open"),
        (F.col("High") < F.col("Low")).alias("high_below_low"),
        (F.col("Open").isNotNull() & prev_open.isNotNull() & (F.col("Open") == prev_open)).alias("flat_open"),
    )

    def count_true(c: str):
        return F.count(F.when(F.col(c), True)).alias(c)

    return flagged.groupBy("Symbol").agg(
        F.count(F.lit(1)).alias("bars"),
        count_true("null_open"),
        count_true("null_volume"),
        count_true("zero_open"),
        count_true("high_below_low"),
        count_true("flat_open"),
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
    )


def trading_gaps(clean: DataFrame, calendar_symbol: str = WORLD_INDEX) -> DataFrame:
    """Calendar days missing from each other symbol between its first and last bar.

    The calendar is the set of days the index traded.  Each symbol's span
    is expanded to calendar days with ``sequence`` and equi-joined to the
    calendar (broadcast: one row per trading day), then bars are removed
    with an anti join.  No range or cross join is needed.
    """
    calendar = clean.where(F.col("Symbol") == calendar_symbol).select("Date").distinct()
    spans = (
        clean.where(F.col("Symbol") != calendar_symbol)
        .groupBy("Symbol")
        .agg(F.min("Date").alias("first"), F.max("Date").alias("last"))
        .where(F.datediff("last", "first") > 1)
    )
    days = spans.select(
        "Symbol", F.explode(F.sequence(F.date_add("first", 1), F.date_sub("last", 1))).alias("Date")
    )
    trading = join_dimension(days, calendar, "Date", "left_semi")
    return trading.join(clean.select("Symbol", "Date"), ["Symbol", "Date"], "left_anti")


def fetch_versions(parsed: DataFrame) -> DataFrame:
    """One row per (Symbol, Day, fetch): the fetch's bar for that day.

    Exact copies collapse; a fetch whose rows for the day disagree is left
    out.  Adds ``Close`` with NaN as NULL.
    """
    row = F.struct(*[F.col(c) for c in ["Date", "Open", "High", "Low", "Close", "Volume", "Dividends", "Splits"]])
    per_fetch = (
        parsed.where(F.col("Day").isNotNull())
        .groupBy("Symbol", "Day", "fetch_id", "fetched_at")
        .agg(F.max(row).alias("hi"), F.min(row).alias("lo"))
        .where(F.col("hi").eqNullSafe(F.col("lo")))
    )
    return per_fetch.select(
        "Symbol",
        F.col("Day").alias("Date"),
        "fetch_id",
        "fetched_at",
        F.nanvl(F.col("hi.Close"), F.lit(None).cast("double")).alias("Close"),
    )


def bar_revisions(parsed: DataFrame) -> DataFrame:
    """Close changes between consecutive fetches of each bar (NaN and NULL count as equal)."""
    versions = fetch_versions(parsed)
    w = Window.partitionBy("Symbol", "Date").orderBy("fetched_at", "fetch_id")
    paired = versions.select(
        "Symbol",
        "Date",
        F.lag("fetch_id").over(w).alias("old_fetch_id"),
        F.col("fetch_id").alias("new_fetch_id"),
        F.lag("Close").over(w).alias("old_close"),
        F.col("Close").alias("new_close"),
    )
    return paired.where(F.col("old_fetch_id").isNotNull() & ~F.col("old_close").eqNullSafe(F.col("new_close")))


def last_bar_dates(clean: DataFrame) -> DataFrame:
    return clean.groupBy("Symbol").agg(F.count(F.lit(1)).alias("bars"), F.max("Date").alias("last_date"))


def stale_symbols(clean: DataFrame, universe: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Universe rows whose last clean bar is before ``as_of - days``, or that have no bar."""
    last = last_bar_dates(clean).select(F.col("Symbol").alias("ticker"), "last_date")
    joined = universe.select("ID", "ticker").join(last, "ticker", "left")
    limit = F.date_sub(F.lit(as_of), days)
    return joined.where(F.col("last_date").isNull() | (F.col("last_date") < limit)).select("ID", "ticker", "last_date")


def orphan_bars(clean: DataFrame, universe: DataFrame) -> DataFrame:
    """Symbols with clean bars that match no universe ticker."""
    tickers = universe.where(F.col("ticker").isNotNull()).select(F.col("ticker").alias("Symbol")).distinct()
    return join_dimension(last_bar_dates(clean), tickers, "Symbol", "left_anti").select("Symbol", "bars", "last_date")


def duplicate_tickers(universe: DataFrame) -> DataFrame:
    """Tickers held by two or more universe rows."""
    return (
        universe.where(F.col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(F.count(F.lit(1)).alias("ids"), F.min("ID").alias("min_id"), F.max("ID").alias("max_id"))
        .where(F.col("ids") >= 2)
    )


def fetch_summary(raw: DataFrame) -> DataFrame:
    """One row per landed fetch: smallest Symbol, fetched_at, rows, distinct days and date range."""
    day = calendar_date(F.col("Date"))
    return raw.groupBy("fetch_id").agg(
        F.min("Symbol").alias("Symbol"),
        F.max("fetched_at").alias("fetched_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(day).alias("distinct_days"),
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
    )


def sector_membership_check(stocks: DataFrame, sectors: DataFrame) -> DataFrame:
    """Stocks whose SectorID is NULL or names no sector."""
    known = sectors.select(F.col("ID").alias("SectorID")).where(F.col("SectorID").isNotNull()).distinct()
    with_sector = stocks.where(F.col("SectorID").isNotNull())
    unknown = join_dimension(with_sector, known, "SectorID", "left_anti")
    missing = stocks.where(F.col("SectorID").isNull())
    return unknown.unionByName(missing).select(F.col("ID").cast("bigint").alias("ID"), "Symbol", "SectorID")


def horizon_readiness(bars: DataFrame, horizons=S.PRICE_HORIZONS) -> DataFrame:
    """Per SymbolID: bar count, date range and the largest horizon the count allows (0 if none)."""
    counted = bars.groupBy("SymbolID").agg(
        F.count(F.lit(1)).alias("bars"), F.min("Date").alias("first_date"), F.max("Date").alias("last_date")
    )
    ready = F.lit(0)
    for h in sorted(horizons):
        ready = F.when(F.col("bars") >= h, F.lit(h)).otherwise(ready)
    return counted.withColumn("max_horizon", ready.cast("int"))


def approx_distinct_symbols_per_day(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tickers per trading day over all landed rows (HyperLogLog++).

    ``rsd = 0.01`` keeps the estimate within 2 percent of the exact count
    with about 95 percent confidence.
    """
    day = calendar_date(F.col("Date"))
    return (
        raw.select(day.alias("Date"), "Symbol")
        .where(F.col("Date").isNotNull())
        .groupBy("Date")
        .agg(F.approx_count_distinct("Symbol", rsd).alias("tickers"))
    )
