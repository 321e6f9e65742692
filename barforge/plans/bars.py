"""Bar-level jobs: ingest, history window, series building blocks and quality reports.

Each function takes a Spark session and a folder of landed tables and
returns a DataFrame; nothing is collected except the as_of date.  Jobs that
keep a table store it under ``root``, by default in the shared folder of the
session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.functions import schemas as S
from barforge.functions.columns import nan_to_null
from barforge.operators import analytics as A
from barforge.operators import ewm as E
from barforge.operators import quality as Q
from barforge.operators.indicators import indicator_frame
from barforge.plans.common import resolve_as_of, store_table
from barforge.plans.price import SERIES_KEYS, load_series
from barforge.sources import bars as B
from barforge.sources import history as H
from barforge.sources.tables import read_table
from barforge.sources.universe import read_universe
from barforge.sources.universe import universe_changes as compare_snapshots


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_bars")


def ingest_price_bars(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """One clean bar per symbol and trading day from all landed fetches.

    Writes the tables ``clean_bars`` and, with a reason for each row,
    ``quarantined_bars`` under ``root``.
    """
    store_table(spark, quarantined_bars(spark, folder), "quarantined_bars", [], root)
    return store_table(spark, _clean(spark, folder), "clean_bars", ["Symbol", "Date"], root)


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return B.clean_bars(_raw(spark, folder)).select(*B.CLEAN_COLUMNS)


def quarantined_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows that give no clean bar, with the reason."""
    return B.quarantined_bars(_raw(spark, folder))


def bar_version_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every clean bar there has ever been, with the period in which it was the valid one.

    The table replaces all repeated fetches: ``history.bars_at`` reads from it
    what the clean bars were at any moment.
    """
    return store_table(spark, H.bar_versions(_raw(spark, folder)), "bar_versions", ["Symbol", "Date", "valid_from"], root)


def readjusted_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Clean bars at the price level of their symbol's latest fetch."""
    return H.readjusted_bars(_raw(spark, folder)).select("Symbol", "Date", *B.PRICE_COLUMNS, "factor")


def traded_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The prices at which shares really traded, before splits and dividends were adjusted for."""
    return H.traded_prices(H.readjusted_bars(_raw(spark, folder)))


def symbol_universe(spark: SparkSession, folder: str) -> DataFrame:
    return read_universe(spark, folder)


def universe_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Listings added, removed or re-tickered from one nightly universe snapshot to the next."""
    return compare_snapshots(read_table(spark, folder, "universe_snapshots"))


def bar_history_window(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Clean bars of the 24 years up to as_of stamped with the universe ID."""
    as_of = resolve_as_of(spark, folder, as_of)
    return load_series(spark, folder, as_of).select("SymbolID", "Date", "Open", "High", "Low", "Close", "Volume")


def ewm_mean(spark: SparkSession, folder: str, as_of=None, com: float = 2.0) -> DataFrame:
    """Exponential average of the open per symbol (no bias adjustment), every bar from the first price."""
    as_of = resolve_as_of(spark, folder, as_of)
    out = E.ewm_mean(load_series(spark, folder, as_of), SERIES_KEYS, "Open", com)
    out = out.select("SymbolID", "Date", "ewm")
    return out


def daily_returns(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    as_of = resolve_as_of(spark, folder, as_of)
    out = A.daily_returns(load_series(spark, folder, as_of), SERIES_KEYS).select("SymbolID", "Date", "ret")
    return out


def price_channel(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    as_of = resolve_as_of(spark, folder, as_of)
    out = A.price_channel(load_series(spark, folder, as_of), SERIES_KEYS)
    return out.select("SymbolID", "Date", F.col("Horizon").cast("int").alias("Horizon"), "lo", "hi")


def average_daily_volume(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    as_of = resolve_as_of(spark, folder, as_of)
    out = A.average_daily_volume(load_series(spark, folder, as_of), SERIES_KEYS)
    out = out.select("SymbolID", "Date", F.col("Horizon").cast("int").alias("Horizon"), "adv")
    return out


def next_open_direction(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    as_of = resolve_as_of(spark, folder, as_of)
    return A.next_open_direction(load_series(spark, folder, as_of), SERIES_KEYS).select("SymbolID", "Date", "signed")


def align_to_bars(spark: SparkSession, folder: str, as_of=None, horizon: int = 20) -> DataFrame:
    """Each bar's open next to its ``horizon``-row moving average (NULL where undefined).

    The average is computed on the same partitioning as the bars, so the
    alignment is a column of the same row and needs no join.
    """
    as_of = resolve_as_of(spark, folder, as_of)
    series = load_series(spark, folder, as_of)
    wide = indicator_frame(series, SERIES_KEYS, [S.MOVING_AVERAGE], [horizon])
    average = nan_to_null(F.get("features", F.lit(0)))
    return wide.select("SymbolID", "Date", "Open", average.alias(f"ma{horizon}"))


def horizon_readiness(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    as_of = resolve_as_of(spark, folder, as_of)
    return Q.horizon_readiness(load_series(spark, folder, as_of))


def bar_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.bar_quality_report(_clean(spark, folder))


def trading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return Q.trading_gaps(_clean(spark, folder))


def bar_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return Q.bar_revisions(B.parse_bars(_raw(spark, folder)))


def stale_symbols(spark: SparkSession, folder: str, as_of=None, days: int = 30) -> DataFrame:
    as_of = resolve_as_of(spark, folder, as_of)
    return Q.stale_symbols(_clean(spark, folder), read_universe(spark, folder), as_of, days)


def orphan_bars(spark: SparkSession, folder: str) -> DataFrame:
    return Q.orphan_bars(_clean(spark, folder), read_universe(spark, folder))


def duplicate_tickers(spark: SparkSession, folder: str) -> DataFrame:
    return Q.duplicate_tickers(read_universe(spark, folder))


def fetch_summary(spark: SparkSession, folder: str) -> DataFrame:
    return Q.fetch_summary(_raw(spark, folder))


def sector_membership_check(spark: SparkSession, folder: str) -> DataFrame:
    return Q.sector_membership_check(read_table(spark, folder, "stocks"), read_table(spark, folder, "sectors"))


def approx_distinct_symbols_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return Q.approx_distinct_symbols_per_day(_raw(spark, folder))
