"""Price feature jobs: clean bars -> series -> long feature rows.

Physical plan of ``price_features``:

1. Scan ``price_bars`` (date bounds pushed into the Parquet scan), one
   partial + final aggregation on ``(Symbol, Date)`` to pick each day's bar.
2. Join to the symbol universe (broadcast only after a row-count check).
3. ONE exchange: repartition by series ``(SymbolID, source)``.  A series is
   bounded (one bar per trading day over a fixed span), so partitions stay
   balanced even when one symbol dominates the landed rows.
4. Each series is one group, whose indicators are computed in one pass with
   NumPy and pandas.
5. After retention, each wide row is exploded into long rows.

Jobs that must deal features out again, by day for example, do so while they
are wide (``wide_features``): a long row repeats its key for each value.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.functions import schemas as S
from barforge.functions.columns import shift_years, to_iso_date
from barforge.operators import indicators as I
from barforge.operators.joins import join_dimension
from barforge.plans.common import resolve_as_of
from barforge.sources.bars import clean_bars
from barforge.sources.tables import read_table
from barforge.sources.universe import attach_symbol_id, read_universe

SERIES_KEYS = ["SymbolID", "source"]
BAR_COLUMNS = ["Open", "High", "Low", "Close", "Volume"]


def history_bounds(as_of) -> tuple[dt.date, dt.date]:
    """First and last trading day read for an as_of: 24 calendar years back."""
    as_of = to_iso_date(as_of)
    return shift_years(as_of, -S.HISTORY_YEARS), as_of


def retention_start(as_of) -> dt.date:
    """First date kept in the published tables: 20 calendar years back."""
    return shift_years(to_iso_date(as_of), -S.RETENTION_YEARS)


def series_bars(clean: DataFrame, universe: DataFrame, as_of, columns: list[str] = BAR_COLUMNS) -> DataFrame:
    """Clean bars of the history window, one row per bar and universe listing.

    Columns: ``SymbolID, source, Date`` and ``columns``, hash-partitioned by
    series.  Adaptive execution sizes the partitions.
    """
    first, last = history_bounds(as_of)
    window = clean.where(F.col("Date").between(F.lit(first), F.lit(last))).select("Symbol", "Date", *columns)
    stamped = attach_symbol_id(window, universe)
    return stamped.select(*SERIES_KEYS, "Date", *columns).repartition(*SERIES_KEYS)


def price_feature_rows(
    series: DataFrame,
    as_of,
    attributes=I.ALL_ATTRIBUTES,
    horizons=S.PRICE_HORIZONS,
    carry: list[str] = (),
) -> DataFrame:
    """Long feature rows ``Date, SymbolID, AttributeID, Horizon, Value`` for the chosen attributes.

    Undefined derived values give no row; raw bar values keep NULL rows.
    Rows before the retention start are cut after all windows ran.  ``carry``
    names further columns of ``series`` to repeat on the bar's feature rows.
    """
    # Exponential averages take about as long as all windows, so they have tasks of their own.
    parts = []
    for chosen in (set(attributes) - {S.MACD}, set(attributes) & {S.MACD}):
        if chosen:
            wide, kinds = wide_features(series, as_of, SERIES_KEYS, chosen, horizons)
            parts.append(I.to_long(wide, ["Date", "SymbolID", *carry], F.col("features"), kinds))
    out = reduce(DataFrame.unionByName, parts)
    return out.select(
        "Date",
        F.col("SymbolID").cast("bigint").alias("SymbolID"),
        F.col("AttributeID").cast("int").alias("AttributeID"),
        F.col("Horizon").cast("int").alias("Horizon"),
        F.col("Value").cast("double").alias("Value"),
        *carry,
    )


def wide_features(
    series: DataFrame, as_of, keys: list[str] = SERIES_KEYS, attributes=I.ALL_ATTRIBUTES, horizons=S.PRICE_HORIZONS
) -> tuple[DataFrame, list[tuple[int, int]]]:
    """One row per bar with its ``features`` as one array, and the ``(AttributeID, Horizon)`` of each.

    The bar's own columns are kept.  ``keys`` tell the series apart.
    """
    raw, derived = I.raw_features(attributes), I.derived_features(attributes, horizons)
    wide = I.indicator_frame(series, keys, attributes, horizons) if derived else series
    arrays = [F.col("features")] * bool(derived) + [F.array(*[F.col(c).cast("double") for c in raw])] * bool(raw)
    kept = wide.where(F.col("Date") >= F.lit(retention_start(as_of)))
    return kept.withColumn("features", F.concat(*arrays)), [*derived, *raw.values()]


def load_series(spark: SparkSession, folder: str, as_of, universe: DataFrame | None = None) -> DataFrame:
    """Series bars for an as_of from a folder of landed tables."""
    first, last = history_bounds(as_of)
    clean = clean_bars(read_table(spark, folder, "price_bars"), first, last)
    universe = universe if universe is not None else read_universe(spark, folder)
    return series_bars(clean, universe, as_of)


def compute_price_features(
    spark: SparkSession,
    folder: str,
    as_of=None,
    attributes=I.ALL_ATTRIBUTES,
    bars: DataFrame | None = None,
) -> DataFrame:
    """Price feature rows for a folder of landed tables.

    ``as_of`` defaults to the latest landed trading day.  ``bars``
    replaces the landed ``price_bars`` table, e.g. with fetches known at a past
    moment.
    """
    as_of = resolve_as_of(spark, folder, as_of)
    bars = read_table(spark, folder, "price_bars") if bars is None else bars
    return listing_features(bars, read_universe(spark, folder), as_of, attributes)


def listing_features(bars: DataFrame, universe: DataFrame, as_of, attributes=I.ALL_ATTRIBUTES) -> DataFrame:
    """Price feature rows of the listings in ``universe``, from landed ``bars``."""
    first, last = history_bounds(as_of)
    return price_feature_rows(series_bars(clean_bars(bars, first, last), universe, as_of), as_of, attributes)


def listing_ids(universe: DataFrame, tickers: DataFrame) -> DataFrame:
    """``SymbolID`` of the listings with one of the given ``ticker`` values."""
    found = join_dimension(universe, tickers.distinct(), "ticker", "left_semi")
    return found.select(F.col("ID").cast("bigint").alias("SymbolID")).distinct()


def series_of(bars: DataFrame, universe: DataFrame, ids: DataFrame, as_of) -> DataFrame:
    """Series bars of the listings in ``ids`` only; landed bars of other symbols are dropped while scanning."""
    chosen = join_dimension(universe, ids.select(F.col("SymbolID").alias("ID")), "ID", "left_semi")
    tickers = chosen.select(F.col("ticker").alias("Symbol")).distinct()
    seen = join_dimension(bars, tickers, "Symbol", "left_semi")
    return series_bars(clean_bars(seen, *history_bounds(as_of)), chosen, as_of)


def features_of(bars: DataFrame, universe: DataFrame, ids: DataFrame, as_of) -> DataFrame:
    """Price feature rows of the listings in ``ids`` only."""
    return price_feature_rows(series_of(bars, universe, ids, as_of), as_of)
