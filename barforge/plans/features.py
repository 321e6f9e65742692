"""Price feature jobs: the full table, one attribute at a time, and analyses of it.

Single-attribute jobs compute only the window stages their attribute
needs; they return the same rows ``price_features`` holds for that
attribute.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barforge.functions import schemas as S
from barforge.functions.columns import nan_to_null
from barforge.operators import analytics as A
from barforge.operators import indicators as I
from barforge.operators import macro as M
from barforge.operators.joins import join_dimension
from barforge.plans import macro as PM
from barforge.plans.common import resolve_as_of
from barforge.plans.price import (
    SERIES_KEYS,
    compute_price_features,
    history_bounds,
    load_series,
    price_feature_rows,
    retention_start,
    series_of,
    wide_features,
)
from barforge.sinks import schema as sink
from barforge.sinks.schema import conform_to
from barforge.sources.tables import read_table
from barforge.sources.universe import read_universe


def price_features(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """All 58 daily feature series per universe listing, long, last 20 years before as_of."""
    return compute_price_features(spark, folder, as_of)


def moving_average(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return compute_price_features(spark, folder, as_of, [S.MOVING_AVERAGE])


def price_ratio(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return compute_price_features(spark, folder, as_of, [S.PRICE_RATIO])


def trend(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return compute_price_features(spark, folder, as_of, [S.TREND])


def volatility(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return compute_price_features(spark, folder, as_of, [S.VOLATILITY])


def rsi(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return compute_price_features(spark, folder, as_of, [S.RSI])


def stochastic_k(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return compute_price_features(spark, folder, as_of, [S.STOCHASTIC_K])


def stochastic_d(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return compute_price_features(spark, folder, as_of, [S.STOCHASTIC_D])


def obv(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return compute_price_features(spark, folder, as_of, [S.OBV])


def macd(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return compute_price_features(spark, folder, as_of, [S.MACD])


def ohlcv_long(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return compute_price_features(spark, folder, as_of, list(I.RAW_ATTRIBUTES))


def conform_schema(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Price features cast and ordered to the published table schema by column name."""
    return conform_to(price_features(spark, folder, as_of), S.PRICE_FEATURES)


def feature_matrix_wide(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """One row per listing and day with one column per attribute and horizon (``a<attr>_h<h>``).

    These are the wide rows that the long table is made of, so there is neither
    a pivot shuffle nor a join.
    """
    as_of = resolve_as_of(spark, folder, as_of)
    series = load_series(spark, folder, as_of)
    wide, names = wide_features(series, as_of)
    cols = [nan_to_null(F.get("features", F.lit(names.index(name)))).alias("a%d_h%d" % name) for name in sorted(names)]
    return wide.select("Date", "SymbolID", *cols)


def labelled_features(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Price features with the attribute label and the listing's ticker, for inspection."""
    features = price_features(spark, folder, as_of)
    labels = read_table(spark, folder, "attributes").select(F.col("ID").alias("AttributeID"), "Attribute")
    tickers = read_universe(spark, folder).select(F.col("ID").alias("SymbolID"), "ticker")
    labelled = join_dimension(features, labels, "AttributeID", "left")
    return join_dimension(labelled, tickers, "SymbolID", "left").select(
        "Date", "SymbolID", "AttributeID", "Horizon", "Value", "Attribute", "ticker"
    )


def _one_series(spark, folder, as_of, attribute, horizon) -> DataFrame:
    rows = compute_price_features(spark, folder, as_of, [attribute])
    return rows.where(F.col("Horizon") == horizon)


def cross_section_rank(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Daily percentile rank of every symbol's 20-row trend."""
    out = A.cross_section_rank(_one_series(spark, folder, as_of, S.TREND, 20))
    return out


def top_momentum_symbols(spark: SparkSession, folder: str, as_of=None, k: int = 10) -> DataFrame:
    """The ``k`` symbols with the strongest 250-row trend each day (a top-k report)."""
    out = A.top_by_date(_one_series(spark, folder, as_of, S.TREND, 250), k)
    return out


def _returns(spark, folder, as_of) -> tuple[DataFrame, DataFrame]:
    series = load_series(spark, folder, as_of)
    returns = A.daily_returns(series, SERIES_KEYS)
    return series, returns


def rolling_beta_to_index(
    spark: SparkSession, folder: str, as_of=None, pairs: int = 60, index_ticker: str = "^WLDX"
) -> DataFrame:
    """Beta of each symbol's daily returns on the world composite index over the last 60 common days.

    The returns of the index come from its own landed bars; those of other
    symbols are computed once.
    """
    as_of = resolve_as_of(spark, folder, as_of)
    _, returns = _returns(spark, folder, as_of)
    universe = read_universe(spark, folder)
    markets = universe.where((F.col("source") == "markets") & (F.col("ticker") == index_ticker))
    index_id = markets.agg(F.min("ID").alias("SymbolID"))
    index = series_of(read_table(spark, folder, "price_bars"), universe, index_id, as_of)
    index_returns = A.daily_returns(index, SERIES_KEYS).select("Date", F.col("ret").alias("x"))
    others = join_dimension(returns, index_id, "SymbolID", "left_anti").select("SymbolID", "Date", "ret")
    out = A.rolling_beta(others, index_returns, pairs)
    return out


def approx_return_quantiles(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Exact count and approximate 1/5/50/95/99th percentiles of each symbol's daily returns."""
    as_of = resolve_as_of(spark, folder, as_of)
    _, returns = _returns(spark, folder, as_of)
    finite = returns.where(~F.isnan("ret") & (F.abs("ret") != F.lit(float("inf"))))
    return A.quantiles_by(finite, "SymbolID", "ret", A.RETURN_QUANTILES, ["p01", "p05", "p50", "p95", "p99"])


def approx_cross_section_quantiles(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Exact count and approximate quartiles of the 20-row RSI across symbols, per day."""
    rows = _one_series(spark, folder, as_of, S.RSI, 20)
    return A.quantiles_by(rows, "Date", "Value", A.QUARTILES, ["q25", "q50", "q75"])


def feature_coverage(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Rows, date range and infinities per symbol, attribute and horizon of the feature table."""
    as_of = resolve_as_of(spark, folder, as_of)
    return A.feature_coverage(load_series(spark, folder, as_of), SERIES_KEYS, retention_start(as_of))


def sector_daily_returns(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Equal-weighted mean daily return of the listed equities per sector."""
    as_of = resolve_as_of(spark, folder, as_of)
    series = load_series(spark, folder, as_of)
    stock_returns = A.daily_returns(series.where(F.col("source") == "stocks"), SERIES_KEYS)
    out = A.sector_daily_returns(
        stock_returns, read_table(spark, folder, "stocks"), read_table(spark, folder, "sectors")
    )
    out = out.select("SectorID", "Date", "mean_ret", "n")
    return out


def macro_as_of_join(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Each bar with the latest policy rate, inflation ratio and jobless rate known on its date."""
    as_of = resolve_as_of(spark, folder, as_of)
    bars = load_series(spark, folder, as_of).select("SymbolID", "Date")
    obs = PM.observations(spark, folder)
    levels = M.macro_levels(obs).unionByName(M.yoy_ratio(obs)).select("Date", "AttributeID", "Value")
    names = {S.POLICY_RATE: "rate", S.INFLATION_RATIO: "inflation_ratio", S.JOBLESS_RATE: "jobless"}
    _, last = history_bounds(as_of)
    out = A.as_of_levels(bars, levels, names, last).select("SymbolID", "Date", *names.values())
    return out


def macro_sensitivity(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """How each symbol's monthly return moves with changes of the policy rate, inflation and the jobless rate."""
    as_of = resolve_as_of(spark, folder, as_of)
    changes = PM.lagged_change(spark, folder).where((F.col("Horizon") == 1) & (F.col("Date") <= F.lit(as_of)))
    return A.macro_sensitivity(A.monthly_returns(load_series(spark, folder, as_of)), changes)


def key_violations(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Keys of the price feature rows that occur more than once or have a NULL part.

    Keys repeat only where listings that share an ID have bars on the same day.
    These bars are marked before the features are computed, so that only
    their feature rows are grouped.
    """
    as_of = resolve_as_of(spark, folder, as_of)
    listings = F.count(F.lit(1)).over(Window.partitionBy("SymbolID", "Date"))
    series = load_series(spark, folder, as_of).withColumn("_shared", listings > 1).repartition(*SERIES_KEYS)
    features = price_feature_rows(series, as_of, carry=["_shared"])
    null_key = reduce(or_, [F.col(k).isNull() for k in S.PRICE_FEATURE_KEYS])
    return sink.key_violations(features.where(F.col("_shared") | null_key), S.PRICE_FEATURE_KEYS)
