"""Series building blocks and cross-sectional analytics over price features.

Per-series operators take bars partitioned by series keys and reuse the
window helpers.  Cross-sectional operators partition by ``Date``: a day
holds one row per listed symbol, so the partition size follows the
universe, never the length of history.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions import schemas as S
from barforge.functions.columns import defined, is_finite
from barforge.operators import indicators as I
from barforge.operators import windows as W
from barforge.operators.joins import join_dimension

QUARTILES = (0.25, 0.5, 0.75)
RETURN_QUANTILES = (0.01, 0.05, 0.5, 0.95, 0.99)


def daily_returns(series: DataFrame, keys: list[str]) -> DataFrame:
    """``ret = F / F(previous bar) - 1`` with F the last non-null open; undefined rows dropped."""
    w = W.series_window(keys)
    carried = series.select(*keys, "Date", W.carry_forward("Open", w).alias("_f"))
    carried = carried.select("*", F.lag("_f", 1).over(w).alias("_before"))
    ret = carried.select(*keys, "Date", W.one_row_return(F.col("_f"), F.col("_before")).alias("ret"))
    return ret.where(defined(F.col("ret")))


def price_channel(series: DataFrame, keys: list[str], horizons=S.PRICE_HORIZONS) -> DataFrame:
    """Lowest Low and highest High over h bars, only where all h are present and finite; long by Horizon."""
    ok = is_finite(F.col("Low")) & is_finite(F.col("High"))
    base = series.select(
        *keys, "Date", F.when(ok, F.col("Low")).alias("_lo"), F.when(ok, F.col("High")).alias("_hi"), ok.cast("int").alias("_ok"))
    found = W.with_window_statistics(base, keys, horizons, totals=["_ok"], extrema={"_lo": "min", "_hi": "max"})
    channels = [F.struct(F.lit(h).alias("Horizon"), F.col(f"_lo_min{h}").alias("lo"), F.col(f"_hi_max{h}").alias("hi"), F.col(f"_ok_sum{h}").alias("n")) for h in horizons]
    rows = found.select(*keys, "Date", F.inline(F.array(*channels)))
    return rows.where(F.col("n") == F.col("Horizon")).drop("n")


def average_daily_volume(series: DataFrame, keys: list[str], horizons=S.PRICE_HORIZONS) -> DataFrame:
    """Mean volume over h bars, only where all h volumes are present; long by Horizon."""
    w = W.series_window(keys)
    run = W.running(w)
    base = series.select(
        *keys,
        "Date",
        F.count("Volume").over(run).alias("_c"),
        F.coalesce(F.sum("Volume").over(run), F.lit(0)).alias("_s"),
    )
    cols = [
        F.struct(
            F.lit(h).alias("Horizon"),
            W.full_window_mean(F.col("_s").cast("decimal(38,0)"), F.col("_c"), h, w).alias("adv"),
        )
        for h in horizons
    ]
    wide = base.select(*keys, "Date", F.array(*cols).alias("_adv"))
    return wide.select(*keys, "Date", F.inline("_adv")).where(F.col("adv").isNotNull())


def next_open_direction(series: DataFrame, keys: list[str]) -> DataFrame:
    """Signed volume per bar (positive when the next bar opens higher); NULL volumes left out."""
    w = W.series_window(keys)
    signed = series.select(*keys, "Date", W.next_row_signed("Volume", "Open", w).alias("signed"))
    return signed.where(F.col("signed").isNotNull())


def cross_section_rank(trend: DataFrame) -> DataFrame:
    """Per date, percentile rank of each symbol's value: ``(rank - 1) / (n - 1)``, 0 when alone."""
    w = Window.partitionBy("Date").orderBy("Value")
    return trend.select("Date", "SymbolID", F.percent_rank().over(w).alias("pct"))


def top_by_date(rows: DataFrame, k: int = 10) -> DataFrame:
    """Per date, the ``k`` greatest finite values; ties go to the smaller SymbolID."""
    w = Window.partitionBy("Date").orderBy(F.desc("Value"), F.asc("SymbolID"))
    finite = rows.where(is_finite(F.col("Value")))
    return (
        finite.select("Date", F.row_number().over(w).alias("rank"), "SymbolID", "Value")
        .where(F.col("rank") <= k)
        .withColumn("rank", F.col("rank").cast("int"))
    )


def rolling_beta(returns: DataFrame, index_returns: DataFrame, pairs: int = 60) -> DataFrame:
    """Beta of each symbol's returns on the index returns over the last ``pairs`` common days.

    ``index_returns`` (``Date, x``) has one row per trading day, so it is
    bounded by the data span and joined by broadcast after a size check.
    ``beta = cov(x, y) / var(x)``; a row needs ``pairs`` pairs and a non-zero
    index variance.  A symbol has at most one pair a day and is one group, whose
    windows are computed together.
    """
    y = returns.where(is_finite(F.col("ret"))).select("SymbolID", "Date", F.col("ret").alias("y"))
    x = index_returns.where(is_finite(F.col("x")))

    def betas(rows: pa.Table) -> pa.Table:
        rows = rows.take(np.argsort(rows["Date"].to_numpy(), kind="stable"))
        if len(rows) < pairs:
            return rows.slice(0, 0).select(["SymbolID", "Date", "x"]).rename_columns(["SymbolID", "Date", "beta"])
        recent = (np.lib.stride_tricks.sliding_window_view(rows[c].to_numpy(), pairs) for c in ("x", "y"))
        # Measured from the first pair, so that equal returns have a variance of exactly 0.
        dx, dy = (values - values[:, :1] for values in recent)
        dx -= dx.mean(axis=1, keepdims=True)
        variance = np.einsum("ij,ij->i", dx, dx)
        kept = variance > 0
        beta = np.einsum("ij,ij->i", dx, dy)[kept] / variance[kept]
        last = rows.slice(pairs - 1).filter(pa.array(kept))
        return pa.table({"SymbolID": last["SymbolID"], "Date": last["Date"], "beta": beta})

    together = join_dimension(y, x, "Date", "inner").select("SymbolID", "Date", "x", "y")
    return together.groupBy("SymbolID").applyInArrow(betas, "SymbolID bigint, Date date, beta double")


def monthly_returns(series: DataFrame) -> DataFrame:
    """``SymbolID, month, ret``: finite returns from a calendar month's last open to the next month's."""
    prices = series.where(F.col("Open").isNotNull()).groupBy("SymbolID", F.trunc("Date", "month").alias("month")).agg(
        F.max(F.struct("Date", "Open"))["Open"].alias("price"))
    w = Window.partitionBy("SymbolID").orderBy("month")
    before = prices.select("*", F.lag("month").over(w).alias("_month"), F.lag("price").over(w).alias("_price"))
    rows = before.where(F.col("_month") == F.add_months("month", -1))
    rows = rows.select("SymbolID", "month", W.one_row_return(F.col("price"), F.col("_price")).alias("ret"))
    return rows.where(is_finite(F.col("ret")))


def macro_sensitivity(returns: DataFrame, changes: DataFrame, least_months: int = 12) -> DataFrame:
    """Slope and correlation of each symbol's monthly returns on the macro changes of the same month.

    ``changes`` has ``Date, AttributeID, Value``; a month's latest date counts.
    Pairs need ``least_months`` months.  ``slope`` is NULL if the changes don't
    vary, ``corr`` if either side doesn't.
    """
    monthly = changes.groupBy("AttributeID", F.trunc("Date", "month").alias("month")).agg(
        F.max(F.struct("Date", "Value"))["Value"].alias("change"))
    pairs = join_dimension(returns, monthly.where(is_finite(F.col("change"))), "month")
    found = pairs.groupBy("SymbolID", "AttributeID").agg(
        F.count("*").alias("n"), F.covar_pop("ret", "change").alias("cov"), F.var_pop("ret").alias("var_ret"), F.var_pop("change").alias("var_change"),
        F.min("ret").alias("_a"), F.max("ret").alias("_b"), F.min("change").alias("_c"), F.max("change").alias("_d"))
    varies = F.col("_c") < F.col("_d")
    return found.where(F.col("n") >= least_months).select(
        "SymbolID", "AttributeID", "n", F.when(varies, F.col("cov") / F.col("var_change")).alias("slope"),
        F.when(varies & (F.col("_a") < F.col("_b")), F.col("cov") / F.sqrt("var_ret") / F.sqrt("var_change")).alias("corr"))


def quantiles_by(rows: DataFrame, key: str, value: str, probs, names, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate quantiles of ``value`` per ``key`` (Greenwald-Khanna sketch)."""
    q = F.percentile_approx(value, list(probs), accuracy)
    agg = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(key, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def feature_coverage(series: DataFrame, keys: list[str], first_day: dt.date) -> DataFrame:
    """Feature rows from ``first_day`` on, their date range and infinite values per (SymbolID, AttributeID, Horizon).

    Each series is counted where its features are computed, so no feature row is made.
    """
    table, kinds = I.series_table(first_day)
    attributes, horizons = (np.array(part, "int32") for part in zip(*kinds))

    def count(bars: pa.Table) -> pa.Table:
        days, values, present = table(bars)
        found = np.flatnonzero(present.any(axis=0))
        present, values = present[:, found], values[:, found]
        first, last = (days[present.argmax(axis=0)], days[len(days) - 1 - present[::-1].argmax(axis=0)]) if len(found) else (days[:0], days[:0])
        return pa.table({
            "SymbolID": pa.array([bars["SymbolID"][0].as_py()] * len(found), "int64"),
            "AttributeID": attributes[found], "Horizon": horizons[found], "rows": present.sum(axis=0),
            "first_date": first, "last_date": last, "infinite": np.isinf(values).sum(axis=0)})

    schema = "SymbolID bigint, AttributeID int, Horizon int, rows bigint, first_date date, last_date date, infinite bigint"
    counted = series.groupBy(*keys).applyInArrow(count, schema)
    # Listings can share an ID.
    return counted.groupBy("SymbolID", "AttributeID", "Horizon").agg(
        F.sum("rows").alias("rows"), F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
        F.sum("infinite").alias("infinite"))


def sector_daily_returns(stock_returns: DataFrame, stocks: DataFrame, sectors: DataFrame) -> DataFrame:
    """Equal-weighted mean finite return per sector and day; unknown sectors form sector NULL."""
    known = sectors.select(F.col("ID").alias("_sid")).distinct()
    sector_of = join_dimension(
        stocks.select(F.col("ID").cast("bigint").alias("SymbolID"), "SectorID"),
        known,
        F.col("SectorID") == F.col("_sid"),
        "left",
    ).select("SymbolID", F.when(F.col("_sid").isNotNull(), F.col("SectorID")).alias("SectorID"))
    one_per_day = stock_returns.where(is_finite(F.col("ret"))).dropDuplicates(["SymbolID", "Date"])
    tagged = join_dimension(one_per_day, sector_of, "SymbolID", "inner")
    return tagged.groupBy("SectorID", "Date").agg(F.avg("ret").alias("mean_ret"), F.count(F.lit(1)).alias("n"))


def as_of_levels(bars: DataFrame, levels: DataFrame, names: dict[int, str], last_day) -> DataFrame:
    """Attach to each bar the latest value of each macro attribute dated on or before the bar.

    ``levels``: ``Date, AttributeID, Value`` (monthly).  Each level is
    valid from its date until the next one; validity is expanded to days up
    to ``last_day`` and pivoted to one row per day.  That table has one row
    per calendar day of the span, so the bars join it by broadcast on
    ``Date`` with no range join.
    """
    w = Window.partitionBy("AttributeID").orderBy("Date")
    spans = levels.select(
        "AttributeID",
        "Value",
        F.col("Date").alias("start"),
        F.coalesce(F.date_sub(F.lead("Date").over(w), 1), F.lit(last_day)).alias("stop"),
    ).where(F.col("stop") >= F.col("start"))
    daily = spans.select("AttributeID", "Value", F.explode(F.sequence("start", "stop")).alias("Date"))
    pivoted = daily.groupBy("Date").pivot("AttributeID", list(names)).agg(F.first("Value"))
    pivoted = pivoted.select("Date", *[F.col(str(a)).alias(n) for a, n in names.items()])
    return join_dimension(bars, pivoted, "Date", "left")
