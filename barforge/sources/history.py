"""How clean bars changed over time, and at which price level they are.

A provider adjusts past prices for every later split and dividend.  Bars that
come from different fetches may therefore be at different price levels.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions.columns import is_finite
from barforge.operators.joins import join_dimension
from barforge.sources.bars import PRICE_COLUMNS, VALUE_COLUMNS, clean_values, consistent, latest_fetch_aggregates, parse_bars


def bar_versions(raw: DataFrame) -> DataFrame:
    """``Symbol, Date, valid_from, valid_to`` and the values of each clean bar while it was valid.

    ``valid_from`` is when the fetch landed that brought the values, and
    ``valid_to`` when another one changed them or had conflicting rows for the
    day; it is NULL if the bar is still valid.  Fetches that only repeat the
    values add nothing, so the table grows with revisions, not with fetches.

    Landed rows move once, to the task of their symbol and day.  Even a symbol
    with a third of all rows is spread over all its trading days.
    """
    landed = latest_fetch_aggregates(parse_bars(raw).repartition("Symbol", "Day"), ["Symbol", "Day", "fetched_at"])
    states = landed.select("Symbol", F.col("Day").alias("Date"), F.col("fetched_at").alias("valid_from"), F.when(
        consistent(), F.struct(*clean_values())).alias("bar"))
    w = Window.partitionBy("Symbol", "Date").orderBy("valid_from")
    changes = states.select("*", F.lag("bar").over(w).alias("before")).where(~F.col("bar").eqNullSafe(F.col("before")))
    periods = changes.select("*", F.lead("valid_from").over(w).alias("valid_to")).where("bar is not null")
    return periods.select("Symbol", "Date", "valid_from", "valid_to", *[f"bar.{c}" for c in VALUE_COLUMNS])


def bars_at(versions: DataFrame, moment: dt.datetime | Column) -> DataFrame:
    """The clean bars of a past moment, from the table of ``bar_versions``."""
    moment = moment if isinstance(moment, Column) else F.lit(moment)
    valid = (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
    return versions.where(valid).select("Symbol", "Date", *VALUE_COLUMNS)


def readjusted_bars(raw: DataFrame) -> DataFrame:
    """Clean bars with all prices at the level of their symbol's latest fetch.

    Adds ``factor``, by which the prices of a bar were multiplied.  For a bar
    from an older fetch it is the ratio of both fetches' closing prices on the
    first day after the bar that both hold, or else on the last one before it.
    Without such a day, prices stay as they are and ``factor`` is NULL.  Days
    on which a fetch has differing rows or no positive close don't count.
    """
    fetch = ["fetched_at", "fetch_id"]
    latest = raw.groupBy("Symbol").agg(F.max(F.struct(*fetch)).alias("latest"))
    days = latest_fetch_aggregates(parse_bars(raw).repartition("Symbol", "Day"), ["Symbol", "Day", *fetch])
    own = F.struct(*fetch) == F.col("latest")
    close = F.col("hi.v.Close")
    days = join_dimension(days, latest, "Symbol").withColumn("own", own).withColumn(
        "close", F.when(consistent() & is_finite(close) & (close > 0), close))
    day = Window.partitionBy("Symbol", "Day")
    days = days.select(
        "*", F.max(F.when(F.col("own"), F.col("close"))).over(day).alias("level"),
        F.row_number().over(day.orderBy(*[F.desc(c) for c in fetch])).alias("place"))
    days = days.select(
        "Symbol", F.col("Day").alias("Date"), *fetch, "own", (F.col("level") / F.col("close")).alias("ratio"),
        F.when((F.col("place") == 1) & consistent(), F.struct(*clean_values())).alias("bar"))
    # A bar's own day is never shared, or the bar would come from the latest fetch.
    series = Window.partitionBy("Symbol", *fetch)
    days = days.where("bar is not null or ratio is not null").select(
        "*", F.last("ratio", ignorenulls=True).over(series.orderBy("Date")).alias("ratio_before"),
        F.last("ratio", ignorenulls=True).over(series.orderBy(F.desc("Date"))).alias("ratio_after"))
    factor = F.when(F.col("own"), F.lit(1.0)).otherwise(F.coalesce("ratio_after", "ratio_before"))
    bars = days.where("bar is not null").withColumn("factor", factor)
    prices = [(F.col(f"bar.{c}") * F.coalesce("factor", F.lit(1.0))).alias(c) for c in PRICE_COLUMNS]
    return bars.select("Symbol", "Date", *prices, *[f"bar.{c}" for c in VALUE_COLUMNS if c not in PRICE_COLUMNS], "factor")


def traded_prices(bars: DataFrame) -> DataFrame:
    """Undo the adjustments of ``readjusted_bars`` for later splits and dividends.

    ``split_factor`` multiplies all later splits.  ``dividend_factor`` is one
    plus each later dividend as a share of the last close before it.
    """
    past = Window.partitionBy("Symbol").orderBy("Date").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("Symbol").orderBy(F.desc("Date")).rowsBetween(Window.unboundedPreceding, -1)
    close, split, paid = F.col("Close"), F.col("Splits"), F.col("Dividends")
    rows = bars.select("*", F.last(F.when(is_finite(close) & (close > 0), close), ignorenulls=True).over(past).alias("close_before"))
    rows = rows.withColumns({
        "split": F.when(is_finite(split) & (split > 0), split).otherwise(1.0),
        "paid": F.when(is_finite(paid) & (paid > 0), paid / F.col("close_before")),
    })
    rows = rows.select(
        "*", F.coalesce(F.product("split").over(later), F.lit(1.0)).alias("split_factor"),
        (F.coalesce(F.sum("paid").over(later), F.lit(0.0)) + 1).alias("dividend_factor"))
    prices = [(F.col(c) * F.col("split_factor") * F.col("dividend_factor")).alias(c) for c in PRICE_COLUMNS]
    return rows.select("Symbol", "Date", *prices, "split_factor", "dividend_factor")
