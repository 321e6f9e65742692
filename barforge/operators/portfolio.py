"""A monthly momentum portfolio: when it is renewed, what it holds, and how it did.

Every window here covers one month's listings, one symbol's prices or the
list of months, so no task grows with the whole history of all symbols.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions.columns import is_finite
from barforge.operators.joins import join_dimension


def positive_prices(clean: DataFrame) -> DataFrame:
    """``Symbol, Date, price``: the finite opening prices above 0."""
    return clean.where(is_finite(F.col("Open")) & (F.col("Open") > 0)).select("Symbol", "Date", F.col("Open").alias("price"))


def renewal_months(market_days: DataFrame) -> DataFrame:
    """``decided, start, end`` of each month, from the market's trading days.

    Holdings are chosen on the last trading day before the month, bought on its
    first one and sold on the first one of the next month with trading.
    """
    months = market_days.groupBy(F.trunc("Date", "month").alias("month")).agg(
        F.min("Date").alias("start"), F.max("Date").alias("last"))
    w = Window.orderBy("month")
    spans = months.select(F.lag("last").over(w).alias("decided"), "start", F.lead("start").over(w).alias("end"))
    return spans.where(F.col("decided").isNotNull() & F.col("end").isNotNull())


def strongest_holdings(trend: DataFrame, stocks: DataFrame, prices: DataFrame, months: DataFrame, one_in: int = 10) -> DataFrame:
    """``start, end, SymbolID, ticker, rank, trend``: the share ``1 / one_in`` (rounded up) of stocks with the greatest trend.

    A stock is a candidate if it has a finite trend on the day of the decision
    and a price by then.  Ties go to the smaller ID.
    """
    priced = prices.groupBy(F.col("Symbol").alias("ticker")).agg(F.min("Date").alias("_priced"))
    known = join_dimension(stocks.select(F.col("ID").alias("SymbolID"), "ticker"), priced, "ticker")
    finite = trend.where(is_finite(F.col("Value"))).select("SymbolID", F.col("Date").alias("decided"), F.col("Value").alias("trend"))
    candidates = join_dimension(join_dimension(finite, months, "decided"), known, "SymbolID").where(F.col("_priced") <= F.col("decided"))
    month = Window.partitionBy("start")
    ranked = candidates.select(
        "start", "end", "SymbolID", "ticker", "trend", F.count("*").over(month).alias("_n"),
        F.row_number().over(month.orderBy(F.desc("trend"), "SymbolID")).alias("rank"))
    return ranked.where(F.col("rank") <= F.ceil(F.col("_n") / one_in)).drop("_n")


def with_trades(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``bought``, ``sold`` and ``ret``; a day without a price has the last earlier one."""
    keys = holdings.columns
    trades = holdings.select(F.explode(F.array("start", "end")).alias("Date"), F.struct(*keys).alias("holding"), F.col("ticker").alias("Symbol"))
    w = Window.partitionBy("Symbol").orderBy("Date", F.col("holding").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    valued = prices.unionByName(trades, allowMissingColumns=True).withColumn("price", F.last("price", ignorenulls=True).over(w))
    valued = valued.where(F.col("holding").isNotNull())
    at = {name: F.max(F.when(F.col("Date") == F.col(f"holding.{day}"), F.col("price"))) for name, day in [("bought", "start"), ("sold", "end")]}
    both = valued.groupBy("holding").agg(*[price.alias(name) for name, price in at.items()])
    return both.select("holding.*", "bought", "sold", (F.col("sold") / F.col("bought") - 1).alias("ret"))


def performance(holdings: DataFrame, index_prices: DataFrame) -> DataFrame:
    """One row per month with holdings: their number, mean return, the index's return, turnover and growth since the first month."""
    by_month = Window.orderBy("start")
    months = holdings.select("start").distinct().select("start", F.lag("start").over(by_month).alias("_before"))
    held_before = F.lag("start").over(Window.partitionBy("SymbolID").orderBy("start"))
    tracked = join_dimension(holdings, months, "start").withColumn("_new", F.when(held_before == F.col("_before"), 0.0).otherwise(1.0))
    rows = tracked.groupBy("start", "end").agg(F.count("*").alias("held"), F.avg("ret").alias("ret"), F.avg("_new").alias("turnover"))
    for day in ["start", "end"]:
        rows = join_dimension(rows, index_prices.select(F.col("Date").alias(day), F.col("price").alias(f"_{day}")), day)
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    return rows.select(
        "start", "end", "held", "ret", (F.col("_end") / F.col("_start") - 1).alias("index_ret"), "turnover",
        F.product(F.col("ret") + 1).over(so_far).alias("growth"))
