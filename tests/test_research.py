"""Peer groups, forecasting power and the momentum portfolio on small made-up tables."""

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest

from barforge.operators import analytics, portfolio

INF = float("inf")


def day(number: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=number)


def test_momentum_portfolio_by_hand(spark):
    d = dt.date
    index = [(d(2024, 1, 31), 100.0), (d(2024, 2, 1), 100.0), (d(2024, 2, 29), 110.0), (d(2024, 3, 4), 120.0), (d(2024, 4, 1), 90.0)]
    prices = [("^I", when, p) for when, p in index] + [
        ("A", d(2024, 1, 30), 10.0), ("A", d(2024, 3, 1), 15.0),  # no price on the days of the trades
        ("B", d(2024, 2, 1), 4.0), ("B", d(2024, 3, 4), 8.0), ("B", d(2024, 4, 1), 6.0),
        ("C", d(2024, 3, 20), 1.0)]  # first price after the decisions
    trend = [(1, d(2024, 1, 31), 5.0), (2, d(2024, 1, 31), INF), (3, d(2024, 1, 31), 9.0),
             (1, d(2024, 2, 29), 5.0), (2, d(2024, 2, 29), 5.0), (3, d(2024, 2, 29), 9.0), (2, d(2024, 2, 28), 99.0)]
    priced = spark.createDataFrame(prices, "Symbol string, Date date, price double")
    market = priced.where("Symbol = '^I'")
    months = portfolio.renewal_months(market)
    assert [tuple(r) for r in months.orderBy("start").collect()] == [
        (d(2024, 1, 31), d(2024, 2, 1), d(2024, 3, 4)), (d(2024, 2, 29), d(2024, 3, 4), d(2024, 4, 1))]
    stocks = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "ID bigint, ticker string")
    signals = spark.createDataFrame(trend, "SymbolID bigint, Date date, Value double")

    def months_of(one_in):
        held = portfolio.with_trades(portfolio.strongest_holdings(signals, stocks, priced, months, one_in), priced)
        return held, [tuple(r)[2:] for r in portfolio.performance(held, market).orderBy("start").collect()]

    held, got = months_of(10)
    assert [(r.start.month, r.ticker, r.bought, r.sold) for r in held.orderBy("start").collect()] == [(2, "A", 10.0, 15.0), (3, "A", 15.0, 15.0)]
    assert got == [(1, 0.5, pytest.approx(0.2), 1.0, 1.5), (1, 0.0, -0.25, 0.0, 1.5)]
    _, got = months_of(1)  # B joins in March and loses a quarter
    assert got == [(1, 0.5, pytest.approx(0.2), 1.0, 1.5), (2, -0.125, -0.25, 0.5, 1.3125)]


def test_rolling_beta_matches_each_window_on_its_own(spark):
    draw = random.Random(5)
    market = [draw.gauss(0, 0.01) for _ in range(40)] + [0.1] * 20  # doesn't vary at the end
    returns = {(s, d): market[d] * s + draw.gauss(0, 0.02) for s in (1, 2) for d in range(60) if draw.random() < 0.8}
    returns |= {(3, d): 0.1 for d in range(5)}  # too few days
    returns[1, 3] = INF
    found = analytics.rolling_beta(
        spark.createDataFrame([(s, day(d), r) for (s, d), r in returns.items()], "SymbolID bigint, Date date, ret double"),
        spark.createDataFrame([(day(d), x) for d, x in enumerate(market)], "Date date, x double"), 10)
    want = {}
    for s in (1, 2):
        days = [d for d in range(60) if math.isfinite(returns.get((s, d), INF))]
        for i in range(9, len(days)):
            x, y = [market[d] for d in days[i - 9:i + 1]], [returns[s, d] for d in days[i - 9:i + 1]]
            if len(set(x)) > 1:
                want[s, day(days[i])] = pytest.approx(np.cov(x, y)[0, 1] / np.var(x, ddof=1), rel=1e-9)
    assert {(r.SymbolID, r.Date): r.beta for r in found.collect()} == want
    # Aggregating each row's frame takes time in proportion to the window.
    assert "covar" not in found._jdf.queryExecution().toString()
