"""Bar versions, price levels, the archive, drift and macro sensitivity on small tables with known results.

All bars are made up for these tests; some are deliberately in conflict.
"""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from barforge.functions import schemas as S
from barforge.operators import analytics
from barforge.plans import publish
from barforge.sources import bars as B
from barforge.sources import history as H
from barforge.sources import universe as U

RAW = ("fetch_id bigint, fetched_at timestamp, Symbol string, Date string, Open double, High double, Low double, Close double, "
       "Volume bigint, Dividends double, Splits double")
NAN = float("nan")


def landed(hour: int) -> dt.datetime:
    return dt.datetime(2024, 5, 1) + dt.timedelta(hours=hour)


def bar(fetch, day, close, symbol="A", volume=1, dividend=0.0, split=0.0, hour=None):
    return (fetch, landed(fetch if hour is None else hour), symbol, f"2024-03-{day:02d}", close, close, close, close, volume, dividend, split)


def test_versions_of_one_day(spark):
    rows = [
        bar(1, 1, 5.0), bar(1, 1, 5.0), bar(2, 1, 5.0),  # the same values again
        bar(3, 1, 6.0), bar(4, 1, 6.0), bar(4, 1, 7.0),  # a revision, then rows in conflict
        bar(6, 1, 6.0, hour=8), bar(5, 1, 9.0, hour=8), bar(9, 1, NAN), bar(10, 1, None),  # values return; missing ones are equal
        bar(1, 2, 5.0, "B"), bar(1, 2, 6.0, "B"),
    ]
    found = H.bar_versions(spark.createDataFrame(rows, RAW)).orderBy("valid_from").collect()
    assert [(r.Symbol, r.valid_from, r.valid_to, r.Close) for r in found] == [
        ("A", landed(1), landed(3), 5.0), ("A", landed(3), landed(4), 6.0), ("A", landed(8), landed(9), 6.0), ("A", landed(9), None, None)]


def test_versions_give_the_clean_bars_of_any_moment(spark):
    draw = random.Random(5)
    rows = [
        bar(fetch, day, draw.choice([5.0, 6.0, NAN, None]), draw.choice("AB"), draw.choice([1, None]), hour=fetch // 2)
        for fetch in range(40) for day in range(1, 6) for _ in range(draw.randrange(3))]
    raw = spark.createDataFrame(rows, RAW).cache()
    versions = H.bar_versions(raw).cache()
    for moment in [landed(-1), landed(0), landed(3), landed(7) + dt.timedelta(minutes=1), landed(12), landed(99)]:
        clean = B.clean_bars(raw.where(F.col("fetched_at") <= F.lit(moment))).select("Symbol", "Date", *B.VALUE_COLUMNS)
        at = H.bars_at(versions, moment)
        assert at.exceptAll(clean).isEmpty() and clean.exceptAll(at).isEmpty()


def test_price_level_of_older_fetches(spark):
    rows = [
        *(bar(1, day, close) for day, close in [(1, 10.0), (2, 11.0), (3, 12.0), (5, 20.0), (6, 21.0)]),
        bar(1, 4, 7.0), bar(1, 4, 8.0),  # in conflict, so day 4 isn't shared
        *(bar(2, day, close) for day, close in [(3, 6.0), (4, 7.0), (5, 5.0)]),
        bar(1, 1, 3.0, "B"), bar(2, 2, 9.0, "B"),  # nothing in common
    ]
    found = {(r.Symbol, r.Date.day): (r.Close, r.factor) for r in H.readjusted_bars(spark.createDataFrame(rows, RAW)).collect()}
    assert found == {
        ("A", 1): (5.0, 0.5), ("A", 2): (5.5, 0.5), ("A", 3): (6.0, 1.0), ("A", 4): (7.0, 1.0), ("A", 5): (5.0, 1.0), ("A", 6): (5.25, 0.25),
        ("B", 1): (3.0, None), ("B", 2): (9.0, 1.0)}
    scaled = [(*r[:4], *(x * 8 if r[0] == 1 and r[2] == "A" else x for x in r[4:8]), *r[8:]) for r in rows]
    again = H.readjusted_bars(spark.createDataFrame(scaled, RAW)).collect()
    assert {(r.Symbol, r.Date.day): r.Close for r in again} == {key: close for key, (close, _) in found.items()}


def test_prices_before_splits_and_dividends(spark):
    rows = [bar(1, 1, 10.0, dividend=3.0), bar(1, 2, 20.0), bar(1, 3, 20.0, split=2.0), bar(1, 4, 40.0, dividend=5.0), bar(1, 5, 40.0, split=NAN)]
    found = H.traded_prices(H.readjusted_bars(spark.createDataFrame(rows, RAW))).orderBy("Date").collect()
    assert [(r.Close, r.split_factor, r.dividend_factor) for r in found] == [
        (25.0, 2.0, 1.25), (50.0, 2.0, 1.25), (25.0, 1.0, 1.25), (40.0, 1.0, 1.0), (40.0, 1.0, 1.0)]


def test_removed_listings(spark):
    snapshots = spark.createDataFrame([
        (1, dt.date(2024, 1, 1), "stocks", 1, "OLD"), (2, dt.date(2024, 1, 2), "stocks", 1, " new\t"), (3, dt.date(2024, 1, 2), "stocks", 2, "B"),
        (4, dt.date(2024, 1, 2), "markets", 3, "C"), (5, dt.date(2024, 1, 2), "markets", 3, None),
    ], "entry_id long, snapshot_date date, source string, ID long, Symbol string")
    now = spark.createDataFrame([(2, "NEW", None, "stocks")], "ID long, ticker string, Desc string, source string")
    assert {(r.ID, r.ticker) for r in U.removed_listings(snapshots, now).collect()} == {(1, "NEW"), (3, None)}


def test_rerun_leaves_the_archive_unchanged(spark, data_dir, tmp_path):
    def run():
        return {tuple(r) for r in publish.archive_removed_listings(spark, f"{data_dir}/sf0.001", root=str(tmp_path)).collect()}

    first = run()
    assert first and run() == first
    stored = publish.snap.read_published(spark, str(tmp_path), "removed_listings", S.PRICE_FEATURES)
    assert {tuple(r) for r in stored.collect()} == first and stored.count() == len(first)


def test_macro_sensitivity_equals_numpy(spark):
    draw = np.random.default_rng(2)
    months = [dt.date(2020 + i // 12, i % 12 + 1, 1) for i in range(30)]
    prices, changes = draw.uniform(5, 9, 30), draw.normal(size=30)
    bars = [(1, m.replace(day=d), p if d == 20 else 1.0) for m, p in zip(months, prices) for d in (3, 20) if m != months[7]]
    bars += [(1, m.replace(day=25), None) for m in months] + [(2, m, 4.0) for m in months] + [(3, m, 4.0) for m in months[:12]]
    series = spark.createDataFrame([(i, d, None if p is None else float(p)) for i, d, p in bars], "SymbolID long, Date date, Open double")
    macro = [(m, 17, float(c)) for m, c in zip(months, changes)] + [(m, 18, 0.5) for m in months]
    macro = spark.createDataFrame(macro, "Date date, AttributeID int, Value double")

    def found(factor):
        scaled = series.withColumn("Open", F.col("Open") * factor)
        return {(r.SymbolID, r.AttributeID): (r.n, r.slope, r.corr) for r in analytics.macro_sensitivity(analytics.monthly_returns(scaled), macro).collect()}

    at = [i for i in range(1, 30) if i not in (7, 8)]
    returns = np.array([prices[i] / prices[i - 1] - 1 for i in at])
    slope = np.cov(returns, changes[at])[0, 1] / np.var(changes[at], ddof=1)
    rows = found(1.0)
    assert rows[1, 17] == (27, pytest.approx(slope), pytest.approx(np.corrcoef(returns, changes[at])[0, 1]))
    assert rows[1, 18] == (27, None, None) and rows[2, 17] == (29, pytest.approx(0), None) and (3, 17) not in rows
    assert found(1024.0) == rows
