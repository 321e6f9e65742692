import datetime as dt
import math

from pyspark.sql import functions as F

from barforge.functions.schemas import PRICE_BARS
from barforge.sources.bars import clean_bars, latest_fetch_rows, may_be_rejected, quarantined_bars
from barforge.sources.universe import universe_changes
from barforge.sources.universe import symbol_universe

T1 = dt.datetime(2024, 1, 5, 10, 0, 0)
T2 = dt.datetime(2024, 1, 6, 10, 0, 0)


def landed(spark, rows):
    """rows: (fetch_id, fetched_at, Symbol, Date text, Open, Volume); made-up bars for the test."""
    full = [(f, t, s, d, o, o, o, o, v, 0.0, 0.0) for f, t, s, d, o, v in rows]
    return spark.createDataFrame(full, PRICE_BARS)


def test_latest_fetch_wins_copies_count_once_and_nan_becomes_null(spark):
    raw = landed(
        spark,
        [
            (1, T1, "AAA", "2024-01-02", 10.0, 5),
            (1, T1, "AAA", "2024-01-02", 10.0, 5),  # a fetch landed twice
            (2, T2, "AAA", "2024-01-02 00:00:00-05:00", 11.0, 6),  # revised later
            (1, T1, "AAA", "2024-01-03", float("nan"), None),  # placeholder bar
            (1, T1, "AAA", "2024-01-04 00:00:00+09:00", 12.0, 7),
        ],
    )
    out = {r["Date"]: r for r in clean_bars(raw).collect()}
    assert out[dt.date(2024, 1, 2)]["Open"] == 11.0 and out[dt.date(2024, 1, 2)]["fetch_id"] == 2
    assert out[dt.date(2024, 1, 3)]["Open"] is None and out[dt.date(2024, 1, 3)]["Volume"] is None
    # The local date of the text is kept, not the UTC instant.
    assert dt.date(2024, 1, 4) in out


def test_conflicting_rows_of_latest_fetch_quarantine_the_day(spark):
    raw = landed(
        spark,
        [
            (1, T1, "AAA", "2024-01-02", 10.0, 5),
            (2, T2, "AAA", "2024-01-02", 11.0, 6),
            (2, T2, "AAA", "2024-01-02", 11.5, 3),  # partial intraday bar next to the final one
            (2, T2, "AAA", "2024-13-40", 1.0, 1),
            (2, T2, "AAA", "garbage", 1.0, 1),
        ],
    )
    assert clean_bars(raw).count() == 0
    q = quarantined_bars(raw).groupBy("reason").count().collect()
    assert {r["reason"]: r["count"] for r in q} == {"conflict": 2, "date": 2}


def test_same_fetch_time_breaks_ties_by_fetch_id(spark):
    raw = landed(spark, [(7, T1, "AAA", "2024-01-02", 1.0, 1), (9, T1, "AAA", "2024-01-02", 2.0, 1)])
    assert clean_bars(raw).first()["Open"] == 2.0


def test_universe_normalises_tickers_and_keeps_every_row(spark):
    stocks = spark.createDataFrame([(1, " aaa\t", "x"), (2, "BBB", None), (3, None, "n")], "ID bigint, Symbol string, Desc string")
    markets = spark.createDataFrame([(1, "^IDX", "i"), (4, "AAA", "dup")], "ID bigint, Symbol string, Desc string")
    u = symbol_universe(stocks, markets).collect()
    assert [(r["ID"], r["ticker"], r["source"]) for r in u] == [
        (1, "AAA", "stocks"), (2, "BBB", "stocks"), (3, None, "stocks"), (1, "^IDX", "markets"), (4, "AAA", "markets")
    ]


def test_ingest_groups_are_partially_aggregated(spark):
    raw = landed(spark, [(i, T1 + dt.timedelta(seconds=i), "HOT", "2024-01-02", float(i), 1) for i in range(200)])
    clean = clean_bars(raw)
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan
    assert clean.first()["Open"] == 199.0
    assert not math.isnan(clean.first()["High"])


def test_rows_that_differ_only_in_which_value_is_missing_conflict(spark):
    columns = "fetch_id long, fetched_at timestamp, Symbol string, Date string, Open double, High double, Low double, Close double, Volume long, Dividends double, Splits double"
    at = dt.datetime(2024, 1, 3)
    rows = [(1, at, "AB", "2024-01-02", None, 2.0, 2.0, 2.0, 5, 0.0, 0.0), (1, at, "AB", "2024-01-02", 2.0, 2.0, 2.0, None, 5, 0.0, 0.0)]
    raw = spark.createDataFrame(rows, columns)
    assert clean_bars(raw).count() == 0
    assert quarantined_bars(raw).count() == 2


def test_universe_changes_between_snapshots(spark):
    entries = [  # made-up nights: 1 is re-tickered, 2 is away for a night, 3 has a repeated entry and an unchanged ticker
        (1, "2024-01-01", "stocks", 1, "AA"), (2, "2024-01-01", "stocks", 2, "BB"), (3, "2024-01-01", "stocks", 3, "CC"),
        (4, "2024-01-03", "stocks", 1, None), (5, "2024-01-03", "stocks", 3, "OLD"), (6, "2024-01-03", "stocks", 3, " cc\t"),
        (7, "2024-01-04", "stocks", 1, None), (8, "2024-01-04", "stocks", 2, "bb"), (9, "2024-01-04", "markets", 3, "^X"),
    ]
    snapshots = spark.createDataFrame(entries, "entry_id long, snapshot_date string, source string, ID long, Symbol string")
    snapshots = snapshots.withColumn("snapshot_date", snapshots["snapshot_date"].cast("date"))
    got = {(str(r.snapshot_date), r.source, r.ID, r.change, r.old_ticker, r.new_ticker) for r in universe_changes(snapshots).collect()}
    assert got == {
        ("2024-01-03", "stocks", 1, "reticker", "AA", None), ("2024-01-03", "stocks", 2, "removed", "BB", None),
        ("2024-01-04", "stocks", 2, "added", None, "BB"), ("2024-01-04", "stocks", 3, "removed", "CC", None),
        ("2024-01-04", "markets", 3, "added", None, "^X"),
    }
    assert universe_changes(snapshots.limit(0)).count() == 0


def test_decisive_rows_are_shuffled_once_and_lose_no_rejected_row(spark):
    raw = landed(
        spark,
        [
            (1, T1, "AAA", "2024-01-02", 10.0, 5),
            (2, T2, "AAA", "2024-01-02", 11.0, 6),
            (2, T2, "AAA", "2024-01-02", 11.5, 3),  # disagrees with the row before
            (2, T2, "AAA", "2024-01-02", 11.5, 3),
            (1, T1, "AAA", "2024-01-03", 12.0, 7),
            (1, T1, "AAA", "2024-01-03", 12.0, 7),
            (1, T1, "BBB", "no day", 1.0, 1),
            (2, T2, "BBB", "no day", 1.0, 1),
        ],
    )
    kept = latest_fetch_rows(raw)
    assert sorted((r.fetch_id, r.Date, r.Open) for r in kept.collect()) == [
        (1, "2024-01-03", 12.0), (1, "no day", 1.0), (2, "2024-01-02", 11.0), (2, "2024-01-02", 11.5), (2, "no day", 1.0)]
    # One shuffle for rows with a valid date and one for the others.
    assert latest_fetch_rows(raw)._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert sorted(map(str, quarantined_bars(may_be_rejected(kept)).collect())) == sorted(map(str, quarantined_bars(raw).collect()))
