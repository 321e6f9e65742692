"""Reruns of the publishing jobs after new fetches, changed settings and failures, on small made-up tables."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from barforge.functions.schemas import PRICE_BARS
from barforge.plans.bars import ingest_price_bars, quarantined_bars
from barforge.plans.features import price_features
from barforge.plans.publish import incremental_price_features, refresh_feature_tables


@pytest.fixture
def tables_without_listings(spark, data_dir, tmp_path):
    folder = str(tmp_path / "landed")
    spark.read.parquet(f"{data_dir}/sf0.001/macro_payloads.parquet").write.parquet(f"{folder}/macro_payloads.parquet")
    add(spark, folder, fetch(1, dt.datetime(2024, 3, 1), "AB", 0, 10))
    return folder


def fetch(number: int, landed: dt.datetime, symbol: str, first: int, days: int, shift: float = 0.0):
    start = dt.date(2024, 1, 1)
    return [
        (number, landed, symbol, (start + dt.timedelta(days=i)).isoformat(), 10.0 + i % 7 + shift, 20.0 + i, 5.0, 12.0, 100 + i, 0.0, 0.0)
        for i in range(first, first + days)
    ]


def add(spark, folder, rows):
    names = ["fetch_id", "fetched_at", "Symbol", "Date", "Open", "High", "Low", "Close", "Volume", "Dividends", "Splits"]
    by_name = [dict(zip(names, row, strict=True)) for row in rows]
    data = [tuple(row[f.name] for f in PRICE_BARS.fields) for row in by_name]
    spark.createDataFrame(data, PRICE_BARS).write.mode("append").parquet(f"{folder}/price_bars.parquet")


def listings(spark, folder):
    spark.createDataFrame([(1, "AB", None, None), (2, "CD", None, None)], "ID long, Symbol string, Desc string, SectorID int").write.parquet(f"{folder}/stocks.parquet")
    spark.createDataFrame([(9, "^WLDX", None)], "ID long, Symbol string, Desc string").write.parquet(f"{folder}/markets.parquet")


def rows_of(df):
    return Counter(map(tuple, df.select("Date", "SymbolID", "AttributeID", "Horizon", "Value").collect()))


def test_incremental_runs_miss_no_fetch(spark, tmp_path):
    source, other, root = str(tmp_path / "a"), str(tmp_path / "b"), str(tmp_path / "out")
    day = dt.datetime(2024, 3, 1, 8)
    listings(spark, source)
    add(spark, source, fetch(1, day, "AB", 0, 30) + fetch(2, day, "CD", 0, 30))

    def same(folder, as_of):
        found = incremental_price_features(spark, folder, as_of, root=root)
        return rows_of(found) == rows_of(price_features(spark, folder, as_of))

    assert same(source, "2024-02-20")
    add(spark, source, fetch(3, day + dt.timedelta(hours=1), "AB", 20, 15, 3.0))  # later on a committed day
    assert same(source, "2024-02-20")
    add(spark, source, fetch(4, day - dt.timedelta(days=3), "CD", 28, 12))  # landed late, stamped earlier
    assert same(source, "2024-02-20")
    assert same(source, "2044-01-20")  # the retention window has moved on
    listings(spark, other)
    add(spark, other, fetch(1, day, "CD", 0, 25))
    assert same(other, "2024-02-20")


def test_tables_are_refreshed_independently_and_failures_are_tried_again(spark, tables_without_listings, tmp_path):
    root = str(tmp_path / "out")

    def refresh():
        return {r.target: r.replaced for r in refresh_feature_tables(spark, tables_without_listings, "2024-12-31", root, resume=True).collect()}

    assert refresh() == {"yf_data": False, "fred_data": True}
    listings(spark, tables_without_listings)
    assert refresh() == {"yf_data": True, "fred_data": True}
