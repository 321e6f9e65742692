"""Feature rows are dealt out while they are wide, on small made-up tables."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from barforge.functions import schemas as S
from barforge.plans import features, publish
from barforge.plans.price import  price_feature_rows

from test_reruns import add, fetch, listings

AS_OF = dt.date(2024, 2, 20)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("landed"))
    listings(spark, path)
    # A stock that has the ID of the index.
    spark.createDataFrame([(9, "EF", None, None)], "ID long, Symbol string, Desc string, SectorID int").write.mode("append").parquet(f"{path}/stocks.parquet")
    day = dt.datetime(2024, 3, 1, 8)
    rows = [fetch(i, day, name, 0, 50, float(i)) for i, name in enumerate(["AB", "CD", "^WLDX"])]
    add(spark, path, sum(rows, []) + fetch(5, day, "EF", 40, 20) + fetch(6, day + dt.timedelta(days=2), "AB", 30, 5, 1.0))
    return path


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanged(df) -> list[set[str]]:
    """The columns by which each shuffle of the plan deals its rows out."""
    return [set(re.findall(r"(\w+)#", keys)) for keys in re.findall(r"Exchange hashpartitioning\((.*?)\)", plan(df))]


def test_features_need_no_window_operators(spark, folder):
    assert "Window" not in plan(features.price_features(spark, folder, AS_OF))


def test_signed_volumes_are_added_exactly(spark):
    volumes = [1, 2**60 + 1, 2**60 + 1, None, -(2**60), 4]
    rows = [(1, "stocks", dt.date(2024, 1, i + 1), 1.0 + i, 1.0, 1.0, 1.0, v) for i, v in enumerate(volumes)]
    bars = spark.createDataFrame(rows, "SymbolID long, source string, Date date, Open double, High double, Low double, Close double, Volume long")
    found = price_feature_rows(bars, AS_OF, [S.OBV], [5]).collect()
    assert [r.Value for r in found] == [float(1 + 2 * (2**60 + 1) - 2**60 - 4)]


def test_key_violations_mark_bars_first(spark, folder):
    found = features.key_violations(spark, folder, AS_OF)
    assert "LeftSemi" not in plan(found)
    rows = features.price_features(spark, folder, AS_OF).groupBy(*S.PRICE_FEATURE_KEYS).count().where("count > 1")
    assert rows.count() > 0 and sorted(map(tuple, rows.collect())) == sorted(map(tuple, found.collect()))


def test_export_rows_are_not_shuffled_by_year(spark, folder):
    rows = publish.export_rows(spark, folder, AS_OF)
    assert not [keys for keys in exchanged(rows) if keys & {"year", "_file", "Horizon"}]


def test_coverage_counts_features_where_they_are_computed(spark, folder):
    found = features.feature_coverage(spark, folder, AS_OF)
    assert "Generate" not in plan(found)
    infinite = F.count_if(F.abs("Value") == float("inf"))
    want = features.price_features(spark, folder, AS_OF).groupBy("SymbolID", "AttributeID", "Horizon").agg(
        F.count("*"), F.min("Date"), F.max("Date"), infinite)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want.collect()))
