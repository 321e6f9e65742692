"""Jobs over the landed test tables: incremental, streaming and merged results equal batch ones."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from barforge.functions import schemas as S
from barforge.plans import features as feature_jobs
from barforge.plans import macro as macro_jobs
from barforge.plans import publish as publish_jobs


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _bag(df):
    return Counter(tuple(r) for r in df.select(*sorted(df.columns)).collect())


def same_rows(a, b):
    """Equal as multisets of rows (NaN-free inputs)."""
    return _bag(a) == _bag(b)


@pytest.fixture(scope="module")
def batch_features(spark, tables):
    return feature_jobs.price_features(spark, tables).cache()


def test_feature_keys_are_unique(batch_features):
    dup = batch_features.groupBy(*S.PRICE_FEATURE_KEYS).count().where("count > 1")
    assert dup.limit(1).count() == 0


def test_single_attribute_jobs_match_the_full_table(spark, tables, batch_features):
    for attribute, job in ((3, feature_jobs.trend), (8, feature_jobs.obv), (9, feature_jobs.macd)):
        assert same_rows(job(spark, tables), batch_features.where(F.col("AttributeID") == attribute))


def test_merge_equals_full_recompute(spark, tables, batch_features):
    merged = publish_jobs.merge_price_features(spark, tables, root=tempfile.mkdtemp(prefix="merge-"))
    assert same_rows(merged, batch_features)


def test_incremental_equals_full_recompute_after_restart(spark, tables, batch_features):
    root = tempfile.mkdtemp(prefix="incr-")
    first = publish_jobs.incremental_price_features(spark, tables, root=root)
    again = publish_jobs.incremental_price_features(spark, tables, root=root)
    assert same_rows(first, batch_features) and same_rows(again, batch_features)


def test_refresh_restart_after_stop_equals_one_run(spark, tables, batch_features, monkeypatch):
    root = tempfile.mkdtemp(prefix="refresh-")
    calls = {"n": 0}
    real = publish_jobs.replace_table

    def stop_before_second_table(*args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 2:
            raise KeyboardInterrupt("stopped part-way")
        return real(*args, **kwargs)

    monkeypatch.setattr(publish_jobs, "replace_table", stop_before_second_table)
    with pytest.raises(KeyboardInterrupt):
        publish_jobs.refresh_feature_tables(spark, tables, root=root)
    monkeypatch.setattr(publish_jobs, "replace_table", real)
    result = {r["target"]: (r["row_count"], r["replaced"]) for r in publish_jobs.refresh_restart(spark, tables, root=root).collect()}
    assert result["yf_data"] == (batch_features.count(), True)
    assert result["fred_data"][1]
    assert same_rows(publish_jobs.read_feature_table(spark, root, "yf_data"), batch_features)
    macro = macro_jobs.macro_features(spark, tables)
    assert same_rows(publish_jobs.read_feature_table(spark, root, "fred_data"), macro)


def test_export_round_trip_and_rerun_replaces(spark, tables, batch_features):
    target = tempfile.mkdtemp(prefix="export-")
    first = publish_jobs.export_price_features(spark, tables, target=target).count()
    second = publish_jobs.export_price_features(spark, tables, target=target)
    plain = spark.read.parquet(f"{target}/price_features_export")
    assert first == batch_features.count() == second.count() == plain.count()
    assert set(plain.columns) == set(second.columns)
    back = plain.select(F.to_date("Date").alias("Date"), "SymbolID", "AttributeID", "Horizon", "Value")
    assert same_rows(back, batch_features)
    assert second.where(F.year(F.to_date("Date")) != F.col("year")).limit(1).count() == 0


def test_point_in_time_ignores_later_fetches(spark, tables):
    moment = publish_jobs.before_latest_fetch(spark, tables)
    pit = publish_jobs.point_in_time_features(spark, tables, moment)
    assert pit.groupBy(*S.PRICE_FEATURE_KEYS).count().where("count > 1").limit(1).count() == 0


def test_wide_matrix_holds_the_long_rows(spark, tables, batch_features):
    wide = feature_jobs.feature_matrix_wide(spark, tables)
    value_cols = [c for c in wide.columns if c.startswith("a")]
    args = []
    for c in value_cols:
        attribute, horizon = c[1:].split("_h")
        args += [F.lit(int(attribute)), F.lit(int(horizon)), F.col(c)]
    long = wide.select("Date", "SymbolID", F.stack(F.lit(len(value_cols)), *args).alias("AttributeID", "Horizon", "Value"))
    raw = F.col("AttributeID").isin(10, 11, 12, 13, 20)
    long = long.where(raw | (F.col("Value").isNotNull() & ~F.isnan("Value")))
    long = long.select("Date", "SymbolID", F.col("AttributeID").cast("int"), F.col("Horizon").cast("int"), "Value")
    assert same_rows(long, batch_features)
