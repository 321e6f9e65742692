"""Macro feature jobs over a folder of landed service responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.operators import macro as M
from barforge.plans.common import resolve_as_of, store_table
from barforge.plans.price import retention_start
from barforge.sources import macro as src
from barforge.sources.tables import read_table


def payloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "macro_payloads")


def flatten_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Observation text of the chosen response of each feature series; a malformed one fails the job."""
    return src.flatten_observations(src.chosen_payloads(payloads(spark, folder)))


def observations(spark: SparkSession, folder: str, strict: bool = True) -> DataFrame:
    """Typed observations ``series_id, Date, Value`` of the three feature series' chosen responses."""
    return observations_of(payloads(spark, folder), strict)


def observations_of(responses: DataFrame, strict: bool = True) -> DataFrame:
    return src.typed_observations(src.flatten_observations(src.chosen_payloads(responses)), strict=strict)


def macro_features_from(obs: DataFrame, as_of) -> DataFrame:
    """All 15 macro series with 20-year retention and one anchor per attribute, by date."""
    rows = M.macro_feature_rows(obs)
    return M.retain_with_anchor(rows, retention_start(as_of)).orderBy("Date", "AttributeID", "Horizon")


def macro_features(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Published macro feature rows ``Date, AttributeID, Horizon, Value`` for an as_of."""
    as_of = resolve_as_of(spark, folder, as_of)
    return macro_features_from(observations(spark, folder), as_of)


def macro_levels(spark: SparkSession, folder: str) -> DataFrame:
    return M.macro_levels(observations(spark, folder))


def yoy_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return M.yoy_ratio(observations(spark, folder))


def lagged_change(spark: SparkSession, folder: str) -> DataFrame:
    obs = observations(spark, folder)
    base = M.macro_levels(obs).unionByName(M.yoy_ratio(obs))
    return M.lagged_change(base)


def last_before_cutoff(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    as_of = resolve_as_of(spark, folder, as_of)
    rows = M.macro_feature_rows(observations(spark, folder))
    return M.last_before_cutoff(rows, retention_start(as_of))


def retain_with_anchor(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    as_of = resolve_as_of(spark, folder, as_of)
    rows = M.macro_feature_rows(observations(spark, folder))
    return M.retain_with_anchor(rows, retention_start(as_of))


def ingest_macro_observations(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Typed observations of every series' latest usable response.

    Writes the tables ``macro_observations`` and, with status and reason of
    each response that cannot be used, ``quarantined_payloads`` under ``root``.
    """
    store_table(spark, quarantined_payloads(spark, folder), "quarantined_payloads", [], root)
    rows = src.ingest_macro_observations(payloads(spark, folder))
    return store_table(spark, rows, "macro_observations", ["series_id", "Date"], root)


def quarantined_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return src.quarantined_payloads(payloads(spark, folder))


def macro_monthly_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return M.monthly_gaps(src.ingest_macro_observations(payloads(spark, folder)).select("series_id", "Date", "Value"))


def macro_observation_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Value changes of each observation between successive usable responses of its series."""
    usable = (
        src.classify_payloads(payloads(spark, folder))
        .where(F.col("reason").isNull())
        .dropDuplicates(["fetch_id"])
    )
    versions = src.observation_rows(usable)
    return M.observation_revisions(versions)
