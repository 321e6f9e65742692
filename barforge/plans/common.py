"""Shared settings of the end-to-end jobs: as_of resolution and shared folders."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.functions import schemas as S
from barforge.functions.columns import calendar_date, to_iso_date
from barforge.sinks import snapshot as snap
from barforge.sinks.schema import keys_hold
from barforge.sources.bars import clean_bars, restrict_days
from barforge.sources.tables import read_table

CHECKPOINT_CONF = "spark.checkpoint.dir"


def latest_trading_day(spark: SparkSession, folder: str) -> dt.date:
    """Latest trading day that has a clean bar; today if there are no bars at all.

    The nightly job runs after the close, so this is the natural as_of when
    none is given.  Usually the latest landed day has clean bars, and only the
    ``Date`` column and that day's rows are read.
    """
    raw = read_table(spark, folder, "price_bars")
    day = raw.select(F.max(calendar_date(F.col("Date"))).alias("d")).first()["d"]
    while day is not None and clean_bars(raw, day, day).isEmpty():
        earlier = restrict_days(raw, None, day - dt.timedelta(days=1))
        day = earlier.select(F.max(calendar_date(F.col("Date"))).alias("d")).first()["d"]
    return day if day is not None else dt.date.today()


def resolve_as_of(spark: SparkSession, folder: str, as_of) -> dt.date:
    """The as_of date of a run: the given one, else the latest landed trading day."""
    if as_of is None:
        return latest_trading_day(spark, folder)
    return to_iso_date(as_of)


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint location.

    Reads ``spark.checkpoint.dir`` from the session.  Only a local-mode
    session without that setting gets a fresh scratch folder (and the
    setting), so the same code never writes machine-local paths on a
    cluster.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="barforge-")
        spark.conf.set(CHECKPOINT_CONF, root)
    path = os.path.join(root, *parts) if parts else root
    return path


def store_table(spark: SparkSession, rows: DataFrame, name: str, keys: list[str], root: str | None = None) -> DataFrame:
    """Replace the stored table ``name`` by ``rows``, all or nothing, and read it back.

    A NULL or repeated key fails the job and leaves the old table.  No rows
    give an empty table.  ``snapshot.read_published`` reads it later.
    """
    root = root or shared_dir(spark, "tables")
    version = snap.write_version(rows, root, name)
    written = spark.read.schema(rows.schema).parquet(snap.version_path(root, name, version))
    if keys and not keys_hold(written, keys, S.FEATURE_KIND):
        raise ValueError(f"{name}: null or repeated key among {keys}")
    snap.point_to(spark, root, name, version)
    return written
