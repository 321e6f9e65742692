"""Publishing jobs: nightly refresh, restart, export, merge, incremental upkeep, point in time.

Published tables live under a root folder (by default a ``published``
folder under the session's ``spark.checkpoint.dir``).  Each publish is all
or nothing (see ``barforge.sinks.snapshot``).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge.functions import schemas as S
from barforge.functions.columns import iso_text
from barforge.operators import analytics as A
from barforge.operators import drift as D
from barforge.operators import indicators as I
from barforge.operators.joins import join_dimension
from barforge.plans import macro as PM
from barforge.plans.common import resolve_as_of, shared_dir, store_table
from barforge.plans.price import (
    SERIES_KEYS,
    compute_price_features,
    features_of,
    history_bounds,
    listing_features,
    listing_ids,
    load_series,
    retention_start,
    series_bars,
    wide_features,
)
from barforge.sinks import layers
from barforge.sinks import snapshot as snap
from barforge.sinks.schema import conform_to, keys_hold
from barforge.sources.bars import clean_bars, restrict_days
from barforge.sources.tables import read_table
from barforge.sources.universe import read_universe, removed_listings

PRICE_TABLE = "yf_data"
MACRO_TABLE = "fred_data"
RUN_STATE = "_RUN"

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("target", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("replaced", T.BooleanType()),
    ]
)


def default_root(spark: SparkSession) -> str:
    return shared_dir(spark, "published")


def replace_table(
    spark: SparkSession,
    result: DataFrame | Callable[[], DataFrame],
    root: str,
    name: str,
    schema: T.StructType,
    keys: list[str],
    **meta,
) -> snap.Published:
    """Replace a published table with ``result``, all or nothing.

    A function is called here, so that its failure is handled like one of the
    computation.

    The result is conformed to ``schema`` and written once as a new
    version; the checks then read the written files: an empty result or a
    NULL or repeated key leaves the old version published.  A failure while
    computing or writing also leaves it, and is reported, not raised.
    """
    version = snap.new_version_name()
    path = f"{snap.table_root(root, name)}/versions/{version}"
    old_rows = snap.published_rows(spark, root, name)
    try:
        conform_to(result() if callable(result) else result, schema).write.mode("errorifexists").parquet(path)
        written = spark.read.schema(schema).parquet(path)
        rows = written.count()
        if rows == 0:
            snap.remove_own_version(spark, root, name, version)
            return snap.Published(name, old_rows, False, "empty result")
        if not keys_hold(written, keys, S.FEATURE_KIND):
            snap.remove_own_version(spark, root, name, version)
            return snap.Published(name, old_rows, False, "null or repeated key")
        snap.point_to(spark, root, name, version, rows=rows, **meta)
        return snap.Published(name, rows, True)
    except Exception as err:  # the old version stays published
        if snap.current_version_path(spark, root, name) == path:  # the swap itself succeeded
            return snap.Published(name, rows, True)
        snap.remove_own_version(spark, root, name, version)
        return snap.Published(name, old_rows, False, f"failed: {type(err).__name__}: {err}"[:500])


def _results(spark: SparkSession, outcomes: list[snap.Published]) -> DataFrame:
    return spark.createDataFrame([(o.target, o.row_count, o.replaced) for o in outcomes], RESULT_SCHEMA)


def _run_state(spark: SparkSession, root: str) -> dict:
    text = snap.current_state(spark, root, RUN_STATE)
    return text or {}


def refresh_feature_tables(
    spark: SparkSession,
    folder: str,
    as_of=None,
    root: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Recompute price and macro features for one as_of and replace both published tables.

    Each table is replaced independently and atomically.  With ``resume``,
    a table already published by an interrupted run for the same as_of and
    run is not computed again; partial output of that run is ignored.
    Returns ``target, row_count, replaced`` per table.
    """
    as_of = resolve_as_of(spark, folder, as_of)
    root = root or default_root(spark)
    state = _run_state(spark, root) if resume else {}
    if state.get("as_of") != as_of.isoformat() or state.get("finished"):
        state = {"version": "run", "as_of": as_of.isoformat(), "run": uuid.uuid4().hex, "done": {}}
        snap.write_text_atomically(spark, f"{snap.table_root(root, RUN_STATE)}/{snap.POINTER}", json.dumps(state))
    jobs = [
        (PRICE_TABLE, lambda: compute_price_features(spark, folder, as_of), S.PRICE_FEATURES, S.PRICE_FEATURE_KEYS),
        (MACRO_TABLE, lambda: PM.macro_features(spark, folder, as_of), S.MACRO_FEATURES, S.MACRO_FEATURE_KEYS),
    ]
    outcomes = []
    for name, build, schema, keys in jobs:
        done = state["done"].get(name)
        if done is not None:
            outcomes.append(snap.Published(name, done["row_count"], done["replaced"]))
            continue
        outcome = replace_table(spark, build, root, name, schema, keys, as_of=as_of.isoformat(), run=state["run"])
        outcomes.append(outcome)
        if not outcome.replaced:  # a rerun tries this table again
            continue
        state["done"][name] = {"row_count": outcome.row_count, "replaced": outcome.replaced}
        snap.write_text_atomically(spark, f"{snap.table_root(root, RUN_STATE)}/{snap.POINTER}", json.dumps(state))
    state["finished"] = len(state["done"]) == len(jobs)
    snap.write_text_atomically(spark, f"{snap.table_root(root, RUN_STATE)}/{snap.POINTER}", json.dumps(state))
    return _results(spark, outcomes)


def refresh_restart(spark: SparkSession, folder: str, as_of=None, root: str | None = None) -> DataFrame:
    """Rerun the nightly refresh after a stop; the outcome equals one uninterrupted run."""
    return refresh_feature_tables(spark, folder, as_of, root, resume=True)


def read_feature_table(spark: SparkSession, root: str, name: str = PRICE_TABLE) -> DataFrame | None:
    """The currently published version of a feature table."""
    schema = S.PRICE_FEATURES if name == PRICE_TABLE else S.MACRO_FEATURES
    return snap.read_published(spark, root, name, schema)


EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("Date", T.StringType()),
        T.StructField("SymbolID", T.LongType()),
        T.StructField("AttributeID", T.IntegerType()),
        T.StructField("Horizon", T.IntegerType()),
        T.StructField("Value", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
    ]
)


# How many files a task may write at once; with enough for all years it needn't sort its rows first.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
# Bytes that a file collects in memory before it writes them.
ROW_GROUP = 16 << 20


def export_rows(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Price features in the columns of the export, as dealt out to compute them."""
    as_of = resolve_as_of(spark, folder, as_of)
    wide, kinds = wide_features(load_series(spark, folder, as_of), as_of)
    dated = wide.select(iso_text("Date").alias("Date"), F.col("SymbolID").cast("bigint").alias("SymbolID"), F.year("Date").alias("year"), "features")
    rows = I.to_long(dated, ["Date", "SymbolID", "year"], F.col("features"), kinds)
    return rows.select(*EXPORT_SCHEMA.fieldNames())


def export_price_features(
    spark: SparkSession, folder: str, as_of=None, target: str | None = None, name: str = "price_features_export"
) -> DataFrame:
    """Write price features to the folder ``<target>/<name>``, partitioned by year, dates as ``YYYY-MM-DD`` text.

    Any program can read the folder as plain Parquet.  A run writes a complete
    new folder beside it and then exchanges the two, so a rerun replaces the
    contents.  Each task writes the years of its own listings, so the feature
    rows are neither shuffled nor sorted.  Earlier contents are kept as hidden folders
    ``.<name>.replaced-<version>``.  Returns the rows read back from the folder.
    """
    target = target or shared_dir(spark, "exports")
    version = snap.new_version_name()
    staged = snap.table_root(target, f".{name}.{version}")
    rows, before = export_rows(spark, folder, as_of), spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, str(S.RETENTION_YEARS + 2))
    try:
        rows.write.mode("errorifexists").option("parquet.block.size", ROW_GROUP).partitionBy("year").parquet(staged)
    finally:
        spark.conf.set(OPEN_FILES, before)
    snap.exchange_folder(spark, staged, snap.table_root(target, name), snap.table_root(target, f".{name}.replaced-{version}"))
    return read_export(spark, target, name)


def read_export(spark: SparkSession, target: str, name: str = "price_features_export") -> DataFrame:
    """The exported rows, with ``year`` recovered from the folder layout."""
    df = spark.read.schema(EXPORT_SCHEMA).parquet(snap.table_root(target, name))
    return df.select(*[f.name for f in EXPORT_SCHEMA.fields])


def latest_fetch_time(spark: SparkSession, folder: str) -> dt.datetime:
    return read_table(spark, folder, "price_bars").agg(F.max("fetched_at").alias("t")).first()["t"]


def before_latest_fetch(spark: SparkSession, folder: str) -> dt.datetime:
    """The moment just before the latest fetch landed (the default past moment)."""
    return latest_fetch_time(spark, folder) - dt.timedelta(microseconds=1)


def _utc_date(t: dt.datetime) -> dt.date:
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc)
    return t.date()


def point_in_time_features(spark: SparkSession, folder: str, moment: dt.datetime | None = None) -> DataFrame:
    """Price features as they would have been computed at ``moment`` from fetches landed by then.

    as_of is the UTC date of the moment.  Defaults to just before the
    latest fetch landed.
    """
    moment = moment or before_latest_fetch(spark, folder)
    bars = read_table(spark, folder, "price_bars").where(F.col("fetched_at") <= F.lit(moment))
    return compute_price_features(spark, folder, _utc_date(moment), bars=bars)


def _tickers(bars: DataFrame) -> DataFrame:
    return bars.select(F.col("Symbol").alias("ticker"))


def merge_price_features(
    spark: SparkSession,
    folder: str,
    as_of=None,
    moment: dt.datetime | None = None,
    root: str | None = None,
    name: str = "yf_data_merged",
) -> DataFrame:
    """Upsert published price features for symbols with fetches after ``moment``.

    The stand-in old table holds features from fetches landed by
    ``moment``.  The merge replaces every row of the touched symbols with
    rows recomputed from all fetches and leaves the stored rows of other
    symbols as they are; one pointer swap commits it.  Returns the merged table.
    """
    as_of = resolve_as_of(spark, folder, as_of)
    moment = moment or before_latest_fetch(spark, folder)
    root = root or shared_dir(spark, "merges", uuid.uuid4().hex)
    raw = read_table(spark, folder, "price_bars")
    old = compute_price_features(spark, folder, as_of, bars=raw.where(F.col("fetched_at") <= F.lit(moment)))
    layers.replace_all(spark, old, root, name, as_of=as_of.isoformat())
    universe = read_universe(spark, folder)
    touched = listing_ids(universe, _tickers(raw.where(F.col("fetched_at") > F.lit(moment))))
    layers.replace_keys(spark, touched, lambda ids: features_of(raw, universe, ids, as_of), root, name, S.PRICE_FEATURES)
    return layers.read_keyed(spark, root, name, S.PRICE_FEATURES, "SymbolID")


def archive_removed_listings(spark: SparkSession, folder: str, as_of=None, root: str | None = None) -> DataFrame:
    """Price features of the listings that have left the universe, kept in a table of their own.

    A publish drops all history of a removed listing.  The archive is rebuilt
    from the landed bars and all universe snapshots, so it can be rerun at any
    time, and a listing that returns to the universe leaves it.
    """
    as_of = resolve_as_of(spark, folder, as_of)
    gone = removed_listings(read_table(spark, folder, "universe_snapshots"), read_universe(spark, folder))
    rows = conform_to(listing_features(read_table(spark, folder, "price_bars"), gone, as_of), S.PRICE_FEATURES)
    return store_table(spark, rows, "removed_listings", S.PRICE_FEATURE_KEYS, root)


def _marked_series(new: DataFrame, old: DataFrame, universe: DataFrame, as_of) -> DataFrame:
    """Series bars from ``new`` and from ``old`` landed bars, told apart by ``is_new``."""
    first, last = history_bounds(as_of)
    series = [
        series_bars(clean_bars(bars, first, last), universe, as_of).withColumn("is_new", F.lit(is_new)) for bars, is_new in [(new, True), (old, False)]]
    return series[0].unionByName(series[1])


def _marked_features(new: DataFrame, old: DataFrame, universe: DataFrame, as_of) -> DataFrame:
    """Feature rows from ``new`` and from ``old`` landed bars, told apart by ``is_new`` and dealt out by symbol and day.

    They are dealt out with one row per bar, so comparing them by key doesn't
    shuffle the long rows.
    """
    wide, kinds = wide_features(_marked_series(new, old, universe, as_of), as_of, [*SERIES_KEYS, "is_new"])
    by_day = wide.select("Date", F.col("SymbolID").cast("bigint").alias("SymbolID"), "is_new", "features").repartition("Date", "SymbolID")
    return I.to_long(by_day, ["Date", "SymbolID", "is_new"], F.col("features"), kinds)


def feature_drift_report(spark: SparkSession, folder: str, as_of=None, moment: dt.datetime | None = None) -> DataFrame:
    """How many feature values the fetches after ``moment`` changed, and by how much.

    Compares a refresh with one that had seen only what had landed by
    ``moment`` (default: a day before the latest fetch).  Listings without
    later fetches cannot have changed; their features are computed once and
    only counted.  Keys can repeat only where listings share an ID, so only
    the features of these are compared row by row.
    """
    as_of = resolve_as_of(spark, folder, as_of)
    bars, payloads = read_table(spark, folder, "price_bars"), PM.payloads(spark, folder)
    if moment is None:
        latest = bars.agg(F.max("fetched_at").alias("t")).first()["t"]
        moment = (latest or dt.datetime.now()) - dt.timedelta(days=1)
    landed = F.col("fetched_at") <= F.lit(moment)
    universe = read_universe(spark, folder)
    fresh = bars.where(~landed).select(F.col("Symbol").alias("ticker")).distinct().withColumn("fresh", F.lit(True))
    ids = universe.join(fresh, "ticker", "left").groupBy("ID").agg(F.max("fresh").isNotNull().alias("fresh"), (F.count("*") > 1).alias("shared"))
    listed = universe.join(ids, "ID").cache()  # small, and read by each part below

    def chosen(condition: str) -> tuple[DataFrame, DataFrame]:
        """Listings, and the landed bars of their tickers."""
        some = listed.where(condition).drop("fresh", "shared")
        return some, join_dimension(bars, some.select(F.col("ticker").alias("Symbol")).distinct(), "Symbol", "left_semi")

    start = retention_start(as_of)
    shared, seen = chosen("shared")
    repeated = D.compare_marked(_marked_features(seen, seen.where(landed), shared, as_of), S.PRICE_FEATURE_KEYS)
    watched, seen = chosen("fresh and not shared")
    price = D.compare_series(_marked_series(seen, seen.where(landed), watched, as_of), SERIES_KEYS, start)
    others, seen = chosen("not fresh and not shared")
    series = series_bars(clean_bars(seen, *history_bounds(as_of)), others, as_of)
    same = D.unchanged(A.feature_coverage(series, SERIES_KEYS, start), F.sum("rows"))
    macro = D.compare_refreshes(*[
        PM.macro_features_from(PM.observations_of(seen), as_of) for seen in (payloads, payloads.where(landed))], S.MACRO_FEATURE_KEYS)
    return D.drift_report(price.unionByName(repeated).unionByName(same).unionByName(macro))


def _universe_digest(universe: DataFrame) -> str:
    """Changes whenever a listing is added, removed or renamed."""
    return str(universe.agg(F.bit_xor(F.xxhash64("ID", "ticker", "source")), F.count("*")).first())


def _window_changes(bars: DataFrame, before: dt.date, as_of: dt.date) -> DataFrame:
    """Landed rows of the days that leave or enter the history window when as_of moves on."""
    (old_first, old_last), (first, last) = history_bounds(before), history_bounds(as_of)
    day = dt.timedelta(days=1)
    return restrict_days(bars, old_first, first - day).unionByName(restrict_days(bars, old_last + day, last))


def incremental_price_features(
    spark: SparkSession,
    folder: str,
    as_of=None,
    root: str | None = None,
    name: str = "yf_data_incremental",
) -> DataFrame:
    """Keep price features current by processing the fetches that landed since the last commit.

    A batch is every fetch not committed yet, however late it landed.  It
    recomputes the symbols it touches from all their landed fetches, so that
    warm-up windows and look-ahead volumes see all bars.  The ids of the
    committed fetches are written first and named in the same atomic pointer
    swap as the rows; a stopped run leaves both as they were.

    A later ``as_of`` also recomputes symbols with bars on days that leave or
    enter the history window; rows of other symbols that have expired are cut
    when the table is read.  An earlier ``as_of`` or a changed universe
    recomputes every symbol.  Each source folder has a table of its own.
    """
    as_of = resolve_as_of(spark, folder, as_of)
    root = root or shared_dir(spark, "incremental")
    name = f"{name}_{hashlib.sha256(folder.encode()).hexdigest()[:12]}"
    raw = read_table(spark, folder, "price_bars")
    universe = read_universe(spark, folder)
    digest = _universe_digest(universe)
    state = layers.manifest(spark, root, name)
    fetches = f"{snap.table_root(root, name)}/fetches/{uuid.uuid4().hex}"
    raw.select("fetch_id").distinct().write.parquet(fetches)
    landed = spark.read.schema("fetch_id long").parquet(fetches)
    # Bars that land while this runs belong to the next batch.
    bars = join_dimension(raw, landed, "fetch_id", "left_semi")
    meta = {"fetches": fetches, "as_of": as_of.isoformat(), "universe": digest}
    if state["layers"] and state["universe"] == digest and state["as_of"] <= as_of.isoformat():
        committed = spark.read.schema("fetch_id long").parquet(state["fetches"])
        fresh = join_dimension(landed, committed, "fetch_id", "left_anti")
        moved = _window_changes(bars, dt.date.fromisoformat(state["as_of"]), as_of)
        touched = listing_ids(universe, _tickers(join_dimension(raw, fresh, "fetch_id", "left_semi")).union(_tickers(moved)))
        layers.replace_keys(spark, touched, lambda ids: features_of(bars, universe, ids, as_of), root, name, S.PRICE_FEATURES, **meta)
    else:
        layers.replace_all(spark, listing_features(bars, universe, as_of), root, name, **meta)
    rows = layers.read_keyed(spark, root, name, S.PRICE_FEATURES, "SymbolID")
    return rows.where(F.col("Date") >= F.lit(retention_start(as_of)))
