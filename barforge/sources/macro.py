"""Macroeconomic service responses: choose, validate and flatten them.

Each landed row is one request: ``fetch_id, series_id, fetched_at,
http_status, payload``.  A usable response has status 200 and a body that
is a JSON object with an ``observations`` array of
``{"date": "YYYY-MM-01", "value": "<decimal text or '.'>"}`` objects.

Bodies are parsed with ``from_json`` inside the JVM; no payload is brought
to the driver.  Choosing the latest response per series first aggregates
only the small key columns, then joins the winners back to their payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.functions import schemas as S
from barforge.functions.columns import is_number
from barforge.operators.joins import join_dimension

# Quarantine reasons, checked in this order.
STATUS = "status"
NOT_JSON = "not_json"
NO_OBSERVATIONS = "no_observations"

_BODY_DDL = "observations array<struct<date: string, value: string>>"


def parsed_observations(payload) -> F.Column:
    """The ``observations`` array of a body, NULL if absent or not an object."""
    return F.from_json(payload, _BODY_DDL, {"mode": "PERMISSIVE"}).getField("observations")


def is_json(payload) -> F.Column:
    """True if the whole text is one valid JSON value.

    The parser stops after the first value, so the text is placed in a list
    and in an object.  Whatever follows the first value is an error in one of
    them, or hides the object's last field.
    """
    in_list = F.get_json_object(F.concat(F.lit("["), payload, F.lit("]")), "$")
    in_object = F.get_json_object(F.concat(F.lit('{"value":'), payload, F.lit(',"end":1}')), "$.end")
    return in_list.isNotNull() & in_object.isNotNull()


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``observations`` (parsed array) and ``reason`` (NULL when usable)."""
    obs = parsed_observations(F.col("payload"))
    reason = (
        F.when(F.col("http_status") != 200, F.lit(STATUS))
        .when(~is_json(F.col("payload")), F.lit(NOT_JSON))
        .when(obs.isNull(), F.lit(NO_OBSERVATIONS))
    )
    return payloads.withColumn("observations", obs).withColumn("reason", reason)


def quarantined_payloads(payloads: DataFrame) -> DataFrame:
    """One row per distinct unusable request: ``fetch_id, series_id, http_status, reason``.

    Re-landed copies repeat a request exactly, so they collapse into one.
    Only the status test and a JSON validity test run per row; the body is
    parsed only when the status is 200.
    """
    return (
        classify_payloads(payloads)
        .where(F.col("reason").isNotNull())
        .select("fetch_id", "series_id", "http_status", "reason")
        .dropDuplicates(["fetch_id"])
    )


def latest_per_series(keys: DataFrame) -> DataFrame:
    """``series_id, fetch_id, fetched_at`` of the greatest ``(fetched_at, fetch_id)`` per series.

    Aggregates only key columns, with partial aggregation, so a series with
    many requests does not concentrate payloads in one task.
    """
    best = keys.groupBy("series_id").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("m"))
    return best.select("series_id", F.col("m.fetch_id").alias("fetch_id"), F.col("m.fetched_at").alias("fetched_at"))


def chosen_payloads(payloads: DataFrame, series=S.MACRO_SERIES) -> DataFrame:
    """For each requested series, its status-200 request with the greatest ``(fetched_at, fetch_id)``.

    The choice ignores whether the body parses: a bad latest body fails the
    feature job rather than silently falling back to older data.
    """
    ok = payloads.where(F.col("series_id").isin(list(series)) & (F.col("http_status") == 200))
    winners = latest_per_series(ok.select("series_id", "fetch_id", "fetched_at")).select("series_id", "fetch_id")
    return join_dimension(ok, winners, ["series_id", "fetch_id"], "left_semi").dropDuplicates(["fetch_id"])


def flatten_observations(chosen: DataFrame) -> DataFrame:
    """One row per observation of each chosen response: ``series_id, date, value`` as text.

    Fails the job if a body is not valid JSON, is not an object, or lacks an
    ``observations`` array.  Text is passed through without trimming or
    conversion.
    """
    strict = F.from_json(F.col("payload"), _BODY_DDL, {"mode": "FAILFAST"}).getField("observations")
    checked = F.when(
        strict.isNull(),
        F.raise_error(F.concat(F.lit("response without an observations array: fetch_id="), F.col("fetch_id").cast("string"))),
    ).otherwise(strict)
    return chosen.select("series_id", F.inline(checked)).select("series_id", "date", "value")


def typed_observations(flat: DataFrame, strict: bool = True) -> DataFrame:
    """``series_id, Date, Value`` from flattened text.

    ``strict`` casts the value with ANSI rules, so text that is not a number
    (including the service's ``"."`` for a missing value) fails the job; a
    JSON null stays NULL.  Without ``strict`` such values become NULL.
    """
    text = F.col("value")
    value = F.when(is_number(text), text.try_cast("double"))
    if strict:
        error = F.raise_error(F.concat(F.lit("not a number: "), text)).cast("double")
        value = F.when(text.isNotNull() & ~is_number(text), error).otherwise(value)
    date = F.to_date(F.col("date"), "yyyy-MM-dd") if strict else F.try_to_timestamp(F.col("date"), F.lit("yyyy-MM-dd")).cast("date")
    return flat.select("series_id", date.alias("Date"), value.alias("Value"))


def latest_usable(payloads: DataFrame) -> DataFrame:
    """Every series' latest usable response as landed, with its parsed ``observations``; copies once."""
    usable = classify_payloads(payloads).where(F.col("reason").isNull())
    winners = latest_per_series(usable.select("series_id", "fetch_id", "fetched_at")).select("series_id", "fetch_id")
    return join_dimension(usable, winners, ["series_id", "fetch_id"], "left_semi").dropDuplicates(["fetch_id"])


def ingest_macro_observations(payloads: DataFrame) -> DataFrame:
    """Typed observations of every series' latest usable response.

    Unusable responses are skipped (see ``quarantined_payloads``) rather
    than failing the job.  Values that are ``"."``, empty or not numbers
    become NULL; observations with an unparsable date are dropped; a date
    listed twice in one response keeps its later element.
    Columns: ``series_id, Date, Value, fetch_id, fetched_at``.
    """
    return observation_rows(latest_usable(payloads))


def observation_rows(responses: DataFrame) -> DataFrame:
    """Typed rows of parsed responses (column ``observations``), one per date.

    Within a response a repeated date keeps the later array element.
    """
    exploded = responses.select(
        "series_id", "fetch_id", "fetched_at", F.posexplode("observations").alias("pos", "o")
    )
    typed = exploded.select(
        "series_id",
        "fetch_id",
        "fetched_at",
        "pos",
        F.try_to_timestamp(F.col("o.date"), F.lit("yyyy-MM-dd")).cast("date").alias("Date"),
        F.when(is_number(F.col("o.value")), F.col("o.value").try_cast("double")).alias("Value"),
    ).where(F.col("Date").isNotNull())
    last = typed.groupBy("series_id", "fetch_id", "Date").agg(
        F.max(F.struct("pos", "Value", "fetched_at")).alias("m")
    )
    return last.select(
        "series_id",
        "Date",
        F.col("m.Value").alias("Value"),
        "fetch_id",
        F.col("m.fetched_at").alias("fetched_at"),
    )
