import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from barforge.functions.columns import is_number
from barforge.functions.schemas import MACRO_PAYLOADS
from barforge.sources import macro as src
from barforge.sources.macro import is_json

FETCHED = dt.datetime(2024, 8, 1, 12, 0, 0)


def monthly(n, fn, skip=()):
    out, y, m = [], 2000, 1
    for i in range(n):
        if i not in skip:
            out.append({"date": f"{y:04d}-{m:02d}-01", "value": f"{fn(i):.6f}", "realtime_start": "x"})
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out


def payloads(spark, bodies):
    rows = [(i, sid, FETCHED, status, body) for i, (sid, status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, MACRO_PAYLOADS)


def fixture_payloads(spark, skip=()):
    series = {
        "FEDFUNDS": lambda i: 1 + 0.25 * i,
        "CPIAUCNS": lambda i: 100 + i,
        "UNRATE": lambda i: 10 - 0.125 * i,
    }
    bodies = [(sid, 200, json.dumps({"observations": monthly(72, fn, skip)})) for sid, fn in series.items()]
    return payloads(spark, bodies)


def test_quarantine_reasons(spark):
    pl = payloads(
        spark,
        [
            ("A", 500, "<html>"),
            ("B", 200, "<html>"),
            ("C", 200, json.dumps({"count": 1})),
            ("D", 200, '{"observations": [{"date": "2000-01-01"'),  # cut off mid-text
            ("E", 200, json.dumps({"observations": []})),
        ],
    )
    got = {r["series_id"]: r["reason"] for r in src.quarantined_payloads(pl).collect()}
    assert got == {"A": "status", "B": "not_json", "C": "no_observations", "D": "not_json"}


def test_ingest_keeps_latest_usable_and_last_duplicate(spark):
    good_old = json.dumps({"observations": [{"date": "2000-01-01", "value": "1"}]})
    good_new = json.dumps({"observations": [{"date": "2000-01-01", "value": "2"}, {"date": "2000-01-01", "value": "3"}, {"date": "x", "value": "9"}, {"date": "2000-02-01", "value": "."}]})
    rows = [
        (1, "S", FETCHED, 200, good_old),
        (2, "S", FETCHED + dt.timedelta(days=1), 200, good_new),
        (3, "S", FETCHED + dt.timedelta(days=2), 200, "<html>"),
    ]
    out = src.ingest_macro_observations(spark.createDataFrame(rows, MACRO_PAYLOADS)).orderBy("Date").collect()
    assert [(r["Date"], r["Value"], r["fetch_id"]) for r in out] == [
        (dt.date(2000, 1, 1), 3.0, 2),
        (dt.date(2000, 2, 1), None, 2),
    ]


def test_only_complete_json_and_plain_numbers_count(spark):
    # Deliberately malformed responses, made up for this test.
    whole = ['{"observations": []}', ' {"a": [1, {"b": "]}"}]} ', "[1, 2]", "3", '"text"']
    broken = ['{"a": 1} more', '{"a": 1}]', '{"a": 1} ] more', '{"a": 1}, "end": 1} more', '1, "end": 1', "1, 2", "1] [2", "", " ", "{"]
    texts = whole + broken
    found = spark.createDataFrame(list(enumerate(texts)), "i int, payload string").select("i", is_json(F.col("payload")).alias("ok"))
    assert [r.ok for r in found.orderBy("i").collect()] == [True] * len(whole) + [False] * len(broken)
    numbers = spark.createDataFrame([(x,) for x in ("1.5", "-2e3", ".5", "NaN", "1d", "Infinity", ".", "")], "x string")
    assert [bool(r.ok) for r in numbers.select(is_number(F.col("x")).alias("ok")).collect()] == [True] * 3 + [False] * 5
