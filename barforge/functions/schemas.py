"""Declared schemas of the landed tables and of the published feature tables.

Every reader and writer in the library uses these ``StructType`` values so
that schemas are fixed at each boundary instead of being inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Landed daily bars, one row per bar per provider fetch.
PRICE_BARS = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("Symbol", T.StringType()),
        T.StructField("Date", T.StringType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Volume", T.LongType()),
        T.StructField("Dividends", T.DoubleType()),
        T.StructField("Splits", T.DoubleType()),
    ]
)

# Raw responses of the macroeconomic data service, one row per request.
MACRO_PAYLOADS = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("payload", T.StringType()),
    ]
)

STOCKS = T.StructType(
    [
        T.StructField("ID", T.LongType()),
        T.StructField("Symbol", T.StringType()),
        T.StructField("Desc", T.StringType()),
        T.StructField("SectorID", T.IntegerType()),
    ]
)

# One entry per listing and nightly run, with the ticker as that run read it.
UNIVERSE_SNAPSHOTS = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("source", T.StringType()),
        T.StructField("ID", T.LongType()),
        T.StructField("Symbol", T.StringType()),
    ]
)

MARKETS = T.StructType(
    [
        T.StructField("ID", T.LongType()),
        T.StructField("Symbol", T.StringType()),
        T.StructField("Desc", T.StringType()),
    ]
)

SECTORS = T.StructType(
    [
        T.StructField("ID", T.IntegerType()),
        T.StructField("Symbol", T.StringType()),
        T.StructField("Desc", T.StringType()),
    ]
)

ATTRIBUTES = T.StructType(
    [
        T.StructField("ID", T.IntegerType()),
        T.StructField("Attribute", T.StringType()),
    ]
)

# One clean bar per symbol and trading day.
CLEAN_BARS = T.StructType(
    [
        T.StructField("Symbol", T.StringType()),
        T.StructField("Date", T.DateType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Volume", T.LongType()),
        T.StructField("Dividends", T.DoubleType()),
        T.StructField("Splits", T.DoubleType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# Published price feature table (yf_data).
PRICE_FEATURES = T.StructType(
    [
        T.StructField("Date", T.DateType()),
        T.StructField("SymbolID", T.LongType()),
        T.StructField("AttributeID", T.IntegerType()),
        T.StructField("Horizon", T.IntegerType()),
        T.StructField("Value", T.DoubleType()),
    ]
)
PRICE_FEATURE_KEYS = ["Date", "SymbolID", "AttributeID", "Horizon"]
# The key columns that tell the features of one bar or month apart.
FEATURE_KIND = ["AttributeID", "Horizon"]

# Published macro feature table (fred_data).
MACRO_FEATURES = T.StructType(
    [
        T.StructField("Date", T.DateType()),
        T.StructField("AttributeID", T.IntegerType()),
        T.StructField("Horizon", T.IntegerType()),
        T.StructField("Value", T.DoubleType()),
    ]
)
MACRO_FEATURE_KEYS = ["Date", "AttributeID", "Horizon"]

# Typed macro observations, one row per series and month.
MACRO_OBSERVATIONS = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("Date", T.DateType()),
        T.StructField("Value", T.DoubleType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# Shape of a macro service response body; only the fields the job reads.
OBSERVATIONS_BODY = T.StructType(
    [
        T.StructField(
            "observations",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("date", T.StringType()),
                        T.StructField("value", T.StringType()),
                    ]
                )
            ),
        )
    ]
)

# Price horizons in rows of a series; MACD pairs each with the next one.
PRICE_HORIZONS = (2, 5, 20, 60, 250, 1000)
# Macro lag horizons in rows of monthly observations.
MACRO_HORIZONS = (1, 3, 12, 48)

# Feature attribute ids (the catalogue in the attributes table).
MOVING_AVERAGE = 1
PRICE_RATIO = 2
TREND = 3
VOLATILITY = 4
RSI = 5
STOCHASTIC_K = 6
STOCHASTIC_D = 7
OBV = 8
MACD = 9
OPEN, HIGH, LOW, CLOSE, VOLUME = 10, 11, 12, 13, 20
POLICY_RATE, INFLATION_RATIO, JOBLESS_RATE = 14, 15, 16
# Lagged changes of 14, 15 and 16 are stored as 17, 18 and 19.
LAGGED_CHANGE_OFFSET = 3

# Macro series the feature job reads and the attribute each one feeds.
POLICY_RATE_SERIES = "FEDFUNDS"
PRICE_INDEX_SERIES = "CPIAUCNS"
JOBLESS_RATE_SERIES = "UNRATE"
MACRO_SERIES = (POLICY_RATE_SERIES, PRICE_INDEX_SERIES, JOBLESS_RATE_SERIES)

# Calendar years of history read before as_of, and years kept after it.
HISTORY_YEARS = 24
RETENTION_YEARS = 20
