"""Read the landed tables of one folder with declared schemas.

A folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers always pass a schema so that a drifting file fails loudly instead of
being inferred differently from run to run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from barforge.functions import schemas as S

SCHEMAS = {
    "price_bars": S.PRICE_BARS,
    "macro_payloads": S.MACRO_PAYLOADS,
    "stocks": S.STOCKS,
    "markets": S.MARKETS,
    "universe_snapshots": S.UNIVERSE_SNAPSHOTS,
    "sectors": S.SECTORS,
    "attributes": S.ATTRIBUTES,
}


def table_path(folder: str, name: str) -> str:
    """Location of a table inside a folder of Parquet datasets."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def scan_projected(spark: SparkSession, folder: str, name: str, columns: list[str]) -> DataFrame:
    """Read only the named columns of a table; the scan prunes the rest."""
    return read_table(spark, folder, name).select(*columns)


def scan_or_empty(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, or give an empty table of its schema if it cannot be read.

    Only for callers that explicitly accept a partial universe: an empty
    source makes downstream replacements drop that source's history.
    """
    try:
        df = read_table(spark, folder, name)
        df.schema  # resolve now so a missing path fails here
        return df
    except AnalysisException:
        return spark.createDataFrame([], SCHEMAS[name])
