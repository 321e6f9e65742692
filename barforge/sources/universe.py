"""The symbol universe: listed equities followed by market indices.

The universe is a bag union: nothing is deduplicated, so a ticker listed
under two IDs gives two rows (and two feature series), and an ID present
in both tables gives two rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barforge.operators.joins import join_dimension
from barforge.sources.tables import read_table, scan_or_empty

STOCKS = "stocks"
MARKETS = "markets"
REMOVED = "removed"


def normalise_ticker(symbol) -> F.Column:
    """Ticker without surrounding white space, upper case; NULL stays NULL."""
    return F.upper(F.regexp_replace(symbol, r"^\s+|\s+$", ""))


def symbol_universe(stocks: DataFrame, markets: DataFrame) -> DataFrame:
    """``ID, ticker, Desc, source`` for every stocks row, then every markets row."""

    def part(df: DataFrame, source: str) -> DataFrame:
        return df.select(
            F.col("ID").cast("bigint").alias("ID"),
            normalise_ticker(F.col("Symbol")).alias("ticker"),
            F.col("Desc"),
            F.lit(source).alias("source"),
        )

    return part(stocks, STOCKS).unionByName(part(markets, MARKETS))


def read_universe(spark: SparkSession, folder: str, missing_as_empty: bool = False) -> DataFrame:
    """Read both symbol tables of a folder into the universe.

    A table that cannot be read fails the job unless ``missing_as_empty``;
    an empty source would erase that source's features at the next publish.
    """
    reader = scan_or_empty if missing_as_empty else read_table
    stocks = reader(spark, folder, STOCKS).select("ID", "Symbol", "Desc")
    markets = reader(spark, folder, MARKETS).select("ID", "Symbol", "Desc")
    return symbol_universe(stocks, markets)


def unambiguous_listings(universe: DataFrame) -> DataFrame:
    """Listings whose ID occurs once, so that an ID stands for one series."""
    once = universe.groupBy("ID").agg(F.count("*").alias("_n")).where(F.col("_n") == 1).select("ID")
    return universe.join(once, "ID", "left_semi")


def universe_changes(snapshots: DataFrame) -> DataFrame:
    """Listings added, removed or re-tickered between each snapshot and the next.

    A listing is a ``source`` and ``ID``.  Of its entries in one snapshot the
    one with the greatest ``entry_id`` counts.  Rows are dated by the later
    snapshot.  Only the nights on which a listing was read are compared, so
    the work grows with the entries; the calendar of nights is small.
    """
    listings = snapshots.groupBy("source", "ID", "snapshot_date").agg(
        F.max(F.struct("entry_id", normalise_ticker(F.col("Symbol")).alias("ticker")))["ticker"].alias("ticker")
    )
    nights = Window.orderBy("snapshot_date")
    calendar = snapshots.select("snapshot_date").distinct().select(
        "snapshot_date",
        F.lag("snapshot_date").over(nights).alias("night_before"),
        F.lead("snapshot_date").over(nights).alias("night_after"),
    )
    own = Window.partitionBy("source", "ID").orderBy("snapshot_date")
    seen = join_dimension(listings, calendar, "snapshot_date", "inner").select(
        "*",
        F.lag("snapshot_date").over(own).alias("seen_before"),
        F.lag("ticker").over(own).alias("ticker_before"),
        F.lead("snapshot_date").over(own).alias("seen_after"),
    )
    stayed = F.col("seen_before").eqNullSafe(F.col("night_before"))
    none = F.lit(None).cast("string")

    def change(when, date: str, kind: str, old, new):
        row = F.struct(F.col(date).alias("snapshot_date"), F.lit(kind).alias("change"), old.alias("old_ticker"), new.alias("new_ticker"))
        return F.when(when, row)

    ticker, before = F.col("ticker"), F.col("ticker_before")
    found = F.array(
        change(F.col("night_before").isNotNull() & ~stayed, "snapshot_date", "added", none, ticker),
        change(F.col("night_before").isNotNull() & stayed & ~ticker.eqNullSafe(before), "snapshot_date", "reticker", before, ticker),
        change(~F.col("seen_after").eqNullSafe(F.col("night_after")), "night_after", "removed", ticker, none),
    )
    rows = seen.select("source", "ID", F.explode(F.array_compact(found)).alias("c"))
    return rows.select("c.snapshot_date", "source", "ID", "c.change", "c.old_ticker", "c.new_ticker")


def removed_listings(snapshots: DataFrame, universe: DataFrame) -> DataFrame:
    """Listings of past ``snapshots`` whose ID is no longer in ``universe``, in its columns; one row per ID.

    The latest entry of an ID gives its ticker, which may be NULL or may by
    now belong to another ID.
    """
    last = snapshots.groupBy("ID").agg(F.max(F.struct("snapshot_date", "entry_id", "Symbol")).alias("entry"))
    gone = last.join(universe.select("ID").distinct(), "ID", "left_anti")
    return gone.select(
        F.col("ID").cast("bigint").alias("ID"), normalise_ticker(F.col("entry.Symbol")).alias("ticker"),
        F.lit(None).cast("string").alias("Desc"), F.lit(REMOVED).alias("source"))


def attach_symbol_id(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Stamp bars with the universe ID of their ticker.

    Bars of tickers outside the universe are left out; a ticker under two
    IDs gives one row per ID.  Adds ``SymbolID`` and ``source``; ``source``
    with ``SymbolID`` identifies the series (one universe row).
    """
    listings = universe.where(F.col("ticker").isNotNull()).select(
        F.col("ticker").alias("Symbol"), F.col("ID").alias("SymbolID"), "source"
    )
    return join_dimension(bars, listings, "Symbol", "inner")
