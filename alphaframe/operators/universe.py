"""Study universes: ticker lists with a date window, applied to panel tables.

A universe's members are a small table (studies x list entries). Joining it to
a per-ticker table is an equi-join on ticker plus a date-range filter; a
ticker's series is bounded by the calendar, so even a ticker listed in many
studies yields at most one row per study and date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alphaframe.functions.columns import normalized_ticker
from alphaframe.plans.sizing import has_at_most
from alphaframe.sources.tables import read_table

# Broadcast the member list only below this many entries.
MAX_BROADCAST_MEMBERS = 1_000_000


def read_universes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "universes")


def universe_members(universes: DataFrame) -> DataFrame:
    """One row per (universe_id, ticker): entries trimmed, upper-cased, counted once."""
    exploded = universes.select("universe_id", "start_date", "end_date", "split_date",
                                F.explode("tickers").alias("entry"))
    return (exploded.select("universe_id", normalized_ticker("entry").alias("ticker"),
                            "start_date", "end_date", "split_date")
            .dropDuplicates(["universe_id", "ticker"]))


def _members_for_join(members: DataFrame) -> DataFrame:
    return F.broadcast(members) if has_at_most(members, MAX_BROADCAST_MEMBERS) else members


def rows_in_universes(table: DataFrame, members: DataFrame) -> DataFrame:
    """Rows of a (ticker, date, ...) table that fall in a universe's list and
    window, tagged with universe_id (a row can belong to several universes)."""
    m = _members_for_join(members.select("universe_id", "ticker", "start_date", "end_date"))
    joined = table.join(m, "ticker")
    return (joined.where((F.col("date") >= F.col("start_date")) & (F.col("date") < F.col("end_date")))
            .drop("start_date", "end_date"))


def universe_date_bounds(universes: DataFrame, merged: DataFrame) -> DataFrame:
    """Per universe: listed entries, entries found with bars in the window, the
    counted bars and their first and last date (NULL when none)."""
    members = universe_members(universes)
    listed = members.groupBy("universe_id").agg(F.count(F.lit(1)).alias("listed"))
    hits = rows_in_universes(merged.select("ticker", "date"), members)
    found = hits.groupBy("universe_id").agg(
        F.count_distinct("ticker").alias("found"),
        F.count(F.lit(1)).alias("bars"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    base = universes.select("universe_id").join(listed, "universe_id", "left")
    out = base.join(found, "universe_id", "left")
    return out.select(
        "universe_id",
        F.coalesce("listed", F.lit(0)).cast("bigint").alias("listed"),
        F.coalesce("found", F.lit(0)).cast("bigint").alias("found"),
        F.coalesce("bars", F.lit(0)).cast("bigint").alias("bars"),
        "first_date", "last_date")


def universe_hit_rates(universes: DataFrame, joined_returns: DataFrame) -> DataFrame:
    """Per universe: tickers found, rows, hits (forward return > rate) and hit rate."""
    members = universe_members(universes)
    rows = rows_in_universes(joined_returns, members)
    agg = rows.groupBy("universe_id").agg(
        F.count_distinct("ticker").alias("tickers_found"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("forward_return") > F.col("rfr_21d")).alias("hits"))
    out = universes.select("universe_id").join(agg, "universe_id", "left")
    return out.select(
        "universe_id",
        F.coalesce("tickers_found", F.lit(0)).cast("bigint").alias("tickers_found"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
        F.try_divide(F.col("hits").cast("double"), F.col("rows").cast("double")).alias("hit_rate"))
