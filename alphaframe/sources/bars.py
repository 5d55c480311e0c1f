"""Landed vendor bars: normalisation and the latest-delivery merge.

A vendor download ("load") delivers one window of dates for a few tickers. The
same ticker and date recur across loads, often restated. The merged bar table
holds, per (ticker, date), the row of the most recent delivery: greatest
``loaded_at``, then greatest ``load_id``, then greatest raw ticker text.

The merge is one hash-partitioned aggregation on (ticker, date) with a
map-side partial step, so a hot ticker (the benchmark is in every load) is
spread over its dates and pre-reduced before the shuffle. Because the winner is
a maximum, the merge is associative, commutative and idempotent: merging loads
in any grouping and order, or re-merging a result, gives the same table. The
stored table keeps the winning raw ticker text (``source_ticker``) so later
upserts can still break ties exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alphaframe.functions.columns import nan_to_null, normalized_ticker
from alphaframe.schema import BAR_COLUMNS, MERGED_BAR_COLUMNS, PRICE_COLUMNS
from alphaframe.sources.tables import read_table

# What decides between deliveries of a bar; rows equal in these are copies.
_WINNER_KEYS = ["loaded_at", "load_id", "source_ticker"]


def read_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_bars")


def normalize_price_bars(raw: DataFrame) -> DataFrame:
    """Trim and upper-case tickers (keeping the raw text), NaN prices to NULL."""
    return raw.select(
        normalized_ticker("ticker").alias("ticker"),
        F.col("ticker").alias("source_ticker"),
        "date",
        *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS],
        "volume", "load_id", "loaded_at",
    )


def merge_normalized_bars(bars: DataFrame, columns: Sequence[str] = BAR_COLUMNS) -> DataFrame:
    """Latest delivery per (ticker, date) over normalised rows or merged tables.

    Only the bar columns named in ``columns`` are read and moved.

    Accepts any union of normalised raw rows and earlier merge results, since
    both carry ``source_ticker``. Output keeps ``source_ticker``.
    """
    winner = F.max(F.struct(*_WINNER_KEYS, *columns)).alias("w")
    merged = bars.groupBy("ticker", "date").agg(winner)
    return merged.select("ticker", "date", *[F.col(f"w.{c}").alias(c) for c in
                                            [*columns, "load_id", "loaded_at", "source_ticker"]])


def merge_bar_loads(raw: DataFrame) -> DataFrame:
    """The merged bar table from raw landed rows (public columns only)."""
    return merge_normalized_bars(normalize_price_bars(raw)).select(*MERGED_BAR_COLUMNS)


def merged_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged bars of a data folder: ticker, date, prices, volume, load id and time."""
    return merge_bar_loads(read_price_bars(spark, data_dir))


def daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged daily closes of a data folder; the scan reads no other price."""
    raw = normalize_price_bars(read_price_bars(spark, data_dir))
    return merge_normalized_bars(raw, ["close"]).select("ticker", "date", "close")


def daily_bars(merged: DataFrame) -> DataFrame:
    """The per-ticker daily series used by the indicators (no load columns)."""
    return merged.select("ticker", "date", *BAR_COLUMNS)


def upsert_bar_loads(existing: DataFrame | None, new_raw: DataFrame) -> DataFrame:
    """Merge new raw loads into an existing stored merge result.

    ``existing`` must carry ``source_ticker`` (as written by
    :func:`write_merged_bars`). Re-applying the same loads changes nothing.
    """
    fresh = normalize_price_bars(new_raw)
    if existing is None:
        return merge_normalized_bars(fresh)
    cols = ["ticker", "date", "source_ticker", *BAR_COLUMNS, "load_id", "loaded_at"]
    return merge_normalized_bars(existing.select(*cols).unionByName(fresh.select(*cols)))


def write_merged_bars(merged_with_source: DataFrame, path: str) -> None:
    """Write (or replace tickers of) the stored merged table, partitioned by ticker.

    Dynamic partition overwrite replaces only the tickers present in the data,
    so a re-run after a stop rewrites the same partitions with the same rows.
    """
    (merged_with_source.repartition("ticker")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("ticker")
     .parquet(path))


def read_merged_bars(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored merged table written by :func:`write_merged_bars`."""
    df = spark.read.option("basePath", path).parquet(path)
    return df.select("ticker", "date", "source_ticker", *BAR_COLUMNS, "load_id", "loaded_at")


def complete_bars(merged: DataFrame) -> DataFrame:
    """Merged bars whose close, high, low, open and volume are all present."""
    cond = None
    for c in BAR_COLUMNS:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return merged.where(cond)
