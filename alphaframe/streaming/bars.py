"""Keeping the merged bar, feature and label tables current as downloads land.

Landed rows are read as a stream (``readStream`` over the landing folder) and
each micro-batch is upserted with ``foreachBatch``:

1. the batch is normalised and merged on its own (latest delivery per
   ticker and date);
2. the stored merged rows of the tickers in the batch are read back, merged with the batch and
   written as a new version of those tickers (see ``sources.versioned``);
3. optionally the feature and label tables are recomputed for those tickers
   over their whole merged series (recursive averages reach every later row)
   and replaced in the same way.

Every step is a pure function of the stored table and the batch, and the merge
is idempotent, so a batch replayed after a stop gives the same rows. A stop inside a write
leaves the last version in place. Progress lives in the stream's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alphaframe.functions.columns import utc_day
from alphaframe.plans.features import feature_table, labelled_table
from alphaframe.schema import BAR_COLUMNS, PRICE_BARS_SCHEMA
from alphaframe.sources.bars import merge_normalized_bars, normalize_price_bars
from alphaframe.sources.versioned import read_tickers, replace_tickers

MERGED_STORE_COLUMNS = ["ticker", "date", "source_ticker", *BAR_COLUMNS, "load_id", "loaded_at"]


def merged_store_schema() -> T.StructType:
    by_name = {f.name: f for f in PRICE_BARS_SCHEMA.fields}
    fields = [T.StructField("ticker", T.StringType()), T.StructField("date", T.DateType()),
              T.StructField("source_ticker", T.StringType())]
    fields += [by_name[c] for c in BAR_COLUMNS + ["load_id", "loaded_at"]]
    return T.StructType(fields)


def read_price_bar_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                          glob: str | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Landed price-bar Parquet files as a stream, with the landing schema."""
    reader = spark.readStream.schema(PRICE_BARS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def read_store(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Current rows of a table kept by the stream."""
    return read_tickers(spark, path, schema)


class BarTableMaintainer:
    """``foreachBatch`` handler that upserts landed rows into the stored tables."""

    def __init__(self, merged_path: str, features_path: str | None = None,
                 labels_path: str | None = None):
        self.merged_path = merged_path
        self.features_path = features_path
        self.labels_path = labels_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = merge_normalized_bars(normalize_price_bars(batch)).select(*MERGED_STORE_COLUMNS)
        fresh = fresh.checkpoint(eager=True)
        tickers = fresh.select("ticker").distinct().checkpoint(eager=True)
        stored = read_tickers(spark, self.merged_path, merged_store_schema(), only=tickers)
        combined = merge_normalized_bars(stored.unionByName(fresh)).select(*MERGED_STORE_COLUMNS)
        combined = combined.checkpoint(eager=True)
        replace_tickers(combined, self.merged_path, tickers)
        bars = combined.select("ticker", "date", *BAR_COLUMNS)
        if self.features_path:
            replace_tickers(feature_table(bars), self.features_path, tickers, gathered=True)
        if self.labels_path:
            replace_tickers(labelled_table(bars), self.labels_path, tickers, gathered=True)


def run_bar_stream(spark: SparkSession, source: DataFrame, checkpoint_path: str,
                   maintainer: BarTableMaintainer):
    """Run the upsert stream until the landed files are processed (available-now)."""
    query = (source.writeStream.foreachBatch(maintainer)
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def latest_close(merged: DataFrame) -> DataFrame:
    """Per ticker: the latest merged bar with a close, its close and landing time."""
    latest = F.max(F.struct("date", "close", "loaded_at")).alias("w")
    return (merged.where(F.col("close").isNotNull()).groupBy("ticker").agg(latest)
            .select("ticker", F.col("w.date").alias("date"), F.col("w.close").alias("close"),
                    F.col("w.loaded_at").alias("loaded_at")))


class LoadActivityRecorder:
    """``foreachBatch`` handler storing each batch's partial counts per landing day.

    Per batch it keeps the distinct (day, load) and (day, ticker) pairs and
    the row count per day, in folders keyed by batch id, so a replayed batch
    overwrites its own partials. Daily figures are aggregated from the
    partials on read; late rows simply add partials to their day.
    """

    def __init__(self, store_path: str):
        self.store_path = store_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(utc_day("loaded_at").alias("day"), "load_id",
                            F.upper(F.trim("ticker")).alias("ticker"))
        loads = rows.select("day", F.lit("load").alias("kind"),
                            F.col("load_id").cast("string").alias("key"), F.lit(0).cast("bigint").alias("n"))
        tickers = rows.select("day", F.lit("ticker").alias("kind"), F.col("ticker").alias("key"),
                              F.lit(0).cast("bigint").alias("n"))
        keys = loads.unionByName(tickers).distinct()
        counts = rows.groupBy("day").agg(F.count(F.lit(1)).alias("n")).select(
            "day", F.lit("rows").alias("kind"), F.lit(None).cast("string").alias("key"), "n")
        out = keys.unionByName(counts).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.store_path))


def load_activity(spark: SparkSession, store_path: str) -> DataFrame:
    """Daily loads, rows and tickers from the stored partials."""
    parts = spark.read.schema("day date, kind string, key string, n bigint, batch_id bigint") \
        .parquet(store_path)
    return parts.groupBy("day").agg(
        F.count_distinct(F.when(F.col("kind") == "load", F.col("key"))).alias("loads"),
        F.coalesce(F.sum(F.when(F.col("kind") == "rows", F.col("n"))), F.lit(0)).cast("bigint").alias("rows"),
        F.count_distinct(F.when(F.col("kind") == "ticker", F.col("key"))).alias("tickers"))
