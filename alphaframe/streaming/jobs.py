"""Streaming jobs over a data folder's landed price bars.

Each job streams the landed ``price_bars`` files through an upsert handler,
with its progress checkpointed under the session's shared folder, and returns
the maintained table once the landed files are processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from alphaframe.schema import LABELLED_TABLE_COLUMNS, MERGED_BAR_COLUMNS, labelled_schema
from alphaframe.session import scratch_path
from alphaframe.streaming.bars import (
    BarTableMaintainer,
    LoadActivityRecorder,
    latest_close,
    load_activity,
    merged_store_schema,
    read_price_bar_stream,
    read_store,
    run_bar_stream,
)

#: A pattern that only ``price_bars.parquet`` matches. Given as one, it may be a file or a folder of files.
PRICE_BARS = "price_bars.parque[t]"


def _source(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_price_bar_stream(spark, f"{data_dir.rstrip('/')}/{PRICE_BARS}", max_bytes_per_trigger=1 << 30)


def _maintain(spark: SparkSession, data_dir: str, features: bool = False,
              labels: bool = False) -> dict[str, str]:
    paths = {"merged": scratch_path(spark, "stream-merged")}
    if features:
        paths["features"] = scratch_path(spark, "stream-features")
    if labels:
        paths["labels"] = scratch_path(spark, "stream-labels")
    maintainer = BarTableMaintainer(paths["merged"], paths.get("features"), paths.get("labels"))
    run_bar_stream(spark, _source(spark, data_dir), scratch_path(spark, "stream-checkpoint"), maintainer)
    return paths


def stream_merge_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged bar table kept current by the stream."""
    paths = _maintain(spark, data_dir)
    return read_store(spark, paths["merged"], merged_store_schema()).select(*MERGED_BAR_COLUMNS)


def stream_latest_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest known close per ticker from the stream-maintained merged table."""
    paths = _maintain(spark, data_dir)
    return latest_close(read_store(spark, paths["merged"], merged_store_schema()))


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table kept current by the stream."""
    paths = _maintain(spark, data_dir, features=True)
    schema = T.StructType([f for f in labelled_schema().fields if f.name != "forward_return"])
    return read_store(spark, paths["features"], schema)


def stream_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled table kept current by the stream."""
    paths = _maintain(spark, data_dir, labels=True)
    return read_store(spark, paths["labels"], labelled_schema()).select(*LABELLED_TABLE_COLUMNS)


def stream_load_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts of landed downloads, rows and tickers by landing day (UTC)."""
    store = scratch_path(spark, "stream-activity")
    query = (_source(spark, data_dir).writeStream.foreachBatch(LoadActivityRecorder(store))
             .option("checkpointLocation", scratch_path(spark, "stream-checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return load_activity(spark, store)
