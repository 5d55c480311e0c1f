"""Versioned tables: replaced tickers, stopped writes and empty ones. All rows are made up."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alphaframe.sources import versioned

SCHEMA = T.StructType().add("ticker", "string").add("date", "date").add("close", "double")
DAY = datetime.date(2024, 1, 2)


def rows(spark, *found):
    return spark.createDataFrame([(t, DAY, c) for t, c in found], SCHEMA)


def stored(spark, path, **only):
    return sorted((r["ticker"], r["close"]) for r in versioned.read_tickers(spark, path, SCHEMA, **only).collect())


def test_only_named_tickers_are_replaced(spark, tmp_path):
    path = str(tmp_path / "table")
    assert stored(spark, path) == []
    versioned.replace_tickers(rows(spark, ("007", 1.0), ("B_R:K+1 %", 2.0), ("C", 3.0)), path)
    versioned.replace_tickers(rows(spark, ("007", 4.0), ("007", 5.0)), path)
    assert stored(spark, path) == [("007", 4.0), ("007", 5.0), ("B_R:K+1 %", 2.0), ("C", 3.0)]
    gone = rows(spark, ("C", 0.0), ("007", 0.0)).select("ticker")
    versioned.replace_tickers(rows(spark, ("007", 6.0)), path, tickers=gone)
    assert stored(spark, path) == [("007", 6.0), ("B_R:K+1 %", 2.0)]
    assert stored(spark, path, only=rows(spark, ("007", 0.0), ("X", 0.0))) == [("007", 6.0)]


def test_a_write_that_stops_leaves_the_old_rows(spark, tmp_path):
    path = str(tmp_path / "table")
    versioned.replace_tickers(rows(spark, ("A", 1.0), ("B", 2.0)), path)
    # Ticker A's rows can be written, those of B stop the job.
    stops = rows(spark, ("A", 7.0), ("B", 8.0)).withColumn("close", F.when(F.col("ticker") == "A", F.col("close")).otherwise(
        F.raise_error(F.lit("stopped")).cast("double")))
    with pytest.raises(Exception, match="stopped"):
        versioned.replace_tickers(stops, path)
    assert stored(spark, path) == [("A", 1.0), ("B", 2.0)]
    # Rows that are whole, but that no log entry names yet, don't count either.
    rows(spark, ("A", 9.0)).withColumn("folder", F.lit("unfinished")).write.mode("append").partitionBy(
        "folder", "ticker").parquet(f"{path}/rows")
    assert stored(spark, path) == [("A", 1.0), ("B", 2.0)]
    versioned.replace_tickers(rows(spark, ("A", 7.0), ("B", 8.0)), path)
    assert stored(spark, path) == [("A", 7.0), ("B", 8.0)]


def test_gathered_tickers_are_written_where_they_lie(spark, tmp_path):
    path = str(tmp_path / "table")
    placed = rows(spark, *((f"T{i}", float(i)) for i in range(12))).repartition(3, "ticker")
    placed = placed.withColumn("close", F.spark_partition_id().cast("double"))
    versioned.replace_tickers(placed, path, gathered=True)
    files = spark.read.parquet(f"{path}/rows").select("close", F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1).cast("double"))
    assert files.count() == 12 and all(partition == task for partition, task in files.collect())
