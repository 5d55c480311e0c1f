"""Tables kept by ticker, whose tickers are replaced whole or not at all.

Replaced rows go to a new folder, and one small file in the table's log then says which tickers
that folder now holds. Readers take each ticker from the folder named last, so a run that stops
anywhere before its log entry leaves the table as it was, and nothing that readers use is ever
deleted or overwritten. One job at a time may write to a table.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alphaframe.plans.sizing import broadcast_if_small

LOG_SCHEMA = "ticker string, version long, folder string"
#: Most tickers whose current folders are sent to every executor.
MAX_BROADCAST_TICKERS = 1_000_000


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Every entry of the table's log; none where the table was never written."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{path}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def replace_tickers(rows: DataFrame, path: str, tickers: DataFrame | None = None, gathered: bool = False) -> None:
    """Make ``rows`` the only rows of their tickers, and leave all other tickers as they are.

    ``tickers`` names the tickers to replace where some of them have no rows any more. ``gathered``
    says that each ticker's rows lie in one partition already, as they do after a grouped pass by
    ticker; they are then written from there, without another shuffle.
    """
    spark, folder = rows.sparkSession, uuid.uuid4().hex
    version = (read_log(spark, path).agg(F.max("version")).first()[0] or 0) + 1
    # The folder gets its name from a column, so that readers see it and can skip old folders.
    placed = rows if gathered else rows.repartition("ticker")
    (placed.withColumn("folder", F.lit(folder)).sortWithinPartitions("ticker", "date")
     .write.mode("append").partitionBy("folder", "ticker").parquet(f"{path}/rows"))
    replaced = tickers if tickers is not None else spark.read.schema("folder string, ticker string").parquet(
        f"{path}/rows").where(F.col("folder") == folder)
    (replaced.select("ticker").distinct().select("ticker", F.lit(version).cast("long").alias("version"),
                                                 F.lit(folder).alias("folder"))
     .coalesce(1).write.mode("append").parquet(f"{path}/log"))


def read_tickers(spark: SparkSession, path: str, schema: T.StructType, only: DataFrame | None = None) -> DataFrame:
    """The table's current rows; with ``only``, those of the tickers it names.

    The log decides which folders are read, so replaced rows and other tickers are never scanned.
    """
    log = read_log(spark, path)
    if only is not None:
        log = log.join(only.select("ticker").distinct(), "ticker", "left_semi")
    current = log.groupBy("ticker").agg(F.max_by("folder", "version").alias("folder"))
    if log.isEmpty():
        return spark.createDataFrame([], schema)
    stored = T.StructType([f for f in schema.fields if f.name != "ticker"]).add("folder", "string").add("ticker", "string")
    rows = spark.read.schema(stored).parquet(f"{path}/rows")
    return rows.join(broadcast_if_small(current, MAX_BROADCAST_TICKERS), ["folder", "ticker"]).select(*schema.fieldNames())
