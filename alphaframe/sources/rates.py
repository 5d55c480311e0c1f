"""Treasury yield quotes: the merged quote series and the risk-free return.

Quotes can be corrected by a later delivery; per (symbol, date) the delivery
with the greatest ``loaded_at`` wins, including a NULL close. The table is one
fixed history (a few series over the trading calendar), so its merged form has
a bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alphaframe.functions.columns import compound_rate
from alphaframe.sources.tables import read_table

BILL_SYMBOL = "^IRX"


def read_rate_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rate_quotes")


def merge_rate_quotes(quotes: DataFrame) -> DataFrame:
    """One row per (symbol, date): the latest delivery's close and landing time.

    The winner is a maximum, so merging deliveries in any order, or merging a
    result again with more quotes, gives the same table.
    """
    latest = F.max(F.struct("loaded_at", "close")).alias("w")
    merged = quotes.groupBy("symbol", "date").agg(latest)
    return merged.select("symbol", "date", F.col("w.close").alias("close"),
                         F.col("w.loaded_at").alias("loaded_at"))


def risk_free_rates(quotes: DataFrame, symbol: str = BILL_SYMBOL, days: int = 21,
                    year: int = 252) -> DataFrame:
    """Per date: the bill yield ``irx`` (annual percent) and its ``days``-day
    compounded return ``rfr_21d`` = (1 + irx / 100 / year) ^ days - 1.

    Each day's quote is compounded on its own; dates whose latest quote has no
    close give no row. The symbol filter reaches the Parquet scan.
    """
    merged = merge_rate_quotes(quotes.where(F.col("symbol") == symbol))
    return (merged.where(F.col("close").isNotNull())
            .select("date", F.col("close").alias("irx"),
                    compound_rate(F.col("close"), days, year).alias("rfr_21d")))


def write_merged_rates(merged: DataFrame, path: str) -> None:
    """Write the merged quote table. Overwriting with the merge of the same
    quotes is idempotent; to add deliveries, merge the stored table with the
    new quotes (``merge_rate_quotes(stored.unionByName(new))``) first."""
    merged.write.mode("overwrite").partitionBy("symbol").parquet(path)
