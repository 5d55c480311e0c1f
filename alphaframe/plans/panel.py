"""The modelling panel: labelled rows joined to the risk-free return.

The rate side holds at most one row per trading date over a fixed history, so
it is broadcast to the panel (behind a row-count check) and the panel is never
shuffled for the join. The panel's own date bounds are scalar subqueries that
Spark evaluates before the join, so no panel rows pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alphaframe.plans.features import labelled_table
from alphaframe.plans.sizing import broadcast_if_small, has_at_most
from alphaframe.session import scratch_path
from alphaframe.sources.bars import daily_bars, merged_bars
from alphaframe.sources.rates import read_rate_quotes, risk_free_rates

# First hold-out date of the default study.
DEFAULT_SPLIT_DATE = "2022-01-01"

# Upper bound on rate rows we broadcast: one row per calendar day for a century.
MAX_BROADCAST_DATES = 40_000


def panel_date_bounds(labelled: DataFrame) -> DataFrame:
    """Exactly one row: first and last labelled date and the number of rows."""
    return labelled.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                        F.count(F.lit(1)).alias("rows"))


def panel_rates(labelled: DataFrame, rates: DataFrame) -> DataFrame:
    """Rates with first_date <= date < last_date of the labelled panel.

    The last labelled date is excluded, as the rate lookup's end is exclusive.
    """
    first = labelled.select(F.min("date")).scalar()
    last = labelled.select(F.max("date")).scalar()
    return rates.where((F.col("date") >= first) & (F.col("date") < last))


def modelling_panel(labelled: DataFrame, rates: DataFrame) -> DataFrame:
    """Labelled rows with ``rfr_21d`` and ``target_class`` (1 when the forward
    return beats the rate strictly). Dates without a rate and the panel's last
    date are dropped; a missing rate is never carried from another date."""
    # Written once, so that later reads of the panel don't look for its date bounds again.
    window_rates = materialize(panel_rates(labelled, rates).select("date", "rfr_21d"))
    if has_at_most(rates, MAX_BROADCAST_DATES):
        window_rates = F.broadcast(window_rates)
    joined = labelled.join(window_rates, "date")
    target = (F.col("forward_return") > F.col("rfr_21d")).cast("int")
    return joined.withColumn("target_class", target).select(
        *labelled.columns, "rfr_21d", "target_class")


def sample_column(split_date: str = DEFAULT_SPLIT_DATE) -> F.Column:
    """'train' before the split date, 'test' on or after it."""
    return F.when(F.col("date") < F.lit(split_date).cast("date"), F.lit("train")).otherwise(F.lit("test"))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it from there.

    Cuts the lineage of an expensive intermediate that several steps reuse, so
    a lost executor costs a re-read rather than a recomputation of the features.
    Each step reads only the columns it names. Numbers hardly repeat, so no dictionary is built for
    them, which would take longer than all else about writing.
    """
    path = scratch_path(df.sparkSession, "panel")
    df.write.options(**{"parquet.enable.dictionary": "false", "parquet.enable.dictionary#ticker": "true",
                        "parquet.enable.dictionary#date": "true"}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def labelled_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled table (features + forward return) of a data folder,
    materialised once because the panel reads it several times (its date
    bounds, the rate join)."""
    return materialize(labelled_table(daily_bars(merged_bars(spark, data_dir))))


def rates_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk_free_rates(read_rate_quotes(spark, data_dir))


def panel_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling panel of a data folder."""
    return modelling_panel(labelled_from_dir(spark, data_dir), rates_from_dir(spark, data_dir))


def dates_without_rate(labelled: DataFrame, rates: DataFrame) -> DataFrame:
    """Labelled rows lost in the rate join, per date, with the reason.

    Works on the per-date row counts, which are bounded by the calendar.
    """
    per_date = labelled.groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
    last = labelled.select(F.max("date")).scalar()
    rate_dates = broadcast_if_small(rates.select("date", F.lit(True).alias("has_rate")),
                                    MAX_BROADCAST_DATES)
    joined = per_date.join(rate_dates, "date", "left")
    reason = (F.when(F.col("date") == last, F.lit("last_date"))
              .when(F.col("has_rate").isNull(), F.lit("no_rate")))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("date", "rows", "reason"))
