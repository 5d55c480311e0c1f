"""Data-quality reports over landed and merged bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaframe.sources.bars import complete_bars, normalize_price_bars
from alphaframe.schema import BAR_COLUMNS, PRICE_COLUMNS


def bar_quality_report(raw: DataFrame) -> DataFrame:
    """Per ticker counts over every landed row, before merging.

    Distinct counts are planned by Spark as an expand + two-level aggregation,
    so a ticker that holds a large share of all rows is still pre-aggregated
    on the map side rather than funnelled into one task.
    """
    bars = normalize_price_bars(raw)
    whole_row = F.struct("load_id", "ticker", "date", *BAR_COLUMNS, "loaded_at")
    return bars.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct(whole_row).alias("distinct_rows"),
        F.count_distinct("load_id").alias("loads"),
        F.count_distinct("date").alias("dates"),
        F.count_if(F.col("close").isNull()).alias("null_close"),
        F.count_if(F.col("close") == 0).alias("zero_close"),
        F.count_if(F.col("volume").isNull()).alias("null_volume"),
        F.count_if(F.col("high") < F.col("low")).alias("high_below_low"),
    )


def restated_bars(raw: DataFrame) -> DataFrame:
    """Bars whose close differs between deliveries, with the value that won.

    One aggregation on (ticker, date) yields the distinct closes, their range
    and the latest delivery's close together.
    """
    bars = normalize_price_bars(raw)
    latest = F.max(F.struct("loaded_at", "load_id", "source_ticker", "close"))
    per_bar = bars.groupBy("ticker", "date").agg(
        F.count_distinct("close").alias("versions"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
        latest.alias("w"),
    )
    return (per_bar.where(F.col("versions") >= 2)
            .select("ticker", "date", "versions", "min_close", "max_close",
                    F.col("w.close").alias("latest_close")))


def bar_coverage(merged: DataFrame) -> DataFrame:
    """Per ticker: first and last merged date, merged rows, complete rows."""
    complete = None
    for c in BAR_COLUMNS:
        complete = F.col(c).isNotNull() if complete is None else complete & F.col(c).isNotNull()
    return merged.groupBy("ticker").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("bars"),
        F.count_if(complete).alias("complete_bars"),
    )


def invalid_bar_reason() -> F.Column:
    return (F.when(F.col("close") <= 0, F.lit("nonpositive_close"))
            .when(F.col("high") < F.col("low"), F.lit("high_below_low")))


def split_valid_bars(merged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Complete merged bars split into (valid, quarantined with a reason)."""
    tagged = complete_bars(merged).withColumn("reason", invalid_bar_reason())
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return valid, bad


def invalid_bars(merged: DataFrame) -> DataFrame:
    """Complete merged bars whose values cannot be real prices, with the reason."""
    _, bad = split_valid_bars(merged)
    return bad.select("ticker", "date", "close", "high", "low", "reason")


def write_quarantine(merged: DataFrame, valid_path: str, quarantine_path: str) -> None:
    """Write valid complete bars and quarantined bars to separate tables."""
    valid, bad = split_valid_bars(merged)
    valid.write.mode("overwrite").parquet(valid_path)
    bad.write.mode("overwrite").parquet(quarantine_path)


def drop_incomplete_bars(merged: DataFrame) -> DataFrame:
    """Merged bars with any missing price or volume removed; nothing else checked."""
    return complete_bars(merged).select("ticker", "date", *PRICE_COLUMNS, "volume")


def reconcile_files(landed: DataFrame, merged: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Per ticker, how the bars of landed vendor files compare with the merged table.

    ``missing`` counts file rows without a merged bar; ``different`` those whose close differs by
    more than ``tolerance`` of the merged one, or is null on one side only. Merged bars that no
    file has don't count.
    """
    rows = landed.select("ticker", "date", F.col("close").alias("file_close")).join(
        merged.select("ticker", "date", "close", F.lit(True).alias("found")), ["ticker", "date"], "left")
    far = (F.col("file_close") != F.col("close")) & (
        F.abs(F.col("file_close") - F.col("close")) > tolerance * F.abs("close"))
    different = F.col("found").isNotNull() & F.coalesce(far, F.col("file_close").isNull() != F.col("close").isNull())
    return rows.withColumn("different", different).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("file_bars"), F.count_if(F.col("found").isNull()).alias("missing"),
        F.count_if("different").alias("different"), F.min(F.when(F.col("different"), F.col("date"))).alias("first_different"),
        F.max(F.when(F.col("different"), F.col("date"))).alias("last_different"))
