"""One continuous close series per ticker out of downloads with different adjustments.

A vendor restates all earlier closes after a split or dividend, so the closes of two downloads
can't be compared. Within one download they can: each day's return is taken from the latest
download that has both days, and the returns are chained back from the last close.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alphaframe.functions.columns import normalized_ticker
from alphaframe.plans.sizing import partitions_for

#: What tells deliveries apart, and decides which is the latest.
_DELIVERY = ["loaded_at", "load_id", "source_ticker"]


def adjusted_history(raw: DataFrame) -> DataFrame:
    """ticker, date, close, daily_return, linked and adjusted_close from landed bars.

    ``linked`` tells whether one delivery has closes on this and the ticker's previous date;
    without one, the return is that of the latest closes. Closes that are null, not finite or not
    above 0 don't count. A ticker's first row has neither a return nor ``linked``.

    The number of partitions follows the number of landed bars, so a task sorts no more of them
    when there are more.
    """
    parts = partitions_for(raw)
    rows = raw.select(normalized_ticker("ticker").alias("ticker"), F.col("ticker").alias("source_ticker"),
                      "date", "close", "load_id", "loaded_at").where((F.col("close") > 0) & (F.col("close") < float("inf")))
    # One shuffle and one sort by delivery serve both the removal of copies and the step to the date before.
    copies = Window.partitionBy(*_DELIVERY, "date").orderBy(F.desc("close"))
    once = rows.repartition(parts, *_DELIVERY).withColumn("copy", F.row_number().over(copies)).where("copy = 1").drop("copy")
    own = Window.partitionBy(*_DELIVERY).orderBy("date")
    steps = once.withColumn("before", F.lag("date").over(own)).withColumn("growth", F.col("close") / F.lag("close").over(own))
    # No delivery's date before is later than the ticker's, so the latest one is the only that can be it.
    step = F.when(F.col("before").isNotNull(), F.struct("before", *_DELIVERY, "growth"))
    days = steps.repartition(parts, "ticker", "date").groupBy("ticker", "date").agg(
        F.max(F.struct(*_DELIVERY, "close")).alias("latest"), F.max(step).alias("step"))

    series, back = Window.partitionBy("ticker").orderBy("date"), Window.partitionBy("ticker").orderBy(F.desc("date"))
    previous = F.lag("date").over(series)
    days = days.select("ticker", "date", F.col("latest.close").alias("close"), "step").repartition(parts, "ticker").withColumn(
        "linked", F.when(previous.isNotNull(), F.coalesce(F.col("step.before") == previous, F.lit(False)))).withColumn(
        "growth", F.when(F.col("linked"), F.col("step.growth")).otherwise(F.col("close") / F.lag("close").over(series)))
    later = days.withColumn("next_growth", F.coalesce(F.lag("growth").over(back), F.lit(1.0)))
    since = F.product("next_growth").over(back.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return later.select("ticker", "date", "close", (F.col("growth") - 1).alias("daily_return"), "linked",
                        (F.first("close").over(back) / since).alias("adjusted_close"))
