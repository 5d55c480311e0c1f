"""What predictions would have earned: holding the picked stocks for some days at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rolling_backtest(scored: DataFrame, hold_days: int = 21) -> DataFrame:
    """Trade on every ``hold_days``-th date; returns and capitals of three ways to invest, by trade date.

    ``scored`` has date, prediction, forward_return and rfr_21d. The strategy holds the stocks
    predicted 1 in equal weights, or earns the date's rate when there are none; the market holds
    all stocks; cash earns the rate. Capitals start at 1, without trading costs. Rows are summed
    up by date first, so the ordered windows hold one row for each day of the calendar.
    """
    picked = F.col("prediction") == 1
    days = scored.groupBy("date").agg(
        F.count(F.lit(1)).alias("stocks"), F.count_if(picked).alias("picks"),
        F.avg(F.when(picked, F.col("forward_return"))).alias("picked_return"),
        F.avg("forward_return").alias("market_return"), F.max("rfr_21d").alias("rfr_21d"))
    order = Window.orderBy("date")
    trades = days.withColumn("number", F.row_number().over(order) - 1).where(F.col("number") % hold_days == 0)
    returns = trades.select("date", "stocks", "picks", F.coalesce("picked_return", "rfr_21d").alias("strategy_return"),
                            "market_return", "rfr_21d")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    return returns.select("*", *[F.product(1 + F.col(gain)).over(upto).alias(capital) for gain, capital in (
        ("strategy_return", "capital"), ("market_return", "market_capital"), ("rfr_21d", "cash_capital"))])
