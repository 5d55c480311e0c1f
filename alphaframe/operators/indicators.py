"""Rolling technical indicators over each ticker's daily series.

All windows are row-count windows over ``Window.partitionBy(key).orderBy(time)``,
so rows with missing values still count as rows. A rolling value is only
emitted when every row of its frame holds a value (a full window); partial
frames give NULL. Ratios never produce infinities: a zero denominator gives
NULL.

Every window here shares one partitioning and ordering, so Spark evaluates them
with one shuffle on the key and one sort, inside whole-stage code generation.
A ticker's series is bounded by the trading calendar, which keeps each window
partition small however many tickers there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from alphaframe.functions.columns import full_window, positive_log, ratio


def series_window(key: str = "ticker", time: str = "date") -> WindowSpec:
    return Window.partitionBy(key).orderBy(time)


def _frame(n: int, key: str, time: str) -> WindowSpec:
    return series_window(key, time).rowsBetween(-(n - 1), 0)


def _lag(value: str, n: int, key: str, time: str) -> Column:
    return F.lag(value, n).over(series_window(key, time))


def simple_return(value: str, n: int, key: str = "ticker", time: str = "date") -> Column:
    """value / value n rows earlier - 1."""
    return ratio(F.col(value), _lag(value, n, key, time)) - 1.0


def log_return(value: str, n: int, key: str = "ticker", time: str = "date") -> Column:
    """ln(value / value n rows earlier); NULL unless the ratio is positive."""
    return positive_log(ratio(F.col(value), _lag(value, n, key, time)))


def momentum(value: str, n: int, key: str = "ticker", time: str = "date") -> Column:
    """value / value n rows earlier."""
    return ratio(F.col(value), _lag(value, n, key, time))


def rolling_mean(value: str, n: int, key: str = "ticker", time: str = "date") -> Column:
    f = _frame(n, key, time)
    return full_window(F.avg(value).over(f), F.count(value).over(f), n)


def rolling_stddev(value: str, n: int, sample: bool = True,
                   key: str = "ticker", time: str = "date") -> Column:
    f = _frame(n, key, time)
    agg = F.stddev_samp(value) if sample else F.stddev_pop(value)
    return full_window(agg.over(f), F.count(value).over(f), n)


def rolling_max(value: str, n: int, key: str = "ticker", time: str = "date") -> Column:
    f = _frame(n, key, time)
    return full_window(F.max(value).over(f), F.count(value).over(f), n)


def rolling_min(value: str, n: int, key: str = "ticker", time: str = "date") -> Column:
    f = _frame(n, key, time)
    return full_window(F.min(value).over(f), F.count(value).over(f), n)


def rolling_rank(value: str, n: int = 5, key: str = "ticker", time: str = "date") -> Column:
    """Rank of today's value among the last n, scaled to [0, 1].

    Counts the n - 1 earlier values that are <= today's, so an earlier equal
    value ranks below today's (a stable ordinal rank), divided by n - 1.
    """
    f = _frame(n, key, time)
    today = F.col(value)
    below = None
    for i in range(1, n):
        term = (_lag(value, i, key, time) <= today).cast("int")
        below = term if below is None else below + term
    return full_window(below / float(n - 1), F.count(value).over(f), n)


def add_simple_returns(df: DataFrame, periods: Sequence[int] = (1, 5, 21), value: str = "close",
                       key: str = "ticker", time: str = "date") -> DataFrame:
    return df.withColumns({f"return_{n}d": simple_return(value, n, key, time) for n in periods})


def add_log_returns(df: DataFrame, periods: Sequence[int] = (1, 5, 21), value: str = "close",
                    key: str = "ticker", time: str = "date") -> DataFrame:
    return df.withColumns({f"log_return_{n}d": log_return(value, n, key, time) for n in periods})


def add_momentum(df: DataFrame, periods: Sequence[int] = (5, 21), value: str = "close",
                 key: str = "ticker", time: str = "date") -> DataFrame:
    return df.withColumns({f"momentum_{n}d": momentum(value, n, key, time) for n in periods})


def add_volatility(df: DataFrame, periods: Sequence[int] = (5, 21), value: str = "close",
                   key: str = "ticker", time: str = "date") -> DataFrame:
    """Sample standard deviation of the one-row return over n rows (not annualised)."""
    tmp = "__return_1d"
    staged = df.withColumn(tmp, simple_return(value, 1, key, time))
    staged = staged.withColumns(
        {f"vol_{n}d": rolling_stddev(tmp, n, True, key, time) for n in periods})
    return staged.drop(tmp)


def add_rolling_rank(df: DataFrame, n: int = 5, value: str = "close",
                     key: str = "ticker", time: str = "date") -> DataFrame:
    return df.withColumn(f"rank_{n}d", rolling_rank(value, n, key, time))


def add_moving_averages(df: DataFrame, periods: Sequence[int] = (10, 21), value: str = "close",
                        key: str = "ticker", time: str = "date") -> DataFrame:
    return df.withColumns({f"ma_{n}": rolling_mean(value, n, key, time) for n in periods})


def add_price_over_ma(df: DataFrame, periods: Sequence[int] = (10,), value: str = "close",
                      key: str = "ticker", time: str = "date") -> DataFrame:
    return df.withColumns({f"price_over_ma{n}": ratio(F.col(value), rolling_mean(value, n, key, time))
                           for n in periods})


def add_price_to_range(df: DataFrame, n: int = 252, value: str = "close",
                       key: str = "ticker", time: str = "date") -> DataFrame:
    """Close over the highest and the lowest close of the last n rows ("52 weeks").

    A sliding frame re-aggregates every row of the frame for each row, which
    for n = 252 costs hundreds of steps per row. Instead the extremes are built
    by doubling: the extreme over 2k rows is the extreme of the k-row values
    today and k rows back, so log2(n) lag steps cover the frame, and the count
    of present values is a running count minus the running count n rows back.
    Every step reuses the ticker partitioning and date order: no extra shuffle
    or sort.
    """
    w = series_window(key, time)
    tmp = f"__{value}"
    out = df.withColumn(f"{tmp}_cum", F.count(value).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    out = out.withColumn(f"{tmp}_present",
                         F.col(f"{tmp}_cum") - F.coalesce(F.lag(f"{tmp}_cum", n).over(w), F.lit(0)))
    out = out.withColumns({f"{tmp}_hi": F.col(value), f"{tmp}_lo": F.col(value)})
    span = 1
    while span * 2 <= n:
        out = out.withColumns({
            f"{tmp}_hi": F.greatest(F.col(f"{tmp}_hi"), F.lag(f"{tmp}_hi", span).over(w)),
            f"{tmp}_lo": F.least(F.col(f"{tmp}_lo"), F.lag(f"{tmp}_lo", span).over(w)),
        })
        span *= 2
    if span < n:
        back = n - span
        out = out.withColumns({
            f"{tmp}_hi": F.greatest(F.col(f"{tmp}_hi"), F.lag(f"{tmp}_hi", back).over(w)),
            f"{tmp}_lo": F.least(F.col(f"{tmp}_lo"), F.lag(f"{tmp}_lo", back).over(w)),
        })
    full = F.col(f"{tmp}_present") == n
    out = out.withColumns({
        "price_52w_high": ratio(F.col(value), F.when(full, F.col(f"{tmp}_hi"))),
        "price_52w_low": ratio(F.col(value), F.when(full, F.col(f"{tmp}_lo"))),
    })
    return out.drop(f"{tmp}_cum", f"{tmp}_present", f"{tmp}_hi", f"{tmp}_lo")


def add_bollinger(df: DataFrame, n: int = 20, deviations: float = 2.0, value: str = "close",
                  key: str = "ticker", time: str = "date") -> DataFrame:
    """Mean +/- k population standard deviations, and the band width in price units."""
    mid = rolling_mean(value, n, key, time)
    sd = rolling_stddev(value, n, False, key, time)
    staged = df.withColumns({"bb_bbm": mid, "__bb_sd": sd})
    staged = staged.withColumns({
        "bb_bbh": F.col("bb_bbm") + deviations * F.col("__bb_sd"),
        "bb_bbl": F.col("bb_bbm") - deviations * F.col("__bb_sd"),
    })
    return staged.withColumn("bb_width", F.col("bb_bbh") - F.col("bb_bbl")).drop("__bb_sd")


def add_forward_return(df: DataFrame, days: int = 21, value: str = "close",
                       key: str = "ticker", time: str = "date") -> DataFrame:
    """value ``days`` rows later / value - 1; rows without it are dropped."""
    ahead = F.lead(value, days).over(series_window(key, time))
    out = df.withColumn("forward_return", ratio(ahead, F.col(value)) - 1.0)
    return out.where(F.col("forward_return").isNotNull())
