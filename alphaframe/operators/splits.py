"""Chronological positions, date splits and expanding-window folds.

A global row number over an unpartitioned window would pull every row into one
task. Instead rows are counted per date (a table bounded by the calendar), the
running offset of each date is computed on that small table, broadcast, and
added to the row's rank within its date. The result equals a global
``ORDER BY date, ticker`` numbering.
"""

from __future__ import annotations

from bisect import bisect_right
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alphaframe.plans.sizing import has_at_most

MAX_BROADCAST_DATES = 40_000


def chronological_positions(df: DataFrame, time: str = "date", key: str = "ticker") -> DataFrame:
    """Add ``position`` (0-based index in ``time``, ``key`` byte order) and
    ``n_rows`` (the total row count) to every row."""
    per_date = df.groupBy(time).agg(F.count(F.lit(1)).alias("__rows"))
    # The per-date table has one row per trading day, so a single ordered
    # window over it is small.
    running = Window.orderBy(time).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_date.select(
        time,
        F.coalesce(F.sum("__rows").over(running), F.lit(0)).alias("__offset"),
        F.sum("__rows").over(Window.partitionBy()).alias("n_rows"),
    )
    if has_at_most(per_date, MAX_BROADCAST_DATES):
        offsets = F.broadcast(offsets)
    within = F.row_number().over(Window.partitionBy(time).orderBy(key)) - 1
    return (df.join(offsets, time)
            .withColumn("position", (F.col("__offset") + within).cast("bigint"))
            .drop("__offset"))


def fold_of(position: F.Column, n_rows: F.Column, n_splits: int = 5) -> F.Column:
    """Expanding-window fold of a 0-based position among n rows.

    With t = n div (n_splits + 1) and s = n - n_splits * t: fold 0 for p < s,
    else 1 + (p - s) div t. Fold i validates on its rows and trains on all
    earlier positions.
    """
    t = F.floor(n_rows / (n_splits + 1))
    s = n_rows - n_splits * t
    fold = F.when(position < s, F.lit(0)).otherwise(1 + F.floor((position - s) / t))
    guarded = F.when(n_rows < n_splits + 1,
                     F.raise_error(F.lit(f"time-series folds need at least {n_splits + 1} training rows")))
    return F.coalesce(guarded.cast("int"), fold.cast("int"))


def time_series_folds(train: DataFrame, n_splits: int = 5) -> DataFrame:
    """Training rows with ``position`` and ``fold`` (0 = only ever trained on).

    Fewer than ``n_splits`` + 1 rows are an error, and so are none at all.
    """
    if train.isEmpty():
        raise ValueError(f"time-series folds need at least {n_splits + 1} training rows")
    pos = chronological_positions(train)
    return pos.withColumn("fold", fold_of(F.col("position"), F.col("n_rows"), n_splits)).drop("n_rows")


def with_folds(train: DataFrame, n_splits: int = 5) -> DataFrame:
    """``train`` with the ``fold`` that :func:`time_series_folds` gives, but no positions, so that no row moves.

    A fold starts at one row. It is found from the number of rows of each date, and only the dates
    on which folds start are sorted. Each row is then compared with these starts.
    """
    days = train.groupBy("date").agg(F.count(F.lit(1)).alias("rows")).orderBy("date").collect()
    ends = list(accumulate(r["rows"] for r in days))
    size = (ends[-1] if ends else 0) // (n_splits + 1)
    if not size:
        raise ValueError(f"time-series folds need at least {n_splits + 1} training rows")
    starts = []
    for first in range(ends[-1] - n_splits * size, ends[-1], size):
        day = bisect_right(ends, first)
        starts.append((days[day]["date"], first - ends[day] + days[day]["rows"]))
    rank = F.row_number().over(Window.partitionBy("date").orderBy("ticker")) - 1
    sought = reduce(Column.__or__, [(F.col("date") == F.lit(d)) & (F.col("rank") == n) for d, n in starts])
    split = train.where(F.col("date").isin([d for d, _ in starts])).select("date", "ticker", rank.alias("rank"))
    tickers = {(r["date"], r["rank"]): r["ticker"] for r in split.where(sought).collect()}
    begun = [F.when((F.col("date") > F.lit(d)) | ((F.col("date") == F.lit(d)) & (
        F.col("ticker") >= F.lit(tickers[d, n]) if n else F.lit(True))), 1).otherwise(0) for d, n in starts]
    return train.withColumn("fold", reduce(Column.__add__, begun))


def class_balance(train: DataFrame, label: str = "target_class") -> DataFrame:
    """One row: negatives, positives and scale_pos_weight = negatives / positives."""
    counts = train.agg(F.count_if(F.col(label) == 0).alias("negatives"),
                       F.count_if(F.col(label) == 1).alias("positives"))
    return counts.select("negatives", "positives",
                         F.try_divide(F.col("negatives").cast("double"),
                                      F.col("positives").cast("double")).alias("scale_pos_weight"))


def positive_class_weight(train: DataFrame, label: str = "target_class") -> float:
    """negatives / positives of the training rows; a clear error if a class is absent."""
    row = class_balance(train, label).first()
    if row is None or row["negatives"] == 0 or row["positives"] == 0:
        raise ValueError("training rows must hold both classes "
                         f"(negatives={row['negatives'] if row else 0}, "
                         f"positives={row['positives'] if row else 0})")
    return float(row["scale_pos_weight"])


def fold_class_balance(folds: DataFrame, n_splits: int = 5, label: str = "target_class") -> DataFrame:
    """Rows per (fold, class) for every fold 0..n_splits and class 0/1, zeros included."""
    spark = folds.sparkSession
    grid = (spark.range(n_splits + 1).select(F.col("id").cast("int").alias("fold"))
            .select("fold", F.explode(F.array(F.lit(0), F.lit(1))).alias(label)))
    counts = folds.groupBy("fold", label).agg(F.count(F.lit(1)).alias("rows"))
    return (grid.join(counts, ["fold", label], "left")
            .select("fold", label, F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))
