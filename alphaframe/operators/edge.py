"""Whether predictions beat always guessing one class by more than luck."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def predictive_edge(scored: DataFrame, block_days: int = 21, draws: int = 20_000, seed: int = 42) -> DataFrame:
    """For each guess (0 and 1): accuracy of the predictions and the guess, their difference
    ``edge``, its 95% range and the share of draws in which it is not above 0 (``luck``).

    ``scored`` has date, target_class and prediction. Forward returns of near dates overlap, so
    whole blocks of ``block_days`` dates are drawn with replacement. The driver gets three counts
    per block; their number depends on the calendar alone. Without rows the result is empty.
    """
    right = F.count_if(F.col("prediction") == F.col("target_class"))
    days = scored.groupBy("date").agg(F.count(F.lit(1)).alias("n"), right.alias("right"),
                                      F.sum(F.col("target_class").cast("long")).alias("ones"))
    number = F.row_number().over(Window.orderBy("date")) - 1
    blocks = days.withColumn("block", F.floor(number / block_days)).groupBy("block").agg(
        F.sum("n"), F.sum("right"), F.sum("ones")).orderBy("block").drop("block").collect()
    schema = ("guess int, test_rows bigint, accuracy double, guess_accuracy double, edge double, low double, "
              "high double, luck double")
    if not blocks:
        return scored.sparkSession.createDataFrame([], schema)
    counts = np.array(blocks, np.int64)
    random, size = np.random.default_rng(seed), len(counts)
    # A draw is how often it takes each block; some draws at a time bound the memory.
    drawn = np.concatenate([random.multinomial(size, np.full(size, 1 / size), 500) @ counts for _ in range(draws // 500)])
    rows = []
    for guess in (0, 1):
        def edge(sums: np.ndarray) -> np.ndarray:
            n, hits, ones = sums.T
            return (hits - (ones if guess else n - ones)) / n

        n, hits, ones = counts.sum(0).tolist()
        guessed, edges = (ones if guess else n - ones) / n, edge(drawn)
        low, high = np.quantile(edges, [0.025, 0.975])
        rows.append((guess, n, hits / n, guessed, hits / n - guessed, float(low), float(high), float((edges <= 0).mean())))
    return scored.sparkSession.createDataFrame(rows, schema)
