"""How well a feature ranks stocks within each day."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups of a day's stocks, from lowest to highest value; a day needs as many rows at least.
GROUPS = 5
#: Values are compared after rounding, so that figures equal but for their last bits tie.
DECIMALS = 9


def _centred_ranks(values: pd.DataFrame) -> np.ndarray:
    """Ranks less their mean; equal values share their mean rank."""
    return values.round(DECIMALS).rank().to_numpy() - (len(values) + 1) / 2


def factor_report(panel: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature: counted dates, mean and deviation of the daily rank correlation with
    ``forward_return``, and the mean return of five groups from lowest to highest value.

    Days with fewer than five rows don't count. A day on which all values are equal has no
    correlation. One task ranks a day's stocks by all features at once, so the panel is
    shuffled once; a day has no more rows than there are listed stocks.
    """
    features = list(features)
    returns = [f"q{g}_return" for g in range(1, GROUPS + 1)]

    def rank_day(day: pd.DataFrame) -> pd.DataFrame:
        n = len(day)
        if n < GROUPS:
            return pd.DataFrame(columns=["feature", "ic", *returns])
        day = day.sort_values("ticker", ignore_index=True)
        x, y = _centred_ranks(day[features]), _centred_ranks(day[["forward_return"]])
        scale = np.sqrt((x ** 2).sum(0) * (y ** 2).sum())
        ic = np.divide((x * y).sum(0), scale, out=np.full(len(features), np.nan), where=scale > 0)
        order = np.argsort(x, axis=0, kind="stable")
        group = GROUPS * np.arange(n) // n
        sums = np.add.reduceat(day["forward_return"].to_numpy()[order], np.searchsorted(group, range(GROUPS)), axis=0)
        means = sums / np.bincount(group)[:, None]
        return pd.DataFrame({"feature": features, "ic": ic, **dict(zip(returns, means))})

    schema = ", ".join(["feature string", "ic double", *(f"{r} double" for r in returns)])
    days = panel.select("date", "ticker", "forward_return", *features).groupBy("date").applyInPandas(rank_day, schema)
    found = days.groupBy("feature").agg(
        F.count(F.lit(1)).alias("dates"), F.avg("ic").alias("mean_ic"), F.stddev_samp("ic").alias("std_ic"),
        *[F.avg(r).alias(r) for r in returns])
    names = panel.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return names.join(found, "feature", "left").withColumn("dates", F.coalesce("dates", F.lit(0).cast("long")))
