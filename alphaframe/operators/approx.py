"""Approximate aggregates with bounded memory per group.

``percentile_approx`` keeps a Greenwald-Khanna style sketch per group and
``approx_count_distinct`` a HyperLogLog++ sketch; both merge partial sketches
across partitions, so a hot group never has to be gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RETURN_QUANTILES = (0.01, 0.05, 0.5, 0.95, 0.99)


def approx_quantiles(df: DataFrame, value: str, group: str,
                     quantiles: Sequence[float] = RETURN_QUANTILES,
                     accuracy: int = 1000) -> DataFrame:
    """Per group: exact count ``n`` of non-null values and approximate quantiles
    ``q01``... (rank error at most n / accuracy)."""
    names = [f"q{int(round(q * 100)):02d}" for q in quantiles]
    present = df.where(F.col(value).isNotNull())
    agg = present.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, list(quantiles), accuracy).alias("__q"))
    return agg.select(group, "n", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct_per(df: DataFrame, value: str, group: str, name: str,
                        rsd: float = 0.01) -> DataFrame:
    """Per group: approximate number of distinct ``value`` (relative error ``rsd``)."""
    return df.groupBy(group).agg(F.approx_count_distinct(value, rsd).alias(name))
