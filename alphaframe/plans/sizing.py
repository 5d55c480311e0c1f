"""Size checks that guard broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one partition, where partitions are to stay as small on large input as on small.
PARTITION_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    Counting at most ``max_rows + 1`` rows is cheap for a small side. Beyond
    the bound the DataFrame is returned as is, and Spark plans a shuffle join
    (adaptive execution may still broadcast it if its measured size is small).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most one more)."""
    return df.limit(max_rows + 1).count() <= max_rows


def partitions_for(df: DataFrame, rows: int = PARTITION_ROWS) -> int:
    """How many partitions hold about ``rows`` rows of ``df`` each; at least one for each core."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows))
