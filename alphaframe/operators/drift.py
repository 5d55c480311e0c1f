"""How far the values of features have moved from those of a reference period."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alphaframe.plans.panel import materialize

#: Stands for the month of all reference rows.
REFERENCE = -(1 << 31)
#: Rows whose values are sorted at once, and about how many values of a feature one range holds.
SORTED_ROWS, RANGE_ROWS = 200_000, 500_000
#: Rows that the borders of ranges are taken from. Results don't depend on where these lie.
BORDER_ROWS = 50_000


def feature_drift(rows: DataFrame, features: Sequence[str], split_date: str) -> DataFrame:
    """Per feature and month from ``split_date`` on: the largest gap between the distributions of
    the month's values and of all earlier rows (0 to 1), and both means.

    Values are compared after rounding to 9 decimals. Each feature's values are cut into ranges, more
    of them the more rows there are. Equal values are counted before they move, so neither many rows
    nor frequent values make a range large. A range gives the largest and smallest change of the gap
    within it, and the counts of the ranges before it give where the gap starts. Without earlier
    rows, ``distance`` and ``reference_mean`` are null.
    """
    spark, names = rows.sparkSession, list(features)
    month = F.when(F.col("date") >= F.lit(split_date).cast("date"), F.unix_date(F.trunc("date", "month").cast("date")))
    values = materialize(rows.select(F.coalesce(month, F.lit(REFERENCE)).alias("month"), *[F.col(f).cast("double") for f in names]))
    found = {r["month"]: r for r in values.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"), *[F.avg(f).alias(f) for f in names]).collect()}
    reference, sizes = found.pop(REFERENCE, None), {m: r["rows"] for m, r in found.items()}
    earlier, total = reference["rows"] if reference else 0, sum(sizes.values())
    some = values.select(*names).sample(min(1.0, BORDER_ROWS / max(earlier + total, 1)), seed=1).toPandas()
    shares = np.linspace(0, 1, (earlier + total) // RANGE_ROWS + 2)[1:-1]
    borders = [np.unique(some[f].dropna().quantile(shares)) for f in names]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += len(batch)
            if n >= SORTED_ROWS:
                yield from ranges(held)
                held, n = [], 0
        if n:
            yield from ranges(held)

    def ranges(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        months = table["month"].to_numpy()
        for k, own in enumerate(borders):
            x = table[k + 1].to_numpy()
            order = np.lexsort((months, x))
            x, m = x[order], months[order]
            first = np.flatnonzero(np.concatenate([[True], (x[1:] != x[:-1]) | (m[1:] != m[:-1])]))
            x, m, n = x[first], m[first], np.diff(np.append(first, len(x)))
            ends = [0, *np.searchsorted(x, own, "right").tolist(), len(x)]
            parts = [(p, a, b) for p, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k] * len(parts), pa.int32()), pa.array([p for p, _, _ in parts], pa.int32()),
                 *[pa.array([v[a:b].tobytes() for _, a, b in parts], pa.binary()) for v in (x, m.astype(np.int32), n.astype(np.int32))]],
                names=["feature", "part", "x", "months", "n"])

    def gaps(group: pa.Table) -> pa.Table:
        x, m, n = (np.concatenate([np.frombuffer(v.as_py(), t) for v in group[c]])
                   for c, t in (("x", np.float64), ("months", np.int32), ("n", np.int32)))
        order = np.argsort(x, kind="stable")
        x, m, n = x[order], m[order], n[order]

        def upto(of: int) -> tuple[np.ndarray, np.ndarray]:
            return x[m == of], np.concatenate([[0], np.cumsum(n[m == of], dtype=np.int64)])

        (before, before_n), out = upto(REFERENCE), []
        for of, size in sizes.items():
            own, own_n = upto(of)
            # Between two values of a month only the reference grows, so the gap is widest at or just below one.
            gap = np.concatenate([[0.0], *[own_n[np.searchsorted(own, own, side)] / size
                                           - before_n[np.searchsorted(before, own, side)] / max(earlier, 1) for side in ("left", "right")]])
            out.append((group["feature"][0].as_py(), group["part"][0].as_py(), of, int(own_n[-1]), int(before_n[-1]), gap.max(), gap.min()))
        return pa.table(dict(zip(("feature", "part", "month", "n", "earlier", "highest", "lowest"), map(pa.array, zip(*out)))))

    means = spark.createDataFrame([(k, m, r["rows"], r[f], reference[f] if reference else None) for k, f in enumerate(names) for m, r in found.items()],
                                  "k int, month int, rows long, month_mean double, reference_mean double")
    if not found:
        gaps_found = spark.createDataFrame([], "feature int, month int, distance double")
    else:
        rounded = values.select("month", *[F.round(f, 9).alias(f) for f in names])
        series = Window.partitionBy("feature", "month").orderBy("part")
        start = ((F.sum("n").over(series) - F.col("n")) / F.col("size")
                 - (F.sum("earlier").over(series) - F.col("earlier")) / F.lit(max(earlier, 1)))
        size = F.create_map(*[F.lit(v) for pair in sizes.items() for v in pair])[F.col("month")]
        gaps_found = rounded.mapInArrow(cut, "feature int, part int, x binary, months binary, n binary").groupBy("feature", "part").applyInArrow(
            gaps, "feature long, part long, month long, n long, earlier long, highest double, lowest double").withColumn(
            "month", F.col("month").cast("int")).withColumn("size", size).withColumn("start", start).groupBy("feature", "month").agg(
            F.max(F.greatest(F.abs(F.col("start") + F.col("highest")), F.abs(F.col("start") + F.col("lowest")))).alias("distance"))
    return means.join(gaps_found.withColumnRenamed("feature", "k"), ["k", "month"]).select(
        F.array(*map(F.lit, names))[F.col("k").cast("int")].alias("feature"), F.date_from_unix_date("month").alias("month"), "rows",
        F.when(F.lit(earlier > 0), F.col("distance")).alias("distance"), "month_mean", "reference_mean")
