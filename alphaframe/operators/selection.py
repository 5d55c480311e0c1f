"""Correlation-based feature selection.

All pairwise correlations come from one scan: every task adds up products of its columns as a
matrix, and these sums are added over the tasks. Only the finished matrix, a few hundred numbers
whatever the number of rows, reaches the driver, where it is read by each step of the selection.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alphaframe.functions.columns import guarded_corr, nan_to_null
from alphaframe.schema import CANDIDATE_COLUMNS, EXCLUDED_FEATURES

SIGNAL_THRESHOLD = 0.05
COLLINEAR_THRESHOLD = 0.9


class NoFeatures(ValueError):
    """No candidate is left to train on."""


def _as_double(c: str) -> Column:
    return F.col(c).cast("double")


# Grouped correlations per aggregation pass. Each one keeps ten buffer fields (a
# covariance and two deviations), so a pass stays inside the width Spark
# compiles into one generated stage.
CORRELATIONS_PER_PASS = 9


def _chunks(items: Sequence, size: int = CORRELATIONS_PER_PASS) -> list[Sequence]:
    return [items[i:i + size] for i in range(0, len(items), size)]


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every pair of ``columns``: a, b (a before b) and corr, in one scan.

    A pair counts rows where both sides hold a number. corr is NULL when either side doesn't vary
    or fewer than two rows remain.
    """
    names = list(dict.fromkeys(columns))
    rows = df.select(*[_as_double(c).alias(f"c{i}") for i, c in enumerate(names)])
    # Sums stay accurate, and those of constant columns zero, when taken from a value of the column.
    some = rows.limit(1000).agg(*[F.min(nan_to_null(c)).alias(c) for c in rows.columns]).first()
    origin = np.array([v or 0.0 for v in some])
    left, right = np.triu_indices(len(names), 1)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((6, len(names), len(names)))
        for batch in batches:
            x = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], 1).astype(float) - origin
            there = ~np.isnan(x)
            x, there = np.where(there, x, 0.0), there.astype(float)
            total += [there.T @ there, x.T @ there, there.T @ x, (x * x).T @ there, there.T @ (x * x), x.T @ x]
        yield pa.RecordBatch.from_arrays([pa.array(left), pa.array(right), *map(pa.array, total[:, left, right])],
                                         names=["i", "j", *_SUMS])

    sums = rows.mapInArrow(add_up, "i long, j long, " + ", ".join(f"{c} double" for c in _SUMS)).groupBy("i", "j").agg(
        *[F.sum(c).alias(c) for c in _SUMS])
    found = []
    for r in sums.orderBy("i", "j").collect():
        spread_a, spread_b = r["aa"] - r["a"] ** 2 / max(r["n"], 1), r["bb"] - r["b"] ** 2 / max(r["n"], 1)
        varies = r["n"] > 1 and spread_a > ROUNDING * r["aa"] and spread_b > ROUNDING * r["bb"]
        corr = (r["ab"] - r["a"] * r["b"] / r["n"]) / (spread_a * spread_b) ** 0.5 if varies else None
        found.append((names[r["i"]], names[r["j"]], corr))
    return df.sparkSession.createDataFrame(found, "a string, b string, corr double")


# Rows of a pair, and sums of both sides, their squares and products.
_SUMS = ["n", "a", "b", "aa", "bb", "ab"]
# A spread below this share of the sum of squares is what rounding leaves of none.
ROUNDING = 1e-13


def _with_target(pairs: DataFrame, candidates: Sequence[str], target: str) -> DataFrame:
    """Correlations with the target, with each candidate's position (from 1)."""
    order = pairs.sparkSession.createDataFrame([(c, i + 1) for i, c in enumerate(candidates)], "a string, position int")
    return pairs.where(F.col("b") == target).join(F.broadcast(order), "a").select(
        F.col("a").alias("feature"), "position", "corr")


def _among(pairs: DataFrame, features: Sequence[str]) -> DataFrame:
    """Absolute correlations of pairs that both lie in ``features``."""
    return pairs.where(F.col("a").isin(list(features)) & F.col("b").isin(list(features))).select(
        F.col("a").alias("feature_a"), F.col("b").alias("feature_b"), F.abs("corr").alias("abs_corr"))


def _grouped_correlations(df: DataFrame, pairs: Sequence[tuple[str, str, tuple]], fields: Sequence[str],
                          group: Column, group_name: str) -> DataFrame:
    """Long form of the correlations of ``pairs`` (column a, column b, identity) within each
    group: one row per pair and group, the identity's values under ``fields``.

    The pairs are split into passes of ``CORRELATIONS_PER_PASS``; each pass is
    one partial-then-final aggregation, and the passes are stacked with a
    union. The input should be materialised, as every pass scans it.
    """
    parts = []
    for chunk in _chunks(list(pairs)):
        aggs = [guarded_corr(_as_double(a), _as_double(b)).alias(f"p{i}")
                for i, (a, b, _) in enumerate(chunk)]
        wide = df.groupBy(group.alias(group_name)).agg(F.count(F.lit(1)).alias("rows"), *aggs)
        cells = F.array(*[
            F.struct(*[F.lit(v).alias(f) for f, v in zip(fields, ident)], F.col(f"p{i}").alias("corr"))
            for i, (_, _, ident) in enumerate(chunk)])
        parts.append(wide.select(group_name, "rows", F.inline(cells)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def target_correlation(panel: DataFrame, candidates: Sequence[str] = CANDIDATE_COLUMNS,
                       target: str = "forward_return") -> DataFrame:
    """Pearson correlation of each candidate with the target over all rows.

    One row per candidate: feature, position (1-based candidate order), corr
    (NULL when either side has zero variance).
    """
    return _with_target(correlations(panel, [*candidates, target]), candidates, target)


def grouped_target_correlation(panel: DataFrame, group: Column | str, group_name: str,
                               candidates: Sequence[str] = CANDIDATE_COLUMNS,
                               target: str = "forward_return") -> DataFrame:
    """Correlation of each candidate with the target within each group.

    One row per (group, feature) with the group's row count; NULL corr when
    fewer than two rows or zero variance.
    """
    g = F.col(group) if isinstance(group, str) else group
    pairs = [(c, target, (c,)) for c in candidates]
    long = _grouped_correlations(panel, pairs, ["feature"], g, group_name)
    return long.select(group_name, "feature", "rows", "corr")


def signal_screen(correlations: DataFrame, threshold: float = SIGNAL_THRESHOLD) -> DataFrame:
    """Candidates whose absolute correlation is strictly above the threshold."""
    return correlations.where(F.abs(F.col("corr")) > threshold)


def screened_names(screen: DataFrame) -> list[str]:
    """Names of screened candidates in position order (a short list)."""
    return [r["feature"] for r in screen.orderBy("position").select("feature").collect()]


def correlation_matrix(panel: DataFrame, features: Sequence[str]) -> DataFrame:
    """Absolute pairwise correlations, strict upper triangle in the given order.

    k features give k(k-1)/2 rows, all from one scan.
    """
    return _among(correlations(panel, features), features) if len(features) > 1 else panel.sparkSession.createDataFrame(
        [], "feature_a string, feature_b string, abs_corr double")


def prune_collinear(screen: DataFrame, matrix: DataFrame,
                    threshold: float = COLLINEAR_THRESHOLD) -> DataFrame:
    """Drop a feature when any earlier screened feature exceeds the threshold
    with it, whether or not that earlier one was itself dropped (not greedy)."""
    dropped = matrix.where(F.col("abs_corr") > threshold).select(F.col("feature_b").alias("feature"))
    return screen.join(dropped, "feature", "left_anti")


def prune_report(screen: DataFrame, matrix: DataFrame,
                 threshold: float = COLLINEAR_THRESHOLD) -> DataFrame:
    """Every screened feature with the prune's verdict: ``kept``, and for a
    dropped one the earliest screened feature above the threshold with it
    (``dropped_by``) and that absolute correlation."""
    over = matrix.where(F.col("abs_corr") > threshold)
    order = screen.select(F.col("feature").alias("feature_a"), F.col("position").alias("position_a"))
    first = (over.join(order, "feature_a")
             .groupBy(F.col("feature_b").alias("feature"))
             .agg(F.min_by(F.struct("feature_a", "abs_corr"), F.col("position_a")).alias("by")))
    joined = screen.join(first, "feature", "left")
    return joined.select("feature", "position", "corr",
                         F.col("by").isNull().alias("kept"),
                         F.col("by.feature_a").alias("dropped_by"),
                         F.col("by.abs_corr").alias("abs_corr"))


def select_features(screen: DataFrame, matrix: DataFrame,
                    excluded: Sequence[str] = EXCLUDED_FEATURES,
                    threshold: float = COLLINEAR_THRESHOLD) -> DataFrame:
    """Selected features after the prune and the exclusions: feature, position,
    rank (1-based order among the selected)."""
    kept = prune_collinear(screen, matrix, threshold).where(~F.col("feature").isin(list(excluded)))
    rows = kept.select("feature", "position").orderBy("position").collect()
    if not rows:
        raise NoFeatures("feature selection is empty: no candidate passed the correlation "
                         "screen and the collinearity prune")
    data = [(r["feature"], int(r["position"]), i + 1) for i, r in enumerate(rows)]
    return screen.sparkSession.createDataFrame(data, "feature string, position int, rank int")


def screen_and_matrix(panel: DataFrame, candidates: Sequence[str] = CANDIDATE_COLUMNS,
                      signal: float = SIGNAL_THRESHOLD, target: str = "forward_return") -> tuple[DataFrame, DataFrame]:
    """The screened candidates and the correlations among them, both read off one matrix."""
    pairs = correlations(panel, [*candidates, target])
    screen = signal_screen(_with_target(pairs, candidates, target), signal)
    return screen, _among(pairs, screened_names(screen))


def selection_for_panel(panel: DataFrame, candidates: Sequence[str] = CANDIDATE_COLUMNS,
                        signal: float = SIGNAL_THRESHOLD,
                        collinear: float = COLLINEAR_THRESHOLD) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(screen, matrix, selected) for a panel, from one scan of it."""
    screen, matrix = screen_and_matrix(panel, candidates, signal)
    return screen, matrix, select_features(screen, matrix, threshold=collinear)


def selected_names(selected: DataFrame) -> list[str]:
    return [r["feature"] for r in selected.orderBy("rank").collect()]
