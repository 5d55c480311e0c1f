"""Hard negatives of anchor vectors: close to the anchor, but less so than a positive.

Scores are inner products of whole numbers, exact at any size (see ``residues``). Anchors are
compared with all rows in a grid: both sides are dealt into stripes of bounded size by a hash
of their id, and one task multiplies one stripe of anchors with one of rows. A first pass finds
each anchor's closest rows of its own label, a second one the best rows of other labels within
a window below each of them. Every task returns only its own best few, which are then ranked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alphaframe.llm.residues import components, primes_for, product
from alphaframe.llm.storage import materialise

#: Scores that one matrix product holds at a time.
SCORES_AT_ONCE = 2_000_000
#: Below every score.
NONE = np.iinfo(np.int64).min


def whole_vectors(vectors: DataFrame, scale: float = 256.0, vec_id: str = "vec_id",
                  vector: str = "embedding", label: str = "label") -> DataFrame:
    """vec_id, label and ``whole``: each component times ``scale``, rounded down.

    Rows without an id, label or vector, or with a null or non-finite component, are left out.
    Of rows that share an id, the one with the smallest label and vector stays.
    """
    x = F.col(vector).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform(x, lambda v: F.floor(v * F.lit(scale)))
    rows = vectors.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & finite).select(
        F.col(vec_id).cast("long").alias("vec_id"), F.struct(F.col(label).alias("label"), whole.alias("whole")).alias("row"))
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.whole")


def _matrix(lists: pa.ChunkedArray | pa.ListArray, width: int) -> np.ndarray:
    """Lists of whole numbers as rows; a shorter vector counts as zero beyond its end."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    sizes = np.diff(lists.offsets.to_numpy())
    found = np.zeros((len(sizes), width), np.int64)
    found[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return found


def _best(scores: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The ``count`` highest scores of each row, highest first: rows, columns, scores.

    Among equal scores the first column comes first. ``scores`` is used up.
    """
    rows = np.arange(len(scores))
    for _ in range(min(count, scores.shape[1])):
        column = scores.argmax(1)
        found = scores[rows, column]
        some = found > NONE
        if not some.any():
            return
        yield rows[some], column[some], found[some]
        scores[rows, column] = NONE


def _grid(anchors: DataFrame, rows: DataFrame, anchor_stripes: int, row_stripes: int,
          compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``compare`` applied to every stripe of anchors with every stripe of rows."""
    stripe: Callable[[int], Column] = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every: Callable[[int], Column] = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("i", stripe(anchor_stripes)).withColumn("j", every(row_stripes))
    right = rows.withColumn("j", stripe(row_stripes)).withColumn("i", every(anchor_stripes))
    return left.groupBy("i", "j").cogroup(right.groupBy("i", "j")).applyInArrow(compare, schema)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95), stripe_rows: int = 8192,
                   stripe_anchors: int = 4096) -> DataFrame:
    """For each anchor and positive, the first negatives: anchor_id, positive_id, rank, negative_id, and both scores.

    ``rows`` holds vec_id (unique), label and ``whole``, as :func:`whole_vectors` gives them; rows
    that meet ``is_anchor`` are anchors. A row's score is its inner product with the anchor.
    Higher scores come first, and among equal ones smaller ids. An anchor's first ``positives``
    other rows of its label are its positives. Of the rows of other labels whose score lies
    within ``window`` percent of a positive's, the first ``negatives`` are returned. An anchor
    without positives, or a positive without such rows, gives no row.

    Scores must fit 64 bits: vectors too long for that are an error.
    """
    rows = materialise(rows.select("vec_id", "label", "whole"), "whole-vectors")
    square = F.aggregate("whole", F.lit(0.0), lambda total, v: total + v.cast("double") * v)
    facts = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_anchor).alias("anchors"),
                     F.max(square).alias("square"), F.max(F.size("whole")).alias("width")).first()
    bound, width = int((facts["square"] or 0) * 1.000001) + 1, facts["width"] or 0
    if bound >= 1 << 62:
        raise ValueError("vectors are too long: their inner products don't fit 64 bits")
    primes = primes_for(bound)
    stripes = (-(-facts["anchors"] // stripe_anchors) or 1, -(-facts["rows"] // stripe_rows) or 1)
    low, high = window

    def blocks(left: pa.Table, right: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray]]:
        """Some anchors at a time, with their scores against all of ``right``."""
        across = components(_matrix(right["whole"], width), primes)
        step = max(1, SCORES_AT_ONCE // max(1, len(right)))
        for at in range(0, len(left), step):
            part = left.slice(at, step)
            yield part, product(components(_matrix(part["whole"], width), primes), across, primes)

    def closest(left: pa.Table, right: pa.Table) -> pa.Table:
        """Best rows of each anchor's own label; only rows of equal labels are multiplied."""
        found = [np.zeros((3, 0), np.int64)]
        labels = right["label"].combine_chunks()
        for label in left["label"].unique():
            own = right.filter(pc.equal(labels, label)).sort_by("vec_id")
            ids = own["vec_id"].to_numpy()
            for part, scores in blocks(left.filter(pc.equal(left["label"], label)), own) if len(own) else ():
                anchors = part["vec_id"].to_numpy()
                scores[anchors[:, None] == ids] = NONE
                found += [np.stack([anchors[a], ids[r], s]) for a, r, s in _best(scores, positives)]
        return pa.table(list(np.concatenate(found, 1)), ["anchor_id", "positive_id", "positive_score"])

    def within(left: pa.Table, right: pa.Table) -> pa.Table:
        """Best rows of other labels in the window of each of the anchor's positives."""
        found, right = [np.zeros((5, 0), np.int64)], right.sort_by("vec_id")
        ids = right["vec_id"].to_numpy()
        both = pa.chunked_array([*left["label"].chunks, *right["label"].chunks], left["label"].type)
        codes = both.combine_chunks().dictionary_encode().indices.to_numpy()
        mine, theirs, at = codes[:len(left)], codes[len(left):], 0
        for part, scores in blocks(left, right) if len(right) else ():
            anchors, sought = part["vec_id"].to_numpy(), part["positives"].to_pylist()
            scores[mine[at:at + len(part), None] == theirs] = NONE
            at += len(part)
            for k in range(max(map(len, sought), default=0)):
                asks = np.array([i for i, p in enumerate(sought) if len(p) > k])
                wanted = np.array([[sought[i][k]["positive_id"], sought[i][k]["positive_score"]] for i in asks])
                # Whole bounds of the window, without products that could exceed 64 bits.
                least = np.array([-(-low * int(s) // 100) for s in wanted[:, 1]])
                most = np.array([high * int(s) // 100 for s in wanted[:, 1]])
                some = scores[asks]
                some[(some < least[:, None]) | (some > most[:, None])] = NONE
                found += [np.stack([anchors[asks[a]], wanted[a, 0], wanted[a, 1], ids[r], s])
                          for a, r, s in _best(some, negatives)]
        return pa.table(list(np.concatenate(found, 1)),
                        ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    anchors = rows.where(is_anchor).select(*[F.col(c).alias(c) for c in rows.columns])
    first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    ranked = _grid(anchors, rows, *stripes, closest, "anchor_id long, positive_id long, positive_score long")
    chosen = ranked.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= positives)
    chosen = materialise(chosen.groupBy("anchor_id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), "positives")
    asking = anchors.join(chosen.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    found = _grid(asking, rows, *stripes, within,
                  "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
