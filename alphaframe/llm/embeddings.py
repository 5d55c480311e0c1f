"""Near-duplicate embeddings: spherical k-means cells and blocked cosine products.

Equal vectors are first merged into one point. A bounded sample fits the cell centres.
Each point belongs to the cell of its nearest centre, and visits every other cell that a
vector within the link distance of it may belong to, so no link is lost at a border.
Cells are compared in blocks of bounded size, each block by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaframe.llm.components import component_ids
from alphaframe.llm.storage import materialise


def unit_vector(values: list[float | None] | None) -> bytes | None:
    """The vector at length one in double precision; None where it has no direction."""
    if values is None or not len(values) or any(v is None for v in values):
        return None
    vector = np.asarray(values, np.float64)
    if not np.isfinite(vector).all() or not vector.any():
        return None
    vector = vector / np.abs(vector).max()
    return (vector / np.linalg.norm(vector)).tobytes()


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        units = [unit_vector(v) for v in batch.column("vector").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), batch.column("label"), pa.array(units, pa.binary())],
            names=["vec_id", "label", "unit"])


def fit_centres(sample: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means: unit centres that maximise the cosine to their members."""
    centres = sample[:: max(1, len(sample) // cells)][:cells].copy()
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        size = np.linalg.norm(sums, axis=1)
        centres[size > 0] = sums[size > 0] / size[size > 0, None]
    return np.unique(centres, axis=0)


def cells_of(points: np.ndarray, centres: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Own cell of each point, and a mask of all cells it has to be compared in.

    A vector nearer to centre c than to the point's own centre o lies beyond the plane
    between them, so a point farther from that plane than the link distance can't link there.
    """
    near = points @ centres.T
    own = near.argmax(1)
    apart = np.linalg.norm(centres[own][:, None, :] - centres[None, :, :], axis=2)
    reach = np.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-9
    return own, near[np.arange(len(points)), own][:, None] - near <= reach * apart + 1e-9


def _trees(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> list[tuple[int, int]]:
    """Edges that join what ``linked`` joins, one for each row and column but the smallest."""
    edges, left = [], linked.any(1)
    while left.any():
        seen, across = np.zeros(len(rows), bool), linked[left.argmax()].copy()
        while True:
            more = left & ~seen & linked[:, across].any(1)
            if not more.any():
                break
            seen |= more
            across |= linked[more].any(0)
        left &= ~seen
        members = np.union1d(rows[seen], columns[across])
        edges += [(int(members[0]), int(m)) for m in members[1:]]
    return edges


def compare(owned: pd.DataFrame, visiting: pd.DataFrame, cosine: float, step: int = 1024) -> pd.DataFrame:
    """Links of the points in ``owned`` with those in ``visiting`` (point, unit, copies).

    Rows with a null ``other`` count a point's links; the rest are edges of trees.
    """
    columns, weights = visiting["point"].to_numpy(), visiting["copies"].to_numpy()
    across = np.stack([np.frombuffer(u) for u in visiting["unit"]])
    found = []
    for start in range(0, len(owned), step):
        part = owned.iloc[start:start + step]
        rows = part["point"].to_numpy()
        linked = np.stack([np.frombuffer(u) for u in part["unit"]]) @ across.T >= cosine
        linked &= rows[:, None] != columns[None, :]
        counts = linked @ weights
        some = counts > 0
        found.append(pd.DataFrame({"point": rows[some], "other": None, "n": counts[some]}))
        edges = np.array(_trees(linked, rows, columns), np.int64).reshape(-1, 2)
        found.append(pd.DataFrame({"point": edges[:, 0], "other": edges[:, 1], "n": 0}))
    return pd.concat(found).astype({"other": "Int64"})


def near_duplicates(vectors: DataFrame, cosine: float = 0.98, vec_id: str = "vec_id",
                    vector: str = "embedding", label: str = "label", cell_points: int = 2000,
                    max_cells: int = 1024, sample_per_cell: int = 50, block_points: int = 4096) -> DataFrame:
    """One row per row of ``vectors``: vec_id, n_links, component_id and kept.

    Vectors link when their labels are equal and not null and their cosine in double
    precision is at least ``cosine``. A vector that is null, zero or empty or holds null or
    non-finite numbers links with nothing. ``component_id`` is the smallest vec_id reachable,
    and ``kept`` marks it. Centres are fitted on about ``max_cells * sample_per_cell`` points
    at most; all points are compared whatever the cells.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("string").alias("label"),
                          F.col(vector).cast("array<double>").alias("vector"))
    units = materialise(rows.mapInArrow(_units, "vec_id long, label string, unit binary").withColumn(
        "key", F.when(F.col("label").isNotNull() & F.col("unit").isNotNull() & F.col("vec_id").isNotNull(),
                      F.sha2(F.concat_ws("|", F.hex("unit"), "label"), 256))), "units")
    points = materialise(units.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("point"), F.count(F.lit(1)).alias("copies"),
        F.first("label").alias("label"), F.first("unit").alias("unit")), "points")

    n = points.count()
    cells = int(np.clip(-(-n // cell_points), 1, max_cells))
    share = min(1.0, cells * sample_per_cell / max(1, n))
    sample = points.where(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) <= share * (1 << 20)).select("unit").toPandas()
    if n and sample.empty:
        sample = points.limit(1).select("unit").toPandas()
    by_size: dict[int, list[np.ndarray]] = {}
    for unit in sample["unit"]:
        by_size.setdefault(len(unit), []).append(np.frombuffer(unit))
    centres = {size: fit_centres(np.stack(found), cells) for size, found in by_size.items()}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            for size, group in frame.groupby(frame["unit"].map(len)):
                for start in range(0, len(group), 2000):
                    part = group.iloc[start:start + 2000]
                    if size in centres:
                        stacked = np.stack([np.frombuffer(u) for u in part["unit"]])
                        own, visits = cells_of(stacked, centres[size], cosine)
                    else:  # a length the sample lacks: one cell
                        own, visits = np.zeros(len(part), int), np.ones((len(part), 1), bool)
                    at, cell = np.nonzero(visits)
                    dealt = part.iloc[at].assign(cell=[f"{size}/{c}" for c in cell], own=own[at] == cell)
                    yield pa.RecordBatch.from_pandas(
                        dealt[["point", "copies", "label", "unit", "cell", "own"]], preserve_index=False)

    dealt = materialise(points.select("point", "copies", "label", "unit").mapInArrow(
        deal, "point long, copies long, label string, unit binary, cell string, own boolean"), "cells")
    stripes = dealt.groupBy("label", "cell").agg(
        F.ceil(F.count(F.lit(1)) / block_points).cast("int").alias("stripes"))
    striped = dealt.join(stripes, ["label", "cell"]).withColumn("stripe", F.expr("pmod(xxhash64(point), stripes)"))
    each = F.explode(F.expr("sequence(0, stripes - 1)"))
    blocks = striped.where("own").withColumn("i", F.col("stripe").cast("int")).withColumn("j", each).withColumn(
        "asks", F.lit(True)).unionByName(striped.withColumn("j", F.col("stripe").cast("int")).withColumn(
            "i", each).withColumn("asks", F.lit(False)))

    def links(block: pd.DataFrame) -> pd.DataFrame:
        owned, visiting = block[block["asks"]], block[~block["asks"]]
        if owned.empty or visiting.empty:
            return pd.DataFrame({"point": [], "other": [], "n": []}).astype({"other": "Int64"})
        return compare(owned, visiting, cosine)

    found = materialise(blocks.groupBy("label", "cell", "i", "j").applyInPandas(
        links, "point long, other long, n long"), "links")
    counts = found.where("other is null").groupBy("point").agg(F.sum("n").alias("n"))
    labels = component_ids(points.select(F.col("point").alias("node")),
                           found.where("other is not null").select(F.col("point").alias("a"), F.col("other").alias("b")))
    decided = materialise(points.select("key", "point", "copies").join(counts, "point", "left").join(
        labels.withColumnRenamed("node", "point"), "point").select(
        "key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"), "points")
    return units.select("vec_id", "key").join(decided, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce("component_id", "vec_id").eqNullSafe(F.col("vec_id")).alias("kept"))
