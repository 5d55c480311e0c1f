"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaframe.llm.storage import materialise


def component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node`` and ``component_id``: the smallest node reachable over ``edges`` (a, b).

    In each pass every node that still has an edge points to its smallest neighbour or
    itself, and edges are moved to what their ends point to. Pointers only lead to smaller
    ids, so the passes end when no edge is left. All tables stay in Spark, and aggregates are
    combined before they are shuffled, so one node may have any number of edges.
    """
    labels = materialise(nodes.select("node", F.col("node").alias("component_id")), "labels")
    edges = materialise(edges.where("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    while not edges.isEmpty():
        ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        pointer = materialise(ends.groupBy("a").agg(F.min("b").alias("to")).select(
            F.col("a").alias("from"), F.least("a", "to").alias("to")), "pointers")
        labels = materialise(labels.join(pointer, labels["component_id"] == pointer["from"], "left").select(
            "node", F.coalesce("to", "component_id").alias("component_id")), "labels")
        first = pointer.select(F.col("from").alias("a"), F.col("to").alias("x"))
        second = pointer.select(F.col("from").alias("b"), F.col("to").alias("y"))
        edges = materialise(edges.join(first, "a").join(second, "b").where("x != y").select(
            F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "edges")
    return labels
