"""Exact deduplication against a persistent digest index.

The index is a table of text digests, bucketed and sorted by digest. A new batch
is reduced to one row per digest, anti-joined with the index, and what is new is
appended. Running the same batch again appends nothing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alphaframe.llm.storage import materialise


class DigestIndex:
    """Digests seen so far, with the id of the document that stays for each.

    ``path`` is a folder all executors reach; an index written there earlier is
    opened again with the number of ``buckets`` it was written with.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int) -> None:
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = f"digest_index_{uuid.uuid4().hex[:12]}"
        spark.sql(
            f"CREATE TABLE {self.table} (digest STRING, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, fresh: DataFrame) -> None:
        (fresh.select("digest", "keep_id").repartition(self.buckets, "digest")
         .write.format("parquet").mode("append").bucketBy(self.buckets, "digest").sortBy("digest")
         .option("path", self.path).saveAsTable(self.table))


def deduplicate(docs: DataFrame, index: DigestIndex, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical; a null text counts as empty. Of equal
    texts in a batch the largest id stays, unless the index already holds the text:
    then the earlier document stays and every row of the batch goes. ``group_size``
    counts the batch. Rows that repeat both id and text stay or go together; a row
    without an id stays only where no row of its text has one.
    """
    rows = materialise(docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("digest")), "digests")
    groups = rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"),
                                        F.count(F.lit(1)).alias("group_size"))
    known = index.read()
    index.append(groups.join(known.select("digest"), "digest", "left_anti"))
    # Written before the join back: rows of one text may be a large part of all rows, and
    # adaptive execution splits such a key only where both sides are shuffled for the join.
    decided = materialise(
        groups.select("digest", "group_size").join(index.read(), "digest"), "decisions")
    return rows.join(decided, "digest").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def new_index(spark: SparkSession, folder: str, buckets: int) -> DigestIndex:
    """An empty index in a new folder below ``folder``."""
    return DigestIndex(spark, os.path.join(folder, f"digest-index-{uuid.uuid4().hex[:12]}"), buckets)
