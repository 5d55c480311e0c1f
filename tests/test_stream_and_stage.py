"""Streaming upserts equal the batch jobs; stage files round-trip exactly."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from alphaframe.plans.features import feature_table, labelled_table
from alphaframe.schema import BAR_COLUMNS, FEATURE_TABLE_COLUMNS, LABELLED_TABLE_COLUMNS, labelled_schema
from alphaframe.sources.bars import daily_bars, merge_bar_loads
from alphaframe.streaming.bars import (
    BarTableMaintainer,
    merged_store_schema,
    read_price_bar_stream,
    read_store,
    run_bar_stream,
)
from tests.conftest import data_root


def _same(a: DataFrame, b: DataFrame) -> None:
    cols = a.columns
    b = b.select(*cols)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def _land_in_pieces(src: str, folder: str, order: list[int] | None = None) -> list[str]:
    """Split a landed table into one file per (load, half of the tickers)."""
    table = pq.read_table(src)
    loads = sorted(set(table.column("load_id").to_pylist()))
    names = []
    pieces = []
    for load in loads:
        rows = table.filter(pc.equal(table.column("load_id"), load))
        first = pc.less(pc.utf8_upper(pc.utf8_trim_whitespace(rows.column("ticker"))), "M")
        pieces += [rows.filter(first), rows.filter(pc.invert(first))]
    pieces = [p for p in pieces if p.num_rows]
    order = order or list(range(len(pieces)))[::-1]
    for i, k in enumerate(order):
        name = os.path.join(folder, f"piece-{i:03d}.parquet")
        pq.write_table(pieces[k], name)
        names.append(name)
    return names


def _stream_once(spark, landing: str, checkpoint: str, paths: dict) -> None:
    maintainer = BarTableMaintainer(paths["merged"], paths["features"], paths["labels"])
    source = read_price_bar_stream(spark, landing, max_files_per_trigger=1)
    run_bar_stream(spark, source, checkpoint, maintainer)


def _batch_tables(spark, src: str):
    merged = merge_bar_loads(spark.read.parquet(src))
    bars = daily_bars(merged)
    return merged, feature_table(bars), labelled_table(bars)


def _stored(spark, paths):
    feature_schema = labelled_schema()
    feature_schema = type(feature_schema)([f for f in feature_schema.fields if f.name != "forward_return"])
    merged = read_store(spark, paths["merged"], merged_store_schema())
    features = read_store(spark, paths["features"], feature_schema)
    labels = read_store(spark, paths["labels"], labelled_schema())
    return merged, features, labels


def test_stream_in_pieces_equals_batch_and_survives_restart(spark):
    src = os.path.join(data_root(), "odd", "price_bars.parquet")
    work = tempfile.mkdtemp(prefix="stream-test-")
    pieces_dir = os.path.join(work, "pieces")
    landing = os.path.join(work, "landing")
    os.makedirs(pieces_dir)
    os.makedirs(landing)
    pieces = _land_in_pieces(src, pieces_dir)
    paths = {k: os.path.join(work, k) for k in ("merged", "features", "labels")}
    checkpoint = os.path.join(work, "checkpoint")

    # First run sees half of the files; the restart picks up the rest.
    half = len(pieces) // 2
    for p in pieces[:half]:
        pq.write_table(pq.read_table(p), os.path.join(landing, os.path.basename(p)))
    _stream_once(spark, landing, checkpoint, paths)
    for p in pieces[half:]:
        pq.write_table(pq.read_table(p), os.path.join(landing, os.path.basename(p)))
    _stream_once(spark, landing, checkpoint, paths)

    merged, features, labels = _batch_tables(spark, src)
    got_merged, got_features, got_labels = _stored(spark, paths)
    key_cols = ["ticker", "date", *BAR_COLUMNS, "load_id", "loaded_at"]
    _same(got_merged.select(*key_cols), merged.select(*key_cols))
    _same(got_features.select(*FEATURE_TABLE_COLUMNS), features.select(*FEATURE_TABLE_COLUMNS))
    _same(got_labels.select(*LABELLED_TABLE_COLUMNS), labels.select(*LABELLED_TABLE_COLUMNS))
