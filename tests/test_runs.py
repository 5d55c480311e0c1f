"""Stored training runs are read back whole and score the same rows alike. All figures are made up."""

from __future__ import annotations

import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from alphaframe.operators.metrics import evaluation
from alphaframe.plans import panel as pn
from alphaframe.plans import training
from alphaframe.schema import CANDIDATE_COLUMNS


@pytest.fixture(scope="module")
def panel(spark):
    """400 rows whose 5-row return tells the forward return, and noise in all other columns."""
    day = F.date_add(F.lit("2021-01-01").cast("date"), (F.col("id") * 2).cast("int"))
    rows = spark.range(400).select(
        F.concat(F.lit("T"), F.col("id") % 2).alias("ticker"), day.alias("date"),
        *[F.rand(i).alias(c) for i, c in enumerate(CANDIDATE_COLUMNS)])
    rows = rows.withColumn("forward_return", F.col("return_5d") - 0.5 + F.randn(99) * 0.1)
    return rows.withColumn("target_class", (F.col("forward_return") > 0).cast("int")).checkpoint()


def test_evaluation_counts_each_class_and_all_rows(spark):
    scored = spark.createDataFrame([(1, 1)] * 3 + [(1, 0)] * 2 + [(0, 1)], "target_class int, prediction int")
    found = {r["label"]: r for r in evaluation(scored).collect()}
    assert {k: (r["support"], r["predicted_0"], r["predicted_1"]) for k, r in found.items()} == {
        "0": (1, 0, 1), "1": (5, 2, 3), "macro avg": (6, 2, 4), "weighted avg": (6, 2, 4)}
    assert {r["accuracy"] for r in found.values()} == {0.5} and found["weighted avg"]["recall"] == pytest.approx(0.5)
    assert evaluation(scored.where("prediction > 1")).collect() == []
    only = evaluation(spark.createDataFrame([(1, 0)], "target_class int, prediction int")).where("label = '0'").first()
    assert (only["support"], only["predicted_0"], only["predicted_1"]) == (0, 0, 0)


def test_numbers_of_a_written_panel_have_no_dictionary(spark, panel):
    written = pq.ParquetFile(pn.materialize(panel.coalesce(1)).inputFiles()[0].removeprefix("file:")).metadata.row_group(0)
    columns = {c.path_in_schema: c.has_dictionary_page for c in map(written.column, range(written.num_columns))}
    assert columns.pop("ticker") and not any(columns[c] for c in CANDIDATE_COLUMNS)


def test_without_peeking_no_label_reaches_into_what_it_is_judged_on(spark, panel):
    split = datetime.date(2022, 1, 1)
    rows = panel.withColumn("label_end", F.date_add("date", 30)).checkpoint()
    inputs = training.prepare(rows, peeking=False)
    train = inputs.train.select("date", "fold", "learn_after").collect()
    assert max(r["date"] for r in train) + datetime.timedelta(30) < split
    for fold in range(1, 6):
        first = min(r["date"] for r in train if r["fold"] == fold)
        for r in train:
            assert (r["learn_after"] < fold) == (r["fold"] < fold and r["date"] + datetime.timedelta(30) < first)

    found = {r["run"]: r for r in training.leakage_report(spark, rows, n_iter=1).collect()}
    assert found["as_is"]["train_rows"] == rows.where(F.col("date") < split).count()
    assert found["no_peeking"]["train_rows"] == len(train) and found["as_is"]["test_rows"] == found["no_peeking"]["test_rows"]
    assert all(r["test_accuracy"] > 0.7 and 0 < len(r["top_features"]) <= 10 for r in found.values())
