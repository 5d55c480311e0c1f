"""Small helpers: the shared checkpoint folder name and a study's split date."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from alphaframe.plans.training import study_split_date, universe_training
from alphaframe.schema import BAR_COLUMNS, FEATURE_COLUMNS
from alphaframe.session import _named_checkpoint_dir


def test_checkpoint_folder_drops_the_application_subfolder():
    assert _named_checkpoint_dir("file:/data/ckpt/0e676930-925a-4c48-a445-b822970d64db") == "file:/data/ckpt"
    assert _named_checkpoint_dir("hdfs://nn/ckpt/jobs") == "hdfs://nn/ckpt/jobs"
    assert _named_checkpoint_dir(None) is None


def test_study_split_date():
    start, end = dt.date(2020, 1, 1), dt.date(2021, 1, 1)
    assert study_split_date(start, end, dt.date(2020, 6, 1)) == dt.date(2020, 6, 1)
    assert study_split_date(start, end, None) == start + (end - start) * 0.8
    assert start < study_split_date(start, end, None) < end


STUDIES = ("universe_id bigint, name string, tickers array<string>, start_date date, end_date date, "
           "split_date date, created_at timestamp")


def made_up_tables(spark):
    """Labelled rows and rates for one study of each status. Feature values and returns are invented."""
    day = F.date_add(F.lit("2020-01-01").cast("date"), F.col("id").cast("int"))
    rows = spark.range(200).select(F.explode(F.array(*map(F.lit, ["GOOD", "UP", "FLAT"]))).alias("ticker"), day.alias("date"), "id")
    rows = rows.select("ticker", "date", *[F.rand(i).alias(c) for i, c in enumerate(BAR_COLUMNS + FEATURE_COLUMNS)], "id")
    returns = (F.when(F.col("ticker") == "GOOD", F.col("return_5d") - 0.5).when(F.col("ticker") == "UP", F.lit(1.0))
               .otherwise(F.when(F.col("id") % 2 == 0, 0.5).otherwise(-0.5)))
    labelled = rows.withColumn("forward_return", returns)
    for c in BAR_COLUMNS + FEATURE_COLUMNS:  # features of FLAT never vary, so none is selected
        labelled = labelled.withColumn(c, F.when(F.col("ticker") == "FLAT", 1.0).otherwise(F.col(c)))
    rates = spark.range(190).select(day.alias("date"), F.lit(0.0).alias("rfr_21d"))
    return labelled.drop("id").checkpoint(), rates


def test_each_study_is_reported_with_its_status(spark):
    start, end, created = dt.date(2020, 1, 1), dt.date(2021, 1, 1), dt.datetime(2021, 1, 1)
    split = dt.date(2020, 5, 1)
    studies = spark.createDataFrame(
        [(1, "trains", [" good", "GOOD"], start, end, split, created), (2, "one class", ["up"], start, end, split, created),
         (3, "nothing to learn", ["FLAT"], start, end, split, created), (4, "no bars", ["zzzz"], start, end, None, created),
         (5, "short", ["GOOD"], start, dt.date(2020, 1, 7), None, created)], STUDIES)
    kept, tables = {}, made_up_tables(spark)
    found = {r["universe_id"]: r for r in universe_training(spark, *tables, studies, n_iter=1, keep=kept.__setitem__).collect()}
    assert {i: r["status"] for i, r in found.items()} == {
        1: "ok", 2: "missing_class", 3: "no_features", 4: "too_few_rows", 5: "too_few_rows"}
    # 121 days come before the split; rates end after 190 days.
    assert (found[1]["train_rows"], found[1]["test_rows"]) == (121, 69) and list(kept) == [1]
    assert len(found[1]["fold_accuracy"]) == 5 and found[1]["test_accuracy"] > 0.7
    assert "return_5d" in found[1]["selected_features"]
    assert all(found[i][c] is None for i in (2, 3, 4, 5) for c in found[i].asDict() if c not in
               ("universe_id", "status", "split_date", "train_rows", "test_rows"))
    assert found[4]["split_date"] == start + dt.timedelta(days=292)  # 80% of 366 days
    assert (found[5]["train_rows"], found[5]["test_rows"]) == (4, 1)


def test_an_unexpected_error_fails_the_job(spark):
    study = [(1, "trains", ["GOOD"], dt.date(2020, 1, 1), dt.date(2021, 1, 1), dt.date(2020, 5, 1), dt.datetime(2021, 1, 1))]

    def full(universe_id, result):
        raise ValueError("the store is full")

    with pytest.raises(ValueError, match="full"):
        universe_training(spark, *made_up_tables(spark), spark.createDataFrame(study, STUDIES), n_iter=1, keep=full)
