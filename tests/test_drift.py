"""Drift of features, with ranges far smaller than the values of a feature."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from alphaframe.operators import drift


@pytest.mark.parametrize("range_rows", [7, 1000])
def test_distance_does_not_depend_on_ranges(spark, monkeypatch, range_rows):
    monkeypatch.setattr(drift, "RANGE_ROWS", range_rows)
    draw = np.random.default_rng(3)
    days, smooth, steps = draw.integers(0, 120, 600), draw.normal(size=600), draw.integers(0, 4, 600) / 4
    rows = spark.createDataFrame(list(zip(*(c.tolist() for c in (days, smooth + days / 90, steps)))), "d int, smooth double, steps double")
    rows = rows.select(F.date_add(F.lit("2021-11-01").cast("date"), F.col("d")).alias("date"), "smooth", "steps")
    found = {(r["feature"], r["month"].month): r["distance"] for r in drift.feature_drift(rows, ["smooth", "steps"], "2022-01-01").collect()}
    local = rows.toPandas()
    months = np.array([d.year * 12 + d.month for d in local["date"]])
    expected = {}
    for name in ("smooth", "steps"):
        x = local[name].round(9).to_numpy()
        before = x[months < 2022 * 12 + 1]
        for month in sorted(set(months[months > 2022 * 12])):
            own = x[months == month]
            expected[name, month - 2022 * 12] = max(abs((own <= v).mean() - (before <= v).mean()) for v in x)
    assert found == pytest.approx(expected)


def test_no_earlier_rows_and_no_later_ones(spark):
    rows = spark.sql("select date'2022-03-04' as date, 1.5D as a union all select date'2022-03-05', 2.5D")
    only = drift.feature_drift(rows, ["a"], "2022-01-01").collect()
    assert [(r["rows"], r["distance"], r["month_mean"], r["reference_mean"]) for r in only] == [(2, None, 2.0, None)]
    assert drift.feature_drift(rows, ["a"], "2023-01-01").isEmpty()
