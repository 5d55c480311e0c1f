"""Steps that get no rows at all."""

from __future__ import annotations

import pytest

from alphaframe.operators.metrics import classification_report
from alphaframe.operators.splits import time_series_folds


def test_folds_of_no_rows_are_an_error(spark):
    none = spark.createDataFrame([], "ticker string, date date, target_class int")
    with pytest.raises(ValueError, match="at least 6 training rows"):
        time_series_folds(none)


def test_report_of_no_rows_has_support_zero(spark):
    none = spark.createDataFrame([], "target_class int, prediction int")
    rows = classification_report(none, "target_class", "prediction").collect()
    assert {r["label"]: r["support"] for r in rows} == {"macro avg": 0, "weighted avg": 0}
