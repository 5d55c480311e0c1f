"""Daily ranking of features and adjusted close series. All prices and returns are made up."""

from __future__ import annotations

import datetime
import random
import statistics

import pytest

from alphaframe.operators import adjusted
from alphaframe.operators.adjusted import adjusted_history
from alphaframe.operators.drift import feature_drift
from alphaframe.operators.ranking import factor_report
from alphaframe.plans import sizing


def day(n):
    return datetime.date(2024, 1, n)


def ranks(values):
    return [sum(v < x for v in values) + (sum(v == x for v in values) + 1) / 2 for x in values]


def test_factor_report_equals_a_plain_computation(spark):
    rows = [(day(d), f"T{t}", ((t * 7 + d * 3) % 5) / 10, 1.0, ((t * 5 + d) % 11) / 100) for d in range(1, 6) for t in range(d + 2)]
    panel = spark.createDataFrame(rows, "date date, ticker string, a double, flat double, forward_return double")
    found = {r["feature"]: r for r in factor_report(panel, ["a", "flat"]).collect()}
    days = [sorted((r for r in rows if r[0] == day(d)), key=lambda r: r[1]) for d in range(3, 6)]  # 5 rows or more
    ics = [statistics.correlation(ranks([r[2] for r in rs]), ranks([r[4] for r in rs])) for rs in days]
    assert found["a"]["dates"] == found["flat"]["dates"] == 3
    assert found["a"]["mean_ic"] == pytest.approx(statistics.mean(ics)) and found["a"]["std_ic"] == pytest.approx(statistics.stdev(ics))
    assert found["flat"]["mean_ic"] is None and found["flat"]["std_ic"] is None
    for feature, column in (("a", 2), ("flat", 3)):
        for group in range(5):
            means = [statistics.mean(r[4] for i, r in enumerate(sorted(rs, key=lambda r: r[column])) if 5 * i // len(rs) == group)
                     for rs in days]
            assert found[feature][f"q{group + 1}_return"] == pytest.approx(statistics.mean(means))
    empty = factor_report(panel.where("ticker = 'none'"), ["a"]).collect()
    assert [tuple(r) for r in empty] == [("a", 0, *[None] * 7)]


def test_a_split_between_downloads_leaves_no_jump(spark):
    old, new = datetime.datetime(2024, 2, 1), datetime.datetime(2024, 3, 1)
    first = [("A", day(d), c, 1, old) for d, c in ((1, 100.0), (2, 110.0), (3, 121.0))]
    halved = [("a ", day(d), c, 2, new) for d, c in ((3, 60.5), (4, 66.55), (5, 0.0), (6, None), (7, float("nan")))]
    gap = [("B", day(1), 10.0, 1, old), ("B", day(2), 20.0, 2, new)]
    bars = spark.createDataFrame(first + first + halved + gap, "ticker string, date date, close double, load_id long, loaded_at timestamp")
    found = adjusted_history(bars).orderBy("ticker", "date").collect()
    a, b = [r for r in found if r["ticker"] == "A"], [r for r in found if r["ticker"] == "B"]
    assert [r["close"] for r in a] == [100.0, 110.0, 60.5, 66.55]
    assert [r["adjusted_close"] for r in a] == pytest.approx([50.0, 55.0, 60.5, 66.55])
    assert [r["daily_return"] for r in a[1:]] == pytest.approx([0.1] * 3) and a[0]["daily_return"] is None
    assert [r["linked"] for r in a] == [None, True, True, True]
    assert [(r["linked"], r["daily_return"], r["adjusted_close"]) for r in b] == [(None, None, 10.0), (False, 1.0, 20.0)]


def test_history_is_sorted_in_more_parts_when_there_are_more_bars(spark, monkeypatch):
    landed = datetime.datetime(2024, 2, 1)
    bars = spark.createDataFrame([(f"T{t}", day(d), 10.0 + t + d, t, landed) for t in range(20) for d in range(1, 6)] * 2,
                                 "ticker string, date date, close double, load_id long, loaded_at timestamp")
    monkeypatch.setattr(adjusted, "partitions_for", lambda df: sizing.partitions_for(df, rows=20))
    found = adjusted_history(bars)
    assert found.rdd.getNumPartitions() == 10
    assert found.count() == found.where("abs(adjusted_close - close) < 1e-9").count() == 100


def test_drift_is_the_largest_gap_between_distributions(spark):
    draw = random.Random(3)
    dates = [datetime.date(2021, 12, 5), datetime.date(2022, 1, 3), datetime.date(2022, 1, 20), datetime.date(2022, 2, 1)]
    rows = [(d, round(draw.gauss(d.month / 4, 1), 1), float(d.month == 2)) for d in dates for _ in range(60)]
    table = spark.createDataFrame(rows, "date date, a double, b double")
    found = {(r["feature"], r["month"]): r for r in feature_drift(table, ["a", "b"], "2022-01-01").collect()}
    assert len(found) == 4
    for (feature, month), r in found.items():
        column = {"a": 1, "b": 2}[feature]
        reference = [x[column] for x in rows if x[0].year == 2021]
        own = [x[column] for x in rows if x[0].replace(day=1) == month]
        gaps = [abs(sum(v <= x for v in own) / len(own) - sum(v <= x for v in reference) / len(reference)) for x in own + reference]
        assert r["rows"] == len(own) and r["distance"] == pytest.approx(max(gaps))
        assert (r["month_mean"], r["reference_mean"]) == pytest.approx((statistics.mean(own), statistics.mean(reference)))
    alone = feature_drift(table.where("date >= '2022-02-01'"), ["a"], "2022-01-01").collect()
    assert [(r["rows"], r["distance"], r["reference_mean"]) for r in alone] == [(60, None, None)]
