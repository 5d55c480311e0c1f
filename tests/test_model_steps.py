"""Positions, folds, class balance, correlations, pruning and metrics against
brute-force versions computed in plain Python / NumPy on small built tables."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from alphaframe.operators import metrics, selection, splits


def _days(n: int, start: dt.date = dt.date(2020, 1, 1)) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range(n)]


def _panel_rows(seed: int = 7, n_tickers: int = 5, n_days: int = 40):
    rng = random.Random(seed)
    rows = []
    for d in _days(n_days):
        for t in range(n_tickers):
            # Some tickers miss some days, so dates hold different row counts.
            if rng.random() < 0.2:
                continue
            rows.append((f"T{t:02d}", d, rng.randint(0, 1)))
    rng.shuffle(rows)
    return rows


def test_positions_equal_global_sort(spark):
    rows = _panel_rows()
    df = spark.createDataFrame(rows, "ticker string, date date, target_class int").repartition(3)
    got = {(r["ticker"], r["date"]): r["position"]
           for r in splits.chronological_positions(df).collect()}
    want = {(t, d): i for i, (d, t) in enumerate(sorted((d, t) for t, d, _ in rows))}
    assert got == want


@pytest.mark.parametrize("n", [6, 7, 11, 60, 61, 65])
def test_folds_match_expanding_split(spark, n):
    rows = [("A", d, i % 2) for i, d in enumerate(_days(n))]
    df = spark.createDataFrame(rows, "ticker string, date date, target_class int")
    got = {r["position"]: r["fold"] for r in splits.time_series_folds(df).collect()}
    # Expanding splits: five equal validation blocks at the end, the first
    # block absorbing the remainder into the always-trained prefix.
    t = n // 6
    start = n - 5 * t
    want = {p: 0 for p in range(start)}
    for i in range(1, 6):
        for p in range(start + (i - 1) * t, start + i * t):
            want[p] = i
    assert got == want


@pytest.mark.parametrize("tickers, days", [(7, 1), (1, 20), (13, 9), (3, 2)])
def test_folds_without_positions_are_the_same(spark, tickers, days):
    rows = spark.createDataFrame([(f"T{t}", dt.date(2020, 1, 1 + d)) for t in range(tickers) for d in range(days)
                                  if (t + d) % 5], "ticker string, date date")
    if rows.count() < 6:
        with pytest.raises(ValueError, match="at least 6"):
            splits.with_folds(rows)
        return
    found, plan = splits.with_folds(rows), splits.time_series_folds(rows).select("ticker", "date", "fold")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, plan.collect()))
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()  # no row moves


def test_folds_need_enough_rows(spark):
    rows = [("A", d, 1) for d in _days(5)]
    df = spark.createDataFrame(rows, "ticker string, date date, target_class int")
    with pytest.raises(Exception, match="at least 6"):
        splits.time_series_folds(df).collect()


def test_class_balance_and_weight(spark):
    rows = _panel_rows(seed=3)
    df = spark.createDataFrame(rows, "ticker string, date date, target_class int")
    neg = sum(1 for r in rows if r[2] == 0)
    pos = len(rows) - neg
    got = splits.class_balance(df).first()
    assert (got["negatives"], got["positives"]) == (neg, pos)
    assert math.isclose(splits.positive_class_weight(df), neg / pos)


def test_missing_class_is_a_clear_error(spark):
    df = spark.createDataFrame([("A", d, 0) for d in _days(10)],
                               "ticker string, date date, target_class int")
    with pytest.raises(ValueError, match="both classes"):
        splits.positive_class_weight(df)


def test_fold_class_balance_counts_every_cell(spark):
    rows = [("A", d, 1) for d in _days(12)]
    df = spark.createDataFrame(rows, "ticker string, date date, target_class int")
    got = {(r["fold"], r["target_class"]): r["rows"]
           for r in splits.fold_class_balance(splits.time_series_folds(df)).collect()}
    assert len(got) == 12
    assert all(got[(f, 0)] == 0 for f in range(6))
    assert got[(0, 1)] == 2 and all(got[(f, 1)] == 2 for f in range(1, 6))


def _corr_panel(spark, n: int = 200, seed: int = 11):
    rng = np.random.default_rng(seed)
    target = rng.normal(size=n)
    a = target + rng.normal(scale=0.5, size=n)
    b = a * 2.0 + rng.normal(scale=0.01, size=n)      # nearly a copy of a
    c = rng.normal(size=n)                            # unrelated
    d = np.full(n, 3.0)                               # constant
    e = -target + rng.normal(scale=2.0, size=n)
    data = []
    for i in range(n):
        row = [float(a[i]), float(b[i]), float(c[i]), float(d[i]), float(e[i]), float(target[i])]
        if i % 17 == 0:
            row[0] = None                             # missing values drop pairwise
        if i % 23 == 0:
            row[4] = float("nan")
        data.append(tuple(row))
    schema = "a double, b double, c double, d double, e double, forward_return double"
    return spark.createDataFrame(data, schema), data


def _pairwise_corr(data, i, j):
    pairs = [(r[i], r[j]) for r in data
             if r[i] is not None and r[j] is not None and not math.isnan(r[i]) and not math.isnan(r[j])]
    if len(pairs) < 2:
        return None
    x = np.array([p[0] for p in pairs])
    y = np.array([p[1] for p in pairs])
    if x.std() == 0 or y.std() == 0:
        return None
    return float(np.corrcoef(x, y)[0, 1])


def test_target_correlation_matches_numpy(spark):
    df, data = _corr_panel(spark)
    names = ["a", "b", "c", "d", "e"]
    got = {r["feature"]: r["corr"] for r in selection.target_correlation(df, names).collect()}
    for i, name in enumerate(names):
        want = _pairwise_corr(data, i, 5)
        if want is None:
            assert got[name] is None
        else:
            assert math.isclose(got[name], want, rel_tol=1e-9), name


def test_prune_keeps_earlier_of_collinear_pair(spark):
    df, data = _corr_panel(spark)
    names = ["a", "b", "c", "d"]
    corr = selection.target_correlation(df, names)
    screen = selection.signal_screen(corr, 0.05)
    kept = selection.screened_names(screen)
    want_screen = [n for i, n in enumerate(names)
                   if (v := _pairwise_corr(data, i, 5)) is not None and abs(v) > 0.05]
    assert kept == want_screen
    matrix = selection.correlation_matrix(df, kept)
    assert matrix.count() == len(kept) * (len(kept) - 1) // 2
    report = {r["feature"]: r for r in selection.prune_report(screen, matrix).collect()}
    assert report["a"]["kept"] and not report["b"]["kept"]
    assert report["b"]["dropped_by"] == "a" and report["b"]["abs_corr"] > 0.9
    selected = selection.select_features(screen, matrix, excluded=[])
    assert [r["feature"] for r in selected.orderBy("rank").collect()] == \
        [n for n in kept if report[n]["kept"]]


def test_empty_selection_is_a_clear_error(spark):
    df, _ = _corr_panel(spark)
    corr = selection.target_correlation(df, ["c", "d"])
    screen = selection.signal_screen(corr, 0.99)
    matrix = selection.correlation_matrix(df, selection.screened_names(screen))
    with pytest.raises(ValueError, match="selection is empty"):
        selection.select_features(screen, matrix)


def _scored(spark, pairs):
    return spark.createDataFrame(pairs, "target_class int, prediction int")


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_metrics_match_brute_force(spark, seed):
    rng = random.Random(seed)
    pairs = [(rng.randint(0, 1), rng.randint(0, 1)) for _ in range(rng.randint(20, 200))]
    df = _scored(spark, pairs)
    cm = {(r["target_class"], r["prediction"]): r["rows"]
          for r in metrics.confusion_matrix(df).collect()}
    for t in (0, 1):
        for p in (0, 1):
            assert cm[(t, p)] == sum(1 for x in pairs if x == (t, p))
    acc = metrics.accuracy(df).first()
    assert acc["rows"] == len(pairs)
    assert math.isclose(acc["accuracy"], sum(1 for t, p in pairs if t == p) / len(pairs))
    report = {r["label"]: r for r in metrics.classification_report(df).collect()}
    f1s, precisions, recalls, supports = [], [], [], []
    for c in (0, 1):
        tp = sum(1 for t, p in pairs if t == c and p == c)
        pred = sum(1 for _, p in pairs if p == c)
        true = sum(1 for t, _ in pairs if t == c)
        prec = tp / pred if pred else 0.0
        rec = tp / true if true else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        row = report[str(c)]
        assert math.isclose(row["precision"], prec) and math.isclose(row["recall"], rec)
        assert math.isclose(row["f1"], f1, abs_tol=1e-12) and row["support"] == true
        f1s.append(f1), precisions.append(prec), recalls.append(rec), supports.append(true)
    assert math.isclose(report["macro avg"]["f1"], sum(f1s) / 2)
    assert math.isclose(report["weighted avg"]["recall"],
                        sum(r * s for r, s in zip(recalls, supports)) / len(pairs))


def test_report_with_one_class_only(spark):
    df = _scored(spark, [(1, 1), (1, 1), (1, 1)])
    report = {r["label"]: r for r in metrics.classification_report(df).collect()}
    assert set(report) == {"1", "macro avg", "weighted avg"}
    assert report["1"]["f1"] == 1.0 and report["macro avg"]["support"] == 3
    assert metrics.accuracy(_scored(spark, [])).first()["accuracy"] is None


def test_one_scan_gives_the_correlations_of_every_pair(spark):
    draw = np.random.default_rng(8)
    x = draw.normal(size=(500, 6)) + [0, 5, 1e6, 0, 0, 0]
    x[:, 3] = x[:, 1] * 2 + x[:, 3] * 0.1
    x[:, 5] = 0.1  # doesn't vary
    x[draw.random((500, 6)) < 0.1] = np.nan
    df = spark.createDataFrame([tuple(None if np.isnan(v) and i % 2 else float(v) for v in r) for i, r in enumerate(x)],
                               ", ".join(f"f{i} double" for i in range(6))).repartition(7)
    found = {(r["a"], r["b"]): r["corr"] for r in selection.correlations(df, df.columns).collect()}
    assert len(found) == 15
    for (a, b), corr in found.items():
        own = x[:, [int(a[1]), int(b[1])]]
        own = own[~np.isnan(own).any(1)]
        assert corr is None if "f5" in (a, b) else corr == pytest.approx(np.corrcoef(own.T)[0, 1], abs=1e-9)
    assert all(r["corr"] is None for r in selection.correlations(df.limit(0), df.columns).collect())
