"""Approximate summaries hold their error bounds against exact counts."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from alphaframe.plans import queries as q
from tests.conftest import data_root

QUANTILES = {"q01": 0.01, "q05": 0.05, "q50": 0.5, "q95": 0.95, "q99": 0.99}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_return_quantiles_rank_error(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    got = {r["ticker"]: r for r in q.approx_return_quantiles(spark, data_dir).collect()}
    returns = (q.simple_returns(spark, data_dir).where(F.col("return_1d").isNotNull())
               .select("ticker", "return_1d").toPandas())
    by_ticker = {t: np.sort(g["return_1d"].to_numpy()) for t, g in returns.groupby("ticker")}
    assert set(got) == set(by_ticker)
    for t, values in by_ticker.items():
        n = len(values)
        assert got[t]["n"] == n
        for col, qv in QUANTILES.items():
            v = got[t][col]
            below = np.searchsorted(values, v, side="left")
            at_or_below = np.searchsorted(values, v, side="right")
            assert below <= (qv + 0.01) * n + 1e-9, (t, col)
            assert at_or_below >= (qv - 0.01) * n - 1e-9, (t, col)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_ticker_count_error(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    got = {r["date"]: r["tickers"] for r in q.approx_daily_ticker_count(spark, data_dir).collect()}
    exact = {r["date"]: r["n"] for r in q.merge_bar_loads(spark, data_dir)
             .where(F.col("close").isNotNull()).groupBy("date")
             .agg(F.count_distinct("ticker").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(v >= 1 for v in got.values())
    close = sum(1 for d, n in exact.items() if abs(got[d] - n) <= 0.05 * n)
    assert close >= 0.95 * len(exact)
