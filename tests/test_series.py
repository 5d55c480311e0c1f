"""The arrays behind the feature table give what the window expressions give."""

import numpy as np
from pyspark.sql import functions as F

from alphaframe.operators import indicators as ind
from alphaframe.operators.series import all_indicators
from alphaframe.plans.features import feature_table, labelled_table


def _closes(size=300):
    closes = np.random.default_rng(5).uniform(1, 9, size).round(1)
    closes[[20, 21]], closes[40] = np.nan, 0
    return closes


def _bars(spark, closes):
    return spark.createDataFrame([(i, None if np.isnan(c) else float(c)) for i, c in enumerate(closes)], "n int, close double").select(
        F.lit("A").alias("ticker"), F.date_add(F.lit("2020-01-01").cast("date"), F.col("n")).alias("date"), "close",
        F.col("close").alias("high"), F.col("close").alias("low"), F.col("close").alias("open"), F.lit(7).cast("long").alias("volume"))


def test_arrays_equal_window_expressions(spark):
    closes = _closes()
    df = ind.add_volatility(ind.add_log_returns(ind.add_simple_returns(_bars(spark, closes))))
    df = ind.add_price_over_ma(ind.add_moving_averages(ind.add_rolling_rank(df)))
    df = ind.add_bollinger(ind.add_price_to_range(ind.add_momentum(df)), 20, 2.0)
    expected, found = df.toPandas().sort_values("date"), all_indicators(closes)
    for name in expected.columns[7:]:
        np.testing.assert_allclose(found[name], expected[name].to_numpy(float), rtol=1e-12, atol=1e-15, err_msg=name)


def test_series_shorter_than_every_window():
    assert all(len(found) == 3 for found in all_indicators(np.array([1.0, 2.0, 3.0])).values())


def test_unlabelled_rows_stay_when_asked_for(spark):
    bars = _bars(spark, np.nan_to_num(_closes(320), nan=2.0) + 1)
    features, labelled = feature_table(bars), labelled_table(bars, 21)
    every = labelled_table(bars, 21, keep_unlabelled=True)
    assert every.drop("forward_return").exceptAll(features).isEmpty() and every.count() == features.count()
    assert every.where("forward_return is null").count() == 21
    assert every.where("forward_return is not null").exceptAll(labelled).isEmpty()
