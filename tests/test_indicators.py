"""Indicators on small series built here, against worked examples and a
plain-Python brute force of each definition."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from alphaframe.operators import indicators as ind
from alphaframe.operators.recursive import add_recursive_indicators
from alphaframe.plans.features import feature_table, labelled_table, with_all_indicators

DAY0 = dt.date(2020, 1, 1)


def bars_df(spark, series: dict[str, list]):
    rows = []
    for ticker, closes in series.items():
        for i, c in enumerate(closes):
            rows.append((ticker, DAY0 + dt.timedelta(days=i), c, None if c is None else c + 1,
                         None if c is None else c - 1, c, 1000))
    random.Random(7).shuffle(rows)
    return spark.createDataFrame(
        rows, "ticker string, date date, close double, high double, low double, open double, volume bigint")


def column(df, name, ticker="A"):
    return [r[name] for r in df.where(F.col("ticker") == ticker).orderBy("date").select(name).collect()]


def close_to(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


EXAMPLE = [10.0, 11.0, 9.0, 12.0, 12.0, 8.0]


def test_worked_example_windows(spark):
    df = bars_df(spark, {"A": EXAMPLE})
    r = ind.add_simple_returns(df, (1,))
    assert all(close_to(a, b, 1e-6) for a, b in zip(column(r, "return_1d"),
                                                     [None, 0.1, -0.181818, 0.333333, 0.0, -0.333333]))
    lr = ind.add_log_returns(df, (5,))
    assert close_to(column(lr, "log_return_5d")[5], -0.223144, 1e-5)
    vol = ind.add_volatility(df, (5,))
    assert column(vol, "vol_5d")[:5] == [None] * 5
    assert close_to(column(vol, "vol_5d")[5], 0.256876, 1e-5)
    rank = column(ind.add_rolling_rank(df, 5), "rank_5d")
    assert rank == [None, None, None, None, 1.0, 0.0]
    ma = column(ind.add_moving_averages(df, (3,)), "ma_3")
    assert all(close_to(a, b, 1e-6) for a, b in zip(ma, [None, None, 10, 10.666667, 11, 10.666667]))
    hi = column(df.withColumn("h", F.col("close") / ind.rolling_max("close", 3)), "h")
    assert all(close_to(a, b, 1e-6) for a, b in zip(hi, [None, None, 0.818182, 1, 1, 0.666667]))
    bb = column(ind.add_bollinger(df, 3, 2.0), "bb_bbh")
    assert all(close_to(a, b, 1e-6) for a, b in
               zip(bb, [None, None, 11.632993, 13.161105, 13.828427, 14.437903]))
    fwd = column(ind.add_forward_return(df, 2), "forward_return")
    assert all(close_to(a, b, 1e-6) for a, b in zip(fwd, [-0.1, 0.090909, 0.333333, -0.333333]))


def test_worked_example_recursive(spark):
    df = bars_df(spark, {"A": EXAMPLE}).select("ticker", "date", "close")
    out = add_recursive_indicators(df, ema_spans=(3,), rsi_window=3)
    assert all(close_to(a, b, 1e-9) for a, b in zip(column(out, "ema_3"),
                                                     [None, None, 9.75, 10.875, 11.4375, 9.71875]))
    assert all(close_to(a, b, 1e-6) for a, b in zip(column(out, "rsi_3"),
                                                     [None, None, 25, 72.093023, 72.093023, 25]))


def brute_ema(xs, span):
    a = 2.0 / (span + 1)
    return brute_ewm(xs, a, span)


def brute_ewm(xs, a, min_periods):
    out, y, seen, gap = [], None, 0, 0
    for x in xs:
        if x is None:
            gap += 1
        else:
            if y is None:
                y = x
            else:
                w_old = (1 - a) ** (gap + 1)
                y = (w_old * y + a * x) / (w_old + a)
            seen += 1
            gap = 0
        out.append(y if seen >= min_periods else None)
    return out


def brute_rsi(xs, window):
    gains, losses = [], []
    for i, x in enumerate(xs):
        prev = xs[i - 1] if i > 0 else None
        d = 0.0 if (x is None or prev is None) else x - prev
        gains.append(max(d, 0.0))
        losses.append(max(-d, 0.0))
    g = brute_ewm(gains, 1.0 / window, window)
    lo = brute_ewm(losses, 1.0 / window, window)
    out = []
    for a, b in zip(g, lo):
        if a is None or b is None:
            out.append(None)
        elif b == 0:
            out.append(100.0)
        else:
            out.append(100 - 100 / (1 + a / b))
    return out


def brute_macd(xs):
    fast, slow = brute_ema(xs, 12), brute_ema(xs, 26)
    line = [None if a is None or b is None else a - b for a, b in zip(fast, slow)]
    sig = brute_ewm(line, 2.0 / 10, 9)
    diff = [None if a is None or b is None else a - b for a, b in zip(line, sig)]
    return line, sig, diff


def noisy_series(seed, n, nulls=()):
    rnd = random.Random(seed)
    xs, v = [], 100.0
    for i in range(n):
        v *= 1 + rnd.gauss(0, 0.02)
        xs.append(None if i in nulls else v)
    return xs


def test_recursive_matches_brute_force_with_gaps(spark):
    series = {"A": noisy_series(1, 120, nulls={0, 5, 6, 7, 40, 41, 119}),
              "B": noisy_series(2, 60),
              "C": [50.0] * 40}
    df = bars_df(spark, series).select("ticker", "date", "close")
    out = add_recursive_indicators(df, ema_spans=(12, 26), rsi_window=14, macd_spans=(12, 26, 9))
    for t, xs in series.items():
        for name, want in [("ema_12", brute_ema(xs, 12)), ("ema_26", brute_ema(xs, 26)),
                           ("rsi_14", brute_rsi(xs, 14))]:
            got = column(out, name, t)
            assert all(close_to(a, b) for a, b in zip(got, want)), (t, name)
        line, sig, diff = brute_macd(xs)
        for name, want in [("macd", line), ("macd_signal", sig), ("macd_diff", diff)]:
            assert all(close_to(a, b) for a, b in zip(column(out, name, t), want)), (t, name)
    flat = column(out, "rsi_14", "C")
    assert flat[13:] == [100.0] * (40 - 13)
    assert all(v == 0 for v in column(out, "macd", "C")[25:])


def test_warm_up_rows(spark):
    df = bars_df(spark, {"A": noisy_series(3, 251), "B": noisy_series(4, 252),
                         "C": noisy_series(5, 272), "D": noisy_series(6, 273)})
    feats = feature_table(df)
    counts = {r["ticker"]: r["count"] for r in feats.groupBy("ticker").count().collect()}
    assert counts.get("A", 0) == 0 and counts["B"] == 1
    labels = labelled_table(df)
    lc = {r["ticker"]: r["count"] for r in labels.groupBy("ticker").count().collect()}
    assert lc.get("C", 0) == 0 and lc["D"] == 1


def test_missing_close_drops_window(spark):
    xs = noisy_series(8, 600, nulls={300})
    feats = feature_table(bars_df(spark, {"A": xs}))
    dates = {r["date"] for r in feats.collect()}
    idx = sorted((d - DAY0).days for d in dates)
    assert 300 not in idx and 551 not in idx and 552 in idx
    assert len(idx) == (600 - 251) - 252


def test_zero_close_gives_null_not_error(spark):
    xs = noisy_series(9, 30)
    xs[10] = 0.0
    out = with_all_indicators(bars_df(spark, {"A": xs}))
    r1 = column(out, "return_1d")
    lr = column(out, "log_return_1d")
    assert r1[11] is None and lr[10] is None and lr[11] is None


def test_tickers_do_not_affect_each_other(spark):
    a, b = noisy_series(10, 300), noisy_series(11, 300)
    both = feature_table(bars_df(spark, {"A": a, "B": b}))
    alone = feature_table(bars_df(spark, {"A": a}))
    assert both.where("ticker = 'A'").exceptAll(alone).count() == 0
    assert alone.exceptAll(both.where("ticker = 'A'")).count() == 0


def test_later_bar_never_changes_earlier_features(spark):
    xs = noisy_series(12, 300)
    full = with_all_indicators(bars_df(spark, {"A": xs}))
    cut = with_all_indicators(bars_df(spark, {"A": xs[:280]}))
    left = full.where(F.col("date") < DAY0 + dt.timedelta(days=280))
    assert left.exceptAll(cut).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_rsi_bounds_and_range_law(spark, seed):
    out = with_all_indicators(bars_df(spark, {"A": noisy_series(seed, 400)}))
    rows = out.where(F.col("rsi_14").isNotNull() & F.col("price_52w_high").isNotNull()).collect()
    assert rows
    for r in rows:
        assert 0 <= r["rsi_14"] <= 100
        assert r["price_52w_high"] <= 1 <= r["price_52w_low"]
        assert close_to(r["momentum_5d"], r["return_5d"] + 1, 1e-12)
