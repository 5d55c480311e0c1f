"""Recursive (exponentially weighted) indicators: EMA, RSI and MACD.

An exponential moving average is a recursion, y_t = (1 - a) * y_{t-1} + a * x_t,
that no window frame expresses. Each ticker's series is bounded by the trading
calendar, so these run as one grouped pandas pass per ticker
(``applyInPandas``), Arrow-batched, after Spark has hash-partitioned the rows
by ticker. The series columns pass through unchanged so no join is needed to
put the results back.

Semantics, per ticker in date order:

* EMA: y equals x at the first present value, then the recursion above. Over
  g missing rows y holds its value; the next value gets the weighted mean of
  y and x with weights (1 - a)^(g + 1) and a. Output is NULL until ``span``
  present values have been seen; missing rows after that show the held value.
  There is no simple-average seed. a = 2 / (span + 1).
* RSI: d = x - previous x, 0 on the first row and where either is missing;
  gains and losses are its positive and negative parts, each smoothed as an
  EMA with a = 1 / window and ``window`` values required;
  rsi = 100 - 100 / (1 + gain / loss), and 100 when the smoothed loss is 0.
* MACD: EMA(12) - EMA(26); the signal line is a span-9 EMA of the MACD line
  seeded at its first value; the difference is MACD - signal.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def _ema(x: pd.Series, alpha: float, min_periods: int) -> pd.Series:
    return x.ewm(alpha=alpha, min_periods=min_periods, adjust=False, ignore_na=False).mean()


def ema_series(x: pd.Series, span: int) -> pd.Series:
    """Recursive EMA of one ordered series (see module docstring)."""
    return _ema(x, 2.0 / (span + 1.0), span)


def rsi_series(x: pd.Series, window: int = 14) -> pd.Series:
    d = x.diff()
    gain = d.where(d > 0, 0.0)
    loss = (-d).where(d < 0, 0.0)
    g = _ema(gain, 1.0 / window, window)
    lo = _ema(loss, 1.0 / window, window)
    with np.errstate(divide="ignore", invalid="ignore"):
        rsi = np.where(lo == 0, 100.0, 100.0 - 100.0 / (1.0 + g / lo))
    rsi = pd.Series(rsi, index=x.index)
    return rsi.where(g.notna() & lo.notna())


def macd_frame(x: pd.Series, fast: int = 12, slow: int = 26, signal: int = 9) -> pd.DataFrame:
    line = ema_series(x, fast) - ema_series(x, slow)
    sig = ema_series(line, signal)
    return pd.DataFrame({"macd": line, "macd_signal": sig, "macd_diff": line - sig})


def add_recursive_indicators(
    df: DataFrame,
    ema_spans: Sequence[int] = (),
    rsi_window: int | None = None,
    macd_spans: tuple[int, int, int] | None = None,
    value: str = "close",
    key: str = "ticker",
    time: str = "date",
) -> DataFrame:
    """Append ``ema_<span>``, ``rsi_<window>`` and/or ``macd``, ``macd_signal``,
    ``macd_diff`` columns, computed per ``key`` in ``time`` order.

    All other columns of ``df`` pass through unchanged; project before calling
    to keep the Arrow transfer narrow.
    """
    new_cols = [f"ema_{s}" for s in ema_spans]
    if rsi_window is not None:
        new_cols.append(f"rsi_{rsi_window}")
    if macd_spans is not None:
        new_cols += ["macd", "macd_signal", "macd_diff"]
    out_schema = T.StructType(df.schema.fields + [T.StructField(c, T.DoubleType()) for c in new_cols])
    input_names = df.columns
    spans = tuple(ema_spans)

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(time, kind="stable").reset_index(drop=True)
        x = pdf[value].astype("float64")
        extra = {}
        for s in spans:
            extra[f"ema_{s}"] = ema_series(x, s)
        if rsi_window is not None:
            extra[f"rsi_{rsi_window}"] = rsi_series(x, rsi_window)
        if macd_spans is not None:
            m = macd_frame(x, *macd_spans)
            for c in m.columns:
                extra[c] = m[c]
        out = pdf[input_names].copy()
        for c in new_cols:
            out[c] = extra[c]
        return out

    return df.groupBy(key).applyInPandas(per_series, schema=out_schema)
