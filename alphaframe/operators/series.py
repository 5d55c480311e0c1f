"""All indicators of one ticker's daily series at once, as arrays.

The definitions are those of :mod:`alphaframe.operators.indicators` and
:mod:`alphaframe.operators.recursive`, down to the order of additions. A series is in time order,
with NaN for missing values, and so is each result. Rolling values are built from shifted copies
of the whole series, so a row costs a few additions instead of a frame of its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from alphaframe.operators.recursive import macd_frame, rsi_series


def earlier(x: np.ndarray, n: int) -> np.ndarray:
    """The value ``n`` rows before each row."""
    out = np.full(len(x), np.nan)
    out[n:] = x[:max(len(x) - n, 0)]
    return out


def ratio(num: np.ndarray, den: np.ndarray) -> np.ndarray:
    return num / np.where(den == 0, np.nan, den)


def _frames(x: np.ndarray, n: int) -> list[np.ndarray]:
    """The oldest values of all full frames of ``n`` rows, then the second oldest, and so on."""
    return [x[k:max(len(x) - n + 1, 0) + k] for k in range(n)]


def _padded(found: np.ndarray, size: int) -> np.ndarray:
    return np.concatenate([np.full(size - len(found), np.nan), found])


def rolling_mean(x: np.ndarray, n: int) -> np.ndarray:
    return _padded(sum(_frames(x, n)) / n, len(x))


def rolling_deviation(x: np.ndarray, n: int, sample: bool) -> np.ndarray:
    """Standard deviation, updated value by value, so that equal values give exactly 0."""
    first, *rest = _frames(x, n)
    mean, squares = first, np.zeros(len(first))
    for count, value in enumerate(rest, 2):
        delta = value - mean
        step = delta / count
        mean = mean + step
        squares += delta * (delta - step)
    return _padded(np.sqrt(squares / (n - sample)), len(x))


def rolling_rank(x: np.ndarray, n: int) -> np.ndarray:
    """Share of the n - 1 earlier values that are at most today's."""
    *before, today = _frames(x, n)
    missing = np.isnan([*before, today]).any(0)
    return _padded(np.where(missing, np.nan, sum(b <= today for b in before) / (n - 1)), len(x))


def rolling_extreme(x: np.ndarray, n: int, larger: np.ufunc) -> np.ndarray:
    """Largest (``np.maximum``) or smallest (``np.minimum``) of the last n values, by doubling."""
    span = 1
    while span < n:
        step = min(span, n - span)
        x = larger(x, earlier(x, step))
        span += step
    return x


def all_indicators(close: np.ndarray) -> dict[str, np.ndarray]:
    """Every feature column of one series of closes."""
    with np.errstate(all="ignore"):
        found = {}
        for n in (1, 5, 21):
            grown = ratio(close, earlier(close, n))
            found |= {f"return_{n}d": grown - 1.0, f"log_return_{n}d": np.log(np.where(grown > 0, grown, np.nan)),
                      f"momentum_{n}d": grown}
        for n in (5, 21):
            found[f"vol_{n}d"] = rolling_deviation(found["return_1d"], n, sample=True)
        found |= {"rank_5d": rolling_rank(close, 5), "ma_10": rolling_mean(close, 10), "ma_21": rolling_mean(close, 21)}
        found["price_over_ma10"] = ratio(close, found["ma_10"])
        found["price_52w_high"] = ratio(close, rolling_extreme(close, 252, np.maximum))
        found["price_52w_low"] = ratio(close, rolling_extreme(close, 252, np.minimum))
        middle, deviation = rolling_mean(close, 20), rolling_deviation(close, 20, sample=False)
        high, low = middle + 2.0 * deviation, middle - 2.0 * deviation
        found |= {"bb_bbm": middle, "bb_bbh": high, "bb_bbl": low, "bb_width": high - low}
    series = pd.Series(close)
    return found | {"rsi_14": rsi_series(series, 14).to_numpy()} | {
        name: column.to_numpy() for name, column in macd_frame(series, 12, 26, 9).items()}
