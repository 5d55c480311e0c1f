"""Reusable column expressions."""

from alphaframe.functions.columns import (
    compound_rate,
    full_window,
    guarded_corr,
    nan_to_null,
    normalized_ticker,
    positive_log,
    ratio,
    utc_day,
)

__all__ = [
    "compound_rate", "full_window", "guarded_corr", "nan_to_null",
    "normalized_ticker", "positive_log", "ratio", "utc_day",
]
