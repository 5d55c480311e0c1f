"""Feature and label tables built from the merged daily bars.

Plan shape: the merge aggregates on (ticker, date), and one shuffle on ticker feeds a grouped
pass that computes all indicators of a ticker's series as arrays. The same pass drops incomplete
rows and adds the forward return. A ticker's series is bounded by the trading calendar.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from alphaframe.operators import indicators as ind
from alphaframe.operators.series import all_indicators
from alphaframe.schema import BAR_COLUMNS, FEATURE_COLUMNS, FEATURE_TABLE_COLUMNS, LABELLED_TABLE_COLUMNS


def _finish(bars: DataFrame, complete: bool, forward_days: int | None, columns: list[str],
            keep_unlabelled: bool = False) -> DataFrame:
    """``columns`` of each ticker's series; ``complete`` keeps only rows without a missing value.

    With ``forward_days``, rows that have no row so many kept rows later are dropped, or have no
    forward return if ``keep_unlabelled``.
    """
    bars = bars.select("ticker", "date", *BAR_COLUMNS)
    types = {f.name: f.dataType for f in bars.schema}

    def per_series(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("date")
        own = {c: rows[c].to_numpy().astype(float) for c in BAR_COLUMNS}
        found = all_indicators(own["close"])
        kept = np.arange(len(rows))
        if complete:
            kept = np.flatnonzero(~np.isnan([*own.values(), *(found[c] for c in FEATURE_COLUMNS)]).any(0))
        if forward_days is not None:
            now, ahead = own["close"][kept[:-forward_days]], own["close"][kept[forward_days:]]
            with np.errstate(all="ignore"):
                forward = ahead / np.where(now == 0, np.nan, now) - 1.0
            found["forward_return"] = np.full(len(rows), np.nan)
            found["forward_return"][kept[:-forward_days]] = forward
            if not keep_unlabelled:
                kept = kept[~np.isnan(found["forward_return"][kept])]
        bars_kept = rows.take(pa.array(kept))
        return pa.table({c: bars_kept[c] if c in types else pa.array(found[c][kept], from_pandas=True) for c in columns})

    schema = T.StructType([T.StructField(c, types.get(c, T.DoubleType())) for c in columns])
    return bars.groupBy("ticker").applyInArrow(per_series, schema)


def with_all_indicators(bars: DataFrame) -> DataFrame:
    """Every indicator column on every bar row (undefined values are NULL).

    ``bars`` has ticker, date, close, high, low, open, volume, one row per
    (ticker, date).
    """
    return _finish(bars, False, None, FEATURE_TABLE_COLUMNS)


def feature_table(bars: DataFrame) -> DataFrame:
    """The 24 features per ticker, keeping only rows where bars and features are all present.

    A series of N gap-free rows gives max(N - 251, 0) rows (the 252-row window).
    """
    return _finish(bars, True, None, FEATURE_TABLE_COLUMNS)


def labelled_table(bars: DataFrame, days: int = 21, keep_unlabelled: bool = False) -> DataFrame:
    """Feature rows plus the ``days``-row forward return, from bars in one pass.

    The horizon counts surviving feature rows, so it stretches across dropped
    rows; rows without a ``days``-th later row are dropped, or have a null return
    if ``keep_unlabelled``.
    """
    return _finish(bars, True, days, LABELLED_TABLE_COLUMNS, keep_unlabelled)


def label_table(features: DataFrame, days: int = 21) -> DataFrame:
    """Forward return over an existing feature table (for example one read back
    from storage), as a native lead window over each ticker's rows."""
    return ind.add_forward_return(features, days).select(*LABELLED_TABLE_COLUMNS)
