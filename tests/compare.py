"""Helpers to compare a Spark result with a DuckDB result."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["price_bars", "rate_quotes", "bar_csv_lines", "universes"]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "isoformat"):
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
    return out


def assert_same_rows(spark_df: pd.DataFrame, duck_df: pd.DataFrame, keys: list[str],
                     rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Same columns, same keys, and equal values (floats within tolerance)."""
    a = _normalise(spark_df)
    b = _normalise(duck_df)[list(a.columns)]
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    a = a.sort_values(keys).reset_index(drop=True)
    b = b.sort_values(keys).reset_index(drop=True)
    for c in a.columns:
        for i, (x, y) in enumerate(zip(a[c].tolist(), b[c].tolist())):
            x_null = x is None or x is pd.NA or (isinstance(x, float) and math.isnan(x)) or x is pd.NaT
            y_null = y is None or y is pd.NA or (isinstance(y, float) and math.isnan(y)) or y is pd.NaT
            if x_null or y_null:
                assert x_null and y_null, f"{c} row {i}: {x!r} vs {y!r}"
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), \
                    f"{c} row {i}: {x!r} vs {y!r}"
            else:
                assert x == y, f"{c} row {i}: {x!r} vs {y!r}"
