"""Column expressions used by the operators. All are JVM-side built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so that a NaN never passes a comparison."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den, NULL when either is NULL or den is 0 (never an infinity)."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.try_divide(num, den)


def positive_log(x: Column) -> Column:
    """Natural log of a positive number; NULL otherwise."""
    return F.when(x > 0, F.log(x))


def full_window(value: Column, present: Column, n: int) -> Column:
    """A rolling value kept only when all n rows of its frame are present."""
    return F.when(present == n, value)


def compound_rate(annual_percent: Column, days: int = 21, year: int = 252) -> Column:
    """Annual percent yield to the compounded return over ``days`` trading days."""
    return F.pow(F.lit(1.0) + annual_percent / 100.0 / year, F.lit(float(days))) - 1.0


def utc_day(ts: Column | str) -> Column:
    """Calendar day (UTC) of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def guarded_corr(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation over rows where both sides hold a number.

    NaN counts as missing, like NULL. NULL when either side has zero variance
    or fewer than two rows remain, where Spark's ``corr`` would divide by zero.
    """
    x = nan_to_null(x)
    y = nan_to_null(y)
    xs = F.when(y.isNotNull(), x)
    ys = F.when(x.isNotNull(), y)
    return F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))


def normalized_ticker(c: Column | str) -> Column:
    """Ticker text trimmed of blanks and upper-cased."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(c))
