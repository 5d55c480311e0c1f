"""Plain SQL statements of what several queries return.

They run on DuckDB over the landed tables registered as views under their own
names (price_bars, rate_quotes, bar_csv_lines, universes) and serve as an
independent statement of each query's result in the test suite.
"""

# Landed bars normalised, then the latest delivery per (ticker, date).
MERGED_BARS_CTE = """
norm AS (
  SELECT upper(trim(ticker)) AS ticker, ticker AS source_ticker, date,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         volume, load_id, loaded_at
  FROM price_bars
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, date
                               ORDER BY loaded_at DESC, load_id DESC, source_ticker DESC) AS rn
  FROM norm
),
merged AS (
  SELECT ticker, date, close, high, low, open, volume, load_id, loaded_at
  FROM ranked WHERE rn = 1
)
"""

MERGED_BARS_SQL = f"WITH {MERGED_BARS_CTE} SELECT * FROM merged"

BAR_QUALITY_REPORT_SQL = f"""
WITH {MERGED_BARS_CTE}
SELECT ticker,
       count(*) AS raw_rows,
       count(DISTINCT (load_id, ticker, date, close, high, low, open, volume, loaded_at)) AS distinct_rows,
       count(DISTINCT load_id) AS loads,
       count(DISTINCT date) AS dates,
       count(*) FILTER (WHERE close IS NULL) AS null_close,
       count(*) FILTER (WHERE close = 0) AS zero_close,
       count(*) FILTER (WHERE volume IS NULL) AS null_volume,
       count(*) FILTER (WHERE high < low) AS high_below_low
FROM norm GROUP BY ticker
"""

RESTATED_BARS_SQL = f"""
WITH {MERGED_BARS_CTE},
versions AS (
  SELECT ticker, date, count(DISTINCT close) AS versions, min(close) AS min_close, max(close) AS max_close
  FROM norm GROUP BY ticker, date
)
SELECT v.ticker, v.date, v.versions, v.min_close, v.max_close, m.close AS latest_close
FROM versions v JOIN merged m USING (ticker, date)
WHERE v.versions >= 2
"""

BAR_COVERAGE_SQL = f"""
WITH {MERGED_BARS_CTE}
SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS bars,
       count(*) FILTER (WHERE close IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
                        AND open IS NOT NULL AND volume IS NOT NULL) AS complete_bars
FROM merged GROUP BY ticker
"""

INVALID_BARS_SQL = f"""
WITH {MERGED_BARS_CTE}
SELECT ticker, date, close, high, low,
       CASE WHEN close <= 0 THEN 'nonpositive_close' ELSE 'high_below_low' END AS reason
FROM merged
WHERE close IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND open IS NOT NULL
  AND volume IS NOT NULL AND (close <= 0 OR high < low)
"""

DROP_INCOMPLETE_BARS_SQL = f"""
WITH {MERGED_BARS_CTE}
SELECT ticker, date, close, high, low, open, volume FROM merged
WHERE close IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND open IS NOT NULL
  AND volume IS NOT NULL
"""

MERGED_RATE_QUOTES_SQL = """
SELECT symbol, date, close, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY loaded_at DESC) AS rn
  FROM rate_quotes) WHERE rn = 1
"""

RISK_FREE_RATES_SQL = f"""
SELECT date, close AS irx, pow(1 + close / 100 / 252, 21) - 1 AS rfr_21d
FROM ({MERGED_RATE_QUOTES_SQL}) WHERE symbol = '^IRX' AND close IS NOT NULL
"""

_SERIES = f"""
WITH {MERGED_BARS_CTE},
s AS (SELECT ticker, date, close FROM merged)
"""

SIMPLE_RETURNS_SQL = _SERIES + """
SELECT ticker, date,
       close / nullif(lag(close, 1) OVER w, 0) - 1 AS return_1d,
       close / nullif(lag(close, 5) OVER w, 0) - 1 AS return_5d,
       close / nullif(lag(close, 21) OVER w, 0) - 1 AS return_21d
FROM s WINDOW w AS (PARTITION BY ticker ORDER BY date)
"""

LOG_RETURNS_SQL = _SERIES + """
SELECT ticker, date,
       CASE WHEN close / nullif(lag(close, 1) OVER w, 0) > 0 THEN ln(close / lag(close, 1) OVER w) END AS log_return_1d,
       CASE WHEN close / nullif(lag(close, 5) OVER w, 0) > 0 THEN ln(close / lag(close, 5) OVER w) END AS log_return_5d,
       CASE WHEN close / nullif(lag(close, 21) OVER w, 0) > 0 THEN ln(close / lag(close, 21) OVER w) END AS log_return_21d
FROM s WINDOW w AS (PARTITION BY ticker ORDER BY date)
"""

MOMENTUM_SQL = _SERIES + """
SELECT ticker, date,
       close / nullif(lag(close, 5) OVER w, 0) AS momentum_5d,
       close / nullif(lag(close, 21) OVER w, 0) AS momentum_21d
FROM s WINDOW w AS (PARTITION BY ticker ORDER BY date)
"""

ROLLING_VOLATILITY_SQL = _SERIES + """,
r AS (SELECT ticker, date, close / nullif(lag(close, 1) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS r1 FROM s)
SELECT ticker, date,
       CASE WHEN count(r1) OVER w5 = 5 THEN stddev_samp(r1) OVER w5 END AS vol_5d,
       CASE WHEN count(r1) OVER w21 = 21 THEN stddev_samp(r1) OVER w21 END AS vol_21d
FROM r WINDOW w5 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
              w21 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)
"""

ROLLING_RANK_SQL = _SERIES + """
SELECT ticker, date,
       CASE WHEN count(close) OVER w5 = 5 THEN
         ((lag(close, 1) OVER w <= close)::INT + (lag(close, 2) OVER w <= close)::INT
          + (lag(close, 3) OVER w <= close)::INT + (lag(close, 4) OVER w <= close)::INT) / 4.0
       END AS rank_5d
FROM s WINDOW w AS (PARTITION BY ticker ORDER BY date),
              w5 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

MOVING_AVERAGES_SQL = _SERIES + """
SELECT ticker, date,
       CASE WHEN count(close) OVER w10 = 10 THEN avg(close) OVER w10 END AS ma_10,
       CASE WHEN count(close) OVER w21 = 21 THEN avg(close) OVER w21 END AS ma_21
FROM s WINDOW w10 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
              w21 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)
"""

PRICE_OVER_MA_SQL = _SERIES + """
SELECT ticker, date,
       close / nullif(CASE WHEN count(close) OVER w10 = 10 THEN avg(close) OVER w10 END, 0) AS price_over_ma10
FROM s WINDOW w10 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""

PRICE_TO_52W_RANGE_SQL = _SERIES + """
SELECT ticker, date,
       close / nullif(CASE WHEN count(close) OVER w = 252 THEN max(close) OVER w END, 0) AS price_52w_high,
       close / nullif(CASE WHEN count(close) OVER w = 252 THEN min(close) OVER w END, 0) AS price_52w_low
FROM s WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW)
"""

BOLLINGER_BANDS_SQL = _SERIES + """,
b AS (
  SELECT ticker, date,
         CASE WHEN count(close) OVER w = 20 THEN avg(close) OVER w END AS m,
         CASE WHEN count(close) OVER w = 20 THEN stddev_pop(close) OVER w END AS sd
  FROM s WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT ticker, date, m AS bb_bbm, m + 2 * sd AS bb_bbh, m - 2 * sd AS bb_bbl,
       (m + 2 * sd) - (m - 2 * sd) AS bb_width
FROM b
"""

FORWARD_RETURN_SQL = _SERIES + """,
f AS (SELECT ticker, date, close,
             lead(close, 21) OVER (PARTITION BY ticker ORDER BY date) / nullif(close, 0) - 1 AS forward_return
      FROM s)
SELECT * FROM f WHERE forward_return IS NOT NULL
"""

HIT_RATE_BY_TICKER_SQL = f"""
WITH fwd AS ({FORWARD_RETURN_SQL}),
rates AS ({RISK_FREE_RATES_SQL})
SELECT ticker, count(*) AS rows, count(*) FILTER (WHERE forward_return > rfr_21d) AS hits,
       count(*) FILTER (WHERE forward_return > rfr_21d) / count(*) AS hit_rate
FROM fwd JOIN rates USING (date) GROUP BY ticker
"""

_MEMBERS = """
members AS (
  SELECT DISTINCT universe_id, upper(trim(entry)) AS ticker, start_date, end_date
  FROM (SELECT universe_id, start_date, end_date, unnest(tickers) AS entry FROM universes)
)
"""

SCAN_UNIVERSE_SQL = f"""
WITH {MERGED_BARS_CTE}, {_MEMBERS}
SELECT u.universe_id, m.ticker, m.date, m.close, m.high, m.low, m.open, m.volume
FROM merged m JOIN members u ON m.ticker = u.ticker
WHERE m.date >= u.start_date AND m.date < u.end_date
"""

UNIVERSE_DATE_BOUNDS_SQL = f"""
WITH {MERGED_BARS_CTE}, {_MEMBERS},
hits AS (
  SELECT u.universe_id, m.ticker, m.date FROM merged m JOIN members u ON m.ticker = u.ticker
  WHERE m.date >= u.start_date AND m.date < u.end_date
)
SELECT x.universe_id,
       (SELECT count(*) FROM members l WHERE l.universe_id = x.universe_id) AS listed,
       (SELECT count(DISTINCT ticker) FROM hits h WHERE h.universe_id = x.universe_id) AS found,
       (SELECT count(*) FROM hits h WHERE h.universe_id = x.universe_id) AS bars,
       (SELECT min(date) FROM hits h WHERE h.universe_id = x.universe_id) AS first_date,
       (SELECT max(date) FROM hits h WHERE h.universe_id = x.universe_id) AS last_date
FROM universes x
"""

UNIVERSE_HIT_RATES_SQL = f"""
WITH fwd AS ({FORWARD_RETURN_SQL}),
rates AS ({RISK_FREE_RATES_SQL}),
joined AS (SELECT ticker, date, forward_return, rfr_21d FROM fwd JOIN rates USING (date)),
{_MEMBERS},
counted AS (
  SELECT u.universe_id, j.ticker, j.forward_return, j.rfr_21d
  FROM joined j JOIN members u ON j.ticker = u.ticker
  WHERE j.date >= u.start_date AND j.date < u.end_date
),
agg AS (
  SELECT universe_id, count(DISTINCT ticker) AS tickers_found, count(*) AS rows,
         count(*) FILTER (WHERE forward_return > rfr_21d) AS hits
  FROM counted GROUP BY universe_id
)
SELECT x.universe_id, coalesce(a.tickers_found, 0) AS tickers_found, coalesce(a.rows, 0) AS rows,
       coalesce(a.hits, 0) AS hits, a.hits / a.rows AS hit_rate
FROM universes x LEFT JOIN agg a USING (universe_id)
"""

_RAW_LINES = r"""
lines AS (
  SELECT file_name, line_no,
         regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r+$', '') AS text
  FROM bar_csv_lines WHERE file_name LIKE '%.csv'
),
verdict AS (
  SELECT file_name,
         coalesce(bool_or(line_no = 1 AND text = 'Price,Close,High,Low,Open,Volume'), false)
         AND coalesce(bool_or(line_no = 3 AND starts_with(text, 'Date')), false) AS header_ok
  FROM lines GROUP BY file_name
),
fields AS (
  SELECT l.file_name, l.line_no, l.text, v.header_ok, string_split(l.text, ',') AS f
  FROM lines l JOIN verdict v USING (file_name)
  WHERE l.text <> ''
),
typed AS (
  SELECT *,
    len(f) = 6 AS six,
    CASE WHEN len(f) = 6 AND regexp_matches(substr(f[1], 1, 10), '^\d{4}-\d{2}-\d{2}$')
         THEN try_strptime(substr(f[1], 1, 10), '%Y-%m-%d')::DATE END AS date,
    CASE WHEN len(f) = 6 AND f[2] <> '' THEN TRY_CAST(f[2] AS DOUBLE) END AS close,
    CASE WHEN len(f) = 6 AND f[3] <> '' THEN TRY_CAST(f[3] AS DOUBLE) END AS high,
    CASE WHEN len(f) = 6 AND f[4] <> '' THEN TRY_CAST(f[4] AS DOUBLE) END AS low,
    CASE WHEN len(f) = 6 AND f[5] <> '' THEN TRY_CAST(f[5] AS DOUBLE) END AS open,
    CASE WHEN len(f) = 6 AND f[6] <> '' THEN TRY_CAST(f[6] AS BIGINT) END AS volume,
    len(f) = 6 AND ((f[2] <> '' AND TRY_CAST(f[2] AS DOUBLE) IS NULL)
      OR (f[3] <> '' AND TRY_CAST(f[3] AS DOUBLE) IS NULL)
      OR (f[4] <> '' AND TRY_CAST(f[4] AS DOUBLE) IS NULL)
      OR (f[5] <> '' AND TRY_CAST(f[5] AS DOUBLE) IS NULL)
      OR (f[6] <> '' AND TRY_CAST(f[6] AS BIGINT) IS NULL)) AS bad_number
  FROM fields
),
status AS (
  SELECT *, upper(regexp_extract(file_name, '([^/]*)\.csv$', 1)) AS ticker,
    CASE WHEN NOT header_ok THEN 'bad_header'
         WHEN line_no <= 3 THEN 'header'
         WHEN NOT six THEN 'field_count'
         WHEN date IS NULL THEN 'bad_date'
         WHEN bad_number THEN 'bad_number'
         ELSE 'good' END AS status
  FROM typed
)
"""

LAND_RAW_BAR_FILES_SQL = f"""
WITH {_RAW_LINES}
SELECT ticker, date, close, high, low, open, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY file_name, line_no) AS rn
  FROM status WHERE status = 'good') WHERE rn = 1
"""

RAW_FILE_REPORT_SQL = f"""
WITH {_RAW_LINES},
counts AS (
  SELECT file_name, count(*) FILTER (WHERE status = 'good') AS good_lines,
         count(*) FILTER (WHERE status NOT IN ('good', 'header')) AS quarantined
  FROM status GROUP BY file_name
),
files AS (SELECT file_name, count(*) AS lines FROM bar_csv_lines GROUP BY file_name)
SELECT f.file_name, f.file_name LIKE '%.csv' AS is_csv,
       CASE WHEN f.file_name LIKE '%.csv' THEN upper(regexp_extract(f.file_name, '([^/]*)\\.csv$', 1)) END AS ticker,
       v.header_ok, f.lines, coalesce(c.good_lines, 0) AS good_lines,
       coalesce(c.quarantined, 0) AS quarantined
FROM files f LEFT JOIN verdict v USING (file_name) LEFT JOIN counts c USING (file_name)
"""


def _ema_step(prev: str, x: str, alpha: float) -> tuple[str, str, str]:
    """One step of the recursive average, state (y, w, n) from ``prev``.

    Before the first value y, w stay NULL. A missing x keeps y and decays w by
    (1 - a); a present x gives y = (w (1 - a) y + a x) / (w (1 - a) + a) and
    resets w to 1; n counts present values.
    """
    keep = f"CAST({1.0 - alpha!r} AS DOUBLE)"
    a = f"CAST({alpha!r} AS DOUBLE)"
    y = (f"CASE WHEN {prev}_y IS NULL THEN {x} WHEN {x} IS NULL THEN {prev}_y "
         f"ELSE ({prev}_w * {keep} * {prev}_y + {a} * {x}) / ({prev}_w * {keep} + {a}) END")
    w = (f"CASE WHEN {prev}_y IS NULL THEN CASE WHEN {x} IS NULL THEN NULL ELSE CAST(1 AS DOUBLE) END "
         f"WHEN {x} IS NULL THEN {prev}_w * {keep} ELSE CAST(1 AS DOUBLE) END")
    n = f"{prev}_n + CASE WHEN {x} IS NULL THEN 0 ELSE 1 END"
    return y, w, n


def _ema_seed(x: str) -> tuple[str, str, str]:
    return (x, f"CASE WHEN {x} IS NULL THEN NULL ELSE CAST(1 AS DOUBLE) END",
            f"CASE WHEN {x} IS NULL THEN 0 ELSE 1 END")


def _recursive_sql(averages: dict[str, tuple[str, float]], source: str) -> str:
    """A recursive CTE ``rec`` stepping each ticker's rows in order (``rn``),
    carrying one (y, w, n) state per named average of a source column."""
    seed_cols, step_cols = [], []
    for name, (col, alpha) in averages.items():
        sy, sw, sn = _ema_seed(f"s.{col}")
        seed_cols += [f"{sy} AS {name}_y", f"{sw} AS {name}_w", f"{sn} AS {name}_n"]
        y, w, n = _ema_step(f"r.{name}", f"s.{col}", alpha)
        step_cols += [f"{y} AS {name}_y", f"{w} AS {name}_w", f"{n} AS {name}_n"]
    return f"""
rec AS (
  SELECT s.ticker, s.rn, {", ".join(seed_cols)} FROM {source} s WHERE s.rn = 1
  UNION ALL
  SELECT s.ticker, s.rn, {", ".join(step_cols)}
  FROM rec r JOIN {source} s ON s.ticker = r.ticker AND s.rn = r.rn + 1
)"""


_NUMBERED = f"""
{MERGED_BARS_CTE},
s AS (SELECT ticker, date, close,
             row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn FROM merged)
"""

EMA_SQL = f"""
WITH RECURSIVE {_NUMBERED},
{_recursive_sql({"e12": ("close", 2.0 / 13.0), "e26": ("close", 2.0 / 27.0)}, "s")}
SELECT s.ticker, s.date,
       CASE WHEN r.e12_n >= 12 THEN r.e12_y END AS ema_12,
       CASE WHEN r.e26_n >= 26 THEN r.e26_y END AS ema_26
FROM s JOIN rec r USING (ticker, rn)
"""

RSI_SQL = f"""
WITH RECURSIVE {_NUMBERED},
moves AS (
  SELECT ticker, rn, date,
         greatest(coalesce(close - lag(close) OVER (PARTITION BY ticker ORDER BY rn), 0), 0) AS gain,
         greatest(coalesce(lag(close) OVER (PARTITION BY ticker ORDER BY rn) - close, 0), 0) AS loss
  FROM s
),
{_recursive_sql({"g": ("gain", 1.0 / 14.0), "l": ("loss", 1.0 / 14.0)}, "moves")}
SELECT m.ticker, m.date,
       CASE WHEN r.g_n >= 14 THEN CASE WHEN r.l_y = 0 THEN 100.0
            ELSE 100.0 - 100.0 / (1.0 + r.g_y / r.l_y) END END AS rsi_14
FROM moves m JOIN rec r USING (ticker, rn)
"""

MACD_SQL = f"""
WITH RECURSIVE {_NUMBERED},
{_recursive_sql({"e12": ("close", 2.0 / 13.0), "e26": ("close", 2.0 / 27.0)}, "s")},
line AS (
  SELECT s.ticker, s.rn, s.date,
         CASE WHEN r.e26_n >= 26 AND r.e12_n >= 12 THEN r.e12_y - r.e26_y END AS macd
  FROM s JOIN rec r USING (ticker, rn)
),
{_recursive_sql({"sg": ("macd", 2.0 / 10.0)}, "line").replace("rec AS", "sig AS").replace("FROM rec r", "FROM sig r")}
SELECT l.ticker, l.date, l.macd,
       CASE WHEN g.sg_n >= 9 THEN g.sg_y END AS macd_signal,
       l.macd - CASE WHEN g.sg_n >= 9 THEN g.sg_y END AS macd_diff
FROM line l JOIN sig g USING (ticker, rn)
"""

RECONCILE_RAW_FILES_SQL = f"""
WITH landed AS ({LAND_RAW_BAR_FILES_SQL}), merged AS ({MERGED_BARS_SQL}),
compared AS (
  SELECT l.ticker, l.date, m.ticker IS NULL AS missing,
         m.ticker IS NOT NULL AND CASE WHEN l.close IS NULL OR m.close IS NULL
           THEN (l.close IS NULL) <> (m.close IS NULL) ELSE abs(l.close - m.close) > 1e-6 * abs(m.close) END AS different
  FROM landed l LEFT JOIN merged m ON l.ticker = m.ticker AND l.date = m.date
)
SELECT ticker, count(*) AS file_bars, count(*) FILTER (missing) AS missing, count(*) FILTER (different) AS different,
       min(date) FILTER (different) AS first_different, max(date) FILTER (different) AS last_different
FROM compared GROUP BY ticker
"""

ADJUSTED_HISTORY_SQL = """
WITH d AS (
  SELECT DISTINCT upper(trim(ticker)) AS ticker, ticker AS raw, date, close, load_id, loaded_at
  FROM price_bars WHERE close > 0 AND isfinite(close)
),
latest AS (
  SELECT ticker, date, close FROM d
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY loaded_at DESC, load_id DESC, raw DESC) = 1
),
steps AS (
  SELECT *, lag(date) OVER w AS before, lag(close) OVER w AS before_close FROM latest
  WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
links AS (
  SELECT s.ticker, s.date, b.close / a.close AS growth
  FROM steps s JOIN d b ON b.ticker = s.ticker AND b.date = s.date
  JOIN d a ON a.raw = b.raw AND a.load_id = b.load_id AND a.loaded_at = b.loaded_at AND a.date = s.before
  QUALIFY row_number() OVER (PARTITION BY s.ticker, s.date ORDER BY b.loaded_at DESC, b.load_id DESC, b.raw DESC) = 1
),
changes AS (
  SELECT s.ticker, s.date, s.close, coalesce(l.growth, s.close / s.before_close) AS growth,
         CASE WHEN s.before IS NOT NULL THEN l.growth IS NOT NULL END AS linked
  FROM steps s LEFT JOIN links l ON l.ticker = s.ticker AND l.date = s.date
)
SELECT ticker, date, close, growth - 1 AS daily_return, linked,
       last_value(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
         / exp(coalesce(sum(ln(growth)) OVER (PARTITION BY ticker ORDER BY date
                                              ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0)) AS adjusted_close
FROM changes
"""

# Query name -> SQL stating its result.
QUERY_SQL = {
    "universe_hit_rates": UNIVERSE_HIT_RATES_SQL,
    "bar_quality_report": BAR_QUALITY_REPORT_SQL,
    "restated_bars": RESTATED_BARS_SQL,
    "bar_coverage": BAR_COVERAGE_SQL,
    "drop_incomplete_bars": DROP_INCOMPLETE_BARS_SQL,
    "risk_free_rates": RISK_FREE_RATES_SQL,
    "simple_returns": SIMPLE_RETURNS_SQL,
    "log_returns": LOG_RETURNS_SQL,
    "momentum": MOMENTUM_SQL,
    "rolling_volatility": ROLLING_VOLATILITY_SQL,
    "rolling_rank": ROLLING_RANK_SQL,
    "moving_averages": MOVING_AVERAGES_SQL,
    "price_over_ma": PRICE_OVER_MA_SQL,
    "price_to_52w_range": PRICE_TO_52W_RANGE_SQL,
    "bollinger_bands": BOLLINGER_BANDS_SQL,
    "forward_return": FORWARD_RETURN_SQL,
    "ema": EMA_SQL,
    "rsi": RSI_SQL,
    "macd": MACD_SQL,
    "hit_rate_by_ticker": HIT_RATE_BY_TICKER_SQL,
    "scan_universe": SCAN_UNIVERSE_SQL,
    "universe_date_bounds": UNIVERSE_DATE_BOUNDS_SQL,
    "raw_file_report": RAW_FILE_REPORT_SQL,
    "reconcile_raw_files": RECONCILE_RAW_FILES_SQL,
    "adjusted_history": ADJUSTED_HISTORY_SQL,
}
