"""Streams over a data folder whose tables are folders of several files."""

from __future__ import annotations

from datetime import date, datetime, timezone

from alphaframe.schema import PRICE_BARS_SCHEMA
from alphaframe.streaming import jobs


def _land(spark, folder: str) -> None:
    """Invented bars of three downloads, landed in several files."""
    rows = [{"ticker": ticker, "date": date(2024, 1, day), "close": 10.0 + day, "load_id": load,
             "loaded_at": datetime(2024, 2, load, 12, tzinfo=timezone.utc)}
            for load in (1, 2, 3) for ticker in ("AAA", " bbb") for day in range(2, 2 + load)]
    rows = [tuple(r.get(f.name) for f in PRICE_BARS_SCHEMA.fields) for r in rows]
    spark.createDataFrame(rows, PRICE_BARS_SCHEMA).repartition(3).write.parquet(f"{folder}/price_bars.parquet")
    spark.range(3).write.parquet(f"{folder}/others.parquet")


def test_streams_read_tables_of_several_files(spark, tmp_path):
    _land(spark, str(tmp_path))
    found = jobs.stream_load_activity(spark, str(tmp_path)).collect()
    assert sorted((r["day"].day, r["loads"], r["rows"], r["tickers"]) for r in found) == [(1, 1, 2, 2), (2, 1, 4, 2), (3, 1, 6, 2)]
    merged = jobs.stream_merge_bars(spark, str(tmp_path)).collect()
    assert sorted((r["ticker"], r["date"].day) for r in merged) == [(t, d) for t in ("AAA", "BBB") for d in (2, 3, 4)]
