"""Removal of passages that repeat across documents, by blockwise suffix sorting.

Texts are gathered into lots of bounded size. A suffix can only tie with one of another lot
over the full depth where the name of its cover sample occurs in both, so names are matched
first, in buckets of packed hashes. Suffixes of the names left are dealt into buckets with
the bytes that decide them, and sorted one bucket at a time. What repeats within a lot is
settled there, so a passage that very many documents share leaves each lot once.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaframe.llm.storage import materialise, shuffle_width
from alphaframe.llm.suffix_windows import DEPTH, PLACES, Runs, repeated, runs, sides
from alphaframe.session import scratch_path

#: Bytes of a sample's name that are matched; names equal by chance cost time, not right results.
NAME_BYTES = 5
#: Bytes of text in a lot (or one longer text), and bytes of text for each bucket.
LOT_BYTES, BUCKET_BYTES = 4_000_000, 16_000_000
NO_ID = np.iinfo(np.int64).max
_SENT = np.dtype([("sample", "<u4"), ("low", "u1"), ("high", "u1"), ("doc", "<i8"), ("after", "u1", DEPTH),
                  ("before", "u1", PLACES)])
_FLAGS = np.dtype([("sample", "<u4"), ("bits", "<u8")])


def _lots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as UTF-8 in compressed lots, with their ids and where each ends."""
    part, ids, texts, size, n = TaskContext.get().partitionId(), [], [], 0, 0

    def lot() -> pa.RecordBatch:
        raw = b"".join(texts)
        keys = pa.array(ids, pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.array([(part << 32) + n]), pa.array([len(raw)]), pa.array([keys.to_pylist()], pa.list_(pa.int64())),
             pa.array([np.cumsum([len(t) for t in texts]).astype("<i8").tobytes()], pa.binary()),
             pa.array([pa.compress(raw, "zstd", asbytes=True)], pa.binary())],
            names=["lot", "size", "ids", "ends", "packed"])

    for batch in batches:
        for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            raw = (text or "").encode()
            if texts and size + len(raw) > LOT_BYTES:
                yield lot()
                ids, texts, size, n = [], [], 0, n + 1
            ids.append(key)
            texts.append(raw)
            size += len(raw)
    if texts:
        yield lot()


def _open(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of a lot, where its texts end, and their ids; a text without one comes last."""
    raw = pa.decompress(row["packed"], row["size"], "zstd", asbytes=True) if row["size"] else b""
    ids = np.array([NO_ID if i is None else i for i in row["ids"]], np.int64)
    return np.frombuffer(raw, np.uint8), np.frombuffer(row["ends"], "<i8"), ids


def _deal(lot: int, keys: np.ndarray, values: np.ndarray, buckets: int) -> list[tuple[int, int, bytes]]:
    """``values`` in one packed row for each bucket of ``keys``."""
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    return [(lot, b, zlib.compress(values[order[x:y]].tobytes(), 1)) for b, (x, y) in enumerate(zip(cuts[:-1], cuts[1:])) if y > x]


def _rows(found: list[tuple[int, int, bytes]]) -> Iterator[pa.RecordBatch]:
    if found:
        lot, bucket, data = zip(*found)
        yield pa.RecordBatch.from_arrays([pa.array(lot, pa.int64()), pa.array(bucket, pa.int64()), pa.array(data, pa.binary())],
                                         names=["lot", "bucket", "data"])


def _short(names: np.ndarray) -> np.ndarray:
    """The last bytes of each name, one row for each."""
    return np.ascontiguousarray(names.astype("<u8")).view("u1").reshape(-1, 8)[:, :NAME_BYTES]


def _names(data: bytes) -> np.ndarray:
    """Names out of their last bytes."""
    names = np.zeros((len(data) // NAME_BYTES, 8), "u1")
    names[:, :NAME_BYTES] = np.frombuffer(data, "u1").reshape(-1, NAME_BYTES)
    return names.view("<u8").ravel()


def _common_names(frame: pd.DataFrame) -> pd.DataFrame:
    """For each lot of a bucket, its sample names that another lot has too."""
    parts = [_names(zlib.decompress(d)) for d in frame["data"]]
    names, inverse, n = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    flags = np.split(n[inverse] > 1, np.cumsum([len(p) for p in parts])[:-1])
    return pd.DataFrame({"lot": frame["lot"], "data": [_short(p[f]).tobytes() for p, f in zip(parts, flags)]})


def _sorted_bucket(frame: pd.DataFrame) -> pd.DataFrame:
    """For each lot of a bucket, the strings that a smaller document of any lot has too."""
    parts = [np.frombuffer(zlib.decompress(d), _SENT) for d in frame["data"]]
    sent = np.concatenate(parts)
    bits = repeated(np.ascontiguousarray(sent["after"]), np.ascontiguousarray(sent["before"]),
                    sent["low"], sent["high"], sent["doc"])
    flags = np.zeros(len(sent), _FLAGS)
    flags["sample"], flags["bits"] = sent["sample"], bits
    found = np.split(flags, np.cumsum([len(p) for p in parts])[:-1])
    return pd.DataFrame({"lot": frame["lot"], "data": [f[f["bits"] > 0].tobytes() for f in found]})


def _describe_runs(raw: np.ndarray, ends: np.ndarray, ids: np.ndarray, found: Runs) -> np.ndarray:
    sent = np.zeros(len(found.first), _SENT)
    sent["sample"], sent["low"], sent["high"] = found.sample, found.sample - found.last, found.sample - found.first
    sent["doc"] = ids[np.searchsorted(ends, found.first, "right")]
    sent["after"], sent["before"] = sides(raw, found)
    return sent


def _bucketed(lots: DataFrame) -> DataFrame:
    """``lots`` written so that replies can be joined to them without moving the texts."""
    table = f"text_lots_{uuid.uuid4().hex[:12]}"
    (lots.write.format("parquet").bucketBy(shuffle_width(lots), "lot")
     .option("path", scratch_path(lots.sparkSession, "lots")).saveAsTable(table))
    return lots.sparkSession.table(table)


def remove_repeated(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans and kept (binary).

    A byte goes when a string of ``DEPTH`` bytes that covers it also starts in a document with
    a smaller id, so of each repeated passage the document with the smallest id keeps it.
    ``kept`` joins the other bytes, and may end within a character. Texts are taken as UTF-8
    and a null as empty. A row without an id counts as after all others; rows that share an
    id take nothing from each other.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    lots = _bucketed(rows.mapInArrow(
        _lots, "lot long, size long, ids array<long>, ends binary, packed binary"))
    whole = np.uint64((1 << 8 * NAME_BYTES) - 1)
    buckets = max(1, -(-(lots.agg(F.sum("size")).first()[0] or 0) // BUCKET_BYTES))
    packed = "lot long, bucket long, data binary"

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                raw, ends, _ = _open(row)
                own = np.unique(runs(raw, ends).name & whole)
                yield from _rows(_deal(row["lot"], own, _short(own), buckets))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                raw, ends, ids = _open(row)
                found = runs(raw, ends)
                found.name &= whole
                common = _names(b"".join(row["replies"] or []))
                own, inverse, n = np.unique(found.name, return_inverse=True, return_counts=True)
                elsewhere = np.isin(own, common)[inverse]
                tied = elsewhere | (n[inverse] > 1)
                found, elsewhere = found.take(tied), elsewhere[tied]
                sent = _describe_runs(raw, ends, ids, found)
                bits = repeated(sent["after"].copy(), sent["before"].copy(), sent["low"], sent["high"], sent["doc"])
                flags = np.zeros(len(sent), _FLAGS)
                flags["sample"], flags["bits"] = sent["sample"], bits
                every = (np.uint64(2) << sent["high"].astype(np.uint64)) - (np.uint64(1) << sent["low"].astype(np.uint64))
                left = elsewhere & (bits != every)
                yield from _rows([(row["lot"], -1, flags[bits > 0].tobytes()),
                                  *_deal(row["lot"], found.name[left], sent[left], buckets)])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                raw, ends, _ = _open(row)
                flags = np.frombuffer(b"".join(row["replies"] or []), _FLAGS)
                steps = np.zeros(len(raw) + 1, np.int32)
                for c in range(PLACES):
                    starts = flags["sample"][(flags["bits"] >> np.uint64(c)) & np.uint64(1) > 0].astype(np.int64) - c
                    np.add.at(steps, starts, 1)
                    np.add.at(steps, starts + DEPTH, -1)
                gone = np.cumsum(steps[:-1]) > 0
                result = []
                for key, a, b in zip(row["ids"], np.concatenate([[0], ends[:-1]]), ends):
                    own = gone[a:b]
                    spans = int(own[:1].sum()) + int((own[1:] & ~own[:-1]).sum())
                    result.append((key, int(b - a), int(own.sum()), spans, raw[a:b][~own].tobytes()))
                columns = list(zip(*result))
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.binary())],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    def answered(replies: DataFrame) -> DataFrame:
        """The lots with all replies to them."""
        return lots.join(replies.groupBy("lot").agg(F.collect_list("data").alias("replies")), "lot", "left")

    common = lots.mapInArrow(names, packed).groupBy("bucket").applyInPandas(_common_names, "lot long, data binary")
    sent = materialise(answered(common).mapInArrow(suffixes, packed), "suffixes")
    sorted_ = sent.where("bucket >= 0").groupBy("bucket").applyInPandas(_sorted_bucket, "lot long, data binary")
    flags = sent.where("bucket < 0").select("lot", "data").unionByName(sorted_)
    return answered(flags).mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
