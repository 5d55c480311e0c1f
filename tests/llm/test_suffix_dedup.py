"""Removal of repeated passages against a search for every 50-byte string."""

from __future__ import annotations

import random

import pytest

from alphaframe.llm import suffix_dedup

SCHEMA = "doc_id long, text string, kept string"


def expected(rows: list[tuple]) -> list[tuple]:
    first: dict[bytes, float] = {}
    place = lambda key: float("inf") if key is None else key
    raws = [(r[0], (r[1] or "").encode()) for r in rows]
    for key, raw in raws:
        for i in range(len(raw) - 49):
            s = raw[i:i + 50]
            first[s] = min(first.get(s, float("inf")), place(key))
    result = []
    for key, raw in raws:
        gone = bytearray(len(raw))
        for i in range(len(raw) - 49):
            if first[raw[i:i + 50]] < place(key):
                gone[i:i + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        result.append((key, len(raw), sum(gone), len([x for x in gone.split(b"\0") if x]), kept))
    return sorted(result, key=str)


def made_up_rows() -> list[tuple]:
    """Invented texts that share passages around the 50-byte limit, runs of one letter and copies."""
    draw = random.Random(11)
    text = lambda n: "".join(draw.choices("abcde é\n\0", k=n))
    shared = [text(n) for n in (30, 48, 49, 50, 51, 52, 80, 400)]
    texts: list[str | None] = [None, "", "short", "a" * 49, "a" * 50, "a" * 51, "a" * 400, "ab" * 100, "b" + "ab" * 60]
    for _ in range(60):
        parts = [text(draw.randint(0, 150)) for _ in range(3)]
        texts.append(draw.choice(shared).join(parts) + draw.choice(shared)[draw.randint(0, 9):])
    texts += [texts[20], texts[20], shared[7][100:300]]
    draw.shuffle(texts)
    rows = [(i * 2, t, "kept apart") for i, t in enumerate(texts)]
    return rows + [(None, texts[3], ""), (None, shared[6], ""), rows[9], (rows[9][0], shared[7], "")]


@pytest.mark.parametrize("size", [8_000_000, 700])
def test_removes_what_a_search_finds(spark, monkeypatch, size):
    monkeypatch.setattr(suffix_dedup, "BUCKET_BYTES", size)
    rows = made_up_rows()
    parts = 1 if size > 700 else 7
    found = suffix_dedup.remove_repeated(spark.createDataFrame(rows, SCHEMA).repartition(parts)).collect()
    assert sorted(((*r[:4], bytes(r[4])) for r in found), key=str) == expected(rows)


def test_no_rows(spark):
    assert suffix_dedup.remove_repeated(spark.createDataFrame([], SCHEMA)).collect() == []
