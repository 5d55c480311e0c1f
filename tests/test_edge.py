"""Predictions against blind guesses. All rows are made up."""

from __future__ import annotations

import datetime
import itertools

import pytest

from alphaframe.operators.edge import predictive_edge


def test_edge_and_luck_match_all_possible_draws(spark):
    first = datetime.date(2022, 1, 1)
    rows = [(first + datetime.timedelta(d), int(d % 3 == 0), int(d % 3 == 0 or d % 4 == d // 3 % 4)) for d in range(15) for _ in range(1 + d % 2)]
    scored = spark.createDataFrame(rows, "date date, target_class int, prediction int")
    found = {r["guess"]: r for r in predictive_edge(scored, block_days=3).collect()}
    assert found[0]["guess_accuracy"] + found[1]["guess_accuracy"] == pytest.approx(1)
    blocks = [[r for r in rows if (r[0] - first).days // 3 == b] for b in range(5)]
    for guess, r in found.items():
        gains = [(sum((t == p) - (t == guess) for _, t, p in b), len(b)) for b in blocks]
        edges = sorted(sum(g for g, _ in draw) / sum(n for _, n in draw) for draw in itertools.product(gains, repeat=5))
        assert r["test_rows"] == len(rows) and r["edge"] == pytest.approx(sum(g for g, _ in gains) / len(rows))
        assert r["luck"] == pytest.approx(sum(e <= 0 for e in edges) / len(edges), abs=0.02)
        for value, share in ((r["low"], 0.025), (r["high"], 0.975)):
            assert sum(e < value - 1e-9 for e in edges) / len(edges) - 0.01 <= share <= sum(e <= value + 1e-9 for e in edges) / len(edges) + 0.01
    assert predictive_edge(scored.where("prediction > 1")).collect() == []
