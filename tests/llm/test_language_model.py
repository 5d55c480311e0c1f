"""Language-model scores: word counts one by one, a code that texts can share, and held-out texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from alphaframe.llm import context_mixing, language_model

SCHEMA = "doc_id long, text string, row string, read string"
END = None


def words(text):
    return [*re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), END]


def invented(draw, n):
    """Made-up sentences of a small language, so that there is something to learn."""
    stems = ["ka", "lo", "mi", "tur", "pen", "sa", "Öl", "вод"]
    return ["  ".join("".join(draw.choices(stems, k=draw.randint(1, 3))) for _ in range(draw.randint(1, 80))) for _ in range(n)]


def rows_of(texts):
    return [(i, t, "kept apart", None) for i, t in enumerate(texts)]


def test_word_scores_match_counts_of_all_words(spark):
    draw = random.Random(2)
    texts = invented(draw, 60) + [None, "", " \n", "Ka ka KA", "Ka ka KA", "\x1c ", "lo " * 70_000]
    train = rows_of(texts)
    held_out = rows_of(invented(draw, 20) + ["never seen", None, "ÖL öl"])
    model = language_model.fit(spark.createDataFrame(train, SCHEMA))
    counts = Counter(w for _, t, *_ in train for w in words(t))
    total = sum(counts.values())
    for rows in (train, held_out):
        found = language_model.score(spark.createDataFrame(rows, SCHEMA), model, ["doc_id", "row"]).collect()
        assert sorted(r["doc_id"] for r in found) == [r[0] for r in rows]
        for row in found:
            own = words(rows[row["doc_id"]][1])
            assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
            assert row["base_score"] == pytest.approx(sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
            assert row["score"] < 0


def learned(texts):
    table = []
    for context in range(context_mixing.CONTEXTS):
        counts = context_mixing.empty_counts()
        context_mixing.count(texts, counts, context)
        table.append(context_mixing.odds(counts).reshape(-1))
    return np.stack(table)


def test_a_text_costs_the_same_among_any_others():
    texts = [t.encode() for t in invented(random.Random(4), 40)]
    table = learned(texts)
    long = b" ".join(texts * 40)
    together = context_mixing.bits([*texts, long, b""], table)
    apart = [context_mixing.bits([t], table)[0] for t in [*texts, long, b""]]
    assert together == pytest.approx(apart, rel=1e-5)


def test_different_texts_share_one_whole():
    table = learned([t.encode() for t in invented(random.Random(4), 40)])
    texts = [b"", *(bytes([a]) for a in range(255)), *(bytes([a, b]) for a in b"aklmopst" for b in range(255))]
    assert 0 < (2.0 ** -context_mixing.bits(texts, table)).sum() <= 1


def test_held_out_texts_cost_less_after_training():
    draw = random.Random(6)
    train, held_out = ([t.encode() for t in invented(draw, n)] for n in (400, 40))
    size = sum(map(len, held_out))
    untrained = context_mixing.bits(held_out, np.zeros_like(learned([]))).sum() / size
    trained = context_mixing.bits(held_out, learned(train)).sum() / size
    assert untrained == pytest.approx(8, rel=0.1) and trained < 2.5


def test_without_texts_all_is_equally_likely(spark):
    model = language_model.fit(spark.createDataFrame([], SCHEMA))
    found = language_model.score(spark.createDataFrame(rows_of(["a b"]), SCHEMA), model, ["doc_id"]).first()
    assert tuple(found)[:5] == (0, 3, 0, 0, 0.0) and found["score"] == pytest.approx(-4 * 8 * np.log10(2))
    assert language_model.score(spark.createDataFrame([], SCHEMA), model, ["doc_id"]).collect() == []
