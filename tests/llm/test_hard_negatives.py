"""Hard negatives against every score worked out one by one. All vectors are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from alphaframe.llm.hard_negatives import hard_negatives, whole_vectors
from alphaframe.llm.residues import components, primes_for, product

SCHEMA = "vec_id long, embedding array<double>, label int, rank string, i string"


@pytest.mark.parametrize("largest, width", [(1, 3), (200, 64), (7, 5000), (10**6, 300), (5 * 10**8, 12)])
def test_products_of_remainders_give_exact_scores(largest, width):
    draw = np.random.default_rng(largest)
    a, b = draw.integers(-largest, largest + 1, (9, width)), draw.integers(-largest, largest + 1, (11, width))
    a[0], b[0], b[1] = largest, largest, -largest
    primes = primes_for(width * largest * largest)
    assert (product(components(a, primes), components(b, primes), primes) == a @ b.T).all()


def expected(rows):
    found = {}
    for vec_id, vector, label, *_ in rows:
        if None in (vec_id, vector, label) or any(v is None or not np.isfinite(v) for v in vector):
            continue
        row = (label, [int(np.floor(256 * v)) for v in vector])
        found[vec_id] = min(found.get(vec_id, row), row)
    result = set()
    for anchor, (label, own) in found.items():
        if anchor % 5:
            continue
        score = {i: sum(x * y for x, y in zip(own, other)) for i, (_, other) in found.items()}
        ranked = sorted(found, key=lambda i: (-score[i], i))
        for positive in [i for i in ranked if found[i][0] == label and i != anchor][:5]:
            window = [i for i in ranked if found[i][0] != label
                      and 50 * score[positive] <= 100 * score[i] <= 95 * score[positive]]
            result |= {(anchor, positive, k + 1, i, score[positive], score[i]) for k, i in enumerate(window[:3])}
    return result


def mined(spark, rows, **sizes):
    vectors = whole_vectors(spark.createDataFrame(rows, SCHEMA))
    return hard_negatives(vectors, F.col("vec_id") % 5 == 0, **sizes).collect()


def test_all_negatives_are_found_among_ties_and_odd_rows(spark):
    draw = random.Random(3)
    # One label holds a third of all rows, and few different components make many equal scores.
    rows = [(i, [draw.randint(-2, 4) / 8 for _ in range(6)], draw.choice([0, 0, 0, 1, 2, 3, 4, 5, 6]), "kept apart", None)
            for i in range(300)]
    rows += [(5, [0.1] * 6, 0, None, None), rows[7], (301, None, 1, None, None), (302, [0.5] * 6, None, None, None),
             (303, [0.5, None] * 3, 1, None, None), (304, [float("nan")] * 6, 1, None, None),
             (305, [float("inf")] * 6, 1, None, None), (None, [0.5] * 6, 1, None, None), (310, [0.0] * 6, 1, None, None),
             (315, [0.25, 0.5], 2, None, None), (320, [], 2, None, None)]
    found = mined(spark, rows, stripe_rows=64, stripe_anchors=20)
    assert len(found) == len(set(found)) and set(map(tuple, found)) == expected(rows) != set()


def test_an_empty_table_has_no_negatives(spark):
    assert mined(spark, []) == []


def test_scores_beyond_64_bits_are_an_error(spark):
    with pytest.raises(ValueError, match="64 bits"):
        mined(spark, [(0, [1e12], 1, None, None)])
