"""Document operators against the tokenizers library, hashes and comparisons of all pairs."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from alphaframe.llm import bpe, embeddings, exact_dedup, language, packing
from alphaframe.llm.storage import materialise
from alphaframe.session import shared_dir

SCHEMA = "doc_id long, text string, kept string"


def made_up_rows() -> list[tuple]:
    """Invented texts, with copies, nulls, odd white space and one long text."""
    draw = random.Random(2)
    words = ["the", "Stone's", "café", "12345", "naïve", "don't", "x", "Привет", "!!", "a b", "\x1c", "<|endoftext|>"]
    texts = ["".join(draw.choice(words) + draw.choice([" ", "  ", "\n", ""]) for _ in range(draw.randint(0, 900)))
             for _ in range(60)]
    texts += [None, "", " ", texts[0], texts[0], texts[5], "word " * 9000]
    return [(i * 3, t, "kept apart") for i, t in enumerate(texts)]


def tokenizer(name: str):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    found = Tokenizer.from_file(path)
    found.no_truncation()
    found.no_padding()
    return path, found


def test_last_copy_stays_and_a_second_batch_meets_the_index(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    groups = defaultdict(list)
    for key, text, _ in rows:
        groups[hashlib.sha256((text or "").encode()).hexdigest()].append(key)
    index = exact_dedup.new_index(spark, shared_dir(spark), 4)
    found = exact_dedup.deduplicate(docs, index).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in found) == sorted(
        (k, max(g), len(g), k == max(g), h) for h, g in groups.items() for k in g)
    again = exact_dedup.deduplicate(docs.selectExpr("doc_id + 10000 as doc_id", "text"), index)
    assert again.where("kept").count() == 0
    assert index.read().count() == len(groups)


def test_ids_and_texts_are_those_of_the_library(spark):
    path, known = tokenizer("byte_bpe_50k.json")
    rows = made_up_rows()
    found = bpe.decode(bpe.encode(spark.createDataFrame(rows, SCHEMA), path), path).collect()
    texts = {r[0]: r[1] or "" for r in rows}
    for row in found:
        ids = known.encode(texts[row["doc_id"]], add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["decoded"] == known.decode(ids, skip_special_tokens=False)


def test_every_token_is_packed_once(spark):
    path, known = tokenizer("word_bpe_49k.json")
    rows = made_up_rows()
    pieces = packing.pack(packing.token_pieces(spark.createDataFrame(rows, SCHEMA), path)).collect()
    ids = {k: [*known.encode(t or "", add_special_tokens=False).ids, 1] for k, t, _ in rows}
    starts, places = defaultdict(int), defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        own = ids[p["doc_id"]]
        assert (p["start"], p["doc_tokens"]) == (starts[p["doc_id"]], len(own))
        assert np.frombuffer(p["ids"], "<u4").tolist() == own[p["start"]:p["start"] + p["length"]]
        starts[p["doc_id"]] += p["length"]
    assert starts == {k: len(v) for k, v in ids.items()}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == places[p["sequence_id"]]
        places[p["sequence_id"]] += p["length"]
    assert max(places.values()) <= 2048
    assert len(places) <= math.ceil(sum(map(len, ids.values())) / 2048) + 2


@pytest.mark.parametrize("cell_points", [2000, 20])
def test_embedding_links_are_those_of_all_pairs(spark, cell_points):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(12, 8))
    vectors = [(centres[i % 12] + draw.normal(size=8) * 0.12).tolist() for i in range(150)]
    rows = [(i, v, i % 12 % 3) for i, v in enumerate(vectors)]
    rows += [(200, vectors[0], 0), (201, None, 0), (202, [0.0] * 8, 0), (203, [math.nan] * 8, 0), (204, vectors[0], None)]
    found = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"),
                                       cell_points=cell_points).collect()
    usable = [r for r in rows if r[1] and r[2] is not None and np.isfinite(r[1]).all() and any(r[1])]
    unit = np.array([np.array(r[1]) / np.linalg.norm(r[1]) for r in usable])
    near = (unit @ unit.T >= 0.98) & (np.array([r[2] for r in usable])[:, None] == np.array([r[2] for r in usable]))
    np.fill_diagonal(near, False)
    ids = np.array([r[0] for r in usable])
    component = ids.copy()
    for _ in ids:
        component = np.minimum(component, np.where(near, component, 10**9).min(1))
    expected = {r[0]: (0, r[0]) for r in rows} | {int(i): (int(n), int(c)) for i, n, c in zip(ids, near.sum(1), component)}
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == expected
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)


def test_language_of_held_out_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where("lang is not null")
    model = language.fit(docs.where("doc_id % 2 = 0"))
    found = language.identify(docs.where("doc_id % 2 = 1"), model)
    assert found.where("language.lang_pred = lang").count() / found.count() > 0.9
    odd = language.identify(spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string"), model)
    assert {tuple(r["language"]) for r in odd.collect()} == {("und", 0.0)}


def test_operators_take_tables_without_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    path = tokenizer("word_bpe_49k.json")[0]
    assert packing.pack(materialise(packing.token_pieces(none, path), "none")).collect() == []
    assert exact_dedup.deduplicate(none, exact_dedup.new_index(spark, shared_dir(spark), 4)).collect() == []
    assert language.fit(none.withColumn("lang", none["text"])).languages == []
