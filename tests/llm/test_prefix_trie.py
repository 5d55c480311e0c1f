"""The prefix trie against one that is built turn by turn. All chat turns are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from alphaframe.llm.double_array import DoubleArray
from alphaframe.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth string, shard string"


def expected(rows):
    members, below = defaultdict(list), defaultdict(list)
    for conv_id, turns, *_ in rows:
        if conv_id is not None:
            turns = tuple((r or "", t or "") for r, t in turns or [])
            for depth in range(len(turns) + 1):
                members[turns[:depth]].append((conv_id, depth == len(turns)))
    for node in members:
        if node:
            below[node[:-1]].append(node)
    leaves, saved, found = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall("[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in below[node]) or 1
        saved[node] = sum(saved[c] for c in below[node]) + (len(members[node]) - 1) * words
        ends = ",".join(map(str, sorted(i for i, end in members[node] if end)))
        found.add((min(members[node])[0], len(node), min(members[node[:-1]])[0] if node else None, len(members[node]),
                   len(below[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return found


@pytest.mark.parametrize("shard_turns", [40, 50_000])
def test_every_node_has_its_totals(spark, shard_turns):
    draw = random.Random(9)
    turn = lambda n: ("user", " \n".join(["word"] * n) + str(n))
    rows = [(i, [turn(draw.choice([1, 1, 1, 2, 3])) for _ in range(draw.randint(0, 5))], "kept apart", None)
            for i in range(150)]
    # A third of all conversations are alike, and others stop within them or go on from them.
    alike = [turn(1), ("assistant", "the same answer"), turn(2)]
    rows += [(1000 + i, alike, None, None) for i in range(90)] + [(2000, alike + [turn(4)], None, None)]
    rows += [(2001, alike[:2], None, None), (2002, [turn(1)] * 60, None, None), (2003, None, None, None),
             (2004, [(None, None)], None, None), (2005, [("", "")], None, None), (None, alike, None, None)]
    draw.shuffle(rows)
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), shard_turns=shard_turns).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == expected(rows)


def test_conversations_without_turns_meet_in_the_root(spark):
    rows = [(4, [], None, None), (3, None, None, None)]
    assert set(map(tuple, prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect())) == expected(rows)
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_double_array_holds_exactly_its_sequences():
    draw = np.random.default_rng(1)
    sizes = draw.integers(0, 6, 400)
    codes, starts = draw.integers(0, 300, sizes.sum()) // draw.choice([1, 60], sizes.sum()), np.cumsum(sizes) - sizes
    trie = DoubleArray(codes, starts, sizes)
    prefixes = {tuple(codes[s:s + d]) for s, n in zip(starts, sizes) for d in range(1, n + 1)}
    assert (trie.check >= 0).sum() == len(prefixes) + 1
    states = {(): 0}
    for prefix in sorted(prefixes, key=len):
        after = trie.step(np.full(300, states[prefix[:-1]]), np.arange(300))
        assert {int(c) for c in np.flatnonzero(after >= 0)} == {int(p[-1]) for p in prefixes if p[:-1] == prefix[:-1]}
        states[prefix] = int(after[prefix[-1]])
    assert len(set(states.values())) == len(states)
