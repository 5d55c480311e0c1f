"""The trie of conversations that open with the same turns, with totals for every node.

Conversations are ordered by their turns and cut into shards of bounded size, so a shard holds
a range of prefixes, and a prefix that very many conversations share is spread over several.
Each shard is packed into a double-array trie over dense numbers of its turns and walked once.
In that order, only nodes on the way to a neighbour's nearest conversation can lie in two
shards. All totals of such nodes are sums over the shards, so that they are merged by adding.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alphaframe.llm.double_array import ROOT, DoubleArray
from alphaframe.llm.storage import materialise
from alphaframe.plans.sizing import broadcast_if_small

#: A word of a turn.
WORD = r"[^\x20\x09-\x0D]+"
#: Most shared nodes whose names are sent to every executor.
MAX_BROADCAST_NODES = 1_000_000
_TOTALS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
#: ``key`` names a node that other shards hold too; its ``ends`` are ids, those of other nodes their digest.
_NODE = ("shard int, key binary, parent_key binary, conv_id long, parent_conv_id long, depth long, "
         + ", ".join(f"{c} long" for c in _TOTALS) + ", ends string")


def _shared_states(trie: DoubleArray, path: list[int]) -> list[int]:
    """States from the root on that ``path`` leads through; codes of -1 are unknown."""
    states = [ROOT]
    for code in path:
        to = int(trie.step(np.array([states[-1]]), np.array([code]))[0]) if code >= 0 else -1
        if to < 0:
            break
        states.append(to)
    return states


def _digests(path: list[bytes]) -> list[bytes]:
    """A name for each prefix of ``path``, the empty one first."""
    running, found = hashlib.sha256(), []
    for turn in path:
        found.append(running.digest())
        running.update(turn)
    return [*found, running.digest()]


def shard_nodes(table: pa.Table) -> pa.Table:
    """Nodes of one shard's trie.

    Rows hold shard, place, conv_id, path (digests of turns) and words. Place 0 marks the
    shard's conversations, -1 the last one before the shard and 1 the first one after it.
    """
    place = table["place"].to_numpy()
    paths = table["path"].combine_chunks()
    turns = paths.flatten().dictionary_encode()
    codes, bounds = turns.indices.to_numpy(), paths.offsets.to_numpy() - paths.offsets[0].as_py()
    ids = table["conv_id"].fill_null(0).to_numpy()
    own = np.flatnonzero(place == 0)
    own = own[np.argsort(ids[own], kind="stable")]
    ids, starts, sizes = ids[own], bounds[:-1][own], np.diff(bounds)[own]
    trie = DoubleArray(codes, starts, sizes)

    n = len(trie.check)
    members, words, depths, first = (np.zeros(n, np.int64) for _ in range(4))
    at, levels, spoken = np.full(len(own), ROOT), [np.array([ROOT])], table["words"].combine_chunks().flatten().to_numpy()
    members[ROOT], first[ROOT] = len(own), ids[0]
    for depth in range(int(sizes.max())):
        on = np.flatnonzero(sizes > depth)
        turn = starts[on] + depth
        at[on] = trie.step(at[on], codes[turn])
        found, earliest, count = np.unique(at[on], return_index=True, return_counts=True)
        members[found], words[found], depths[found] = count, spoken[turn[earliest]], depth + 1
        first[found] = ids[on[earliest]]  # conversations are in order of their ids
        levels.append(found)

    # Nodes that lie in the shard before or after this one as well.
    keys: dict[int, bytes] = {}
    counted, ended = np.ones(n, bool), np.ones(n, bool)
    for side, left_out in ((-1, counted), (1, ended)):
        for row in np.flatnonzero(place == side):
            states = _shared_states(trie, codes[bounds[row]:bounds[row + 1]].tolist())
            keys.update(zip(states, _digests(paths[int(row)].as_py()[:len(states) - 1])))
            left_out[states] = False

    # A node adds its words once, in the first shard that holds it, and a leaf counts in the last.
    children, inner = np.zeros(n, np.int64), np.zeros(n, bool)
    inner[trie.check[np.concatenate([[ROOT], *levels[1:]])[1:]]] = True
    leaves = (~inner & ended).astype(np.int64)
    saved = members * words - counted * words
    for level in reversed(levels[1:]):
        parents = trie.check[level]
        np.add.at(children, parents, counted[level])
        np.add.at(leaves, parents, leaves[level])
        np.add.at(saved, parents, saved[level])

    nodes = np.concatenate(levels)
    ends = {s: "" for s in keys} | dict.fromkeys(nodes[[s not in keys for s in nodes.tolist()]].tolist(),
                                                hashlib.sha256().hexdigest())
    order = np.argsort(at, kind="stable")
    last, begin = np.unique(at[order], return_index=True)
    for state, some in zip(last.tolist(), np.split(ids[order], begin[1:])):
        text = ",".join(map(str, some.tolist()))
        ends[state] = text if state in keys else hashlib.sha256(text.encode()).hexdigest()
    parents, listed = trie.check[nodes], nodes.tolist()
    shard = table["shard"][0].as_py()
    return pa.table([
        pa.array([shard] * len(nodes), pa.int32()),
        pa.array([keys.get(s) for s in listed], pa.binary()),
        pa.array([keys.get(p) if s != ROOT else None for s, p in zip(listed, parents.tolist())], pa.binary()),
        first[nodes], pa.array(first[parents], mask=nodes == ROOT), depths[nodes],
        members[nodes], children[nodes], leaves[nodes], saved[nodes],
        pa.array([ends[s] for s in listed], pa.string())], names=[c.split()[0] for c in _NODE.split(", ")])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up rows of the same node. They come in order of key and shard, so that ids are in order too."""
    node, running = None, None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if node is None or row["key"] != node["key"]:
                if node is not None:
                    done.append(node | {"ends": running.hexdigest()})
                node, running, some = row, hashlib.sha256(), False
            else:
                node |= {c: node[c] + row[c] for c in _TOTALS} | {"conv_id": min(node["conv_id"], row["conv_id"])}
            if row["ends"]:
                running.update((("," if some else "") + row["ends"]).encode())
                some = True
        yield pa.RecordBatch.from_pylist(done, schema=batch.schema)
    if node is not None:
        yield pa.RecordBatch.from_pylist([node | {"ends": running.hexdigest()}], schema=batch.schema)


def prefix_trie(conversations: DataFrame, conv_id: str = "conv_id", turns: str = "turns",
                shard_turns: int = 50_000) -> DataFrame:
    """One row for each different opening of ``conversations``, from no turn at all to whole ones.

    ``turns`` is an array of (role, text) in order; nulls count as empty, and so does a null
    array. Conversations without an id are left out. A node is named by conv_id, its smallest
    member, and depth, its number of turns. parent_conv_id names the opening one turn shorter
    (null at the root). n_convs counts members, n_children openings one turn longer, n_leaves
    openings below it (itself included) that no conversation goes on from. saved_tokens is what
    storing each turn of these openings once saves: (n_convs - 1) times its words, summed.
    ends_sha256 is the digest of the ids, ascending and joined by commas, of members that end
    here. Without conversations there are no rows.
    """
    part = lambda t, name: F.coalesce(t[name], F.lit(""))
    digest = lambda t: F.unhex(F.md5(F.concat_ws(":", F.length(part(t, "role")), part(t, "role"), part(t, "text"))))
    listed = F.coalesce(F.col(turns), F.array().cast("array<struct<role:string,text:string>>"))
    paths = materialise(conversations.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("long").alias("conv_id"), F.transform(listed, digest).alias("path"),
        F.transform(listed, lambda t: F.regexp_count(part(t, "text"), F.lit(WORD)).cast("long")).alias("words")), "paths")
    total = paths.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    shards = materialise(paths.repartitionByRange(-(-total // shard_turns) or 1, "path", "conv_id").select(
        F.spark_partition_id().alias("shard"), F.lit(0).alias("place"), "conv_id", "path", "words"), "shards")

    in_order = Window.orderBy("shard")  # one row for each shard
    ends = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    ends = ends.select("shard", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after"))
    beside = ends.select("shard", F.expr("stack(2, -1, before, 1, after) as (place, path)")).where("path is not null").select(
        "shard", "place", F.lit(None).cast("long").alias("conv_id"), "path",
        F.transform("path", lambda _: F.lit(0).cast("long")).alias("words"))
    nodes = materialise(shards.unionByName(beside).groupBy("shard").applyInArrow(shard_nodes, _NODE), "nodes")

    shared = materialise(nodes.where("key is not null").repartition("key").sortWithinPartitions(
        "key", "shard").mapInArrow(_merge, _NODE), "shared-nodes")
    names = broadcast_if_small(shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("known")),
                               MAX_BROADCAST_NODES)
    every = nodes.where("key is null").unionByName(shared)
    below = every.where("parent_key is not null").join(names, "parent_key").withColumn("parent_conv_id", F.col("known"))
    return every.where("parent_key is null").unionByName(below.drop("known")).select(
        "conv_id", "depth", "parent_conv_id", *_TOTALS, F.col("ends").alias("ends_sha256"))
