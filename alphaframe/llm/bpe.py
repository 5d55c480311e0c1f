"""Byte-level BPE as a deterministic automaton over tokens.

The merges of a vocabulary file are compiled into an automaton that accepts exactly the
token sequences BPE produces. Compilation starts from one state on which every byte loops
and applies one gadget per merge, in order of rank: after ``a``, the arc ``b`` is taken out;
the merged token gets an arc wherever ``a`` has one, and leads to a copy of the state that
``b`` leads to. A word has one accepted path,
and its arcs are the word's tokens. Decoding writes out the labels of the arcs.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaframe.llm.text_batches import text_slices
from alphaframe.llm.token_cache import ChunkCache, flatten

#: Splits a text into words, each of which is encoded by itself.
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _byte_names() -> dict[str, int]:
    """Bytes by the printable character that stands for them in vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


#: The state before the first token, and a rank after all merges.
START, NEVER = -1, 1 << 60


class BpeAutomaton:
    """Token automaton of one vocabulary file (JSON with ``model.vocab`` and ``model.merges``)."""

    def __init__(self, vocabulary: str) -> None:
        data = json.loads(vocabulary)
        names, model = _byte_names(), data["model"]
        plain = lambda token: bytes(names[c] for c in token)
        self.special = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
        self.token_id = {plain(t): i for t, i in model["vocab"].items() if t not in self.special}
        self.label = {i: t for t, i in self.token_id.items()}
        self.label |= {i: t.encode() for t, i in self.special.items()}
        self.split_special = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")"
        ) if self.special else None
        # A state is named by the token that leads to it, and START by none. It has its own
        # arcs taken out, and those that the state after the token's right part had lost by
        # the time the token was made.
        self.removed: dict[int, dict[int, int]] = {}
        self.left: dict[int, tuple[int, int]] = {}
        self.right: dict[int, tuple[int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            a, b = (plain(t) for t in (merge.split(" ") if isinstance(merge, str) else merge))
            self._add_merge(rank, self.token_id[a], self.token_id[b], self.token_id[a + b])
        # Lengths of tokens by their first three bytes, longest first.
        lengths: dict[bytes, set[int]] = {}
        for token in self.token_id:
            lengths.setdefault(token[:3], {1, 2}).add(len(token))
        self.lengths = {start: sorted(found, reverse=True) for start, found in lengths.items()}
        self.arcs: dict[tuple[int, int], bool] = {}

    def _add_merge(self, rank: int, a: int, b: int, token: int) -> None:
        """Take arc ``b`` out after ``a``, and let ``token`` lead where ``b`` leads."""
        if token in self.left:
            raise ValueError("two merges make the same token")
        self.removed.setdefault(a, {})[b] = rank
        self.left[token], self.right[token] = (a, rank), (b, rank)

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow in ``state``.

        The arc of a merged token exists where its left part had one when it was made.
        """
        if state == START:
            return True
        known = self.arcs.get((state, token))
        if known is None:
            if len(self.arcs) > 500_000:
                self.arcs.clear()
            known = self.arcs[state, token] = self._follow(state, token)
        return known

    def _follow(self, state: int, token: int) -> bool:
        parts, until = [], NEVER
        while token >= 0:
            parts.append((token, until))
            token, until = self.left.get(token, (-1, 0))
        until = NEVER
        while state >= 0:
            if lost := self.removed.get(state):
                for part, made in parts:
                    rank = lost.get(part, NEVER)
                    # A token merged with itself joins from the left, so its own merge counts.
                    if rank < until and rank <= made and rank < NEVER:
                        return False
            state, until = self.right.get(state, (-1, 0))
        return True

    def encode_word(self, word: bytes) -> list[int]:
        """Tokens on the one accepted path; longer arcs are tried first."""
        n, at, state, below = len(word), 0, START, NEVER
        path: list[tuple[int, int, int]] = []
        dead: set[tuple[int, int]] = set()
        ids, has_arc, lengths = self.token_id, self.has_arc, self.lengths
        while at < n:
            for size in lengths.get(word[at:at + 3], (2, 1)):
                if size < below and at + size <= n:
                    token = ids.get(word[at:at + size], -1)
                    if token >= 0 and has_arc(state, token) and (at + size, token) not in dead:
                        path.append((at, state, token))
                        at, state, below = at + size, token, NEVER
                        break
            else:  # no way on from here: take the arc before it back, and try a shorter one
                dead.add((at, state))
                below = at
                at, state, _ = path.pop()
                below -= at
        return [token for _, _, token in path]

    def encode_chunks(self, chunks: list[str]) -> list[list[int]]:
        return [[t for w in _WORD.findall(c) for t in self.encode_word(w.encode())] for c in chunks]

    def decode(self, ids: np.ndarray) -> str:
        """The arcs' labels in a row."""
        return b"".join(map(self.label.__getitem__, ids.tolist())).decode("utf-8", "replace")


class BpeCodec:
    """Whole texts to ids and back, with strings of special tokens taken as those tokens."""

    def __init__(self, vocabulary: str) -> None:
        self.automaton = BpeAutomaton(vocabulary)
        self.cache = ChunkCache(lambda chunks: flatten(self.automaton.encode_chunks(chunks)))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        special = self.automaton.special
        # Words don't reach across a single blank; texts with a longer gap are split whole.
        plain = [not ("  " in t or t[-1:].isspace() or any(s in t for s in special)) for t in texts]
        ids = self.cache.ids(pc.split_pattern(
            pa.array([t if p else "" for t, p in zip(texts, plain)], pa.string()), " "), " ")
        return [found if p else self._encode_whole(t) for t, p, found in zip(texts, plain, ids)]

    def _encode_whole(self, text: str) -> np.ndarray:
        special, split = self.automaton.special, self.automaton.split_special
        parts = split.split(text) if split else [text]
        return np.fromiter((i for part in parts for i in (
            [special[part]] if part in special else self.automaton.encode_chunks([part])[0])), np.uint32)


@lru_cache(maxsize=2)
def _codec(name: str) -> BpeCodec:
    """One codec per worker and file; executors get the file from the driver."""
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return BpeCodec(file.read())


def encode(docs: DataFrame, vocabulary_path: str, doc_id: str = "doc_id", text: str = "text",
           with_decoded: bool = False) -> DataFrame:
    """Token ids of every whole text: doc_id, ids (binary, little-endian unsigned 32-bit).

    ``vocabulary_path`` is a byte-level BPE file of the tokenizers library. A null text
    counts as empty and has no ids. The rows are those of ``docs``, repeated ones too.
    ``with_decoded`` adds the text that the ids stand for, decoded where they were encoded.
    """
    name = share_file(docs, vocabulary_path)
    schema = "doc_id long, ids binary" + (", decoded string" if with_decoded else "")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        for batch in batches:
            for at, texts in text_slices(batch.column("text")):
                ids = codec.encode(texts)
                columns = [batch.column("doc_id").slice(at, len(texts)),
                           pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())]
                if with_decoded:
                    columns.append(pa.array([codec.automaton.decode(x) for x in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "decoded"][:len(columns)])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, schema)


def decode(encoded: DataFrame, vocabulary_path: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with a column ``decoded``: the text its ids stand for (null for null)."""
    name = share_file(encoded, vocabulary_path)

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = _codec(name).automaton
        for batch in batches:
            yield pd.Series([None if x is None else automaton.decode(np.frombuffer(x, "<u4"))
                             for x in batch], dtype=object)

    return encoded.withColumn("decoded", run(F.col(ids)))


def share_file(df: DataFrame, path: str) -> str:
    """Send a small file to all executors once; returns the name to open it by."""
    df.sparkSession.sparkContext.addFile(path)
    return path.rstrip("/").rpartition("/")[2]
