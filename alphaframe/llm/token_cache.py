"""Token ids of texts through a cache of their repeating chunks."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain, repeat

import numpy as np
import pyarrow as pa

#: Chunks kept by one worker; the cache starts afresh beyond it.
CACHED_CHUNKS = 300_000

FlatIds = tuple[np.ndarray, np.ndarray, np.ndarray]


def flatten(ids: list[list[int]]) -> FlatIds:
    """Lists of ids as one array, where each list starts in it, and their lengths."""
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum())), np.cumsum(sizes) - sizes, sizes


class ChunkCache:
    """Encodes texts that are split into chunks whose ids don't depend on each other.

    ``encode`` turns a list of new chunks into one array of ids, with the place where each
    chunk's ids start and their number; ids of known chunks are gathered from one flat array.
    """

    def __init__(self, encode: Callable[[list[str]], FlatIds],
                 limit: int = CACHED_CHUNKS) -> None:
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.index: dict[str, int] = {}
        self.starts = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.uint32)

    def _learn(self, chunks: list[str]) -> None:
        flat, starts, sizes = self.encode(chunks)
        self.index.update(zip(chunks, range(len(self.index), len(self.index) + len(chunks))))
        self.starts = np.concatenate([self.starts, len(self.flat) + starts])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.flat = np.concatenate([self.flat, flat])

    def lookup(self, chunks: list[str]) -> np.ndarray:
        """Places of different chunks in the cache, after learning new ones."""
        at = np.fromiter(map(self.index.get, chunks, repeat(-1)), np.int64, len(chunks))
        unknown = np.flatnonzero(at < 0)
        if len(unknown):
            at[unknown] = len(self.index) + np.arange(len(unknown))
            self._learn([chunks[i] for i in unknown])
        return at

    def ids(self, texts: pa.ListArray, blank: str = "") -> list[np.ndarray]:
        """Ids of each text, given as its chunks; ``blank`` goes before all but the first."""
        if len(self.index) > self.limit:
            self._clear()
        ends = texts.offsets.to_numpy()
        words = texts.values.slice(ends[0], ends[-1] - ends[0]).dictionary_encode()
        ends = ends - ends[0]
        names = words.dictionary.to_pylist()
        known = self.lookup([blank + w for w in names] if blank else names)
        at = known[words.indices.to_numpy()]
        if blank:
            first = np.unique(ends[:-1][ends[:-1] < ends[1:]])
            which, back = np.unique(words.indices.to_numpy()[first], return_inverse=True)
            at[first] = self.lookup([names[i] for i in which])[back]
        sizes = self.sizes[at]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        where = np.repeat(self.starts[at] - upto[:-1], sizes) + np.arange(upto[-1])
        return np.split(self.flat[where], upto[ends[1:-1]])
