"""A trie packed into two arrays, BASE and CHECK.

Child ``c`` of state ``s`` is the state ``BASE[s] + c``, and it exists where ``CHECK`` of that
place is ``s``. Children of different states interleave, so the arrays hold few gaps, and one
step of many sequences at once is a sum and a comparison of arrays.
"""

from __future__ import annotations

import numpy as np

ROOT, FREE = 0, -1
#: Places tried for the children of one state before they go behind all others.
TRIES = 32


class DoubleArray:
    """Trie of sequences of whole numbers from 0, given as one array with starts and sizes."""

    def __init__(self, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
        self.base = np.zeros(1024, np.int64)
        self.check = np.full(1024, FREE, np.int64)
        self.check[ROOT] = ROOT
        self.least_free, self.used = 1, 1  # the first place that may be free, and one after the last taken
        width, at = int(codes.max(initial=0)) + 1, np.full(len(starts), ROOT, np.int64)
        for depth in range(int(sizes.max(initial=0))):
            on = np.flatnonzero(sizes > depth)
            code = codes[starts[on] + depth]
            pairs = np.unique(at[on] * width + code)
            parents, first = np.unique(pairs // width, return_index=True)
            children = np.split(pairs % width, first[1:])
            many = np.diff(first, append=len(pairs)) > 1
            for parent, own in zip(parents[many], [children[i] for i in np.flatnonzero(many)]):
                self._place(parent, own)
            self._place_single(parents[~many], (pairs % width)[first[~many]])
            at[on] = self.base[at[on]] + code

    def _room(self, size: int) -> None:
        """Let both arrays reach at least to place ``size``."""
        if size >= len(self.check):
            more = max(size + 1, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, FREE, np.int64)])

    def _take(self, parents: np.ndarray | int, places: np.ndarray) -> None:
        self.check[places] = parents
        self.used = max(self.used, int(places.max(initial=0)) + 1)
        while self.least_free < self.used and self.check[self.least_free] != FREE:
            self.least_free += 1

    def _place(self, parent: int, codes: np.ndarray) -> None:
        """Find a base where all of one state's children fall on free places."""
        offsets = codes - codes[0]
        self._room(self.used + int(offsets[-1]))
        gaps = self.least_free + np.flatnonzero(self.check[self.least_free:self.used] == FREE)[:TRIES]
        for start in [*gaps.tolist(), self.used]:
            self._room(start + int(offsets[-1]))
            if (self.check[start + offsets] == FREE).all():
                break
        self.base[parent] = start - codes[0]
        self._take(parent, start + offsets)

    def _place_single(self, parents: np.ndarray, codes: np.ndarray) -> None:
        """States with one child fill the gaps in order."""
        self._room(self.used + len(parents))
        places = self.least_free + np.flatnonzero(self.check[self.least_free:] == FREE)[:len(parents)]
        self.base[parents] = places - codes
        self._take(parents, places)

    def step(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The state after each state by its code; -1 where there is none."""
        to = self.base[states] + codes
        inside = (to > 0) & (to < len(self.check))
        return np.where(inside & (self.check[np.where(inside, to, 0)] == states), to, -1)
