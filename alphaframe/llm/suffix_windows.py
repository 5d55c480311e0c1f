"""Sorting the suffixes of a text to a fixed depth, one bucket at a time.

A cover sample is chosen so that every string of ``DEPTH`` bytes holds a sampled position,
and equal strings hold it at the same place: the position whose next ``GRAM`` bytes have the
smallest hash. Suffixes are dealt into buckets by their sample. In a bucket only the sampled
suffixes are sorted; a suffix that starts some bytes earlier is placed by those bytes and by
the rank of the sample after them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEPTH, GRAM = 50, 16
#: Places that a sampled position can have in a string, from 0.
PLACES = DEPTH - GRAM + 1


def _mix(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(32)
    return x * np.uint64(0xC4CEB9FE1A85EC53)


def _gram_hashes(raw: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from each position on (zeros beyond the end)."""
    padded = np.concatenate([raw, np.zeros(GRAM, np.uint8)])
    words = np.zeros(len(raw) + GRAM // 2, np.uint64)
    for k in range(8):
        words |= padded[k:k + len(words)].astype(np.uint64) << np.uint64(8 * k) if k + len(words) <= len(padded) else (
            np.concatenate([padded[k:], np.zeros(k + len(words) - len(padded), np.uint8)]).astype(np.uint64) << np.uint64(8 * k))
    return _mix(_mix(words[:len(raw)]) + words[GRAM // 2:GRAM // 2 + len(raw)])


@dataclass
class Runs:
    """Runs of strings in a row that share a sample: where each starts, and the sample."""

    first: np.ndarray
    last: np.ndarray
    sample: np.ndarray
    name: np.ndarray

    def take(self, which: np.ndarray) -> Runs:
        return Runs(self.first[which], self.last[which], self.sample[which], self.name[which])


def runs(raw: np.ndarray, ends: np.ndarray) -> Runs:
    """Runs of all strings of ``DEPTH`` bytes that lie within one text; texts end at ``ends``."""
    sizes = np.diff(ends, prepend=0)
    hashes = _gram_hashes(raw)
    low, at = (hashes >> np.uint64(32)).astype(np.uint32), np.arange(len(raw), dtype=np.int32)
    reach = 1
    while reach < PLACES:  # smallest of the next ``reach`` hashes, the first of equal ones
        step = min(reach, PLACES - reach)
        if len(low) <= step:
            break
        less = low[step:] < low[:-step]
        low = np.where(less, low[step:], low[:-step])
        at = np.where(less, at[step:], at[:-step])
        reach += step
    inside = np.concatenate([np.arange(max(0, n - DEPTH + 1)) + e - n for n, e in zip(sizes, ends)] or [np.zeros(0)]).astype(np.int64)
    samples = at[inside].astype(np.int64)
    new = np.ones(len(inside), bool)
    new[1:] = (samples[1:] != samples[:-1]) | (inside[1:] != inside[:-1] + 1)
    start = np.flatnonzero(new)
    stop = np.append(start[1:], len(inside))[:len(start)] - 1
    return Runs(inside[start], inside[stop], samples[start], hashes[samples[start]])


def _ranks(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of byte strings of one width, and how many bytes each shares with the one before."""
    order = np.argsort(rows.view(f"S{rows.shape[1]}").ravel(), kind="stable")
    ordered = rows[order]
    shared = np.zeros(len(rows), np.int64)
    if len(rows) > 1:
        apart = ordered[1:] != ordered[:-1]
        shared[1:] = np.where(apart.any(1), apart.argmax(1), rows.shape[1])
    return order, shared


def sides(raw: np.ndarray, found: Runs) -> tuple[np.ndarray, np.ndarray]:
    """Bytes from each sample on, and those before it backwards, filled up with zeros."""
    padded = np.concatenate([np.zeros(PLACES, np.uint8), raw, np.zeros(DEPTH, np.uint8)])
    at = found.sample[:, None] + PLACES
    after = padded[at + np.arange(DEPTH)]
    after[np.arange(DEPTH) >= (found.last - found.sample)[:, None] + DEPTH] = 0
    before = padded[at - 1 - np.arange(PLACES)]
    before[np.arange(PLACES) >= (found.sample - found.first)[:, None]] = 0
    return after, before


def repeated(after: np.ndarray, before: np.ndarray, low: np.ndarray, high: np.ndarray,
             doc: np.ndarray) -> np.ndarray:
    """Which strings of each run also start in a smaller ``doc``, as bits.

    Bit c stands for the string that starts c bytes before the sample; a run has those from
    ``low`` to ``high``. Two such strings are equal when the c bytes before their samples and
    the DEPTH - c bytes after are, which the ranks of both sides tell.
    """
    found = np.zeros(len(doc), np.uint64)
    if len(doc) < 2:
        return found
    (right, right_shared), (left, left_shared) = _ranks(after), _ranks(before)
    by_doc = np.argsort(doc, kind="stable")
    groups = np.zeros((2, len(doc)), np.int64)
    for c in range(PLACES):
        groups[0, right] = np.cumsum(right_shared < DEPTH - c)
        groups[1, left] = np.cumsum(left_shared < c)
        rows = by_doc[(low[by_doc] <= c) & (c <= high[by_doc])]
        if len(rows) < 2:
            continue
        key = groups[0, rows] * (len(doc) + 1) + groups[1, rows]
        order = np.argsort(key, kind="stable")
        rows, key = rows[order], key[order]
        heads = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        smallest = np.repeat(doc[rows[heads]], np.diff(np.append(heads, len(rows))))
        found[rows[doc[rows] > smallest]] |= np.uint64(1 << c)
    return found
