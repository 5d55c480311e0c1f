"""Word shingles of texts as sets of 64-bit hashes, computed for a batch of texts at once."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

WIDTH = 5
#: Odd multipliers, one for each word of a shingle; zero words give no hash of their own.
_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                    0xA0761D6478BD642F], np.uint64)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in a row, and where each text's words start and the last ends.

    Words are runs without ASCII white space; the letters A-Z count as a-z.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(pa.array(texts, pa.large_string())))
    ends = split.offsets.to_numpy().astype(np.int64)
    coded = split.values.slice(ends[0], ends[-1] - ends[0]).dictionary_encode()
    names = coded.dictionary.to_numpy(zero_copy_only=False)
    codes = coded.indices.to_numpy(zero_copy_only=False)
    # White space at either end of a text gives an empty word.
    real = (names != "")[codes] if len(names) else np.zeros(0, bool)
    upto = np.concatenate([[0], np.cumsum(real)])
    hashes = pd.util.hash_array(names, categorize=False) if len(names) else np.zeros(0, np.uint64)
    return hashes[codes[real]], upto[ends - ends[0]]


def shingle_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, one text after another; and their offsets.

    A shingle is ``WIDTH`` words in a row, or the whole sequence of a shorter text. A text
    without words has none.
    """
    words, at = word_hashes(texts)
    n = np.diff(at)
    padded = np.concatenate([words, np.zeros(WIDTH, np.uint64)])
    sums = np.zeros(len(words), np.uint64)
    short = np.repeat(n < WIDTH, n)
    left = np.repeat(at[1:], n) - np.arange(len(words))  # words from here to the text's end
    for k, place in enumerate(_PLACES):
        part = padded[k:k + len(words)] * place
        sums += np.where(left > k, part, np.uint64(0)) if short.any() else part
    sums ^= sums >> np.uint64(32)
    sums *= np.uint64(0xD6E8FEB86659FD93)
    sums ^= sums >> np.uint64(29)
    first = left == np.repeat(n, n)
    starts = (left >= WIDTH) | (short & first)
    sums += short.astype(np.uint64) * np.repeat(n, n).astype(np.uint64)
    owner = np.repeat(np.arange(len(texts)), n)[starts]
    sums = sums[starts]
    ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(texts)))])
    for a, b in zip(ends[:-1], ends[1:]):
        sums[a:b].sort()
    fresh = np.ones(len(sums), bool)
    fresh[1:] = (sums[1:] != sums[:-1]) | (owner[1:] != owner[:-1])
    sizes = np.bincount(owner[fresh], minlength=len(texts))
    return sums[fresh], np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def set_hashes(shingles: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each set: equal for equal sets, whatever their texts; 0 for an empty one."""
    mixed = shingles * np.uint64(0xFF51AFD7ED558CCD)
    mixed ^= mixed >> np.uint64(33)
    mixed *= np.uint64(0xC4CEB9FE1A85EC53)
    mixed ^= mixed >> np.uint64(31)
    upto = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed, dtype=np.uint64)])
    return (upto[at[1:]] - upto[at[:-1]]).view(np.int64)
