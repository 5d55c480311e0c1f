"""A byte-level language model: hashed-context bit predictors mixed by online logistic regression.

A text is coded bit by bit. Each predictor looks at one context (the last few bytes, or the word
so far), whose hash names a row of counts: how often each half-byte followed it in training. From
them come its log-odds for the next bit. These are summed with weights that start out equal and
are refined after every bit of the text. Which weights count is gated by the bit's place in its
byte and by how well the word so far is known from training.

Counting and reading run over many texts at once, as arrays. Long texts are read in stretches
that all start from the same weights, but see the bytes before them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Contexts: the last 2, 3 and 5 bytes, and the word so far.
ORDERS = (2, 3, 5)
CONTEXTS = len(ORDERS) + 1
#: Rows of half-byte counts for each context; contexts whose hashes agree share a row.
ROW_BITS = 20
#: Marks the end of a text. UTF-8 never holds this byte.
END = 0xFF
#: Bytes of :data:`END` before each text, which its first contexts reach back to.
MARGIN = 8
#: Odds are kept in sixteenths, as signed bytes.
STEP = 16.0

#: Levels of how well a context is known.
KNOWN = 3
#: Bytes worked on at a time.
BLOCK = 1 << 14

_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_POWER = np.uint64(0xD6E8FEB86659FD93)
#: A row of odds is two words, one for each first bit of a half-byte. A word holds the odds of the
#: first and second bit, then two for the third and four for the fourth, by the bits before them.
#: These are the shifts to the third and fourth bit's odds in the word of each half-byte.
_THIRD = np.array([16, 24], np.uint64)[np.arange(16) >> 2 & 1]
_FOURTH = np.array([32, 40, 48, 56], np.uint64)[np.arange(16) >> 1 & 3]
#: Powers of a factor and of its inverse, one for each byte of a block, which may end with a margin.
_POWERS = np.cumprod(np.full(BLOCK + MARGIN, _POWER))
_INVERSE = np.cumprod(np.full(BLOCK + MARGIN, np.uint64(pow(int(_POWER), -1, 1 << 64))))
#: Bits of each byte, highest first, as 1 and -1.
_SIGNS = (2.0 * ((np.arange(256)[:, None] >> np.arange(7, -1, -1)) & 1) - 1).astype(np.float32)


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one array, each with its end mark and after a margin; where they start, and their sizes."""
    margin = bytes([END]) * MARGIN
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    ends = MARGIN + np.cumsum(sizes - 1 + MARGIN)
    return np.frombuffer(margin + margin.join(texts) + margin, np.uint8), ends - MARGIN - sizes + 1, sizes


def context_hash(data: np.ndarray, context: int) -> np.ndarray:
    """A hash of the context that precedes each byte from :data:`MARGIN` on."""
    n = len(data) - MARGIN
    if context < len(ORDERS):
        last = np.ndarray(n, "<u8", data, strides=1)  # the eight bytes before each
        return ((last >> np.uint64(64 - 8 * ORDERS[context])) + np.uint64(ORDERS[context])) * _SPREAD
    # The word so far: a difference of running sums, scaled back to where the word starts.
    own = data[MARGIN:]
    upto = np.concatenate([[np.uint64(0)], np.cumsum((own.astype(np.uint64) + np.uint64(1)) * _POWERS[:n])[:-1]])
    outside = (own <= 0x40) | (own == END)
    start = np.maximum.accumulate(np.concatenate([[0], np.where(outside, np.arange(1, n + 1), 0)[:-1]]))
    return (upto - upto[start]) * _INVERSE[start] * _SPREAD


def _rows(hashes: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of counts for the upper half of each byte, and for the lower half after the upper one.

    Both lie among the same 256 rows, so that they are in memory together.
    """
    mixed = hashes ^ (hashes >> np.uint64(29))
    upper = (mixed * _SPREAD) >> np.uint64(64 - ROW_BITS)
    lower = ((mixed + (data >> 4).astype(np.uint64) + np.uint64(1)) * _POWER) >> np.uint64(56)
    lower |= upper & np.uint64(-256 % (1 << 64))
    return upper.astype(np.int64), lower.astype(np.int64)


def _blocks(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """:func:`joined` texts in blocks that fit a processor's cache: where, and the bytes with their margin.

    A text is cut at multiples of :data:`BLOCK` alone, so its contexts don't depend on other texts.
    """
    first, cuts = 0, [0]
    for start, size in zip((starts - MARGIN).tolist(), sizes.tolist()):
        if start > first and start + size - first > BLOCK:
            first = start
            cuts.append(first)
        while start + size - first > BLOCK:
            first += BLOCK
            cuts.append(first)
    for start, end in zip(cuts, [*cuts[1:], len(data) - MARGIN]):
        yield slice(start, end), data[start:end + MARGIN]


def count(texts: list[bytes], counts: np.ndarray, context: int) -> None:
    """Add the half-bytes of ``texts`` after one context to ``counts`` (row * 16 + half-byte)."""
    data, starts, sizes = joined(texts)
    scored = np.zeros(len(data) - MARGIN, bool)
    for start, size in zip((starts - MARGIN).tolist(), sizes.tolist()):
        scored[start:start + size] = True
    one = counts.dtype.type(1)
    for where, part in _blocks(data, starts, sizes):
        kept = scored[where]
        own = part[MARGIN:][kept]
        upper, lower = _rows(context_hash(part, context)[kept], own)
        np.add.at(counts, upper * 16 + (own >> 4), one)
        np.add.at(counts, lower * 16 + (own & 15), one)


def odds(counts: np.ndarray, prior: float = 0.4) -> np.ndarray:
    """Log-odds of a set bit after the bits before it, from rows of 16 half-byte counts: 16 bytes a row.

    The lowest two bits of the first bit's odds tell how well a row is known: not at all, from up
    to three cases, or from more.
    """
    leaves = counts.reshape(-1, 16).astype(np.float64)
    found = np.zeros((len(leaves), 2, 8), np.int8)
    for level in range(4):
        halves = leaves.reshape(len(leaves), 2 << level, -1).sum(2)
        ratio = np.log((halves[:, 1::2] + prior) / (halves[:, ::2] + prior)) * STEP
        if level:
            size = 1 << (level - 1)
            found[:, :, size:2 * size] = np.clip(np.rint(ratio), -127, 127).reshape(len(leaves), 2, size)
        else:
            known = np.searchsorted([1, 4], leaves.sum(1), "right")
            found[:, :, 0] = (np.clip(4 * np.rint(ratio[:, 0] / 4), -124, 124) + known)[:, None]
    return found.reshape(-1, 16)


def empty_counts() -> np.ndarray:
    """Counts of one context before any text."""
    return np.zeros(16 << ROW_BITS, np.int32)


def bits(texts: list[bytes], table: np.ndarray, stretch: int = 2048, rate: float = 0.02,
         start: float = 0.33) -> np.ndarray:
    """Bits that the model takes for each text and its end mark.

    ``table`` holds the :func:`odds` of every context, as one row of bytes each.
    """
    data, starts, sizes = joined(texts)
    own = data[MARGIN:]
    seen, gate = np.zeros((len(own), CONTEXTS, 8), np.int8), np.zeros((len(own), 2), np.int64)
    words = table.view(np.uint64)
    for where, part in _blocks(data, starts, sizes):
        here = own[where]
        halves = [(half >> 3, np.take(_THIRD, half), np.take(_FOURTH, half)) for half in (here >> 4, here & 15)]
        for k in range(CONTEXTS):
            for half, row in enumerate(_rows(context_hash(part, k), here)):
                first, third, fourth = halves[half]
                word = np.take(words[k], 2 * row + first)
                into = seen[where, k, 4 * half:4 * half + 4]
                into.view(np.uint16)[:, 0] = word
                into[:, 2] = word >> third
                into[:, 3] = word >> fourth
                if k == CONTEXTS - 1:  # weights differ by how well the word so far is known
                    gate[where, half] = word & np.uint64(3)

    parts = -(-sizes // stretch)
    text = np.repeat(np.arange(len(texts)), parts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
    begin, length = starts[text] - MARGIN + nth * stretch, np.minimum(sizes[text] - nth * stretch, stretch)
    order = np.argsort(-length, kind="stable")
    text, begin, length = text[order], begin[order], length[order]
    active = len(length) - np.searchsorted(length[::-1], np.arange(length.max(initial=0)), "right")

    # The eight bits of a byte lie side by side, for one context after the other. Odds and weights
    # are fetched as whole numbers of eight and sixteen bytes: a byte's odds, and a half-byte's weights.
    many = len(length)
    weights = np.full((CONTEXTS, KNOWN * many * 2, 4), start / STEP, np.float32).view(np.complex128)[..., 0]
    total, product = np.zeros(many), np.ones((many, 8), np.float32)
    odds_of, own_weights = seen.view(np.int64)[..., 0], np.arange(2 * many).reshape(many, 2)
    gate *= 2 * many
    low, high = np.float32(-10), np.float32(10)
    for t, m in enumerate(active.tolist()):
        at = begin[:m] + t
        x = np.ascontiguousarray(np.take(odds_of, at, axis=0).T).view(np.int8).astype(np.float32)
        sign = np.take(_SIGNS, np.take(own, at), axis=0).reshape(-1)
        chosen = (np.take(gate, at, axis=0) + own_weights[:m]).reshape(-1)
        fetched = np.take(weights, chosen, axis=1)
        w = fetched.view(np.float32)
        wrong = np.add.reduce(w * x)
        wrong *= -sign
        np.minimum(np.maximum(wrong, low, out=wrong), high, out=wrong)
        np.exp(wrong, out=wrong)
        right = 1 + wrong
        product[:m] *= right.reshape(m, 8)
        if t % 8 == 7:
            total[:m] += np.log2(product[:m]).sum(1)
            product[:m] = 1
        wrong /= right
        wrong *= sign * np.float32(rate / STEP ** 2)
        x *= wrong
        w += x
        for k in range(CONTEXTS):
            weights[k][chosen] = fetched[k]
    total += np.log2(product).sum(1)
    return np.bincount(text, total, len(texts))
