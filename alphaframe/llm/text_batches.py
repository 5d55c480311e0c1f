"""Walking Arrow batches of texts in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc


def slices(texts: list[str], max_chars: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` that hold about ``max_chars`` characters, or one longer text."""
    yield from _ranges(map(len, texts), max_chars)


def _ranges(sizes: Iterator[int], limit: int) -> Iterator[tuple[int, int]]:
    start = end = held = 0
    for end, size in enumerate(sizes):
        if held and held + size > limit:
            yield start, end
            start, held = end, 0
        held += size
        end += 1
    if start < end:
        yield start, end


def text_slices(texts: pa.Array, max_bytes: int = 1_000_000) -> Iterator[tuple[int, list[str]]]:
    """Some texts at a time, with the place of the first; null counts as empty.

    Only one slice is held as Python strings, and memory that Arrow no longer uses is given back at the end.
    """
    for start, end in _ranges(pc.fill_null(pc.binary_length(texts), 0).to_pylist(), max_bytes):
        yield start, pc.fill_null(texts.slice(start, end - start), "").to_pylist()
    pa.default_memory_pool().release_unused()
