"""Packing tokenised documents into sequences of one window length.

Documents are cut at multiples of the window; what is left of each is a piece shorter
than the window. The histogram of piece lengths goes to the driver (one count per bin).
There, combinations of up to three lengths that fill a window are enumerated, and
non-negative least squares finds how often to repeat each so that together they use up
the histogram. Counts are rounded down. Pieces that no combination takes are packed
greedily in a row and cut where a window ends.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alphaframe.llm.bpe import share_file
from alphaframe.llm.storage import materialise, shuffle_width
from alphaframe.llm.text_batches import text_slices
from alphaframe.llm.token_cache import ChunkCache, FlatIds, flatten

PIECE_COLUMNS = "doc_id long, start long, length long, doc_tokens long, ids binary"
#: Where a piece or a part of it lies; ``skip`` counts the ids of the piece before the part.
_LAYOUT = ["piece", "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "skip"]
#: ASCII separators that Python takes for white space and tokenizers don't.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
#: Letters that stay as they are in any normal form, so a run of them is one word of the tokenizer.
_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿА-яЁё]"


class WordTokenizer:
    """Ids of a vocabulary that drops white space, so words are encoded apart."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.cache = ChunkCache(self._encode)

    def _encode(self, chunks: list[str]) -> FlatIds:
        """Ids of each chunk, encoded many to a text.

        Chunks of plain letters are told apart by the tokens that end a word, others by
        where their tokens start in the text.
        """
        plain = pc.match_substring_regex(pa.array(chunks, pa.string()), f"^{_LETTER}+$").to_numpy(zero_copy_only=False)
        words = [chunks[i] for i in np.flatnonzero(plain)]
        flat, _, _ = flatten([found.ids for found in self.tokenizer.encode_batch_fast(
            [" ".join(words[i:i + 256]) for i in range(0, len(words), 256)], add_special_tokens=False)])
        ends = np.flatnonzero(self.ends_word[flat]) + 1
        if len(ends) != len(words):  # a vocabulary that doesn't mark where words end
            return flatten(self._encode_by_place(chunks))
        others, other_starts, other_sizes = flatten(self._encode_by_place([chunks[i] for i in np.flatnonzero(~plain)]))
        starts, sizes = np.zeros(len(chunks), np.int64), np.zeros(len(chunks), np.int64)
        sizes[plain] = np.diff(ends, prepend=0)
        starts[plain] = ends - sizes[plain]
        starts[~plain], sizes[~plain] = len(flat) + other_starts, other_sizes
        return np.concatenate([flat, others]), starts, sizes

    def _encode_by_place(self, chunks: list[str]) -> list[list[int]]:
        groups = [chunks[i:i + 32] for i in range(0, len(chunks), 32)]
        ids = []
        for group, found in zip(groups, self.tokenizer.encode_batch(
                [" ".join(g) for g in groups], add_special_tokens=False)):
            tokens, starts = found.ids, [0, *accumulate(len(c) + 1 for c in group)]
            at = [start for start, _ in found.offsets]
            cuts = [bisect_left(at, s) for s in starts]
            ids += [tokens[a:b] for a, b in zip(cuts, cuts[1:])]
        return ids

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        odd = {i for i, t in enumerate(texts) if not t.isprintable() and any(c in t for c in _SEPARATORS)}
        plain = pa.array(["" if i in odd else t for i, t in enumerate(texts)], pa.string())
        # Marks at a word's end are tokens of their own; apart from it, words repeat more often.
        apart = pc.replace_substring_regex(plain, rf"({_LETTER})([.,;:!?]+)(\s|$)", r"\1 \2\3")
        ids = self.cache.ids(pc.utf8_split_whitespace(apart))
        for i in odd:
            ids[i] = np.array(self.tokenizer.encode(texts[i], add_special_tokens=False).ids, np.uint32)
        return ids


@lru_cache(maxsize=2)
def _tokenizer(name: str) -> WordTokenizer:
    return WordTokenizer(SparkFiles.get(name))


def token_pieces(docs: DataFrame, tokenizer_path: str, window: int = 2048, end_id: int = 1,
                 doc_id: str = "doc_id", text: str = "text", keep_tokenizer: bool = True) -> DataFrame:
    """Token ids of every whole text, ``end_id`` after each, cut at multiples of ``window``.

    One row per piece: doc_id, start (the document's ids before it), length, doc_tokens
    (ids of the document with ``end_id``) and ids (binary, little-endian unsigned 32-bit).
    A null or empty text has only ``end_id``. ``tokenizer_path`` is a tokenizers file whose
    vocabulary drops white space. Workers keep the tokenizer and the words it knows for their next
    task, unless ``keep_tokenizer`` is false, which leaves their memory to other work.
    """
    name = share_file(docs, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(name)
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for at, texts in text_slices(batch.column("text")):
                rows = []
                for key, ids in zip(doc_ids[at:at + len(texts)], tokenizer.encode(texts)):
                    raw, n = np.append(ids, end_id).astype("<u4").tobytes(), len(ids) + 1
                    rows += [(key, s, min(window, n - s), n, raw[4 * s:4 * (s + window)])
                             for s in range(0, n, window)]
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.binary())],
                    names=["doc_id", "start", "length", "doc_tokens", "ids"])
        if not keep_tokenizer:
            _tokenizer.cache_clear()

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, PIECE_COLUMNS)


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, steps: int = 2000) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, by adding columns to an active set one at a time."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(steps):
        gain = a.T @ (b - a @ x)
        gain[active] = 0
        best = int(gain.argmax())
        if gain[best] <= 1e-7 * max(1.0, np.abs(b).max()):
            break
        active[best] = True
        while True:
            columns = np.flatnonzero(active)
            trial = np.linalg.lstsq(a[:, columns], b, rcond=None)[0]
            if (trial > 0).all():
                x[:] = 0
                x[columns] = trial
                break
            down = trial <= 0
            step = (x[columns][down] / np.maximum(x[columns][down] - trial[down], 1e-300)).min()
            x[columns] += step * (trial - x[columns])
            active[columns[(x[columns] <= 1e-12) & down]] = False
            x[~active] = 0
    return x


def combinations(bins: int, depth: int = 3) -> list[tuple[int, ...]]:
    """Ways to fill ``bins`` with up to ``depth`` lengths, longest first."""
    found = [(bins,)]
    if depth >= 2:
        found += [(a, bins - a) for a in range((bins + 1) // 2, bins)]
    if depth >= 3:
        found += [(a, b, bins - a - b) for a in range(-(-bins // 3), bins - 1)
                  for b in range(-(-(bins - a) // 2), min(a, bins - a - 1) + 1)]
    return found


def plan(histogram: np.ndarray, depth: int = 3) -> tuple[pd.DataFrame, np.ndarray, int]:
    """Assign the pieces of each bin to sequences.

    ``histogram[k]`` counts pieces of bin k+1, the last bin filling a window alone. Returns
    runs (bin, first, last, per_sequence, sequence, slot): the pieces first..last-1 of a
    bin go, ``per_sequence`` at a time, to the sequences from ``sequence`` on; then how many
    pieces of each bin are taken, and the number of sequences.
    """
    bins, left = len(histogram), histogram.astype(np.int64).copy()
    ways = combinations(bins, depth)
    use = np.zeros((bins, len(ways)))
    for k, way in enumerate(ways):
        np.add.at(use[:, k], np.array(way) - 1, 1)
    scale = max(1.0, float(histogram.max(initial=0)))
    times = np.floor(nonnegative_least_squares(use, histogram / scale) * scale + 1e-6).astype(np.int64)
    taken, runs, sequences = np.zeros(bins, np.int64), [], 0
    times[0] = histogram[-1]
    for k in np.argsort(-times, kind="stable"):
        need = use[:, k].astype(np.int64)
        repeats = min(int(times[k]), int((left[need > 0] // need[need > 0]).min()))
        if repeats <= 0:
            continue
        slot = 0
        for size in np.flatnonzero(need)[::-1]:
            n = int(need[size])
            runs.append((int(size) + 1, int(taken[size]), int(taken[size]) + repeats * n, n, sequences, slot))
            taken[size] += repeats * n
            left[size] -= repeats * n
            slot += n
        sequences += repeats
    names = ["bin", "first", "last", "per_sequence", "sequence", "slot"]
    return pd.DataFrame(runs, columns=names).sort_values(["bin", "first"]), taken, sequences


def pack(pieces: DataFrame, window: int = 2048, bin_tokens: int = 8) -> DataFrame:
    """Assign every token to one place of one sequence.

    ``pieces`` are rows of :func:`token_pieces`, stored (they are read several times).
    Returns doc_id, start, length, doc_tokens, sequence_id, offset and ids per piece;
    pieces that are cut come as two rows, each with its part of the ids. Pieces of a sequence lie without gaps from offset
    0 and never exceed ``window``; lengths are rounded up to ``bin_tokens`` when planning,
    which bounds the padding of a full sequence to a few tokens per piece.
    """
    bins, parts = window // bin_tokens, shuffle_width(pieces)
    # Numbering the pieces of a bin: in parts, as one length may hold most of the rows.
    keyed = materialise(pieces.select(
        "*", F.ceil(F.col("length") / bin_tokens).cast("int").alias("bin"),
        F.monotonically_increasing_id().alias("piece")), "pieces")
    light = keyed.drop("ids").withColumn("part", F.pmod(F.xxhash64("piece"), F.lit(parts)).cast("int"))
    by_part = Window.partitionBy("bin", "part").orderBy("piece")
    counts = light.groupBy("bin", "part").agg(F.count(F.lit(1)).alias("n")).toPandas()
    counts = counts.sort_values(["bin", "part"])
    counts["before"] = counts.groupby("bin")["n"].cumsum() - counts["n"]
    histogram = np.zeros(bins, np.int64)
    np.add.at(histogram, counts["bin"].to_numpy() - 1, counts["n"].to_numpy())
    runs, taken, sequences = plan(histogram)
    before = np.zeros((bins + 1, parts), np.int64)
    before[counts["bin"], counts["part"]] = counts["before"]
    low = runs["bin"].to_numpy() * (1 << 44) + runs["first"].to_numpy()
    table = runs.to_numpy()

    @F.pandas_udf("sequence_id long, slot long")
    def place(size: pd.Series, part: pd.Series, row: pd.Series) -> pd.DataFrame:
        size, rank = size.to_numpy().astype(np.int64), row.to_numpy() - 1
        rank = rank + before[size, part.to_numpy()]
        packed = rank < taken[size - 1]
        found = np.zeros((len(size), 2), np.int64) - 1
        run = table[np.searchsorted(low, size[packed] * (1 << 44) + rank[packed], "right") - 1]
        within = rank[packed] - run[:, 1]
        found[packed] = np.stack([run[:, 4] + within // run[:, 3], run[:, 5] + within % run[:, 3]], 1)
        return pd.DataFrame(found, columns=["sequence_id", "slot"])

    placed = materialise(light.withColumn("row", F.row_number().over(by_part))
                         .withColumn("at", place("bin", "part", "row"))
                         .select("*", "at.sequence_id", "at.slot").drop("at", "row"), "placed")
    in_order = Window.partitionBy("sequence_id").orderBy("slot")
    whole = placed.where("sequence_id >= 0").withColumn("skip", F.lit(0).cast("long")).withColumn(
        "offset", F.sum("length").over(in_order) - F.col("length")).select(_LAYOUT)
    layout = whole.unionByName(_fill(placed.where("sequence_id < 0"), window, sequences))
    # Only the layout is sorted and numbered; the ids, nearly all of the data, move once.
    return layout.join(keyed.select("piece", "ids"), "piece").select(
        "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset",
        F.expr("substring(ids, cast(4 * skip + 1 as int), cast(4 * length as int))").alias("ids"))


def _fill(rest: DataFrame, window: int, first: int) -> DataFrame:
    """Lay the rest of the pieces in a row, and cut them where a window ends."""
    sums = rest.groupBy("bin", "part").agg(F.sum("length").alias("n")).toPandas()
    sums = sums.sort_values(["bin", "part"])
    sums["before"] = sums["n"].cumsum() - sums["n"]
    ahead = rest.sparkSession.createDataFrame(sums[["bin", "part", "before"]].astype("int64"),
                                              "bin long, part long, before long")
    row = F.sum("length").over(Window.partitionBy("bin", "part").orderBy("piece"))
    at = (rest.withColumn("row", row).join(F.broadcast(ahead), ["bin", "part"])
          .withColumn("at", F.col("before") + F.col("row") - F.col("length")))
    room = F.lit(window) - F.col("at") % window
    cut = at.withColumn("room", room).drop("sequence_id").withColumn(
        "sequence_id", F.lit(first) + F.floor(F.col("at") / window)).withColumn("offset", F.col("at") % window)
    cut = cut.withColumn("skip", F.lit(0).cast("long"))
    halves = cut.where("length > room")
    tail = halves.select(
        "piece", "doc_id", (F.col("start") + F.col("room")).alias("start"),
        (F.col("length") - F.col("room")).alias("length"), "doc_tokens",
        (F.col("sequence_id") + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
        F.col("room").alias("skip"))
    return cut.withColumn("length", F.least("length", "room")).select(_LAYOUT).unionByName(tail)
