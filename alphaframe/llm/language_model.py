"""Scoring texts with a language model that is learned from a corpus.

Two models are learned from the same texts. The word model counts every word. The byte model
(see ``context_mixing``) counts what follows each context; tasks count apart, and their counts are
added up by parts of the table. Its tables have a fixed size, so every task can hold them. The
word counts grow with the corpus and stay in Spark: only frequent words, of which there can be
few, are sent to the tasks, and all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaframe.llm import context_mixing
from alphaframe.llm.storage import materialise
from alphaframe.llm.text_batches import text_slices

#: Texts are compared without regard to case of these letters.
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_FOLD = bytes.maketrans(UPPER.encode(), LOWER.encode())
#: A word of at least this share of all training tokens is frequent, so there are at most 50,000.
FREQUENT = 1 / 50_000
#: Cells of the byte model's counts that are added up in one task, and text bytes counted in one.
PART_CELLS, TASK_BYTES = 1 << 18, 128 << 20


@dataclass
class LanguageModel:
    """Words with their counts, totals, and two tables that every task holds.

    ``tokens`` counts words and one end for each of ``texts``; ``distinct`` counts different ones.
    """

    words: DataFrame
    texts: int
    tokens: int
    distinct: int
    frequent: Broadcast
    odds: Broadcast


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs in ``text``, A to Z in lower case; words lie between ASCII white space.

    Words are counted as written first, so that case is folded once for each different word.
    """
    written = texts.select(F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("word")).where("word != ''")
    return written.groupBy("word").count().groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(
        F.sum("count").alias("count"))


def _folded(texts: list[str]) -> list[bytes]:
    return [t.encode().translate(_FOLD) for t in texts]


def _count(context: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of one context in one task's texts, part by part, in the fewest bytes that hold them."""
    cells = context_mixing.empty_counts()
    for batch in batches:
        for _, texts in text_slices(batch.column(0)):
            context_mixing.count(_folded(texts), cells, context)
    parts = len(cells) // PART_CELLS
    for part in range(parts):
        own = cells[part * PART_CELLS:(part + 1) * PART_CELLS]
        if own.any():
            small = own.astype(np.min_scalar_type(int(own.max())))
            yield pa.RecordBatch.from_arrays([pa.array([context * parts + part], pa.int32()),
                                              pa.array([small.tobytes()], pa.binary())], names=["part", "cells"])


def _part_odds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of one part, and turn them into odds."""
    total, part = np.zeros(PART_CELLS, np.int64), None
    for batch in batches:
        for part, cells in zip(batch.column("part"), batch.column("cells")):
            total += np.frombuffer(cells.as_py(), f"<u{len(cells.as_py()) // PART_CELLS}")
    yield pa.RecordBatch.from_arrays([pa.array([part.as_py()], pa.int32()), pa.array(
        [context_mixing.odds(total).tobytes()], pa.binary())], names=["part", "cells"])


def fit(docs: DataFrame, text: str = "text") -> LanguageModel:
    """Learn from every whole text of ``docs``; null counts as empty. Without texts, all is equally likely."""
    texts, context = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text")), docs.sparkSession.sparkContext
    words = materialise(word_counts(texts), "words")
    size = texts.agg(F.count(F.lit(1)).alias("texts"), F.sum(F.octet_length("text")).alias("bytes")).first()
    seen = words.agg(F.count(F.lit(1)).alias("distinct"), F.sum("count").alias("tokens")).first()
    tokens = (seen["tokens"] or 0) + size["texts"]
    frequent = words.where(F.col("count") >= FREQUENT * tokens).toPandas()

    # A task's counts have a fixed size, so few large tasks write less than many small ones. Each
    # counts after one context, to hold a single table.
    tasks = max(context.defaultParallelism, (size["bytes"] or 0) // TASK_BYTES)
    parts = reduce(DataFrame.unionAll, [texts.coalesce(tasks).mapInArrow(partial(_count, k), "part int, cells binary")
                                        for k in range(context_mixing.CONTEXTS)])
    odds = np.zeros((context_mixing.CONTEXTS, 16 << context_mixing.ROW_BITS), np.int8)
    for row in parts.groupBy("part").applyInArrow(_part_odds, "part int, cells binary").toLocalIterator():
        odds.reshape(-1)[row["part"] * PART_CELLS:][:PART_CELLS] = np.frombuffer(row["cells"], np.int8)
    return LanguageModel(words, size["texts"], tokens, seen["distinct"] + (size["texts"] > 0),
                         context.broadcast({w.encode(): n for w, n in zip(frequent["word"], frequent["count"])}),
                         context.broadcast(odds))


def score(docs: DataFrame, model: LanguageModel, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row of ``docs``, with what ``model`` says of its whole text.

    n_tokens counts words and one end, n_known those seen in training. base_score is the log10
    probability by word counts, with one added to each; score is the byte model's. Both take A to
    Z as lower case, and null as an empty text. Repeated rows are scored each for itself.
    """
    frequent, odds = model.frequent, model.odds

    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = frequent.value
        for batch in batches:
            rows = []
            for _, texts in text_slices(batch):
                texts = _folded(texts)
                for own, bits in zip(texts, context_mixing.bits(texts, odds.value).tolist()):
                    words = own.split()
                    found = [known[w] for w in words if w in known]
                    rows.append({"score": -bits * np.log10(2), "words": len(words), "found": len(found),
                                 "sum": float(np.log10(np.array(found, float) + 1).sum()),
                                 "others": [w.decode() for w in words if w not in known]})
            yield pa.array(rows, pa.struct([("score", pa.float64()), ("words", pa.int64()), ("found", pa.int64()),
                                            ("sum", pa.float64()), ("others", pa.list_(pa.string()))]))

    reader = F.arrow_udf(read, "score double, words long, found long, sum double, others array<string>")
    read_rows = materialise(docs.select(F.struct(*keep).alias("kept"), F.col(text).alias("text")).select(
        "kept", F.monotonically_increasing_id().alias("row"), reader("text").alias("read")), "read-texts")
    # A word that training lacks adds the logarithm of one, so an inner join is enough.
    others = read_rows.select("row", F.explode("read.others").alias("word")).join(model.words, "word").groupBy("row").agg(
        F.sum(F.log10(F.col("count") + 1)).alias("sum"), F.count(F.lit(1)).alias("found"))
    n_tokens, end = F.col("read.words") + 1, float(np.log10(model.texts + 1))
    zero = lambda name: F.coalesce(F.col(name), F.lit(0))
    return read_rows.join(others, "row", "left").select(
        "kept.*", n_tokens.alias("n_tokens"),
        (F.col("read.found") + zero("found") + int(model.texts > 0)).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("read.sum") + zero("sum") + end - n_tokens * float(np.log10(model.tokens + model.distinct + 1))).alias("base_score"),
        F.col("read.score").alias("score"))
