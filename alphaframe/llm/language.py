"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are reduced to lower-case letters with everything else as blanks. Every run of
one to three characters is hashed to a row of a log-probability matrix; a text's score
for a language is the sum of its rows. The matrix is small and fixed in size, so it is
broadcast, and batches of texts are scored as sparse sums in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaframe.llm.text_batches import slices, text_slices

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
UNDETERMINED = "und"
_BLANK = 32


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and per n-gram bucket their log-probabilities; ``prior`` per language."""

    languages: list[str]
    weights: np.ndarray
    prior: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case code point of each letter, and a blank for everything else."""
    table = np.full(0x110000, _BLANK, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def _buckets(codes: np.ndarray, order: int) -> np.ndarray:
    """Hash bucket of the n-gram that starts at each position."""
    n = len(codes) - order + 1
    h = codes[:n] * np.uint32(2654435761)
    for k in range(1, order):
        h ^= h >> np.uint32(15)
        h += codes[k:k + n]
        h *= np.uint32(2246822519)
    h ^= h >> np.uint32(13)
    h *= np.uint32(3266489917 + 2 * order)
    return h >> np.uint32(16)


def _codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all texts in a row, apart by enough blanks for no n-gram to join two,
    and where each text starts."""
    gap = " " * max(ORDERS)
    raw = np.frombuffer((gap.join(texts) + gap).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + len(gap)
    return _letters()[raw], np.concatenate([[0], np.cumsum(sizes)[:-1]])


def _blank_buckets() -> list[int]:
    return [int(_buckets(np.full(n, _BLANK, np.uint32), n)[0]) for n in ORDERS]


def fit(docs: DataFrame, text: str = "text", language: str = "lang",
        docs_per_language: int = 20_000, smoothing: float = 0.5) -> LanguageModel:
    """Learn from rows with a text and a language.

    Whole texts of about ``docs_per_language`` documents of each language are counted,
    or of all where there are fewer; they are chosen by a hash of the text. The counts
    are summed by Spark; the driver gets one number per language and bucket.
    """
    rows = docs.select(F.col(text).alias("text"), F.col(language).alias("lang")).dropna()
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    names = sorted(sizes)
    share = F.create_map(*[F.lit(x) for n in names for x in (n, docs_per_language / sizes[n])])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(names), BUCKETS), np.int64)
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for at, texts in text_slices(batch.column("text")):
                own = langs[at:at + len(texts)]
                for lang in set(own):
                    codes, _ = _codes([texts[i] for i in np.flatnonzero(own == lang)])
                    for order in ORDERS:
                        total[names.index(lang)] += np.bincount(_buckets(codes, order), minlength=BUCKETS)
        where = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(where[0], pa.int32()), pa.array(where[1], pa.int32()), pa.array(total[where])],
            names=["language", "bucket", "n"])

    sums = (chosen.mapInArrow(count, "language int, bucket int, n long")
            .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros((BUCKETS, len(names)))
    counts[sums["bucket"], sums["language"]] = sums["n"]
    counts[_blank_buckets()] = 0
    weights = np.log((counts + smoothing) / (counts + smoothing).sum(0))
    weights[_blank_buckets()] = 0
    prior = np.array([sizes[n] for n in names], float)
    return LanguageModel(names, weights.astype(np.float32), np.log(prior / prior.sum()))


def predict(texts: list[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """Most likely language of each text, and its posterior probability."""
    filled = [t or "" for t in texts]
    found, score = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    if not model.languages:
        return found, score
    for a, b in slices(filled):
        codes, starts = _codes(filled[a:b])
        total = np.tile(model.prior, (b - a, 1))
        for order in ORDERS:
            bucket = _buckets(codes, order)
            for k in range(len(model.languages)):
                total[:, k] += np.add.reduceat(model.weights[:, k][bucket], starts, dtype=np.float64)
        best = total.argmax(1)
        share = 1 / np.exp(total - total[np.arange(b - a), best][:, None]).sum(1)
        lettered = np.maximum.reduceat(codes, starts) > _BLANK
        for i in np.flatnonzero(lettered):
            found[a + i], score[a + i] = model.languages[best[i]], share[i]
    return found, score


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``language`` of lang_pred and score (0 to 1).

    lang_pred is one of the model's languages, or ``und`` with score 0 where the text is
    null or has no letters, or the model learned nothing. Only the text is read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found, shares = [], [np.zeros(0)]
            for _, texts in text_slices(batch):
                languages, share = predict(texts, shared.value)
                found += languages
                shares.append(share)
            yield pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(np.concatenate(shares))],
                                             names=["lang_pred", "score"])

    # Spark scores texts again for each filter on the result, in a second worker, unless it has to keep the first one.
    return docs.withColumn("language", score.asNondeterministic()(F.col(text)))
