"""The operators over the tables of one data folder, one function per query."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alphaframe.llm import (bpe, embeddings, exact_dedup, language, language_model, licenses, packing,
                            suffix_dedup, surrogates)
from alphaframe.llm.storage import shuffle_width
from alphaframe.session import shared_dir
from alphaframe.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stays for its text: of identical texts the last."""
    docs = read_table(spark, data_dir, "documents")
    index = exact_dedup.new_index(spark, shared_dir(spark), shuffle_width(docs))
    return exact_dedup.deduplicate(docs, index)


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of the fit."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    quarter = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    docs = docs.withColumn("held_out", F.coalesce(quarter, F.lit(True)))
    model = language.fit(docs.where(~F.col("held_out")))
    found = language.identify(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", "language.lang_pred", "language.score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens: one row per piece, with a digest of its ids."""
    docs = read_table(spark, data_dir, "documents")
    packed = packing.pack(packing.token_pieces(docs, _tokenizer("word_bpe_49k.json")))
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text decoded from them."""
    coded = bpe.encode(read_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"), with_decoded=True)
    return coded.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document, with where its licence phrases stand."""
    return licenses.detect(read_table(spark, data_dir, "documents")).drop("detections")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with what is left after passages of earlier documents are taken out."""
    found = suffix_dedup.remove_repeated(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its near duplicates of the same label and the one that is kept."""
    return embeddings.near_duplicates(read_table(spark, data_dir, "embeddings"))


def surrogate_texts(spark: SparkSession, data_dir: str, key: str = "surrogates") -> DataFrame:
    """Every document's text with personal data replaced by keyed surrogates."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, key)


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document's text is to language models that learn from six sevenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    seventh = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 2
    docs = docs.withColumn("held_out", F.coalesce(seventh, F.lit(True)))
    return language_model.score(docs, language_model.fit(docs.where(~F.col("held_out"))), ["doc_id", "held_out"])
