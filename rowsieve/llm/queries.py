"""Corpus jobs over a folder of tables: each takes ``(spark, folder)``."""

from __future__ import annotations

import os
import zlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from rowsieve.llm.exact_dedup import find_copies
from rowsieve.llm.language_id import held_out, identify_language, learn_profiles
from rowsieve.llm.line_dedup import remove_aligned_lines
from rowsieve.llm.lm_scoring import score_texts
from rowsieve.llm.near_copies import find_near_copies
from rowsieve.llm.neighbours import nearest
from rowsieve.llm.packing import pack_sequences, widen
from rowsieve.llm.pieces import encode_pieces
from rowsieve.llm.substring_dedup import remove_repeated_passages
from rowsieve.llm.suffix_dedup import remove_repeated_strings
from rowsieve.llm.url_filter import Rule, filter_urls
from rowsieve.llm.whitening import identity_error, learn_whitening, whiten
from rowsieve.session import configure


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{folder}/{name}.parquet")


@F.pandas_udf(LongType())
def ids_crc32(ids: pd.Series, length: pd.Series) -> pd.Series:
    """CRC-32 of each piece's ids as little-endian 32-bit numbers."""
    return pd.Series([zlib.crc32(widen(x, n)) for x, n in zip(ids, length, strict=True)], dtype="int64")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of 1024 tokens."""
    found = pack_sequences(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return found.select("doc_id", "start", "length", ids_crc32("ids", "length").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one with the same text that stays."""
    found = find_copies(table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What removing each repeated string of 200 bytes leaves of every document."""
    found = remove_repeated_strings(table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing each passage of 20 words that occurred earlier leaves of every document."""
    found = remove_repeated_passages(table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang", held_out(F.col("doc_id"), 4).alias("held_out"))
    found = identify_language(docs, learn_profiles(docs.where(~F.col("held_out"))))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is, learned from six sevenths of them."""
    found = score_texts(table(spark, folder, "documents"), learn=lambda i: zlib.crc32(str(i).encode()) % 7 != 2)
    return found.withColumn("held_out", held_out(F.col("doc_id"), 7)).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document: four fifths of their five-word groups in common."""
    return find_near_copies(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as piece ids, and the text they decode to."""
    return encode_pieces(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def aligned_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines aligned with an earlier one."""
    return remove_aligned_lines(table(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 uncorrelated components of every embedding, one row for each."""
    vectors = table(spark, folder, "embeddings")
    found = learn_whitening(vectors)
    whitened = whiten(vectors, found)
    error = identity_error(whitened)
    explained = F.array(*[F.lit(float(x)) for x in (found.explained if found else [])]).cast("array<double>")
    rows = whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(found.n if found else 0).cast("long").alias("n"),
        F.expr("try_cast(deviation AS long)").alias("deviation"),
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


#: What to read of which hosts and their subdomains; the longest rule that fits a page decides.
URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to read: by rule, and where none fits by whom their host links to and is linked from."""
    return filter_urls(table(spark, folder, "pages"), URL_RULES).select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")
