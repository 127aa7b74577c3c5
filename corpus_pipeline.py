"""From raw documents to packed training sequences.

Run ``run(spark, folder)`` over a folder that holds ``documents.parquet``. Each
stage works on all that the one before it kept and is written before the next
one starts.

Every row counts on its own, whatever its id: rows may repeat an id or have none.
Of copies, the row that comes first in the stored table stays.
Null texts count as empty. Extra columns pass through unread, and an empty table
gives an empty result in every stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve.llm.exact_dedup import find_copies
from rowsieve.llm.language_id import UNKNOWN, identify_language, learn_profiles
from rowsieve.llm.near_copies import find_near_copies
from rowsieve.llm.packing import pack_sequences
from rowsieve.llm.staging import small_batches, stage
from rowsieve.llm.suffix_dedup import remove_repeated_strings
from rowsieve.session import configure

#: Texts less similar than this to every language's profile are in none of them.
LEAST_SIMILAR = 0.2


def with_row(docs: DataFrame) -> tuple[DataFrame, str]:
    """Number the rows of a stored table, in a new column that clashes with no other."""
    name = "row"
    while name in docs.columns:
        name += "_"
    return docs.withColumn(name, F.monotonically_increasing_id()), name


def only(docs: DataFrame, find: Callable[..., DataFrame], stays: Column) -> DataFrame:
    """The rows of ``docs`` for which ``stays`` holds in what ``find`` says about them."""
    rows, name = with_row(docs)
    kept = find(rows, id_col=name).where(stays).select(F.col("doc_id").alias(name))
    return rows.join(kept, name, "left_semi").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in no language that the labelled documents teach.

    Where no document is labelled, only those without letters go.
    """
    small_batches(spark)
    profiles = stage(learn_profiles(docs), "profiles")
    if profiles.isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    text = docs.select([F.col(c).alias(f"own_{i}") for i, c in enumerate(docs.columns)])  # lang_pred and score may be columns already
    found = identify_language(text, profiles, text_col=f"own_{docs.columns.index('text')}")
    found = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SIMILAR))
    return found.select([F.col(f"own_{i}").alias(c) for i, c in enumerate(docs.columns)])


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents with the same text."""
    return only(docs, find_copies, F.col("kept"))


def no_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return only(docs, find_near_copies, F.col("doc_id") == F.col("class_id"))


def no_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut what repeats 200 bytes or more of an earlier row's text; one copy stays. Characters cut in half go too."""
    rows, name = with_row(docs)
    left = remove_repeated_strings(rows, id_col=name, keep_first=True).where("n_removed > 0")
    text = F.translate(F.make_valid_utf8(F.col("kept").cast("string")), "�", "")
    left = left.select(F.col("doc_id").alias("cut_row"), F.struct(text.alias("text"), F.length(text).cast("long").alias("n_chars")).alias("cut"))
    joined = rows.select(name, F.struct(*docs.columns).alias("own")).join(left, F.col(name) == F.col("cut_row"), "left")
    new = lambda c: F.when(F.col("cut").isNotNull(), F.col("cut")[c]).otherwise(F.col("own")[c])
    return joined.select([(new(c) if c in ("text", "n_chars") else F.col("own")[c]).alias(c) for c in docs.columns])


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens."""
    return pack_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("exact_copies", distinct_texts),
    ("near_copies", no_near_copies),
    ("repeated_strings", no_repeated_strings),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = configure(spark).read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name)
    return docs
