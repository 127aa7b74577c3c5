"""Validation rules and quarantine.

A rule is a reason name and a keep predicate. Rules are applied in order and a
row carries only the first rule it fails, so instead of splitting the frame
once per rule, all rules become one ``CASE`` expression: one projection,
fused into the same codegen stage as the scan. A NULL predicate counts as a
failure, so no row can fall through both sides of a split.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Rule:
    reason: str
    keep: Column


def _kept(pred: Column) -> Column:
    return F.coalesce(pred, F.lit(False))


def first_failure(rules: Sequence[Rule]) -> Column:
    """The reason of the first rule a row fails, NULL when it passes them all."""
    expr = None
    for rule in rules:
        fail = ~_kept(rule.keep)
        expr = F.when(fail, F.lit(rule.reason)) if expr is None else expr.when(fail, F.lit(rule.reason))
    return expr if expr is not None else F.lit(None).cast("string")


def _stamped(df: DataFrame, reason: Column, source_file, ingested_at) -> DataFrame:
    src = F.col(source_file) if isinstance(source_file, str) and source_file in df.columns else F.lit(source_file)
    cols = [F.col(c).cast("string").alias(c) for c in df.columns if not (isinstance(source_file, str) and c == source_file)]
    return df.select(
        *cols,
        reason.cast("string").alias("quarantine_reason"),
        src.cast("string").alias("source_file"),
        F.lit(ingested_at).cast("timestamp").alias("ingested_at"),
    )


def split(df: DataFrame, keep: Column, reason: str, source_file, ingested_at):
    """Split ``df`` by a keep predicate into ``(clean, rejected)``.

    Rejected rows have every column cast to text, then ``quarantine_reason``,
    ``source_file`` (a column name of ``df`` or a literal label) and
    ``ingested_at``. The input frame is left unchanged.
    """
    ok = _kept(keep)
    clean = df.where(ok)
    rejected = _stamped(df.where(~ok), F.lit(reason), source_file, ingested_at)
    return clean, rejected


def quarantine_all(df: DataFrame, reason: str, source_file, ingested_at) -> DataFrame:
    """Reject every row of ``df`` under one reason, values kept as text."""
    return _stamped(df, F.lit(reason), source_file, ingested_at)


def conform_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns in order; extra columns are dropped and absent
    ones become typed NULLs."""
    return df.select(
        *[
            (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
