"""Keep the first row per key by an explicit order."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame,
    key: Column,
    order: Sequence[Column],
    eligible: Column,
    row_id: str,
    flag: str,
    last: bool = False,
) -> DataFrame:
    """Add boolean ``flag``: true for exactly one eligible row per key, the least by
    ``order`` (with ``last``, the greatest; ties broken by the unique ``row_id``); false for the other eligible
    rows; NULL for rows that are not eligible.

    A window partitioned by the key would send every row of a hot key (a junk
    address shared by many customers) to one task. Instead the winner per key
    is found with a ``min`` or ``max`` aggregation, which Spark combines map-side, and the
    winners are joined back on the unique row id, which spreads evenly.
    """
    rank_key = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], F.col(row_id).alias("_rid"))
    winners = (
        df.where(F.coalesce(eligible, F.lit(False)))
        .select(key.alias("_dedup_key"), rank_key.alias("_rank_key"))
        .groupBy("_dedup_key")
        .agg((F.max if last else F.min)("_rank_key").alias("_best"))
        .select(F.col("_best._rid").alias("_winner_id"))
    )
    joined = df.join(winners, F.col(row_id) == F.col("_winner_id"), "left")
    return joined.withColumn(
        flag,
        F.when(F.coalesce(eligible, F.lit(False)), F.col("_winner_id").isNotNull()),
    ).drop("_winner_id")
