"""Key sets and referential membership."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowsieve.session import store_once

# The most bitmaps of 4 KB that are sent to every executor: 64 MB, room for 537 million neighbouring ids.
MOST_BITMAPS = 16_384


def distinct_keys(parent: DataFrame, key: str, alias: str = "_parent_key") -> DataFrame:
    """The distinct non-null values of ``parent[key]``, as column ``alias``."""
    return parent.select(F.col(key).alias(alias)).where(F.col(alias).isNotNull()).distinct()


def holds(ids: Column, key: Column) -> Column:
    """Whether the bitmap of ``key``'s bucket has it; false for a null bitmap."""
    bit = F.bitmap_bit_position(key)
    byte = F.conv(F.hex(F.substring(ids, (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1, F.lit(False))


def flag_parent_match(child: DataFrame, child_key: Column, parent: DataFrame, parent_key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: does the child's key occur among the parent's keys?

    A NULL key never matches, and child rows never multiply. Ids are mostly handed
    out one after the other, so 32,768 neighbours fit a bitmap of 4 KB. As long as
    all bitmaps together are small, they go to the child rows, which then stay where
    they are, however many there are and whatever key they share.

    Keys that lie too far apart for that, or are no whole numbers, are joined as they
    are: a small table of them is broadcast on its size, and next to a large one a
    key held by many child rows (a reseller account) can be split over several tasks.
    """
    if isinstance(parent.schema[parent_key].dataType, T.IntegralType):
        # Stored as they come: repeats vanish in the bitmaps, which are built where the keys lie.
        parent = store_once(parent.select(parent_key).where(F.col(parent_key).isNotNull()), "keys")
        bucket = F.bitmap_bucket_number(parent_key).alias("_bucket")
        if parent.select(bucket).distinct().count() <= MOST_BITMAPS:
            sets = parent.groupBy(bucket).agg(F.bitmap_construct_agg(F.bitmap_bit_position(parent_key)).alias("_ids"))
            sets = F.broadcast(store_once(sets, "key-bitmaps"))
            joined = child.join(sets, F.bitmap_bucket_number(child_key) == F.col("_bucket"), "left")
            return joined.withColumn(flag, holds(F.col("_ids"), child_key)).drop("_bucket", "_ids")
    keys = store_once(distinct_keys(parent, parent_key), "distinct-keys")
    joined = child.join(keys.withColumn("_parent_hit", F.lit(True)), child_key == F.col("_parent_key"), "left")
    return joined.withColumn(flag, F.coalesce(F.col("_parent_hit"), F.lit(False))).drop("_parent_key", "_parent_hit")
