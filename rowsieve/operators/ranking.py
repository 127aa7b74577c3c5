"""Global ``RANK`` without moving every row to one partition.

``rank() OVER (ORDER BY v DESC)`` with no partition key sends the whole input to
a single task. Here the rank of a value is computed as 1 plus the number of rows
with a strictly greater value:

1. a histogram of values (an aggregation, combined map-side, so heavy ties
   collapse to one row);
2. the histogram is range-partitioned by value, so each partition holds a
   contiguous value range and equal values share a partition;
3. per-partition row totals (one row per partition, a bounded table) give each
   partition's offset, and a window within each partition gives the count of
   larger values before each value;
4. the ranks are joined back on the value.

Several rank columns are computed in the same pass: the histograms of all
ranked columns are stacked, labelled by column, and partitioned together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsieve.session import store_once


def global_ranks(
    df: DataFrame,
    ranks: dict[str, str],
    value_type: str = "decimal(38,2)",
    descending: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Add one rank column per entry of ``ranks`` (value column -> rank column):
    1 + number of rows of ``df`` ordered strictly before the row's value. Ties
    share a rank and leave gaps, as SQL ``RANK``. Descending order puts NULL
    first, as the SQL standard's default does.

    All ranked columns are compared as ``value_type``, which must hold each of
    them exactly.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = list(ranks)
    labelled = F.array(
        *[F.struct(F.lit(i).alias("_m"), F.col(c).cast(value_type).alias("_v")) for i, c in enumerate(columns)]
    )
    order = F.col("_v").desc_nulls_first() if descending else F.col("_v").asc_nulls_last()
    hist = (
        df.select(F.explode(labelled).alias("_e"))
        .select("_e._m", "_e._v")
        .groupBy("_m", "_v")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    # Stored once: range bounds are sampled anew each time the histogram is partitioned.
    ranged = store_once(hist.repartitionByRange(n, F.col("_m"), order).withColumn("_pid", F.spark_partition_id()), "histogram")
    before = Window.partitionBy("_pid", "_m").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    totals = ranged.groupBy("_pid", "_m").agg(F.sum("_n").alias("_pn"))
    # One row per partition and ranked column: a table bounded by the partition count.
    prior = Window.partitionBy("_m").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", "_m", F.coalesce(F.sum("_pn").over(prior), F.lit(0)).alias("_offset"))
    ranked = local.join(F.broadcast(offsets), ["_pid", "_m"]).select(
        "_m", "_v", (F.col("_offset") + F.col("_before") + 1).cast("int").alias("_rank")
    )
    out = df
    for i, c in enumerate(columns):
        per_column = ranked.where(F.col("_m") == i).select(F.col("_v"), F.col("_rank").alias(ranks[c]))
        out = out.join(per_column, F.col(c).cast(value_type).eqNullSafe(F.col("_v")), "inner").drop("_v")
    return out


def global_rank(df: DataFrame, value: str, rank_name: str, descending: bool = True, partitions: int | None = None,
                value_type: str | None = None) -> DataFrame:
    """Add ``rank_name``: the global rank of ``value`` (see ``global_ranks``)."""
    value_type = value_type or df.schema[value].dataType.simpleString()
    return global_ranks(df, {value: rank_name}, value_type=value_type, descending=descending, partitions=partitions)
