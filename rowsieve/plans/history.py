"""Every version of an order, with the days on which it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsieve.plans.analytics import delivery_day
from rowsieve.plans.entities import CLEAN_DEFS, REASON, Tagged

COLUMNS = [c.name for c in CLEAN_DEFS["orders"].columns]


def order_versions(tagged_orders: DataFrame) -> DataFrame:
    """One row per version of a clean order: its columns, ``valid_from`` and ``valid_to``.

    Orders are delivered again when they change. Of several rows of one day the greatest
    counts, column by column. A version lasts until a delivery that differs from it;
    the last one has no end. Rows without an order id or delivery day are left out.
    """
    known = tagged_orders.where(F.col(REASON).isNull() & F.col("order_id").isNotNull())
    typed = known.select(*[F.col(c.name).cast(c.data_type).alias(c.name) for c in CLEAN_DEFS["orders"].columns], delivery_day().alias("valid_from"))
    daily = typed.where("valid_from IS NOT NULL").groupBy("order_id", "valid_from").agg(F.max(F.struct(*COLUMNS)).alias("row"))
    by_day = Window.partitionBy("order_id").orderBy("valid_from")
    before = F.lag("row").over(by_day)
    starts = daily.withColumn("same", before.isNotNull() & before.eqNullSafe(F.col("row"))).where("NOT same")
    return starts.select("row.*", "valid_from", F.lead("valid_from").over(by_day).alias("valid_to"))


def order_history(tagged: Tagged) -> DataFrame:
    """``order_versions`` with ``item_rows``: the clean items delivered while each version was valid.

    Items are counted per order and day first, so an order with very many items joins as a few rows.
    """
    versions = order_versions(tagged.orders)
    items = tagged.order_items.where(F.col(REASON).isNull()).select(F.col("order_id").alias("_order"), delivery_day().alias("_day"))
    items = items.where("_order IS NOT NULL AND _day IS NOT NULL").groupBy("_order", "_day").agg(F.count(F.lit(1)).alias("_n"))
    valid = (F.col("order_id") == F.col("_order")) & (F.col("_day") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("_day") < F.col("valid_to")))
    return versions.join(items, valid, "left").groupBy(*versions.columns).agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("item_rows"))
