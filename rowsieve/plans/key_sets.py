"""Published ids as bitmaps, small enough to check each append against all of them.

The ids of an append fall into buckets of 32,768 neighbours, and each bucket's ids
become one bitmap of 4 KB. Sets of several appends merge bucket by bucket, and
what two of them have in common shows without reading a published row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsieve.operators.keys import holds
from rowsieve.plans.analytics import delivery_day
from rowsieve.plans.entities import REASON, Tagged
from rowsieve.session import store_once


def key_sets(rows: DataFrame, key: str, by: str) -> DataFrame:
    """(by, bucket, ids): the non-null whole numbers ``key`` of each ``by`` as bitmaps."""
    found = rows.where(F.col(key).isNotNull()).select(by, F.bitmap_bucket_number(key).alias("bucket"), F.bitmap_bit_position(key).alias("bit"))
    return found.groupBy(by, "bucket").agg(F.bitmap_construct_agg("bit").alias("ids"))


def merged(sets: DataFrame) -> DataFrame:
    """(bucket, ids): one set of all ids of ``sets``."""
    return sets.groupBy("bucket").agg(F.bitmap_or_agg("ids").alias("ids"))


def monthly_appends(tagged: Tagged) -> DataFrame:
    """Each delivery month as an append after all earlier ones.

    Per month: the orders it brings, those that an earlier month brought too, all
    different orders so far, and its items whose order has not come yet. Rows whose
    file is in no dated folder are left out, and so are those without an order id.
    """
    month = F.trunc(delivery_day(), "month").alias("delivery_month")
    orders, items = (df.where(F.col(REASON).isNull() & F.col("order_id").isNotNull()).select(month, "order_id").where("delivery_month IS NOT NULL") for df in (tagged.orders, tagged.order_items))
    sets = store_once(key_sets(orders, "order_id", "delivery_month"), "key-sets")
    items = items.groupBy("delivery_month", "order_id").agg(F.count(F.lit(1)).alias("n"))

    # A bucket's set so far, from each month that adds to it until the next one does.
    so_far = Window.partitionBy("bucket").orderBy("delivery_month")
    grown = sets.select("delivery_month", "bucket", F.bitmap_count("ids").alias("own"), F.bitmap_or_agg("ids").over(so_far).alias("ids"))
    size = F.bitmap_count("ids")
    grown = store_once(grown.select("*", F.coalesce(F.lead("delivery_month").over(so_far), F.lit("9999-12-31").cast("date")).alias("until"), (size - F.coalesce(F.lag(size).over(so_far), F.lit(0))).alias("new")), "grown-sets")
    per_month = grown.groupBy("delivery_month").agg(F.sum("own").alias("distinct_orders"), F.sum("new").alias("new"))

    known = grown.select("bucket", F.col("delivery_month").alias("since"), "until", "ids")
    asked = items.withColumn("bucket", F.bitmap_bucket_number("order_id"))
    asked = asked.join(known, (asked["bucket"] == known["bucket"]) & (F.col("delivery_month") >= F.col("since")) & (F.col("delivery_month") < F.col("until")), "left")
    waiting = asked.groupBy("delivery_month").agg(F.sum(F.when(holds(F.col("ids"), F.col("order_id")), 0).otherwise(F.col("n"))).alias("waiting_items"))

    # One row for each month.
    months = per_month.join(waiting, "delivery_month", "full")
    value = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    total = F.sum(value("new")).over(Window.orderBy("delivery_month"))
    return months.select("delivery_month", value("distinct_orders").alias("distinct_orders"), (value("distinct_orders") - value("new")).alias("clashing_orders"), total.alias("orders_so_far"), value("waiting_items").alias("waiting_items"))
