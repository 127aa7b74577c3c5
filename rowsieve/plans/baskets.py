"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.functions import strip
from rowsieve.session import store_once


def frequent_sku_pairs(clean_items: DataFrame, least_per_mille: int = 1) -> DataFrame:
    """Pairs of products found together in at least ``least_per_mille`` thousandths of all baskets.

    A basket is the set of non-blank skus of an order. A pair cannot be more frequent
    than either of its products, so all others are dropped before any pair is made.
    That also bounds a basket: however many lines an order has, it keeps at most the
    frequent products, of which there are no more than a thousand times the mean
    basket size (over ``least_per_mille``). ``lift`` is how many times more often than by chance a pair occurs.
    """
    lines = clean_items.where(F.coalesce(strip("sku") != "", F.lit(False)) & F.col("order_id").isNotNull())
    baskets = store_once(lines.select("order_id", "sku").distinct(), "baskets")
    total = baskets.agg(F.count_distinct("order_id")).first()[0]
    enough = F.col("n") * 1000 >= least_per_mille * total
    common = store_once(baskets.groupBy("sku").agg(F.count(F.lit(1)).alias("n")).where(enough), "common-skus")
    kept = store_once(baskets.join(common, "sku"), "common-baskets")
    one, two = (kept.select("order_id", F.col("sku").alias(f"sku_{k}"), F.col("n").alias(f"n_{k}")) for k in "ab")
    pairs = one.join(two, "order_id").where("sku_a < sku_b").groupBy("sku_a", "sku_b").agg(
        F.count(F.lit(1)).alias("n"), F.first("n_a").alias("n_a"), F.first("n_b").alias("n_b")
    )
    lift = F.col("n").cast("double") * F.lit(float(total)) / (F.col("n_a").cast("double") * F.col("n_b"))
    return pairs.where(enough).select("sku_a", "sku_b", F.col("n").alias("order_count"), lift.alias("lift"))
