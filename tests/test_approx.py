"""The sketch-based distinct order count against the exact count."""

from pyspark.sql import functions as F

from rowsieve.plans import analytics, jobs, views


def test_approx_order_count_is_exact_for_small_groups(spark, sf001):
    items = jobs.CleanSet(spark, sf001).clean("order_items")
    exact = views.sku_stats(items)
    approx = analytics.sku_order_count_approx(items)
    joined = exact.join(approx, [exact.sku.eqNullSafe(approx.sku), exact.category.eqNullSafe(approx.category)])
    rows = joined.select(exact.order_count, approx.approx_order_count, exact.revenue, approx.revenue.alias("r2")).collect()
    assert rows and all(r.order_count == r.approx_order_count and r.revenue == r.r2 for r in rows)


def test_approx_order_count_within_five_percent_for_a_large_group(spark):
    # Made-up items: one product group spread over 200,000 orders, with repeats.
    items = spark.range(0, 400_000).select(
        (F.col("id") % 200_000).alias("order_id"),
        F.lit("GC-0050").alias("sku"),
        F.lit("Gift").alias("category"),
        F.lit(1).alias("quantity"),
        F.lit(5).cast("decimal(12,2)").alias("unit_price"),
    )
    row = analytics.sku_order_count_approx(items).first()
    assert abs(row.approx_order_count - 200_000) <= 0.05 * 200_000
    assert row.units_sold == 400_000
