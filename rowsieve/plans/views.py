"""The eight named views and the aggregates they are built from.

Every function takes clean (or typed) tables as DataFrames and returns a lazy
DataFrame; nothing is collected. Money sums stay decimal, so revenue is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsieve.functions import exact_mean
from rowsieve.operators.ranking import global_ranks
from rowsieve.schemas import ALLOWED_STATUSES
from rowsieve.session import store_once

REVENUE = "decimal(22,2)"


# ----------------------------------------------------------------------------
# Daily metrics
# ----------------------------------------------------------------------------


def daily_metrics(orders: DataFrame) -> DataFrame:
    """Per UTC day with orders: order count, revenue, and the average order value
    (revenue / count rounded half away from zero to cents, exactly). Ascending."""
    per_day = orders.groupBy(F.to_date("order_ts").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.sum("total_amount").cast(REVENUE).alias("total_revenue"),
    )
    return per_day.select(
        "order_date",
        F.col("order_date").alias("date"),
        "orders_count",
        "total_revenue",
        exact_mean(F.col("total_revenue"), F.col("orders_count")).alias("average_order_value"),
    ).orderBy("order_date")


def recent_daily_metrics(orders: DataFrame, days: int = 7) -> DataFrame:
    """The ``days`` most recent days that have orders, newest first."""
    return daily_metrics(orders).orderBy(F.desc("order_date")).limit(days)


# ----------------------------------------------------------------------------
# Customers
# ----------------------------------------------------------------------------


def customer_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Each customer row paired with each of its orders (inner join on id)."""
    c = customers.select("customer_id", "email", "full_name", "country_code")
    o = orders.select("customer_id", "order_id", "order_ts", "status", "total_amount", "currency")
    return c.join(o, "customer_id", "inner")


def customer_spend(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer row with orders: lifetime spend (all statuses and currencies)
    and order count. Orders are aggregated per id before the join, which shrinks
    the join input and pre-combines a heavy customer map-side."""
    per_customer = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("total_amount").cast(REVENUE).alias("lifetime_spend"), F.count(F.lit(1)).alias("order_count"))
    )
    return customers.select("customer_id", "full_name", "email", "country_code").join(
        per_customer, "customer_id", "inner"
    )


def top_by_rank(df: DataFrame, value: str, rank_name: str, k: int) -> DataFrame:
    """Rows of ``df`` whose ``RANK() OVER (ORDER BY value DESC)`` is at most ``k``,
    ties included, with the rank.

    The ``k`` largest rows are found with a distributed top-k (each partition
    keeps its own ``k``). A row ranks within ``k`` exactly when its value occurs
    among those rows, and every row with a larger value is among them too, so
    the rank computed on those at most ``k`` rows is the global rank. The result
    is a join of ``df`` with at most ``k`` (value, rank) pairs, broadcast.
    """
    order = F.col(value).desc_nulls_first()
    top = df.select(value).orderBy(order).limit(k)
    ranked = top.select(value, F.rank().over(Window.orderBy(order)).alias(rank_name)).distinct()
    return df.join(F.broadcast(ranked).withColumnRenamed(value, "_v"), F.col(value).eqNullSafe(F.col("_v"))).drop("_v")


def top_customers(customers: DataFrame, orders: DataFrame, k: int = 10) -> DataFrame:
    """Customers ranked by lifetime spend, every one ranked ``k`` or better, ties kept."""
    ranked = top_by_rank(customer_spend(customers, orders), "lifetime_spend", "spend_rank", k)
    return ranked.select(
        "customer_id", "full_name", "email", "country_code", "lifetime_spend", "order_count", "spend_rank"
    ).orderBy("spend_rank", F.col("customer_id").asc_nulls_last(), "email")


def top5_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """The first five rows of the spend ranking, ties broken by id then email."""
    return top_customers(customers, orders).orderBy(
        "spend_rank", F.col("customer_id").asc_nulls_last(), "email"
    ).limit(5)


# ----------------------------------------------------------------------------
# Product groups
# ----------------------------------------------------------------------------


def line_revenue(items: DataFrame) -> F.Column:
    """Exact ``quantity * unit_price`` as a decimal."""
    return F.col("quantity") * F.col("unit_price")


def sku_stats(items: DataFrame) -> DataFrame:
    """Per (sku, category) as exact text: revenue, units sold, distinct orders.

    Two exact aggregation levels replace ``count(DISTINCT order_id)``, which
    would expand every row: first per (sku, category, order), then per group,
    where each order is one row. A SKU present in many orders (a gift card)
    is spread over its orders at the first level and combined map-side at the
    second."""
    per_order = items.groupBy("sku", "category", "order_id").agg(
        F.sum(line_revenue(items)).alias("_revenue"), F.sum("quantity").alias("_units")
    )
    return per_order.groupBy("sku", "category").agg(
        F.sum("_revenue").cast("decimal(33,2)").alias("revenue"),
        F.sum("_units").cast("bigint").alias("units_sold"),
        F.count("order_id").alias("order_count"),
    )


def sku_ranks(items: DataFrame, materialize: bool = False) -> DataFrame:
    """Every product group with its revenue rank and units rank over all groups.

    Each rank reads the per-group statistics twice (histogram and join back);
    with ``materialize`` the statistics, one row per group, are stored
    first so the item table is aggregated only once."""
    stats = sku_stats(items)
    if materialize:
        stats = store_once(stats, "sku-stats")
    ranked = global_ranks(stats, {"revenue": "revenue_rank", "units_sold": "units_rank"}, value_type="decimal(38,2)")
    return ranked.select("sku", "category", "revenue", "units_sold", "order_count", "revenue_rank", "units_rank")


def top_skus(items: DataFrame, k: int = 10, materialize: bool = False) -> DataFrame:
    """The ``k`` leading groups by revenue rank, then sku, then category (NULL
    first); ties at the boundary are cut. Ranks are over all groups."""
    return sku_ranks(items, materialize).orderBy(
        "revenue_rank", F.col("sku").asc_nulls_first(), F.col("category").asc_nulls_first()
    ).limit(k)


def top5_skus(items: DataFrame) -> DataFrame:
    return top_skus(items, 5)


# ----------------------------------------------------------------------------
# Data-quality views
# ----------------------------------------------------------------------------


def dq_duplicate_emails(customers: DataFrame) -> DataFrame:
    """Emails held by two or more rows, their ids in signup order (then id, NULL
    last), and the earliest and latest signup."""
    ordered = F.struct(
        F.col("signup_date").alias("d"),
        F.col("customer_id").isNull().alias("n"),
        F.col("customer_id").alias("id"),
    )
    return (
        customers.groupBy("email")
        .agg(
            F.count(F.lit(1)).alias("duplicate_count"),
            F.array_sort(F.collect_list(ordered)).alias("_ids"),
            F.min("signup_date").alias("earliest_signup"),
            F.max("signup_date").alias("latest_signup"),
        )
        .where(F.col("duplicate_count") > 1)
        .select(
            "email",
            "duplicate_count",
            F.transform("_ids", lambda s: s["id"]).alias("customer_ids"),
            "earliest_signup",
            "latest_signup",
        )
    )


def dq_orders_missing_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with a customer id that no customer row holds."""
    keys = customers.select(F.col("customer_id").alias("_cid")).where(F.col("_cid").isNotNull()).distinct()
    return (
        orders.where(F.col("customer_id").isNotNull())
        .join(keys, F.col("customer_id") == F.col("_cid"), "left_anti")
        .select("order_id", "customer_id", "order_ts", "status", "total_amount")
    )


def dq_invalid_order_items(items: DataFrame) -> DataFrame:
    """Items with a quantity or unit price of zero or less."""
    return items.where((F.col("quantity") <= 0) | (F.col("unit_price") <= 0)).select(
        "order_id", "line_no", "sku", "quantity", "unit_price", "category"
    )


def dq_invalid_order_status(orders: DataFrame) -> DataFrame:
    """Orders whose status is set but not one of the allowed values."""
    return orders.where(F.col("status").isNotNull() & ~F.col("status").isin(*ALLOWED_STATUSES)).select(
        "order_id", "customer_id", "order_ts", "status", "total_amount", "currency"
    )


# ----------------------------------------------------------------------------
# Quarantine summary
# ----------------------------------------------------------------------------


def labelled_rejects(q_customers: DataFrame, q_orders: DataFrame, q_items: DataFrame) -> DataFrame:
    """The three quarantine tables' reasons and instants, labelled by entity."""
    parts = [
        df.select(F.lit(label).alias("entity"), "quarantine_reason", "ingested_at")
        for label, df in (("customers", q_customers), ("orders", q_orders), ("order_items", q_items))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def quarantine_summary(q_customers: DataFrame, q_orders: DataFrame, q_items: DataFrame) -> DataFrame:
    """Per entity and reason: rejected rows and the first and last ingestion instant."""
    return (
        labelled_rejects(q_customers, q_orders, q_items)
        .groupBy("entity", "quarantine_reason")
        .agg(
            F.count(F.lit(1)).alias("rejected_rows"),
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
        )
        .orderBy("entity", F.desc("rejected_rows"), "quarantine_reason")
    )


def quarantine_breakdown(q_customers: DataFrame, q_orders: DataFrame, q_items: DataFrame) -> DataFrame:
    """Reject counts per entity and reason, ordered for display."""
    return (
        quarantine_summary(q_customers, q_orders, q_items)
        .select("entity", "quarantine_reason", "rejected_rows")
        .orderBy("entity", F.desc("rejected_rows"), "quarantine_reason")
    )
