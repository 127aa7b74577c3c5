"""Further revenue, reconciliation and load-tracing reports over the clean and
quarantine tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsieve.plans.views import REVENUE, line_revenue

ENTITY_ORDER = ("customers", "orders", "order_items")


def revenue_by_country(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per country code (NULL its own group): distinct customer emails with orders,
    joined order rows and their revenue.

    Orders are aggregated per customer id first; each customer row then carries
    its order count and spend, which sum to the customer-order join's figures.
    """
    per_customer = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_spend"))
    )
    joined = customers.select("customer_id", "email", "country_code").join(per_customer, "customer_id", "inner")
    return joined.groupBy("country_code").agg(
        F.countDistinct("email").alias("customers"),
        F.sum("_n").cast("bigint").alias("orders_count"),
        F.sum("_spend").cast(REVENUE).alias("total_revenue"),
    )


def category_revenue(items: DataFrame) -> DataFrame:
    """Per category as exact text (NULL its own group): revenue, units, distinct
    orders and distinct SKUs."""
    return items.groupBy("category").agg(
        F.sum(line_revenue(items)).alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.countDistinct("order_id").alias("order_count"),
        F.countDistinct("sku").alias("sku_count"),
    )


def daily_revenue_by(orders: DataFrame, dimension: str) -> DataFrame:
    """Per UTC day and ``dimension``: order rows and exact revenue."""
    return orders.groupBy(F.to_date("order_ts").alias("order_date"), F.col(dimension)).agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.sum("total_amount").cast(REVENUE).alias("total_revenue"),
    )


def daily_revenue_by_status(orders: DataFrame) -> DataFrame:
    return daily_revenue_by(orders, "status")


def daily_revenue_by_currency(orders: DataFrame) -> DataFrame:
    """Currencies are kept apart; no conversion."""
    return daily_revenue_by(orders, "currency")


def order_amount_reconciliation(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders with items whose stated total (the largest, if an id repeats)
    differs from the exact sum of their item lines."""
    stated = (
        orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max("total_amount").alias("order_total"))
    )
    lines = items.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum(line_revenue(items)).alias("items_revenue")
    )
    joined = stated.join(lines, "order_id", "inner")
    return joined.select(
        "order_id",
        "order_total",
        "items_revenue",
        (F.col("order_total") - F.col("items_revenue")).alias("difference"),
    ).where(F.col("difference") != 0)


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct order ids that no item row carries, with their row count, largest
    total and the UTC day of their earliest timestamp."""
    per_order = (
        orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("order_rows"),
            F.max("total_amount").alias("total_amount"),
            F.to_date(F.min("order_ts")).alias("order_date"),
        )
    )
    item_orders = items.select(F.col("order_id").alias("_oid")).where(F.col("_oid").isNotNull()).distinct()
    return per_order.join(item_orders, F.col("order_id") == F.col("_oid"), "left_anti")


def sku_category_conflicts(items: DataFrame) -> DataFrame:
    """SKUs seen under two or more category values (NULL counting as one), with
    the sorted categories (NULL first) and the SKU's item rows.

    Rows are first counted per (sku, category), so a SKU present in many rows
    (a gift card) is pre-combined map-side; the per-SKU list then has one entry
    per distinct category."""
    pairs = items.groupBy("sku", "category").agg(F.count(F.lit(1)).alias("_rows"))
    return (
        pairs.groupBy("sku")
        .agg(
            F.count(F.lit(1)).alias("category_count"),
            F.array_sort(F.collect_list(F.struct(F.col("category").alias("c")))).alias("_cats"),
            F.sum("_rows").cast("bigint").alias("item_rows"),
        )
        .where(F.col("category_count") >= 2)
        .select("sku", "category_count", F.transform("_cats", lambda s: s["c"]).alias("categories"), "item_rows")
    )


# Nominal entries of the theta sketch: counts below this are exact, larger ones
# have a relative standard error of about 1/sqrt(16384), under 1%.
THETA_LG_NOMINAL_ENTRIES = 14


def sku_order_count_approx(items: DataFrame) -> DataFrame:
    """``sku_stats`` with an approximate distinct-order count from a theta sketch.

    Exact aggregates need a shuffle keyed by (sku, category, order_id); a sketch
    is merged map-side instead, with memory bounded per group.
    """
    return items.groupBy("sku", "category").agg(
        F.sum(line_revenue(items)).alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.theta_sketch_estimate(F.theta_sketch_agg("order_id", THETA_LG_NOMINAL_ENTRIES)).cast("bigint").alias(
            "approx_order_count"
        ),
    )


def rejected_values(q_customers: DataFrame, q_orders: DataFrame) -> DataFrame:
    """The offending raw values behind three reasons with how often each occurs:
    the email of ``duplicate_email``, the status of ``invalid_status`` and the
    customer id of ``missing_customer_fk``."""
    parts = [
        q.where(F.col("quarantine_reason") == reason).select(
            F.lit(entity).alias("entity"), "quarantine_reason", F.col(column).alias("value")
        )
        for entity, q, reason, column in (
            ("customers", q_customers, "duplicate_email", "email"),
            ("orders", q_orders, "invalid_status", "status"),
            ("orders", q_orders, "missing_customer_fk", "customer_id"),
        )
    ]
    return (
        parts[0].unionByName(parts[1]).unionByName(parts[2])
        .groupBy("entity", "quarantine_reason", "value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def rejects_by_source_file(tagged_customers: DataFrame, tagged_orders: DataFrame, tagged_items: DataFrame) -> DataFrame:
    """Per entity and landing file: rows read, clean and quarantined, and the
    share rejected, from one pass over each tagged frame."""
    parts = [
        t.groupBy(F.lit(entity).alias("entity"), F.col("source_file")).agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count("quarantine_reason").alias("rows_quarantined"),
        )
        for entity, t in (("customers", tagged_customers), ("orders", tagged_orders), ("order_items", tagged_items))
    ]
    return (
        parts[0].unionByName(parts[1]).unionByName(parts[2])
        .select(
            "entity",
            "source_file",
            "rows_read",
            (F.col("rows_read") - F.col("rows_quarantined")).alias("rows_clean"),
            "rows_quarantined",
            (F.col("rows_quarantined") / F.col("rows_read")).cast("double").alias("reject_share"),
        )
    )


def _entity_counts(clean: dict, quarantine: dict) -> DataFrame:
    """One row: clean and quarantine row counts of each entity and the clean
    revenue, from a single aggregation over the labelled union of the six tables."""
    no_amount = F.lit(None).cast("decimal(12,2)").alias("_amt")
    parts = []
    for entity in ENTITY_ORDER:
        amount = F.col("total_amount").alias("_amt") if entity == "orders" else no_amount
        parts.append(clean[entity].select(F.lit(f"{entity}:clean").alias("_k"), amount))
        parts.append(quarantine[entity].select(F.lit(f"{entity}:quarantine").alias("_k"), no_amount))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.agg(
        *[
            F.count_if(F.col("_k") == f"{e}:{kind}").alias(f"{e}_{kind}")
            for e in ENTITY_ORDER
            for kind in ("clean", "quarantine")
        ],
        F.coalesce(F.sum("_amt"), F.lit(0)).cast(REVENUE).alias("clean_revenue"),
    )


def row_funnel(clean: dict, quarantine: dict) -> DataFrame:
    """Per entity, in load order: rows in (= clean + quarantined), clean, quarantined."""
    counts = _entity_counts(clean, quarantine)
    stacked = ", ".join(
        f"{i}, '{e}', {e}_clean + {e}_quarantine, {e}_clean, {e}_quarantine" for i, e in enumerate(ENTITY_ORDER)
    )
    return counts.selectExpr(
        f"stack({len(ENTITY_ORDER)}, {stacked}) as (_pos, entity, rows_in, rows_clean, rows_quarantined)"
    ).orderBy("_pos").drop("_pos")


def headline_totals(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row: clean row counts and total revenue (0 when there are no orders),
    from a single aggregation over the labelled union."""
    union = (
        customers.select(F.lit("c").alias("_k"), F.lit(None).cast("decimal(12,2)").alias("_amt"))
        .unionByName(orders.select(F.lit("o").alias("_k"), F.col("total_amount").alias("_amt")))
        .unionByName(items.select(F.lit("i").alias("_k"), F.lit(None).cast("decimal(12,2)").alias("_amt")))
    )
    return union.agg(
        F.count_if(F.col("_k") == "c").alias("total_customers"),
        F.count_if(F.col("_k") == "o").alias("total_orders"),
        F.count_if(F.col("_k") == "i").alias("total_items"),
        F.coalesce(F.sum("_amt"), F.lit(0)).cast(REVENUE).alias("total_revenue"),
    )


def dashboard_totals(clean: dict, quarantine: dict) -> DataFrame:
    """One row: clean and quarantined row counts per entity, and clean revenue."""
    counts = _entity_counts(clean, quarantine)
    return counts.select(
        F.col("customers_clean").alias("clean_customers"),
        F.col("orders_clean").alias("clean_orders"),
        F.col("order_items_clean").alias("clean_items"),
        F.col("customers_quarantine").alias("q_customers"),
        F.col("orders_quarantine").alias("q_orders"),
        F.col("order_items_quarantine").alias("q_items"),
        F.col("clean_revenue").alias("total_revenue"),
    )


# Landing files sit in one folder per delivery day: .../<yyyy-MM-dd>/<file>.
DELIVERY_DAY_PATTERN = r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$"

# An order counts as late when its file landed this many days or more after its UTC order day.
LATE_AFTER_DAYS = 3


def delivery_day(source_file: str = "source_file") -> F.Column:
    """The delivery day named by a landing file's folder; NULL when there is none."""
    day = F.regexp_extract(F.col(source_file), DELIVERY_DAY_PATTERN, 1)
    return F.when(day != "", F.try_to_date(day, "yyyy-MM-dd"))


def clean_orders_with_delivery(tagged_orders: DataFrame) -> DataFrame:
    """Clean order rows with the delivery day of their landing file."""
    return tagged_orders.where(F.col("quarantine_reason").isNull()).select(
        "order_id",
        "status",
        "total_amount",
        F.to_date("order_ts").alias("order_date"),
        delivery_day().alias("delivery_date"),
    )


def late_deliveries(tagged_orders: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per UTC order day with late orders: clean orders of the day, those whose
    file landed ``late_after_days`` or more days later, the longest lag, the late
    revenue and the late share."""
    rows = clean_orders_with_delivery(tagged_orders).withColumn(
        "lag_days", F.datediff("delivery_date", "order_date")
    )
    late = F.col("lag_days") >= late_after_days
    per_day = rows.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.count_if(late).alias("late_orders"),
        F.max(F.when(late, F.col("lag_days"))).alias("max_lag_days"),
        F.coalesce(F.sum(F.when(late, F.col("total_amount"))), F.lit(0)).cast(REVENUE).alias("late_revenue"),
    )
    return per_day.where(F.col("late_orders") > 0).select(
        "order_date",
        "orders_count",
        "late_orders",
        "max_lag_days",
        "late_revenue",
        (F.col("late_orders") / F.col("orders_count")).cast("double").alias("late_share"),
    )


def resent_orders(tagged_orders: DataFrame) -> DataFrame:
    """Order ids delivered more than once among clean orders: how many rows, the
    first and last delivery day, their distinct statuses (sorted) and whether
    the amount differs between deliveries."""
    rows = clean_orders_with_delivery(tagged_orders).where(F.col("order_id").isNotNull())
    per_order = rows.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.min("delivery_date").alias("first_delivery"),
        F.max("delivery_date").alias("last_delivery"),
        F.array_sort(F.collect_set("status")).alias("statuses"),
        F.coalesce(F.min("total_amount") < F.max("total_amount"), F.lit(False)).alias("amount_changed"),
    )
    return per_order.where(F.col("order_rows") > 1)


def customer_id_conflicts(customers: DataFrame) -> DataFrame:
    """Customer ids held by two or more clean customer rows (each with its own
    email, since emails are unique after deduplication): the rows, their emails
    sorted, and the earliest and latest signup. These are the rows behind a
    failed primary-key audit of the customers table."""
    return (
        customers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.array_sort(F.collect_list("email")).alias("emails"),
            F.min("signup_date").alias("earliest_signup"),
            F.max("signup_date").alias("latest_signup"),
        )
        .where(F.col("row_count") > 1)
    )


def signup_cohorts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per signup month and month with orders: customers of the cohort, those who
    first order then, the month's revenue and the revenue so far. A cohort
    without orders has one row with no order month.

    Orders are aggregated per customer and month before the join, so a heavy
    customer brings one row a month.
    """
    month = lambda c: F.trunc(c, "month")
    monthly = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", month("order_ts").alias("order_month"))
        .agg(F.coalesce(F.sum("total_amount"), F.lit(0)).alias("_spend"))
        .withColumn("_first", F.min("order_month").over(Window.partitionBy("customer_id")))
    )
    people = customers.select("customer_id", month("signup_date").alias("signup_month"))
    active = people.join(monthly, "customer_id").groupBy("signup_month", "order_month").agg(
        F.count_if(F.col("order_month") == F.col("_first")).alias("_new"), F.sum("_spend").alias("_revenue")
    )
    so_far = Window.partitionBy("signup_month").orderBy("order_month")
    return (
        people.groupBy("signup_month")
        .agg(F.count(F.lit(1)).alias("cohort_customers"))
        .join(active, "signup_month", "left")
        .select(
            "signup_month",
            "order_month",
            "cohort_customers",
            F.coalesce("_new", F.lit(0)).cast("bigint").alias("first_time_customers"),
            F.coalesce("_revenue", F.lit(0)).cast(REVENUE).alias("revenue"),
        )
        .withColumn("cumulative_revenue", F.sum("revenue").over(so_far).cast("decimal(32,2)"))
    )
