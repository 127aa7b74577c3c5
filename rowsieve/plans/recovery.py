"""Orders of duplicate registrations, booked on the customer that survived.

A customer who registers twice with one email keeps one registration; orders
placed with the other are rejected for an unknown customer, and their items with
them. The rejected registration's email tells whose they are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.functions import strip
from rowsieve.functions.parse import decimal_from_stripped
from rowsieve.plans.entities import REASON, Tagged
from rowsieve.session import store_once


@dataclass(frozen=True)
class Recovered:
    """tagged: all rows, recovered ones without a reason, so that they are clean and no
    longer in quarantine; orders: the recovered orders, one row for each."""

    tagged: Tagged
    orders: DataFrame


def surviving_customers(customers: DataFrame) -> DataFrame:
    """For each id of a duplicate registration the customer who holds its email: of several, the smallest id."""
    held = customers.where(F.col(REASON).isNull() & F.col("customer_id").isNotNull()).select("email", F.col("customer_id").alias("survivor"))
    twice = customers.where(F.col(REASON) == "duplicate_email").select(F.col("customer_id").alias("duplicate_id"), "email")
    found = twice.where("duplicate_id IS NOT NULL").join(held, "email")
    best = F.min(F.struct("survivor", "email")).alias("best")
    return found.groupBy("duplicate_id").agg(best).select("duplicate_id", "best.*")


def recover_orders(tagged: Tagged) -> Recovered:
    """Take orders of duplicate registrations and their items out of quarantine.

    An order must have been rejected for its customer alone: an amount that its next
    rule would reject keeps it there. All other rows stay as they are.
    """
    links = store_once(surviving_customers(tagged.customers), "survivors")
    orders = tagged.orders.join(links, F.col("customer_id") == F.col("duplicate_id"), "left")
    paid = decimal_from_stripped(strip("raw.total_amount")) >= 0
    back = F.coalesce((F.col(REASON) == "missing_customer_fk") & F.col("survivor").isNotNull() & paid, F.lit(False))
    orders = store_once(orders.withColumn("_back", back), "recovered")

    ids = orders.where("_back AND order_id IS NOT NULL").select(F.col("order_id").alias("_order")).distinct()
    waiting = F.coalesce(F.col(REASON) == "missing_order_fk", F.lit(False))
    items = tagged.order_items.join(store_once(ids, "recovered-ids"), F.col("order_id") == F.col("_order"), "left")
    items = items.withColumn("_back", waiting & F.col("_order").isNotNull())
    items = store_once(items.withColumn(REASON, F.when(~F.col("_back"), F.col(REASON))), "recovered-items")

    counts = items.where("_back").groupBy("_order").agg(F.count(F.lit(1)).alias("item_rows"))
    names = ("order_id", "order_ts", "status", "total_amount", "currency")
    listed = orders.where("_back").join(counts, F.col("order_id") == F.col("_order"), "left").select(
        "order_id", F.col("survivor").alias("customer_id"), *names[1:], F.col("customer_id").alias("original_customer_id"), "email", F.coalesce("item_rows", F.lit(0)).alias("item_rows")
    )
    booked = orders.withColumn("customer_id", F.when(F.col("_back"), F.col("survivor")).otherwise(F.col("customer_id")))
    booked = booked.withColumn(REASON, F.when(~F.col("_back"), F.col(REASON))).select(tagged.orders.columns)
    return Recovered(Tagged(tagged.customers, booked, items.select(tagged.order_items.columns)), listed)
