"""Order deliveries whose amounts differ from all earlier ones.

Each delivery day leaves one quantile sketch of its amounts, some tens of KB however
many orders it brings. A new day is judged against the merged sketches of the days
before it, so no earlier order is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsieve.plans.analytics import delivery_day
from rowsieve.plans.entities import REASON
from rowsieve.session import store_once

ACCURACY = 2000  # of a sketch: ranks are right within about a quarter of a percent
STEPS = 400  # equal shares into which each side is cut to compare the two


def daily_summaries(tagged_orders: DataFrame) -> DataFrame:
    """(delivery_day, order_rows, amounts): the clean orders of each day and a sketch of their amounts."""
    amount = F.col("total_amount").cast("decimal(12,2)")
    orders = tagged_orders.where(F.col(REASON).isNull()).select(delivery_day().alias("delivery_day"), amount.cast("double").alias("amount"))
    return orders.where("delivery_day IS NOT NULL AND amount IS NOT NULL").groupBy("delivery_day").agg(
        F.count(F.lit(1)).alias("order_rows"), F.kll_sketch_agg_double("amount", F.lit(ACCURACY)).alias("amounts")
    )


def delivery_drift(summaries: DataFrame) -> DataFrame:
    """Each day's amounts beside those of all earlier days.

    shift is the largest difference between the shares of rows up to any one amount,
    right within one step and the error of the sketches. On the first day it is null.
    """
    # One row for each day that had deliveries.
    earlier = Window.orderBy("delivery_day").rowsBetween(Window.unboundedPreceding, -1)
    days = store_once(summaries.select("*", F.coalesce(F.sum("order_rows").over(earlier), F.lit(0)).alias("baseline_rows"), F.kll_merge_agg_double("amounts").over(earlier).alias("before")), "days")
    shares = F.array(*[F.lit((k + 1) / STEPS) for k in range(STEPS)])
    quantile = lambda of, at: F.kll_sketch_get_quantile_double(of, at)
    # Where one more step of a day's rows is reached its share goes up; where one of the earlier rows is, the lead shrinks.
    marked = lambda side, n: F.transform(quantile(side, shares), lambda x: F.struct(x.alias("amount"), F.lit(n).alias("n")))
    marks = days.where("baseline_rows > 0").select("delivery_day", F.inline(F.concat(marked("amounts", 1), marked("before", -1))))
    lead = F.sum(F.sum("n")).over(Window.partitionBy("delivery_day").orderBy("amount"))
    leads = marks.groupBy("delivery_day", "amount").agg(lead.alias("lead"))
    shifts = leads.groupBy("delivery_day").agg((F.max(F.abs("lead")) / STEPS).alias("shift"))
    money = lambda share: quantile("amounts", F.lit(share)).cast("decimal(12,2)")
    return days.join(shifts, "delivery_day", "left").select(
        "delivery_day", "order_rows", money(0.5).alias("median_amount"), money(0.95).alias("p95_amount"), "baseline_rows", "shift"
    )
