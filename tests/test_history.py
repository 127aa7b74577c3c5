from decimal import Decimal

import numpy as np

from rowsieve.plans import drift, history
from rowsieve.plans.entities import Tagged

ORDERS = "order_id long, customer_id int, order_ts timestamp, status string, total_amount decimal(12,2), currency string, source_file string, quarantine_reason string"


def deliveries(spark, rows):
    """Made-up clean orders from (order_id, status, delivery day)."""
    return spark.createDataFrame([(i, 1, None, status, Decimal(5), "ZAR", f"orders/{day}/a.jsonl", None) for i, status, day in rows], ORDERS)


def test_versions_with_ties_gaps_and_returns(spark):
    orders = deliveries(spark, [
        (1, "placed", "2024-01-01"), (1, "placed", "2024-01-03"), (1, "shipped", "2024-01-09"), (1, "placed", "2024-01-12"),
        (2, "placed", "2024-01-02"), (2, "refunded", "2024-01-02"), (None, "placed", "2024-01-02"), (3, "placed", "late"),
    ])
    days = ["2023-12-31", "2024-01-01", "2024-01-08", "2024-01-09", "2024-02-01", "2024-02-01"]
    items = spark.createDataFrame([(1, f"items/{d}/a.csv", None) for d in days] + [(None, "items/2024-01-02/a.csv", None)], "order_id long, source_file string, quarantine_reason string")
    rows = history.order_history(Tagged(None, orders, items)).orderBy("order_id", "valid_from").collect()
    assert [(r.order_id, r.status, str(r.valid_from), str(r.valid_to), r.item_rows) for r in rows] == [
        (1, "placed", "2024-01-01", "2024-01-09", 2), (1, "shipped", "2024-01-09", "2024-01-12", 1), (1, "placed", "2024-01-12", "None", 2),
        (2, "refunded", "2024-01-02", "None", 0)]


def drifted(spark, amount):
    orders = spark.range(200_000).selectExpr("id", "id % 10 AS day").selectExpr(
        f"cast({amount} AS decimal(12,2)) AS total_amount", "concat('o/2024-01-0', day, '/a') AS source_file", "cast(null AS string) AS quarantine_reason")
    return orders, drift.delivery_drift(drift.daily_summaries(orders)).orderBy("delivery_day").collect()


def test_drift_flags_a_planted_shift_within_its_error(spark):
    # Invented amounts: the last day's are half as high again. A round price holds a fifth of all rows.
    orders, days = drifted(spark, "CASE WHEN hash(id, 1) % 5 = 0 THEN 250 ELSE (abs(hash(id)) % 100000) / 100 * IF(day = 9, 1.5, 1) END")
    rows = [(r.source_file, float(r.total_amount)) for r in orders.collect()]
    seen = []
    for k, day in enumerate(days, 1):
        own = sorted(a for f, a in rows if f == f"o/{day.delivery_day}/a")
        assert day.order_rows == len(own) and day.baseline_rows == len(seen)
        for p, value in ((0.5, day.median_amount), (0.95, day.p95_amount)):
            assert sum(a < float(value) for a in own) <= (p + 0.01) * len(own)
            assert sum(a <= float(value) for a in own) >= (p - 0.01) * len(own)
        if seen:
            assert abs(day.shift - largest_gap(own, seen)) <= 0.02
            assert (day.shift > 0.1) == (k == len(days))
        else:
            assert day.shift is None
        seen += own


def largest_gap(a, b):
    a, b = np.sort(a), np.sort(b)
    at = np.concatenate([a, b])
    return np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()
