"""Children meet their parents' keys, near each other or far apart."""

import pytest
from pyspark.sql import functions as F

from rowsieve.operators import flag_parent_match
from rowsieve.operators.keys import MOST_BITMAPS
from rowsieve.plans.audits import audit_foreign_key
from rowsieve.plans.entities import Tagged
from rowsieve.plans.key_sets import monthly_appends
from rowsieve.session import store_once

KEYS = [0, 1, -1, 7, 8, 32767, 32768, 32769, -32768, 2**31, -(2**63), 2**63 - 1]


@pytest.mark.parametrize("step", [1, 40_000])
def test_each_child_row_is_flagged_once(spark, step):
    many = spark.range(5, MOST_BITMAPS + 100).select(F.col("id") * step * 2)
    parent = many.union(many).union(spark.createDataFrame([(k,) for k in [*KEYS[::2], None]], "id bigint")).toDF("id")
    known = {r.id for r in parent.collect()} - {None}
    asked = [*KEYS, *KEYS, None, None, 10 * step, 10 * step + 1, 12 * step, 13 * step]
    child = spark.createDataFrame(list(enumerate(asked)), "n int, key bigint")
    got = flag_parent_match(child, F.col("key"), parent, "id", "found").collect()
    assert sorted((r.n, r.found) for r in got) == [(n, k in known) for n, k in enumerate(asked)]


def test_child_rows_stay_where_they_are(spark):
    """Also next to more keys than Spark would broadcast."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        flagged = flag_parent_match(spark.range(1000), F.col("id"), spark.range(0, 1000, 3).toDF("key"), "key", "found")
        assert flagged.where("found").count() == 334
        plan = flagged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "hashpartitioning" not in plan


@pytest.fixture
def stored_plans(monkeypatch):
    """The plan of each frame that is stored on the way, by its name."""
    plans = {}

    def spy(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return store_once(df, name)

    for module in ("rowsieve.operators.keys", "rowsieve.plans.key_sets"):
        monkeypatch.setattr(f"{module}.store_once", spy)
    return plans


def test_parent_keys_are_not_dealt_out(spark, stored_plans):
    parent = spark.range(0, 900, 3).toDF("key")
    flagged = flag_parent_match(spark.range(1000), F.col("id"), parent.union(parent), "key", "found")
    assert flagged.where("found").count() == 300
    assert "Exchange" not in stored_plans["keys"]


def test_only_rows_without_a_parent_are_grouped(spark):
    tables = {
        "customers": spark.createDataFrame([(1,), (1,), (2,), (None,)], "customer_id int"),
        "orders": spark.createDataFrame([(10, 1), (11, 3), (12, 3), (13, None), (None, 2)], "order_id bigint, customer_id int"),
        "order_items": spark.createDataFrame([(10,), (10,), (99,), (None,)], "order_id bigint"),
    }
    found = audit_foreign_key(tables)
    assert sorted(map(tuple, found.collect())) == [("order_items", 99, 1), ("orders", 3, 2)]
    assert "LeftAnti" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_monthly_items_are_not_stored(spark, stored_plans):
    rows = [("a/2023-01-05/x", None, 1), ("a/2023-02-05/x", None, 1), ("a/2023-02-05/x", None, 40_000), ("a/2023-02-05/x", "bad", 7)]
    items = [("a/2023-01-05/x", None, 1), ("a/2023-01-05/x", None, 40_000), ("a/2023-01-05/x", None, 40_000), ("a/2023-02-05/x", None, 40_000), ("a/2023-02-05/x", None, 7)]
    orders, items = (spark.createDataFrame(r, "source_file string, quarantine_reason string, order_id bigint") for r in (rows, items))
    got = monthly_appends(Tagged(None, orders, items)).collect()
    assert sorted((str(r.delivery_month), *r[1:]) for r in got) == [("2023-01-01", 1, 0, 1, 2), ("2023-02-01", 2, 1, 2, 1)]
    assert set(stored_plans) == {"key-sets", "grown-sets"}
