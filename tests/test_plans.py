"""Plan shape: no Python in the hot path, no global window over all groups."""

import pytest

from rowsieve.plans import jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [jobs.clean_customers, jobs.clean_orders, jobs.clean_order_items, jobs.daily_metrics, jobs.sku_ranks,
     jobs.top_customers, jobs.audit_unique_key, jobs.sku_order_count_approx, jobs.dq_duplicate_emails],
)
def test_no_python_evaluation(spark, sf001, job):
    text = plan(job(spark, sf001))
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_customer_dedup_uses_no_window(spark, sf001):
    assert "Window" not in plan(jobs.clean_customers(spark, sf001))


def test_sku_ranks_use_no_rank_window(spark, sf001):
    assert "rank(" not in plan(jobs.sku_ranks(spark, sf001))


@pytest.mark.parametrize("entity", ["customers", "orders", "order_items"])
def test_stored_rows_leave_out_their_raw_text(spark, sf001, entity):
    found = jobs.CleanSet(spark, sf001)
    assert "raw" not in found.tagged(entity).columns
    assert found.rejects(entity).count() == found.quarantine(entity).count()


@pytest.mark.parametrize("job", [jobs.audit_check, jobs.quarantine_breakdown, jobs.sku_category_conflicts])
def test_reports_read_only_the_item_columns_they_need(spark, sf001, job):
    scans = [line for line in plan(job(spark, sf001)).splitlines() if "FileScan" in line and "raw_order_items" in line]
    assert scans and all("line_no" not in line for line in scans)
