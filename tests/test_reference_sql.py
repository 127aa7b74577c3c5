"""Each job against its reference SQL, row for row, on the small tables and on
the copy with nulls, repeated rows and repeated keys."""

import pytest

from rowsieve.plans import jobs
from rowsieve.plans import reference_sql as ref
from tests.compare import diff

CASES = {
    "scan_customers_csv": (jobs.scan_customers_csv, ref.SCAN_CUSTOMERS_CSV),
    "scan_orders_jsonl": (jobs.scan_orders_jsonl, ref.SCAN_ORDERS_JSONL),
    "scan_order_items_csv": (jobs.scan_order_items_csv, ref.SCAN_ORDER_ITEMS_CSV),
    "clean_customers": (jobs.clean_customers, ref.CLEAN_CUSTOMERS),
    "clean_customers_strict_country": (jobs.clean_customers_strict_country, ref.CLEAN_CUSTOMERS_STRICT_COUNTRY),
    "clean_orders": (jobs.clean_orders, ref.CLEAN_ORDERS),
    "clean_order_items": (jobs.clean_order_items, ref.CLEAN_ORDER_ITEMS),
    "daily_metrics": (jobs.daily_metrics, ref.DAILY_METRICS),
    "recent_daily_metrics": (jobs.recent_daily_metrics, ref.RECENT_DAILY_METRICS),
    "customer_orders": (jobs.customer_orders, ref.CUSTOMER_ORDERS),
    "customer_spend": (jobs.customer_spend, ref.CUSTOMER_SPEND),
    "top_customers": (jobs.top_customers, ref.TOP_CUSTOMERS),
    "top5_customers": (jobs.top5_customers, ref.TOP5_CUSTOMERS),
    "sku_stats": (jobs.sku_stats, ref.SKU_STATS),
    "sku_ranks": (jobs.sku_ranks, ref.SKU_RANKS),
    "top_skus": (jobs.top_skus, ref.TOP_SKUS),
    "top5_skus": (jobs.top5_skus, ref.TOP5_SKUS),
    "dq_duplicate_emails": (jobs.dq_duplicate_emails, ref.DQ_DUPLICATE_EMAILS),
    "dq_orders_missing_customer": (jobs.dq_orders_missing_customer, ref.DQ_ORDERS_MISSING_CUSTOMER),
    "dq_invalid_order_items": (jobs.dq_invalid_order_items, ref.DQ_INVALID_ORDER_ITEMS),
    "dq_invalid_order_status": (jobs.dq_invalid_order_status, ref.DQ_INVALID_ORDER_STATUS),
    "quarantine_breakdown": (jobs.quarantine_breakdown, ref.QUARANTINE_BREAKDOWN),
    "audit_not_null": (jobs.audit_not_null, ref.AUDIT_NOT_NULL),
    "audit_unique_key": (jobs.audit_unique_key, ref.AUDIT_UNIQUE_KEY),
    "audit_foreign_key": (jobs.audit_foreign_key, ref.AUDIT_FOREIGN_KEY),
    "audit_check": (jobs.audit_check, ref.AUDIT_CHECK),
    "audit_type_domain": (jobs.audit_type_domain, ref.AUDIT_TYPE_DOMAIN),
    "row_funnel": (jobs.row_funnel, ref.ROW_FUNNEL),
    "rejected_values": (jobs.rejected_values, ref.REJECTED_VALUES),
    "revenue_by_country": (jobs.revenue_by_country, ref.REVENUE_BY_COUNTRY),
    "category_revenue": (jobs.category_revenue, ref.CATEGORY_REVENUE),
    "daily_revenue_by_status": (jobs.daily_revenue_by_status, ref.DAILY_REVENUE_BY_STATUS),
    "daily_revenue_by_currency": (jobs.daily_revenue_by_currency, ref.DAILY_REVENUE_BY_CURRENCY),
    "rejects_by_source_file": (jobs.rejects_by_source_file, ref.REJECTS_BY_SOURCE_FILE),
    "order_amount_reconciliation": (jobs.order_amount_reconciliation, ref.ORDER_AMOUNT_RECONCILIATION),
    "orders_without_items": (jobs.orders_without_items, ref.ORDERS_WITHOUT_ITEMS),
    "sku_category_conflicts": (jobs.sku_category_conflicts, ref.SKU_CATEGORY_CONFLICTS),
    "load_totals": (jobs.load_totals, ref.LOAD_TOTALS),
    "dashboard_totals": (jobs.dashboard_totals, ref.DASHBOARD_TOTALS),
    "late_deliveries": (jobs.late_deliveries, ref.LATE_DELIVERIES),
    "resent_orders": (jobs.resent_orders, ref.RESENT_ORDERS),
    "customer_id_conflicts": (jobs.customer_id_conflicts, ref.CUSTOMER_ID_CONFLICTS),
    "signup_cohorts": (jobs.signup_cohorts, ref.SIGNUP_COHORTS),
    "frequent_sku_pairs": (jobs.frequent_sku_pairs, ref.FREQUENT_SKU_PAIRS),
    "recover_duplicate_customer_orders": (jobs.recover_duplicate_customer_orders, ref.RECOVER_DUPLICATE_CUSTOMER_ORDERS),
    "key_bitmaps": (jobs.key_bitmaps, ref.KEY_BITMAPS),
    "order_history": (jobs.order_history, ref.ORDER_HISTORY),
}

ORDERED = {"daily_metrics", "recent_daily_metrics", "top5_customers", "top_skus", "top5_skus",
           "quarantine_breakdown", "row_funnel", "top_customers"}

# The odd copy is compared on the cleaners and the views most sensitive to repeats and nulls.
ODD_CASES = ("clean_customers", "clean_orders", "clean_order_items", "dq_duplicate_emails", "audit_unique_key",
             "sku_ranks", "top_customers", "customer_spend", "rejected_values", "sku_category_conflicts",
             "order_amount_reconciliation", "orders_without_items", "late_deliveries", "resent_orders",
             "customer_id_conflicts", "signup_cohorts", "frequent_sku_pairs", "recover_duplicate_customer_orders", "key_bitmaps",
             "order_history")


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert diff(job(spark, sf001), sf001, sql, ordered=name in ORDERED) is None


@pytest.mark.parametrize("name", ODD_CASES)
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    assert diff(job(spark, odd_dir), odd_dir, sql, ordered=name in ORDERED) is None


def test_quarantine_tables_match_without_instant(spark, sf001):
    for job, cte in ((jobs.quarantine_customers, "quarantine_customers"), (jobs.quarantine_orders, "quarantine_orders"),
                     (jobs.quarantine_order_items, "quarantine_order_items")):
        df = job(spark, sf001)
        assert df.select("ingested_at").distinct().count() == 1
        assert diff(df.drop("ingested_at"), sf001, ref.CLEANING + f"SELECT * FROM {cte}") is None
