"""Ready-to-run jobs over a landing folder.

Each job takes a ``SparkSession`` and the folder holding the landing tables
``raw_customers``, ``raw_order_lines`` and ``raw_order_items``, cleans the
records as a load run would (whether or not anything is published) and returns
a DataFrame. The cleaned entities a job needs are materialized once, parents
first, into the session's checkpoint folder while the job is built; the
report on top of them stays lazy. Jobs that need a published store live in
``rowsieve.plans.pipeline`` and ``rowsieve.plans.serving``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve.operators import quarantine_all as quarantine_all_rows
from rowsieve.plans import analytics, audits, baskets, drift, history, key_sets, recovery, views
from rowsieve.plans.entities import (
    CLEAN_DEFS,
    REASON,
    SOURCE_COLUMNS,
    Tagged,
    clean_rows,
    quarantine_rows,
    scanned,
    tag_customers,
    tag_order_items,
    tag_orders,
    type_order_items,
    type_orders,
)
from rowsieve.schemas import CUSTOMER_COLUMNS
from rowsieve.session import configure, store_once
from rowsieve.settings import DEFAULT_SETTINGS, EtlSettings
from rowsieve.sources.landing import preview, read_landing, scan_customers, scan_order_items, scan_order_lines

ENTITIES = ("customers", "orders", "order_items")


def run_instant() -> datetime:
    """The single ingestion instant stamped on every reject of one job run."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


class CleanSet:
    """The tagged entities of one landing folder, each computed once.

    An entity is tagged on first use, parents first, and stored in the cluster's
    checkpoint folder, so a report that needs, say, both orders and items does not
    re-run the customer and order cleaning for each of them. The raw text, most of a
    row, is left out there: only lists of rejected rows show it, and they are made
    in a pass of their own. Order items, by far the most rows, are not stored: no other
    entity is checked against them, and a report that reads them once then moves
    only the columns it needs when items meet their orders.
    """

    def __init__(self, spark: SparkSession, landing_dir: str, settings: EtlSettings = DEFAULT_SETTINGS):
        configure(spark)
        self.landing = read_landing(spark, landing_dir)
        self.settings = settings
        self.ingested_at = run_instant()
        self._tagged: dict[str, DataFrame] = {}
        self._typed: dict[str, DataFrame] = {}

    def with_text(self, entity: str) -> DataFrame:
        """The tagged rows with their raw text, not stored."""
        if entity == "customers":
            return tag_customers(scan_customers(self.landing.customers), self.settings)
        if entity == "orders":
            return tag_orders(scan_order_lines(self.landing.order_lines), self.clean("customers"), self.settings)
        return tag_order_items(scan_order_items(self.landing.order_items), self.clean("orders"))

    def tagged(self, entity: str) -> DataFrame:
        """The tagged rows without their raw text, stored unless they are items."""
        if entity not in self._tagged:
            rows = self.with_text(entity).drop("raw")
            self._tagged[entity] = rows if entity == "order_items" else store_once(rows, f"tagged-{entity}")
        return self._tagged[entity]

    def typed(self, entity: str) -> DataFrame:
        """Typed rows without any rule, materialized once. A filter on a typed
        column would otherwise be pushed below the typing projections, which
        repeats the parsing for the filter."""
        if entity not in self._typed:
            if entity == "orders":
                frame = type_orders(scan_order_lines(self.landing.order_lines), self.settings)
            elif entity == "order_items":
                frame = type_order_items(scan_order_items(self.landing.order_items))
            else:
                raise ValueError(f"no typed frame for {entity}")
            self._typed[entity] = store_once(frame.drop("raw"), f"typed-{entity}")
        return self._typed[entity]

    def clean(self, entity: str) -> DataFrame:
        return clean_rows(self.tagged(entity), CLEAN_DEFS[entity])

    def quarantine(self, entity: str) -> DataFrame:
        return quarantine_rows(self.with_text(entity), SOURCE_COLUMNS[entity], self.ingested_at)

    def rejects(self, entity: str) -> DataFrame:
        """The quarantine rows without their raw text."""
        return quarantine_rows(self.tagged(entity), (), self.ingested_at)


def tagged(spark: SparkSession, landing_dir: str, settings: EtlSettings = DEFAULT_SETTINGS) -> CleanSet:
    return CleanSet(spark, landing_dir, settings)


def _clean(spark, landing_dir) -> dict[str, DataFrame]:
    t = CleanSet(spark, landing_dir)
    return _LazyDict(t.clean)


def _both(spark, landing_dir):
    t = CleanSet(spark, landing_dir)
    return _LazyDict(t.clean), _LazyDict(t.rejects)


def _both_to_count(spark, landing_dir):
    """``_both`` for reports that only count items: of these, just the reasons are kept, for both counts."""
    t = CleanSet(spark, landing_dir)
    clean, rejects = _LazyDict(t.clean), _LazyDict(t.rejects)
    reasons = store_once(t.tagged("order_items").select(REASON), "item-reasons")
    clean["order_items"], rejects["order_items"] = reasons.where(F.col(REASON).isNull()), reasons.where(F.col(REASON).isNotNull())
    return clean, rejects


class _LazyDict(dict):
    """A mapping from entity name to a frame built on first access."""

    def __init__(self, build):
        super().__init__()
        self._build = build

    def __missing__(self, key):
        value = self._build(key)
        self[key] = value
        return value


# -- scans ------------------------------------------------------------------


def scan_customers_csv(spark: SparkSession, landing_dir: str) -> DataFrame:
    configure(spark)
    return scan_customers(read_landing(spark, landing_dir).customers)


def scan_orders_jsonl(spark: SparkSession, landing_dir: str) -> DataFrame:
    configure(spark)
    return scan_order_lines(read_landing(spark, landing_dir).order_lines)


def scan_order_items_csv(spark: SparkSession, landing_dir: str) -> DataFrame:
    configure(spark)
    return scan_order_items(read_landing(spark, landing_dir).order_items)


def source_preview(spark: SparkSession, landing_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of each landing input as read, labelled, as JSON text."""
    configure(spark)
    c, o, i = scanned(read_landing(spark, landing_dir))
    parts = [
        preview(df, n).select(F.lit(name).alias("source"), F.to_json(F.struct(*df.columns)).alias("row_json"))
        for name, df in (("customers", c), ("orders", o), ("order_items", i))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# -- entities ---------------------------------------------------------------


def clean_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    return tagged(spark, landing_dir).clean("customers")


def clean_customers_strict_country(spark: SparkSession, landing_dir: str) -> DataFrame:
    return CleanSet(spark, landing_dir, EtlSettings(allow_null_country_code=False)).clean("customers")


def quarantine_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    return tagged(spark, landing_dir).quarantine("customers")


def clean_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    return tagged(spark, landing_dir).clean("orders")


def quarantine_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    return tagged(spark, landing_dir).quarantine("orders")


def clean_order_items(spark: SparkSession, landing_dir: str) -> DataFrame:
    return tagged(spark, landing_dir).clean("order_items")


def quarantine_order_items(spark: SparkSession, landing_dir: str) -> DataFrame:
    return tagged(spark, landing_dir).quarantine("order_items")


def quarantine_all(spark: SparkSession, landing_dir: str, reason: str = "rejected_batch") -> DataFrame:
    """Reject every customer record under one reason, values kept as text."""
    configure(spark)
    records = scan_customers(read_landing(spark, landing_dir).customers)
    return quarantine_all_rows(records.select(*CUSTOMER_COLUMNS, "source_file"), reason, "source_file", run_instant())


# -- views over clean tables --------------------------------------------------


def daily_metrics(spark: SparkSession, landing_dir: str) -> DataFrame:
    return views.daily_metrics(_clean(spark, landing_dir)["orders"])


def recent_daily_metrics(spark: SparkSession, landing_dir: str) -> DataFrame:
    return views.recent_daily_metrics(_clean(spark, landing_dir)["orders"])


def customer_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    c = _clean(spark, landing_dir)
    return views.customer_orders(c["customers"], c["orders"])


def customer_spend(spark: SparkSession, landing_dir: str) -> DataFrame:
    c = _clean(spark, landing_dir)
    return views.customer_spend(c["customers"], c["orders"])


def top_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    c = _clean(spark, landing_dir)
    return views.top_customers(c["customers"], c["orders"])


def top5_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    c = _clean(spark, landing_dir)
    return views.top5_customers(c["customers"], c["orders"])


def sku_stats(spark: SparkSession, landing_dir: str) -> DataFrame:
    return views.sku_stats(_clean(spark, landing_dir)["order_items"])


def sku_ranks(spark: SparkSession, landing_dir: str) -> DataFrame:
    return views.sku_ranks(_clean(spark, landing_dir)["order_items"], materialize=True)


def top_skus(spark: SparkSession, landing_dir: str) -> DataFrame:
    return views.top_skus(_clean(spark, landing_dir)["order_items"], materialize=True)


def top5_skus(spark: SparkSession, landing_dir: str) -> DataFrame:
    return views.top_skus(_clean(spark, landing_dir)["order_items"], 5, materialize=True)


def dq_duplicate_emails(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Over customer rows with a valid email and signup date: survivors plus
    their ``duplicate_email`` rejects."""
    t = tagged(spark, landing_dir).tagged("customers")
    well_formed = t.where(F.col(REASON).isNull() | (F.col(REASON) == "duplicate_email"))
    return views.dq_duplicate_emails(well_formed)


def dq_orders_missing_customer(spark: SparkSession, landing_dir: str) -> DataFrame:
    t = tagged(spark, landing_dir)
    return views.dq_orders_missing_customer(t.typed("orders"), t.clean("customers"))


def dq_invalid_order_items(spark: SparkSession, landing_dir: str) -> DataFrame:
    return views.dq_invalid_order_items(tagged(spark, landing_dir).typed("order_items"))


def dq_invalid_order_status(spark: SparkSession, landing_dir: str) -> DataFrame:
    return views.dq_invalid_order_status(tagged(spark, landing_dir).typed("orders"))


def quarantine_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    _, q = _both(spark, landing_dir)
    return views.quarantine_summary(q["customers"], q["orders"], q["order_items"])


def quarantine_breakdown(spark: SparkSession, landing_dir: str) -> DataFrame:
    _, q = _both(spark, landing_dir)
    return views.quarantine_breakdown(q["customers"], q["orders"], q["order_items"])


# -- audits -----------------------------------------------------------------


def audit_not_null(spark: SparkSession, landing_dir: str) -> DataFrame:
    return audits.audit_not_null(_clean(spark, landing_dir))


def audit_unique_key(spark: SparkSession, landing_dir: str) -> DataFrame:
    return audits.audit_unique_key(_clean(spark, landing_dir))


def audit_foreign_key(spark: SparkSession, landing_dir: str) -> DataFrame:
    return audits.audit_foreign_key(_clean(spark, landing_dir))


def audit_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    return audits.audit_check(_clean(spark, landing_dir))


def audit_type_domain(spark: SparkSession, landing_dir: str) -> DataFrame:
    return audits.audit_type_domain(_clean(spark, landing_dir))


# -- further reports --------------------------------------------------------


def row_funnel(spark: SparkSession, landing_dir: str) -> DataFrame:
    clean, q = _both_to_count(spark, landing_dir)
    return analytics.row_funnel(clean, q)


def rejected_values(spark: SparkSession, landing_dir: str) -> DataFrame:
    t = tagged(spark, landing_dir)
    return analytics.rejected_values(*[store_once(t.quarantine(e), f"rejected-{e}") for e in ("customers", "orders")])


def revenue_by_country(spark: SparkSession, landing_dir: str) -> DataFrame:
    c = _clean(spark, landing_dir)
    return analytics.revenue_by_country(c["customers"], c["orders"])


def category_revenue(spark: SparkSession, landing_dir: str) -> DataFrame:
    return analytics.category_revenue(_clean(spark, landing_dir)["order_items"])


def daily_revenue_by_status(spark: SparkSession, landing_dir: str) -> DataFrame:
    return analytics.daily_revenue_by_status(_clean(spark, landing_dir)["orders"])


def daily_revenue_by_currency(spark: SparkSession, landing_dir: str) -> DataFrame:
    return analytics.daily_revenue_by_currency(_clean(spark, landing_dir)["orders"])


def rejects_by_source_file(spark: SparkSession, landing_dir: str) -> DataFrame:
    t = tagged(spark, landing_dir)
    return analytics.rejects_by_source_file(t.tagged("customers"), t.tagged("orders"), t.tagged("order_items"))


def order_amount_reconciliation(spark: SparkSession, landing_dir: str) -> DataFrame:
    c = _clean(spark, landing_dir)
    return analytics.order_amount_reconciliation(c["orders"], c["order_items"])


def orders_without_items(spark: SparkSession, landing_dir: str) -> DataFrame:
    c = _clean(spark, landing_dir)
    return analytics.orders_without_items(c["orders"], c["order_items"])


def sku_category_conflicts(spark: SparkSession, landing_dir: str) -> DataFrame:
    return analytics.sku_category_conflicts(_clean(spark, landing_dir)["order_items"])


def sku_order_count_approx(spark: SparkSession, landing_dir: str) -> DataFrame:
    return analytics.sku_order_count_approx(_clean(spark, landing_dir)["order_items"])


def load_totals(spark: SparkSession, landing_dir: str) -> DataFrame:
    c = _clean(spark, landing_dir)
    return analytics.headline_totals(c["customers"], c["orders"], c["order_items"])


def dashboard_totals(spark: SparkSession, landing_dir: str) -> DataFrame:
    clean, q = _both_to_count(spark, landing_dir)
    return analytics.dashboard_totals(clean, q)


def late_deliveries(spark: SparkSession, landing_dir: str) -> DataFrame:
    return analytics.late_deliveries(tagged(spark, landing_dir).tagged("orders"))


def resent_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    return analytics.resent_orders(tagged(spark, landing_dir).tagged("orders"))


def customer_id_conflicts(spark: SparkSession, landing_dir: str) -> DataFrame:
    return analytics.customer_id_conflicts(_clean(spark, landing_dir)["customers"])


def signup_cohorts(spark: SparkSession, landing_dir: str) -> DataFrame:
    c = _clean(spark, landing_dir)
    return analytics.signup_cohorts(c["customers"], c["orders"])


def frequent_sku_pairs(spark: SparkSession, landing_dir: str) -> DataFrame:
    return baskets.frequent_sku_pairs(_clean(spark, landing_dir)["order_items"])


def _all_tagged(spark: SparkSession, landing_dir: str) -> Tagged:
    t = tagged(spark, landing_dir)
    return Tagged(*[t.tagged(e) for e in ENTITIES])


def recover_duplicate_customer_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    t = tagged(spark, landing_dir)
    # The amount of a rejected order is read from its raw text.
    return recovery.recover_orders(Tagged(t.tagged("customers"), t.with_text("orders"), t.tagged("order_items"))).orders


def key_bitmaps(spark: SparkSession, landing_dir: str) -> DataFrame:
    return key_sets.monthly_appends(_all_tagged(spark, landing_dir))


def order_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    return history.order_history(_all_tagged(spark, landing_dir))


def delivery_drift(spark: SparkSession, landing_dir: str) -> DataFrame:
    return drift.delivery_drift(drift.daily_summaries(tagged(spark, landing_dir).tagged("orders")))
