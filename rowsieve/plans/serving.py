"""Reading a published state: named views, report and dashboard datasets,
ad-hoc SQL and a catalog profile.

All results come from one published state, opened once, so a publish that
lands midway cannot mix two runs in one answer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve.plans import analytics, views
from rowsieve.schemas import PUBLISHED_TABLES
from rowsieve.sources.store import PublishedState, TableStore


def named_views(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The eight views over a set of published tables."""
    c, o, i = tables["customers"], tables["orders"], tables["order_items"]
    return {
        "v_daily_metrics": views.daily_metrics(o),
        "v_top_customers": views.top_customers(c, o),
        "v_top_skus": views.top_skus(i),
        "v_dq_duplicate_emails": views.dq_duplicate_emails(c),
        "v_dq_orders_missing_customer": views.dq_orders_missing_customer(o, c),
        "v_dq_invalid_order_items": views.dq_invalid_order_items(i),
        "v_dq_invalid_order_status": views.dq_invalid_order_status(o),
        "v_quarantine_summary": views.quarantine_summary(
            tables["quarantine_customers"], tables["quarantine_orders"], tables["quarantine_order_items"]
        ),
    }


def register_views(spark: SparkSession, store: TableStore, state: PublishedState | None = None) -> DataFrame:
    """Register the six published tables and the eight views as temporary views
    (replacing any of the same name) and list each view's output columns.

    ``state`` selects the runs to read; by default the newest published state."""
    tables = store.read_all(state)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    named = named_views(tables)
    for name, df in named.items():
        df.createOrReplaceTempView(name)
    rows = [(name, list(df.columns)) for name, df in named.items()]
    return spark.createDataFrame(rows, "view_name string, column_names array<string>")


def adhoc_sql(
    spark: SparkSession, store: TableStore, query: str, args: dict | None = None, state: PublishedState | None = None
) -> DataFrame:
    """Run a caller's SQL over the six tables and eight views of the published
    state. Parameters are bound with ``args`` (named ``:markers``), never by
    string formatting. Meant for trusted callers: Spark runs commands eagerly."""
    register_views(spark, store, state)
    return spark.sql(query, args=args)


def datasets_frame(datasets: dict[str, DataFrame]) -> DataFrame:
    """Several small result sets as one frame: dataset name, position, row as JSON."""
    parts = []
    for name, df in datasets.items():
        parts.append(
            df.select(F.lit(name).alias("dataset"), F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row_json"))
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def report_datasets(store: TableStore, state: PublishedState | None = None) -> dict[str, DataFrame]:
    """The report's five result sets over one published state."""
    t = store.read_all(state)
    return {
        "daily_metrics": views.recent_daily_metrics(t["orders"]),
        "top_customers": views.top5_customers(t["customers"], t["orders"]),
        "top_skus": views.top5_skus(t["order_items"]),
        "quarantine_summary": views.quarantine_summary(
            t["quarantine_customers"], t["quarantine_orders"], t["quarantine_order_items"]
        ),
        "totals": analytics.headline_totals(t["customers"], t["orders"], t["order_items"]),
    }


def dashboard_datasets(store: TableStore, state: PublishedState | None = None) -> dict[str, DataFrame]:
    """The dashboard's result sets over one published state."""
    t = store.read_all(state)
    clean = {e: t[e] for e in analytics.ENTITY_ORDER}
    quarantine = {e: t[f"quarantine_{e}"] for e in analytics.ENTITY_ORDER}
    q = (t["quarantine_customers"], t["quarantine_orders"], t["quarantine_order_items"])
    return {
        "totals": analytics.dashboard_totals(clean, quarantine),
        "row_funnel": analytics.row_funnel(clean, quarantine),
        "quarantine_breakdown": views.quarantine_breakdown(*q),
        "daily_series": views.daily_metrics(t["orders"]).select(
            "date", "orders_count", "total_revenue", "average_order_value"
        ),
        "top_customers": views.top5_customers(t["customers"], t["orders"]).select(
            "spend_rank", "email", "lifetime_spend", "order_count"
        ),
        "top_skus": views.top5_skus(t["order_items"]).select("revenue_rank", "sku", "revenue", "units_sold"),
    }


def catalog_profile(
    spark: SparkSession, store: TableStore, sample_rows: int = 2, state: PublishedState | None = None
) -> DataFrame:
    """Each of the fourteen published relations with its columns and a few sample
    rows as JSON."""
    tables = store.read_all(state)
    relations = [(t.name, "table", tables[t.name]) for t in PUBLISHED_TABLES]
    relations += [(name, "view", df) for name, df in named_views(tables).items()]
    parts = []
    for name, kind, df in relations:
        columns = [f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields]
        sample = df.limit(sample_rows).select(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("j"))
        parts.append(
            sample.agg(F.collect_list("j").alias("sample_rows")).select(
                F.lit(name).alias("relation"),
                F.lit(kind).alias("kind"),
                F.array(*[F.lit(c) for c in columns]).alias("columns"),
                "sample_rows",
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)
