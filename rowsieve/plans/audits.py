"""Constraint audits of the clean tables before they are published.

Parquet tables do not enforce keys or checks, so each declared constraint is a
job that returns its violations. Any violation blocks the publish. Each audit
is a single aggregation per table (counts are combined map-side); key audits
group by the key, so one very frequent key is pre-aggregated rather than
collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.operators import flag_parent_match
from rowsieve.schemas import ALLOWED_STATUSES, CLEAN_TABLES, CUSTOMERS, ORDER_ITEMS, ORDERS


def _union(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _stack(df: DataFrame, rows: list[tuple], names: tuple[str, ...]) -> DataFrame:
    """Turn a one-row frame of counts into one output row per entry of ``rows``;
    each entry holds SQL expressions over ``df``'s columns."""
    body = ", ".join(", ".join(r) for r in rows)
    return df.selectExpr(f"stack({len(rows)}, {body}) as ({', '.join(names)})")


def _lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def audit_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Per required column of the three clean tables: its NULL count (zero rows included)."""
    parts = []
    for t in CLEAN_TABLES:
        cols = t.required_columns
        counts = tables[t.name].agg(*[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in cols])
        rows = [(_lit(t.name), _lit(c), f"n_{c}") for c in cols]
        parts.append(_stack(counts, rows, ("table_name", "column_name", "null_count")))
    return _union(parts).select("table_name", "column_name", F.col("null_count").cast("bigint"))


# Key constraints: (table, key columns).
KEY_CONSTRAINTS = (
    (CUSTOMERS.name, CUSTOMERS.primary_key),
    (CUSTOMERS.name, ("email",)),
    (ORDERS.name, ORDERS.primary_key),
    (ORDER_ITEMS.name, ORDER_ITEMS.primary_key),
)


def key_text(columns) -> F.Column:
    return F.concat_ws(",", *[F.col(c).cast("string") for c in columns])


def audit_unique_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by two or more rows, per key constraint. Keys with a NULL
    part are not checked."""
    parts = []
    for table, key in KEY_CONSTRAINTS:
        df = tables[table]
        complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
        dupes = (
            df.where(complete)
            .groupBy(*key)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1)
        )
        parts.append(
            dupes.select(
                F.lit(table).alias("table_name"),
                F.lit(",".join(key)).alias("key_columns"),
                key_text(key).alias("key_text"),
                "row_count",
            )
        )
    return _union(parts)


# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    (ORDERS.name, "customer_id", CUSTOMERS.name, "customer_id"),
    (ORDER_ITEMS.name, "order_id", ORDERS.name, "order_id"),
)


def audit_foreign_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Per child table, each non-null key value without a parent row and how many
    child rows hold it. Only rows without a parent are grouped by their key."""
    parts = []
    for child, ccol, parent, pcol in FOREIGN_KEYS:
        keys = tables[child].where(F.col(ccol).isNotNull()).select(F.col(ccol).alias("key_value"))
        known = flag_parent_match(keys, F.col("key_value"), tables[parent], pcol, "_known")
        orphans = known.where(~F.col("_known")).groupBy("key_value").agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(
            orphans.select(F.lit(child).alias("table_name"), F.col("key_value").cast("bigint"), "row_count")
        )
    return _union(parts)


# Declared check constraints per table: (check name, violation predicate in SQL).
# A NULL predicate is not a violation, as in SQL.
CHECKS = {
    CUSTOMERS.name: (("email_lowercase", "email <> lower(email)"),),
    ORDERS.name: (("status_allowed", "NOT status IN (" + ", ".join(f"'{s}'" for s in ALLOWED_STATUSES) + ")"),),
    ORDER_ITEMS.name: (
        ("quantity_positive", "quantity <= 0"),
        ("unit_price_positive", "unit_price <= 0"),
    ),
}


def audit_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking each declared check; a check on NULL passes."""
    parts = []
    for t in CLEAN_TABLES:
        checks = CHECKS.get(t.name, ())
        if not checks:
            continue
        counts = tables[t.name].agg(*[F.count_if(F.expr(pred)).alias(f"v_{name}") for name, pred in checks])
        rows = [(_lit(t.name), _lit(name), f"v_{name}") for name, _ in checks]
        parts.append(_stack(counts, rows, ("table_name", "check_name", "violations")))
    return _union(parts).select("table_name", "check_name", F.col("violations").cast("bigint"))


def audit_type_domain(tables: dict[str, DataFrame]) -> DataFrame:
    """Values too long (in characters) for their fixed-width target columns."""
    parts = []
    for t in CLEAN_TABLES:
        for column, width in t.max_lengths:
            counts = tables[t.name].agg(F.count_if(F.length(column) > width).alias("v"))
            parts.append(
                counts.select(
                    F.lit(t.name).alias("table_name"),
                    F.lit(column).alias("column_name"),
                    F.lit(width).cast("int").alias("max_length"),
                    F.col("v").cast("bigint").alias("violations"),
                )
            )
    return _union(parts)


AUDITS = {
    "audit_not_null": (audit_not_null, "null_count"),
    "audit_unique_key": (audit_unique_key, None),
    "audit_foreign_key": (audit_foreign_key, None),
    "audit_check": (audit_check, "violations"),
    "audit_type_domain": (audit_type_domain, "violations"),
}


def violations(name: str, result: DataFrame) -> DataFrame:
    """The rows of an audit result that block a publish."""
    count_column = AUDITS[name][1]
    return result if count_column is None else result.where(F.col(count_column) > 0)


def _findings(name: str, result: DataFrame, subject, detail, count: str, blocking) -> DataFrame:
    return result.select(
        F.lit(name).alias("audit"),
        F.col("table_name"),
        subject.cast("string").alias("subject"),
        detail.cast("string").alias("detail"),
        F.col(count).cast("bigint").alias("row_count"),
        blocking.alias("blocking"),
    )


def _row_level_findings(tables: dict[str, DataFrame]) -> DataFrame:
    """Not-null, check and width findings, from one aggregation per table."""
    parts = []
    for t in CLEAN_TABLES:
        exprs, rows = [], []
        for c in t.required_columns:
            exprs.append(F.count_if(F.col(c).isNull()).alias(f"nn_{c}"))
            rows.append(("'audit_not_null'", _lit(t.name), _lit(c), "CAST(NULL AS STRING)", f"nn_{c}"))
        for name, pred in CHECKS.get(t.name, ()):
            exprs.append(F.count_if(F.expr(pred)).alias(f"ck_{name}"))
            rows.append(("'audit_check'", _lit(t.name), _lit(name), "CAST(NULL AS STRING)", f"ck_{name}"))
        for column, width in t.max_lengths:
            exprs.append(F.count_if(F.length(column) > width).alias(f"len_{column}"))
            rows.append(("'audit_type_domain'", _lit(t.name), _lit(column), _lit(str(width)), f"len_{column}"))
        counts = tables[t.name].agg(*exprs)
        parts.append(_stack(counts, rows, ("audit", "table_name", "subject", "detail", "row_count")))
    return _union(parts).select(
        "audit", "table_name", "subject", "detail", F.col("row_count").cast("bigint"),
        (F.col("row_count") > 0).alias("blocking"),
    )


def all_findings(tables: dict[str, DataFrame], extra: dict[str, DataFrame] | None = None) -> DataFrame:
    """Every audit's result rows in one frame (audit, table_name, subject,
    detail, row_count, blocking), so that all audits run as one job and each
    clean table is aggregated once for the row-level audits.

    ``extra`` adds further blocking findings with ``table_name``, ``key_text``
    and ``row_count`` columns, such as key clashes with published rows."""
    parts = [
        _row_level_findings(tables),
        _findings("audit_unique_key", audit_unique_key(tables), F.col("key_columns"), F.col("key_text"), "row_count",
                  F.lit(True)),
        _findings("audit_foreign_key", audit_foreign_key(tables),
                  F.when(F.col("table_name") == ORDERS.name, "customer_id").otherwise("order_id"), F.col("key_value"), "row_count",
                  F.lit(True)),
    ]
    for name, df in (extra or {}).items():
        parts.append(_findings(name, df, F.lit("primary_key"), F.col("key_text"), "row_count", F.lit(True)))
    return _union(parts)
