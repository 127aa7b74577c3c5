"""The three entity cleaners: customers, then orders, then order items.

Each cleaner *tags* its records once: the raw text is kept in a ``raw`` struct,
the typed values sit beside it, and ``quarantine_reason`` holds the first rule
the row failed (NULL for a clean row). The clean table and the quarantine table
are two projections of the tagged frame, so every input row lands in exactly
one of them by construction.

Rejection cascades: orders are checked against the *clean* customers and items
against the *clean* orders, so the orders of a rejected customer are rejected
as ``missing_customer_fk`` and its items as ``missing_order_fk``.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.functions import (
    blank_to_null,
    lower_strip,
    null_if_sentinel,
    round_half_even_cents,
    round_half_up_cents,
    strip,
    truncate_to_int,
    upper_strip,
)
from rowsieve.functions.parse import (
    date_from_stripped,
    decimal_from_stripped,
    timestamp_from_stripped,
    whole_from_decimal,
)
from rowsieve.operators import Rule, first_failure, flag_parent_match, keep_first
from rowsieve.schemas import (
    ALLOWED_STATUSES,
    CUSTOMER_COLUMNS,
    CUSTOMERS,
    ORDER_COLUMNS,
    ORDER_ITEM_COLUMNS,
    ORDER_ITEMS,
    ORDERS,
    TableDef,
)
from rowsieve.session import store_once
from rowsieve.settings import DEFAULT_SETTINGS, EtlSettings
from rowsieve.sources.landing import Landing, scan_customers, scan_order_items, scan_order_lines

# Shape of a valid email after stripping and lower-casing: one "@", something on
# both sides, a dot inside the domain part, and no white space anywhere.
EMAIL_PATTERN = r"(?U)^[^@\s]+@[^@\s]+\.[^@\s]+$"

REASON = "quarantine_reason"


def _raw(columns) -> F.Column:
    return F.struct(*[F.col(c) for c in columns]).alias("raw")


# ----------------------------------------------------------------------------
# Typing without rules
# ----------------------------------------------------------------------------


# Typing runs in stages: each column is stripped once, parsed to a decimal once,
# and only then turned into its typed value. Separate projections keep Spark
# from inlining (and so repeating) a costly expression that is used twice.


def type_customers(records: DataFrame) -> DataFrame:
    """Customer records with typed values beside the raw text; no rule applied."""
    stripped = records.select(
        _raw(CUSTOMER_COLUMNS),
        F.col("source_file"),
        F.col("full_name"),
        strip("customer_id").alias("_s_id"),
        lower_strip("email").alias("email"),
        strip("signup_date").alias("_s_date"),
        upper_strip("country_code").alias("_s_country"),
        lower_strip("is_active").alias("_s_active"),
    )
    parsed = stripped.select("*", decimal_from_stripped(F.col("_s_id")).alias("_d_id"))
    return parsed.select(
        "raw",
        "source_file",
        whole_from_decimal(F.col("_d_id"), "int").alias("customer_id"),
        "email",
        "full_name",
        date_from_stripped(F.col("_s_date")).alias("signup_date"),
        null_if_sentinel(blank_to_null(F.col("_s_country"))).alias("country_code"),
        F.coalesce(~F.col("_s_active").isin("false", "0"), F.lit(True)).alias("is_active"),
    )


def type_orders(records: DataFrame, settings: EtlSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Order records with typed values beside the raw text; no rule applied."""
    stripped = records.select(
        _raw(ORDER_COLUMNS),
        F.col("source_file"),
        strip("order_id").alias("_s_order"),
        strip("customer_id").alias("_s_customer"),
        strip("order_ts").alias("_s_ts"),
        lower_strip("status").alias("status"),
        strip("total_amount").alias("_s_amount"),
        upper_strip("currency").alias("_s_currency"),
    )
    parsed = stripped.select(
        "*",
        decimal_from_stripped(F.col("_s_order")).alias("_d_order"),
        decimal_from_stripped(F.col("_s_customer")).alias("_d_customer"),
        decimal_from_stripped(F.col("_s_amount")).alias("_amount_value"),
    )
    return parsed.select(
        "raw",
        "source_file",
        whole_from_decimal(F.col("_d_order"), "bigint").alias("order_id"),
        whole_from_decimal(F.col("_d_customer"), "int").alias("customer_id"),
        timestamp_from_stripped(F.col("_s_ts")).alias("order_ts"),
        "status",
        round_half_up_cents(F.col("_amount_value")).alias("total_amount"),
        F.coalesce(blank_to_null(F.col("_s_currency")), F.lit(settings.default_currency)).alias("currency"),
        "_amount_value",
    )


def type_order_items(records: DataFrame) -> DataFrame:
    """Order item records with typed values beside the raw text; no rule applied."""
    stripped = records.select(
        _raw(ORDER_ITEM_COLUMNS),
        F.col("source_file"),
        F.col("sku"),
        F.col("category"),
        strip("order_id").alias("_s_order"),
        strip("line_no").alias("_s_line"),
        strip("quantity").alias("_s_quantity"),
        strip("unit_price").alias("_s_price"),
    )
    parsed = stripped.select(
        "*",
        decimal_from_stripped(F.col("_s_order")).alias("_d_order"),
        decimal_from_stripped(F.col("_s_line")).alias("_d_line"),
        decimal_from_stripped(F.col("_s_quantity")).alias("_quantity_value"),
        decimal_from_stripped(F.col("_s_price")).alias("_price_value"),
    )
    return parsed.select(
        "raw",
        "source_file",
        whole_from_decimal(F.col("_d_order"), "bigint").alias("order_id"),
        whole_from_decimal(F.col("_d_line"), "int").alias("line_no"),
        "sku",
        truncate_to_int(F.col("_quantity_value")).alias("quantity"),
        round_half_even_cents(F.col("_price_value")).alias("unit_price"),
        null_if_sentinel(F.col("category")).alias("category"),
        "_quantity_value",
        "_price_value",
    )


# ----------------------------------------------------------------------------
# Rules
# ----------------------------------------------------------------------------


def customer_row_rules(settings: EtlSettings) -> list[Rule]:
    rules = [
        Rule("invalid_email_format", F.col("email").rlike(EMAIL_PATTERN)),
        Rule("invalid_signup_date", F.col("signup_date").isNotNull()),
    ]
    if not settings.allow_null_country_code:
        rules.append(Rule("missing_country_code", F.col("country_code").isNotNull()))
    return rules


def tag_customers(records: DataFrame, settings: EtlSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Type customer records and set ``quarantine_reason``.

    Row rules first (email shape, signup date, optionally country). Among the rows
    that pass them, one row per email survives: the earliest signup, then the
    lowest id (missing ids last), then the raw text; the rest are
    ``duplicate_email``.
    """
    typed = check_customer_rows(records, settings).withColumn("_row_id", F.monotonically_increasing_id())
    # The row ids are fixed once by storing them: the winner search and the join
    # back must see the same id for each row, also if the input was shuffled
    # upstream or a lost partition has to be recomputed.
    return one_row_per_email(store_once(typed, "customers")).drop("_row_id")


def check_customer_rows(records: DataFrame, settings: EtlSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Typed customer records with ``_row_reason``: the first row rule each fails."""
    return type_customers(records).withColumn("_row_reason", first_failure(customer_row_rules(settings)))


def one_row_per_email(typed: DataFrame) -> DataFrame:
    """Set ``quarantine_reason`` of checked customer rows, which need a unique ``_row_id``."""
    order = [
        F.col("signup_date"),
        F.col("customer_id").isNull(),
        F.col("customer_id"),
        *[F.col(f"raw.{c}") for c in CUSTOMER_COLUMNS],
        F.col("source_file"),
    ]
    deduped = keep_first(
        typed,
        key=F.col("email"),
        order=order,
        eligible=F.col("_row_reason").isNull(),
        row_id="_row_id",
        flag="_first",
    )
    reason = F.coalesce(F.col("_row_reason"), F.when(~F.col("_first"), F.lit("duplicate_email")))
    return deduped.withColumn(REASON, reason).drop("_row_reason", "_first")


def tag_orders(records: DataFrame, clean_customers: DataFrame, settings: EtlSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Type order records and set ``quarantine_reason``; rules in order:
    timestamp, status, known customer, non-negative amount."""
    return tag_typed_orders(type_orders(records, settings), clean_customers)


def tag_typed_orders(typed: DataFrame, clean_customers: DataFrame) -> DataFrame:
    """``tag_orders`` for rows that are typed already."""
    before = [
        Rule("invalid_order_ts", F.col("order_ts").isNotNull()),
        Rule("invalid_status", F.col("status").isin(*ALLOWED_STATUSES)),
    ]
    after = [Rule("invalid_total_amount", F.col("_amount_value") >= 0)]
    return _checked_against_parent(typed, before, "missing_customer_fk", after, "customer_id", clean_customers)


def _checked_against_parent(typed: DataFrame, before: list[Rule], missing: str, after: list[Rule], key: str, parent: DataFrame) -> DataFrame:
    """Set ``quarantine_reason``: rules, then whether the parent exists, then further rules.

    The rules are decided before rows are dealt out to meet their parents, so that their
    inputs need not travel along.
    """
    ruled = typed.withColumn("_before", first_failure(before)).withColumn("_after", first_failure(after))
    ruled = ruled.drop("_amount_value", "_quantity_value", "_price_value")
    known = flag_parent_match(ruled, F.col(key), parent, key, "_known")
    reason = F.coalesce("_before", F.when(~F.col("_known"), F.lit(missing)), "_after")
    return known.withColumn(REASON, reason).drop("_before", "_after", "_known")


def tag_order_items(records: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Type order item records and set ``quarantine_reason``; rules in order:
    positive quantity, positive price, known order."""
    return tag_typed_order_items(type_order_items(records), clean_orders)


def tag_typed_order_items(typed: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """``tag_order_items`` for rows that are typed already."""
    before = [
        Rule("non_positive_quantity", F.col("_quantity_value") > 0),
        Rule("non_positive_unit_price", F.col("_price_value") > 0),
    ]
    return _checked_against_parent(typed, before, "missing_order_fk", [], "order_id", clean_orders)


# ----------------------------------------------------------------------------
# Projections
# ----------------------------------------------------------------------------


def clean_rows(tagged: DataFrame, table: TableDef) -> DataFrame:
    """The clean table: typed columns of rows without a reason."""
    return tagged.where(F.col(REASON).isNull()).select(
        *[F.col(c.name).cast(c.data_type).alias(c.name) for c in table.columns]
    )


def text_where(tagged: DataFrame, wanted: Column | None = None) -> DataFrame:
    """The tagged rows with their raw text only where it is ``wanted``: by default in rejected rows, as the
    clean table does not show it and it is most of a row."""
    wanted = F.col(REASON).isNotNull() if wanted is None else wanted
    return tagged.withColumn("raw", F.when(wanted, F.col("raw")))


def quarantine_rows(tagged: DataFrame, source_columns, ingested_at: datetime) -> DataFrame:
    """The quarantine table: raw text of rejected rows, reason, file and run instant."""
    return tagged.where(F.col(REASON).isNotNull()).select(
        *[F.col(f"raw.{c}").alias(c) for c in source_columns],
        F.col(REASON),
        F.col("source_file"),
        F.lit(ingested_at).cast("timestamp").alias("ingested_at"),
    )


SOURCE_COLUMNS = {"customers": CUSTOMER_COLUMNS, "orders": ORDER_COLUMNS, "order_items": ORDER_ITEM_COLUMNS}
CLEAN_DEFS = {"customers": CUSTOMERS, "orders": ORDERS, "order_items": ORDER_ITEMS}


@dataclass(frozen=True)
class Tagged:
    """Tagged frames of the three entities of one run, parents before children."""

    customers: DataFrame
    orders: DataFrame
    order_items: DataFrame

    def frame(self, entity: str) -> DataFrame:
        return getattr(self, entity)

    def clean(self, entity: str) -> DataFrame:
        return clean_rows(self.frame(entity), CLEAN_DEFS[entity])

    def quarantine(self, entity: str, ingested_at: datetime) -> DataFrame:
        return quarantine_rows(self.frame(entity), SOURCE_COLUMNS[entity], ingested_at)


def scanned(landing: Landing) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three scans in their fixed text layouts."""
    return (
        scan_customers(landing.customers),
        scan_order_lines(landing.order_lines),
        scan_order_items(landing.order_items),
    )


def tag_all(landing: Landing, settings: EtlSettings = DEFAULT_SETTINGS) -> Tagged:
    """Tag all three entities lazily, each child against its parent's clean rows."""
    customers_scan, orders_scan, items_scan = scanned(landing)
    customers = tag_customers(customers_scan, settings)
    orders = tag_orders(orders_scan, clean_rows(customers, CUSTOMERS), settings)
    items = tag_order_items(items_scan, clean_rows(orders, ORDERS))
    return Tagged(customers, orders, items)
