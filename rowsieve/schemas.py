"""Schemas of the landing records, the clean tables and the quarantine tables.

Landing records are all text so that bad values survive the read. Clean tables
are typed. Quarantine tables keep the entity's six source columns as text plus
three audit columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Source columns of each entity, in landing-file order.
CUSTOMER_COLUMNS = ("customer_id", "email", "full_name", "signup_date", "country_code", "is_active")
ORDER_COLUMNS = ("order_id", "customer_id", "order_ts", "status", "total_amount", "currency")
ORDER_ITEM_COLUMNS = ("order_id", "line_no", "sku", "quantity", "unit_price", "category")

# Order statuses the clean orders table accepts.
ALLOWED_STATUSES = ("placed", "shipped", "cancelled", "refunded")

MONEY = T.DecimalType(12, 2)


def text_schema(columns, extra=("source_file",)) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in (*columns, *extra)])


RAW_CUSTOMERS = text_schema(CUSTOMER_COLUMNS)
RAW_ORDERS = text_schema(ORDER_COLUMNS)
RAW_ORDER_ITEMS = text_schema(ORDER_ITEM_COLUMNS)
RAW_ORDER_LINES = T.StructType(
    [T.StructField("source_file", T.StringType(), True), T.StructField("line", T.StringType(), True)]
)


@dataclass(frozen=True)
class Column:
    name: str
    data_type: T.DataType
    required: bool


@dataclass(frozen=True)
class TableDef:
    """A published table: its columns, keys and checks."""

    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    max_lengths: tuple[tuple[str, int], ...] = ()

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.data_type, True) for c in self.columns])

    @property
    def required_columns(self) -> tuple[str, ...]:
        return tuple(c.name for c in self.columns if c.required)


CUSTOMERS = TableDef(
    "customers",
    (
        Column("customer_id", T.IntegerType(), True),
        Column("email", T.StringType(), True),
        Column("full_name", T.StringType(), True),
        Column("signup_date", T.DateType(), True),
        Column("country_code", T.StringType(), False),
        Column("is_active", T.BooleanType(), True),
    ),
    primary_key=("customer_id",),
    unique=(("email",),),
    max_lengths=(("country_code", 2),),
)

ORDERS = TableDef(
    "orders",
    (
        Column("order_id", T.LongType(), True),
        Column("customer_id", T.IntegerType(), True),
        Column("order_ts", T.TimestampType(), True),
        Column("status", T.StringType(), True),
        Column("total_amount", MONEY, True),
        Column("currency", T.StringType(), True),
    ),
    primary_key=("order_id",),
    max_lengths=(("currency", 3),),
)

ORDER_ITEMS = TableDef(
    "order_items",
    (
        Column("order_id", T.LongType(), True),
        Column("line_no", T.IntegerType(), True),
        Column("sku", T.StringType(), True),
        Column("quantity", T.IntegerType(), True),
        Column("unit_price", MONEY, True),
        Column("category", T.StringType(), False),
    ),
    primary_key=("order_id", "line_no"),
)

AUDIT_COLUMNS = (
    Column("quarantine_reason", T.StringType(), True),
    Column("source_file", T.StringType(), True),
    Column("ingested_at", T.TimestampType(), True),
)


def quarantine_def(entity: TableDef, source_columns) -> TableDef:
    cols = tuple(Column(c, T.StringType(), False) for c in source_columns)
    return TableDef(f"quarantine_{entity.name}", cols + AUDIT_COLUMNS)


QUARANTINE_CUSTOMERS = quarantine_def(CUSTOMERS, CUSTOMER_COLUMNS)
QUARANTINE_ORDERS = quarantine_def(ORDERS, ORDER_COLUMNS)
QUARANTINE_ORDER_ITEMS = quarantine_def(ORDER_ITEMS, ORDER_ITEM_COLUMNS)

# The six published tables, parents before children.
CLEAN_TABLES = (CUSTOMERS, ORDERS, ORDER_ITEMS)
QUARANTINE_TABLES = (QUARANTINE_CUSTOMERS, QUARANTINE_ORDERS, QUARANTINE_ORDER_ITEMS)
PUBLISHED_TABLES = CLEAN_TABLES + QUARANTINE_TABLES
TABLES_BY_NAME = {t.name: t for t in PUBLISHED_TABLES}

# Entity label used in summaries, with its clean and quarantine tables.
ENTITIES = (
    ("customers", CUSTOMERS, QUARANTINE_CUSTOMERS),
    ("orders", ORDERS, QUARANTINE_ORDERS),
    ("order_items", ORDER_ITEMS, QUARANTINE_ORDER_ITEMS),
)
