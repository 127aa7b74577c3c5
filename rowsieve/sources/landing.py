"""Landing inputs as all-text rows.

Customers and order items arrive as headered CSV files, orders as JSON Lines
files. The same records may also already sit in text-only tables (for example
Parquet copies of the landing zone). Either way the readers produce the same
shape: the entity's six source columns as text plus ``source_file``.

Nothing is trimmed, case-folded or parsed here; that is the cleaning rules' job.
"""

from __future__ import annotations

import csv
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve.schemas import (
    CUSTOMER_COLUMNS,
    ORDER_COLUMNS,
    ORDER_ITEM_COLUMNS,
    RAW_CUSTOMERS,
    RAW_ORDER_ITEMS,
    RAW_ORDER_LINES,
    RAW_ORDERS,
    text_schema,
)
from rowsieve.sources.store import first_line

# Table names of the landing records inside a landing folder.
LANDING_TABLES = ("raw_customers", "raw_order_lines", "raw_order_items")


@dataclass(frozen=True)
class Landing:
    """The three landing inputs: customer records, order lines, item records."""

    customers: DataFrame
    order_lines: DataFrame
    order_items: DataFrame


def read_landing(spark: SparkSession, landing_dir: str) -> Landing:
    """Open ``raw_customers``, ``raw_order_lines`` and ``raw_order_items`` Parquet
    tables under ``landing_dir``."""
    base = landing_dir.rstrip("/")

    def table(name, schema):
        df = spark.read.parquet(f"{base}/{name}.parquet")
        return df.select(*[_text_or_null(df, f.name) for f in schema.fields])

    return Landing(
        customers=table("raw_customers", RAW_CUSTOMERS),
        order_lines=table("raw_order_lines", RAW_ORDER_LINES),
        order_items=table("raw_order_items", RAW_ORDER_ITEMS),
    )


def _text_or_null(df: DataFrame, name: str) -> Column:
    if name in df.columns:
        return F.col(name).cast("string").alias(name)
    return F.lit(None).cast("string").alias(name)


def csv_records(records: DataFrame, columns) -> DataFrame:
    """Conform CSV records to the fixed layout: the named columns as text, by
    name, with NULL as the empty string (a CSV read without missing-value
    markers never yields NULL), then ``source_file``."""
    cols = [F.coalesce(_text_or_null(records, c), F.lit("")).alias(c) for c in columns]
    return records.select(*cols, F.col("source_file").cast("string").alias("source_file"))


def scan_customers(records: DataFrame) -> DataFrame:
    """Customer records in the six-column text layout with ``source_file``."""
    return csv_records(records, CUSTOMER_COLUMNS)


def scan_order_items(records: DataFrame) -> DataFrame:
    """Order item records in the six-column text layout with ``source_file``."""
    return csv_records(records, ORDER_ITEM_COLUMNS)


# A key with its colon, then a number: the number gets quotes, so that its text stays as written. Strings
# are passed over whole, so that a value which looks like the end of a key (":5 x") is left alone.
STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
KEY_AND_NUMBER = rf'\G((?:[^"]++|{STRING}(?!\s*:\s*-?[0-9]))*+{STRING}\s*:\s*)(-?[0-9][0-9.eE+\-]*)'


def scan_order_lines(lines: DataFrame) -> DataFrame:
    """Parse each JSON object line into the six order fields as text.

    A JSON string gives its decoded content, a number its text as written
    (``250.50`` stays ``250.50``), ``true``/``false`` their names, and null or an
    absent key gives NULL. Other keys are ignored, nested ones too. A line that is
    not exactly one JSON object fails the job, as a corrupt landing file should,
    even when the rows are only counted.
    """
    fields = ", ".join(f"{k}: string" for k in ORDER_COLUMNS)
    quoted = F.concat(F.lit("["), F.regexp_replace("line", KEY_AND_NUMBER, r'$1"$2"'), F.lit("]"))
    parsed = lines.select(F.from_json(quoted, f"array<struct<{fields}>>", {"mode": "FAILFAST"}).alias("_found"), "source_file")
    message = F.concat(F.lit("order line is not one JSON object in "), F.coalesce("source_file", F.lit("?")))
    one = F.coalesce((F.size("_found") == 1) & F.col("_found")[0].isNotNull(), F.lit(False))
    checked = parsed.where(F.when(one, F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))
    return checked.select(*[F.col("_found")[0][k].alias(k) for k in ORDER_COLUMNS], "source_file")


def read_customers_csv(spark: SparkSession, path) -> DataFrame:
    """Read headered customer CSV files as text; a file whose header
    names other columns, or the same ones in another order, fails the read."""
    return scan_customers(_read_csv(spark, path, CUSTOMER_COLUMNS))


def read_order_items_csv(spark: SparkSession, path) -> DataFrame:
    """Read headered order item CSV files as text; a file whose header
    names other columns, or the same ones in another order, fails the read."""
    return scan_order_items(_read_csv(spark, path, ORDER_ITEM_COLUMNS))


def read_csv_by_name(spark: SparkSession, paths: list[str], columns) -> DataFrame:
    """Read headered CSV files whose columns may come in any order, and absent or further ones too.

    The driver reads the first line of each file. Files with the same header are read together.
    """
    by_header: dict[tuple[str, ...], list[str]] = {}
    for path in paths:
        header = next(csv.reader([first_line(spark, path).removeprefix("\ufeff")]), [])
        by_header.setdefault(tuple(header), []).append(path)
    parts = [_read_csv(spark, same, header) if header else None for header, same in by_header.items()]
    parts = [csv_records(part, columns) for part in parts if part is not None]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], text_schema(columns))


def read_orders_jsonl(spark: SparkSession, path) -> DataFrame:
    """Read JSON Lines order files, one object per line, as text fields."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line")
    )
    return scan_order_lines(lines)


def read_order_lines_jsonl(spark: SparkSession, path) -> DataFrame:
    """Read JSON Lines order files as raw ``(source_file, line)`` rows."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line")
    )


def _read_csv(spark: SparkSession, path, columns) -> DataFrame:
    # Spark binds a schema by position; without enforceSchema it also compares the names of each file's header.
    text = ", ".join(f"`{c}` string" for c in columns)
    df = spark.read.schema(text).option("header", True).option("enforceSchema", False).option("escape", '"').csv(path)
    return df.select("*", F.col("_metadata.file_path").alias("source_file"))


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of an input, as read."""
    return df.limit(n)


__all__ = [
    "LANDING_TABLES",
    "Landing",
    "RAW_CUSTOMERS",
    "RAW_ORDER_ITEMS",
    "RAW_ORDER_LINES",
    "RAW_ORDERS",
    "csv_records",
    "preview",
    "read_csv_by_name",
    "read_customers_csv",
    "read_landing",
    "read_order_items_csv",
    "read_order_lines_jsonl",
    "read_orders_jsonl",
    "scan_customers",
    "scan_order_items",
    "scan_order_lines",
]
