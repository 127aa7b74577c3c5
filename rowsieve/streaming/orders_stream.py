"""Cleaning landing records continuously as files arrive.

Order lines are cleaned per micro-batch with the same typing, rule order and
reasons as the batch cleaner. The customer check is a stream-static join
against the clean customers, which are settled before the stream starts. Each
micro-batch is written to ``<table>/batch_id=<n>`` with overwrite, so a batch
replayed after a restart replaces its own earlier output instead of repeating
it; together with the checkpoint this gives each line exactly once.

Daily metrics are a streaming aggregation without a watermark: an order that
arrives weeks late still updates its own day, and the state holds one row per
day. Each micro-batch writes the complete, current set of days as a new
snapshot.

Parents are settled before children: customers are deduplicated over all
customer records (a later record can win with an earlier signup date), so the
customer stream is staged first and tagged once it is complete; the order
stream then runs against those clean customers, and the item stream against
the clean orders the order stream wrote.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve.functions import exact_mean
from rowsieve.plans.entities import (
    CLEAN_DEFS,
    SOURCE_COLUMNS,
    clean_rows,
    quarantine_rows,
    tag_customers,
    tag_order_items,
    tag_orders,
)
from rowsieve.plans.views import REVENUE, quarantine_breakdown
from rowsieve.schemas import RAW_CUSTOMERS, RAW_ORDER_ITEMS, RAW_ORDER_LINES, TABLES_BY_NAME
from rowsieve.session import configure, scratch_path
from rowsieve.settings import DEFAULT_SETTINGS, EtlSettings
from rowsieve.sources.landing import read_landing, scan_customers, scan_order_items, scan_order_lines


def landing_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet table at ``path`` as its files arrive: one file, or a
    folder of part files with any names, those in sub-folders included."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.parquet(path).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    except Exception as exc:  # no batch has been written yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def tagged_sink(entity: str, out_dir: str, ingested_at: datetime):
    """A foreachBatch function writing the clean and quarantine rows of each
    tagged micro-batch into ``out_dir/<entity>`` and ``out_dir/quarantine_<entity>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _write_batch(clean_rows(batch, CLEAN_DEFS[entity]), f"{out_dir}/{entity}", batch_id)
            _write_batch(
                quarantine_rows(batch, SOURCE_COLUMNS[entity], ingested_at), f"{out_dir}/quarantine_{entity}", batch_id
            )
        finally:
            batch.unpersist()

    return write


def _run_to_end(stream: DataFrame, sink, checkpoint: str) -> None:
    query = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def stream_clean_orders(
    spark: SparkSession,
    lines: DataFrame,
    clean_customers: DataFrame,
    out_dir: str,
    checkpoint: str,
    settings: EtlSettings = DEFAULT_SETTINGS,
    ingested_at: datetime | None = None,
) -> None:
    """Clean a stream of order lines into ``out_dir/orders`` and
    ``out_dir/quarantine_orders`` until the available input is processed."""
    ingested_at = ingested_at or datetime.now(timezone.utc).replace(tzinfo=None)
    tagged = tag_orders(scan_order_lines(lines), clean_customers, settings)
    _run_to_end(tagged, tagged_sink("orders", out_dir, ingested_at), checkpoint)


def stream_daily_metrics(spark: SparkSession, lines: DataFrame, clean_customers: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Keep per-day order counts and revenue current in snapshots under ``out_dir``."""
    clean = clean_rows(tag_orders(scan_order_lines(lines), clean_customers), CLEAN_DEFS["orders"])
    per_day = clean.groupBy(F.to_date("order_ts").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders_count"), F.sum("total_amount").cast(REVENUE).alias("total_revenue")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/snapshot={batch_id:012d}")

    query = (
        per_day.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_daily_metrics(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest snapshot of the streamed daily metrics, with the average order value."""
    snapshots = spark.read.parquet(out_dir)
    latest = snapshots.agg(F.max("snapshot").alias("_s"))
    current = snapshots.join(F.broadcast(latest), F.col("snapshot") == F.col("_s")).drop("snapshot", "_s")
    return current.select(
        "order_date",
        F.col("order_date").alias("date"),
        F.col("orders_count").cast("bigint"),
        F.col("total_revenue").cast(REVENUE),
        exact_mean(F.col("total_revenue"), F.col("orders_count")).alias("average_order_value"),
    ).orderBy("order_date")


def settle_clean_customers(spark: SparkSession, landing_dir: str, path: str, settings: EtlSettings) -> DataFrame:
    """Clean the customer records once and write them to ``path``; the stream
    joins against this fixed table."""
    records = read_landing(spark, landing_dir).customers
    clean_rows(tag_customers(scan_customers(records), settings), CLEAN_DEFS["customers"]).write.parquet(path)
    return spark.read.parquet(path)


def stream_clean_orders_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream the landing order lines through the cleaner; the clean orders written."""
    configure(spark)
    work = scratch_path(spark, "stream-orders")
    customers = settle_clean_customers(spark, landing_dir, f"{work}/customers", DEFAULT_SETTINGS)
    lines = landing_stream(spark, f"{landing_dir}/raw_order_lines.parquet", RAW_ORDER_LINES)
    stream_clean_orders(spark, lines, customers, f"{work}/out", f"{work}/checkpoint")
    return _read_table(spark, f"{work}/out/orders", CLEAN_DEFS["orders"].schema)


def stream_daily_metrics_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream the landing order lines into daily metrics; the final snapshot."""
    configure(spark)
    work = scratch_path(spark, "stream-daily")
    customers = settle_clean_customers(spark, landing_dir, f"{work}/customers", DEFAULT_SETTINGS)
    lines = landing_stream(spark, f"{landing_dir}/raw_order_lines.parquet", RAW_ORDER_LINES)
    stream_daily_metrics(spark, lines, customers, f"{work}/daily", f"{work}/checkpoint")
    return latest_daily_metrics(spark, f"{work}/daily")


def stream_quarantine_summary_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream all three landing inputs, parents settled before children, and
    count the rejects per entity and reason."""
    configure(spark)
    work = scratch_path(spark, "stream-quarantine")
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    out = f"{work}/out"

    # Customers: stage the arriving records, then tag the settled set once.
    staged = f"{work}/staged_customers"
    customer_stream = landing_stream(spark, f"{landing_dir}/raw_customers.parquet", RAW_CUSTOMERS)
    _run_to_end(
        customer_stream,
        lambda batch, batch_id: _write_batch(batch, staged, batch_id),
        f"{work}/checkpoint/customers",
    )
    settled = _read_table(spark, staged, RAW_CUSTOMERS)
    tagged_customers = tag_customers(scan_customers(settled))
    tagged_sink("customers", out, now)(tagged_customers, 0)
    customers = _read_table(spark, f"{out}/customers", CLEAN_DEFS["customers"].schema)

    lines = landing_stream(spark, f"{landing_dir}/raw_order_lines.parquet", RAW_ORDER_LINES)
    stream_clean_orders(spark, lines, customers, out, f"{work}/checkpoint/orders", ingested_at=now)
    orders = _read_table(spark, f"{out}/orders", CLEAN_DEFS["orders"].schema)

    items = landing_stream(spark, f"{landing_dir}/raw_order_items.parquet", RAW_ORDER_ITEMS)
    tagged_items = tag_order_items(scan_order_items(items), orders)
    _run_to_end(tagged_items, tagged_sink("order_items", out, now), f"{work}/checkpoint/order_items")

    q = [
        _read_table(spark, f"{out}/quarantine_{e}", _quarantine_schema(e))
        for e in ("customers", "orders", "order_items")
    ]
    return quarantine_breakdown(*q)


def _quarantine_schema(entity: str):
    return TABLES_BY_NAME[f"quarantine_{entity}"].schema
