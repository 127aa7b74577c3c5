"""Cleaning customers continuously, with emails that change hands.

An email belongs to the record with the earliest signup, however late that record
arrives. Each micro-batch therefore looks up who holds its emails so far, and writes
what changes: new holders, displaced ones, and rejected records. An email's latest
holder is its clean customer; all else is in quarantine. A batch that runs again after
a stop reads only what earlier batches wrote and replaces its own changes.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowsieve.plans.entities import CLEAN_DEFS, REASON, SOURCE_COLUMNS, check_customer_rows, clean_rows, one_row_per_email
from rowsieve.schemas import CUSTOMER_COLUMNS, RAW_CUSTOMERS
from rowsieve.session import configure, scratch_path, store_once
from rowsieve.settings import DEFAULT_SETTINGS, EtlSettings
from rowsieve.sources.landing import scan_customers
from rowsieve.streaming.orders_stream import landing_stream

RECORD = f"raw struct<{', '.join(f'{c}: string' for c in CUSTOMER_COLUMNS)}>, source_file string, " + ", ".join(
    f"{c.name} {c.data_type.simpleString()}" for c in CLEAN_DEFS["customers"].columns
)
CHANGES = f"{RECORD}, {REASON} string, ingested_at timestamp, batch_id long"


def _changes(spark: SparkSession, out: str) -> DataFrame:
    # Nothing may have arrived yet.
    spark.createDataFrame([], CHANGES).drop("batch_id").write.mode("ignore").parquet(f"{out}/changes/batch_id=-1")
    return spark.read.schema(CHANGES).parquet(f"{out}/changes")


def _holders(changes: DataFrame) -> DataFrame:
    """The record that holds each email: the latest of those that took it over."""
    record = F.struct(*[c for c in changes.columns if c not in (REASON, "ingested_at", "batch_id")])
    return changes.where(F.col(REASON).isNull()).groupBy("email").agg(F.max_by(record, "batch_id").alias("held")).select("held.*")


def clean_arriving_customers(
    records: DataFrame,
    out: str,
    trigger: dict | None = None,
    settings: EtlSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Start cleaning a stream of customer records, keeping results and progress under ``out``.

    trigger: as in ``DataStreamWriter.trigger``; without one, the stream ends when it
        has cleaned all that is there now.
    """
    spark = configure(records.sparkSession)

    def clean(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = store_once(check_customer_rows(scan_customers(batch), settings).withColumn("_held", F.lit(False)), "arrived")
        held = _holders(_changes(spark, out).where(F.col("batch_id") < batch_id))
        held = held.join(new.where("_row_reason IS NULL").select("email").distinct(), "email", "left_semi")
        held = held.withColumn("_row_reason", F.lit(None).cast("string")).withColumn("_held", F.lit(True))
        rows = store_once(new.unionByName(held).withColumn("_row_id", F.monotonically_increasing_id()), "claims")
        decided = one_row_per_email(rows).where(f"NOT _held OR {REASON} IS NOT NULL")
        now = F.lit(datetime.now(timezone.utc).replace(tzinfo=None)).cast("timestamp")
        changes = decided.drop("_held", "_row_id").withColumn("ingested_at", now)
        changes.write.mode("overwrite").parquet(f"{out}/changes/batch_id={batch_id}")

    writer = records.writeStream.foreachBatch(clean).option("checkpointLocation", f"{out}/_progress")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def current_customers(spark: SparkSession, out: str) -> DataFrame:
    """The clean customers among all records so far."""
    return clean_rows(_holders(_changes(spark, out)).withColumn(REASON, F.lit(None).cast("string")), CLEAN_DEFS["customers"])


def current_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The rejected records so far as read, customers who lost their email among them."""
    return _changes(spark, out).where(F.col(REASON).isNotNull()).select(
        *[f"raw.{c}" for c in SOURCE_COLUMNS["customers"]], REASON, "source_file", "ingested_at"
    )


def stream_clean_customers_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream the landing customers through the cleaner; the clean customers at the end."""
    out = scratch_path(configure(spark), "stream-customers")
    clean_arriving_customers(landing_stream(spark, f"{landing_dir}/raw_customers.parquet", RAW_CUSTOMERS), out).awaitTermination()
    return current_customers(spark, out)
