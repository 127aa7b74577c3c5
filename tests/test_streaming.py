import datetime as dt

from rowsieve.plans import jobs
from rowsieve.schemas import RAW_ORDER_LINES
from rowsieve.sources.landing import read_landing
from rowsieve.streaming import orders_stream


def multiset(df):
    from collections import Counter

    return Counter(tuple(r) for r in df.collect())


def test_streamed_orders_equal_batch_cleaning(spark, sf001):
    assert multiset(orders_stream.stream_clean_orders_job(spark, sf001)) == multiset(jobs.clean_orders(spark, sf001))


def test_streamed_daily_metrics_equal_batch(spark, sf001):
    streamed = orders_stream.stream_daily_metrics_job(spark, sf001).collect()
    assert streamed == jobs.daily_metrics(spark, sf001).collect()


def test_streamed_quarantine_counts_equal_batch(spark, sf001):
    assert orders_stream.stream_quarantine_summary_job(spark, sf001).collect() == jobs.quarantine_breakdown(
        spark, sf001).collect()


def test_restart_neither_loses_nor_repeats_lines(spark, sf001, tmp_path):
    lines = read_landing(spark, sf001).order_lines
    parts = lines.randomSplit([1.0, 1.0, 1.0], seed=3)
    inbox = tmp_path / "inbox"
    customers = orders_stream.settle_clean_customers(
        spark, sf001, str(tmp_path / "customers"), orders_stream.DEFAULT_SETTINGS)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    now = dt.datetime(2024, 1, 1)
    for i, part in enumerate(parts):
        # A new landing file arrives; the stream is started again from its checkpoint.
        part.write.parquet(str(inbox / f"delivery-{i}"))
        stream = orders_stream.landing_stream(spark, str(inbox), RAW_ORDER_LINES)
        orders_stream.stream_clean_orders(spark, stream, customers, out, ck, ingested_at=now)
    clean = spark.read.parquet(f"{out}/orders").drop("batch_id")
    rejected = spark.read.parquet(f"{out}/quarantine_orders").drop("batch_id")
    assert clean.count() + rejected.count() == lines.count()
    assert multiset(clean.select(*jobs.clean_orders(spark, sf001).columns)) == multiset(jobs.clean_orders(spark, sf001))


def test_streams_read_tables_of_part_files(spark, sf001, tmp_path):
    landing = read_landing(spark, sf001)
    for name, table in (("customers", landing.customers), ("order_lines", landing.order_lines), ("order_items", landing.order_items)):
        table.repartition(3).write.parquet(str(tmp_path / f"raw_{name}.parquet"))
    assert multiset(orders_stream.stream_clean_orders_job(spark, str(tmp_path))) == multiset(jobs.clean_orders(spark, sf001))
    assert orders_stream.stream_daily_metrics_job(spark, str(tmp_path)).collect() == jobs.daily_metrics(spark, sf001).collect()
