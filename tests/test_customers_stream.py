from collections import Counter

import pytest

from rowsieve.plans import jobs
from rowsieve.schemas import RAW_CUSTOMERS
from rowsieve.sources.landing import read_landing
from rowsieve.streaming import customers_stream, orders_stream
from tests.conftest import customer_records


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_of_arrival_gives_the_batch_result(spark, odd_dir, tmp_path, seed):
    for k, part in enumerate(read_landing(spark, odd_dir).customers.randomSplit([1.0, 2.0, 1.0], seed=seed)):
        # The stream stops after each portion and goes on from its progress.
        part.write.parquet(str(tmp_path / "inbox" / str(k)))
        stream = orders_stream.landing_stream(spark, str(tmp_path / "inbox"), RAW_CUSTOMERS, 2)
        customers_stream.clean_arriving_customers(stream, str(tmp_path / "out")).awaitTermination()
    assert rows(customers_stream.current_customers(spark, str(tmp_path / "out"))) == rows(jobs.clean_customers(spark, odd_dir))
    rejected = customers_stream.current_quarantine(spark, str(tmp_path / "out")).drop("ingested_at")
    assert rows(rejected) == rows(jobs.quarantine_customers(spark, odd_dir).drop("ingested_at"))


def test_a_later_record_takes_the_email_over(spark, tmp_path):
    out, inbox = str(tmp_path / "out"), tmp_path / "inbox"
    held = []
    for k, (name, day) in enumerate([("31", "2023-04-02"), ("32", "2023-05-01"), ("33", "2022-01-01")]):
        customer_records(spark, {"customer_id": name, "signup_date": day}).write.parquet(str(inbox / str(k)))
        customers_stream.clean_arriving_customers(orders_stream.landing_stream(spark, str(inbox), RAW_CUSTOMERS), out).awaitTermination()
        held.append([r.customer_id for r in customers_stream.current_customers(spark, out).collect()])
    assert held == [[31], [31], [33]]
    assert {(r.customer_id, r.quarantine_reason) for r in customers_stream.current_quarantine(spark, out).collect()} == {("31", "duplicate_email"), ("32", "duplicate_email")}
