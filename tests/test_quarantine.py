import datetime as dt

from pyspark.sql import functions as F

from rowsieve.operators import Rule, conform_columns, first_failure, quarantine_all, split
from rowsieve.schemas import CUSTOMERS

NOW = dt.datetime(2024, 5, 1, 12, 0)


def frame(spark):
    return spark.createDataFrame([(1, "good"), (2, "bad"), (3, "good")], "id bigint, value string")


def test_split_both_halves(spark):
    clean, bad = split(frame(spark), F.col("value") == "good", "bad_value", "test.csv", NOW)
    assert sorted(r.id for r in clean.collect()) == [1, 3]
    rows = bad.collect()
    assert [r.id for r in rows] == ["2"]
    assert rows[0].quarantine_reason == "bad_value"
    assert rows[0].source_file == "test.csv"
    assert rows[0].ingested_at == NOW


def test_split_all_valid_and_all_invalid(spark):
    clean, bad = split(frame(spark), F.lit(True), "r", "f", NOW)
    assert clean.count() == 3 and bad.count() == 0
    clean, bad = split(frame(spark), F.lit(False), "r", "f", NOW)
    assert clean.count() == 0 and bad.count() == 3


def test_split_null_predicate_is_a_rejection(spark):
    df = spark.createDataFrame([(1, None), (2, "x")], "id bigint, value string")
    clean, bad = split(df, F.col("value") == "x", "r", "f", NOW)
    assert [r.id for r in clean.collect()] == [2]
    assert [r.id for r in bad.collect()] == ["1"]


def test_split_casts_rejects_to_text_and_leaves_input(spark):
    df = spark.createDataFrame([(1, 99.99, True)], "id bigint, amount double, active boolean")
    _, bad = split(df, F.lit(False), "r", "f", NOW)
    row = bad.first()
    assert (row.id, row.amount, row.active) == ("1", "99.99", "true")
    assert dict(df.dtypes) == {"id": "bigint", "amount": "double", "active": "boolean"}


def test_split_reads_the_file_from_a_column(spark):
    df = spark.createDataFrame([(1, "a.csv"), (2, "b.csv")], "id bigint, source_file string")
    _, bad = split(df, F.lit(False), "r", "source_file", NOW)
    assert sorted(r.source_file for r in bad.collect()) == ["a.csv", "b.csv"]
    assert bad.columns == ["id", "quarantine_reason", "source_file", "ingested_at"]


def test_quarantine_all(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, val string")
    out = quarantine_all(df, "batch", "f.csv", NOW)
    assert [(r.id, r.quarantine_reason) for r in out.orderBy("id").collect()] == [("1", "batch"), ("2", "batch")]
    empty = quarantine_all(df.limit(0), "batch", "f.csv", NOW)
    assert empty.count() == 0
    assert empty.columns == ["id", "val", "quarantine_reason", "source_file", "ingested_at"]


def test_first_failure_takes_the_first_rule(spark):
    df = spark.createDataFrame([(0, 0), (5, 0), (5, 5)], "a int, b int")
    reason = first_failure([Rule("a_positive", F.col("a") > 0), Rule("b_positive", F.col("b") > 0)])
    assert [r[0] for r in df.select(reason).collect()] == ["a_positive", "b_positive", None]


def test_conform_columns(spark):
    df = spark.createDataFrame([("1", "x@y.z", "extra")], "customer_id string, email string, junk string")
    out = conform_columns(df, CUSTOMERS.schema)
    assert out.columns == [c.name for c in CUSTOMERS.columns]
    row = out.first()
    assert row.customer_id == 1 and row.email == "x@y.z" and row.signup_date is None
