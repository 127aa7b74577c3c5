"""The cleaning rules, one invented row at a time."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rowsieve.plans.entities import clean_rows, quarantine_rows, tag_customers, tag_order_items, tag_orders, text_where
from rowsieve.schemas import CUSTOMERS, ORDER_COLUMNS, ORDER_ITEMS, ORDERS
from rowsieve.settings import EtlSettings
from rowsieve.sources.landing import scan_customers, scan_order_items, scan_order_lines
from tests.conftest import customer_records, item_records, order_lines

STRICT = EtlSettings(allow_null_country_code=False)


def customers(spark, *rows, settings=EtlSettings()):
    return tag_customers(scan_customers(customer_records(spark, *rows)), settings)


def orders(spark, *lines):
    known = spark.createDataFrame([(31,), (32,)], "customer_id int")
    return tag_orders(scan_order_lines(order_lines(spark, *lines)), known)


def items(spark, *rows):
    known = spark.createDataFrame([(7001,)], "order_id bigint")
    return tag_order_items(scan_order_items(item_records(spark, *rows)), known)


def by(tagged, column):
    """Reason by the raw text of ``column``."""
    return {r[0]: r[1] for r in tagged.select(F.col(f"raw.{column}"), "quarantine_reason").collect()}


def test_customer_fields_are_typed(spark):
    rows = clean_rows(customers(
        spark,
        {"customer_id": "40.0", "email": "\tIVY@garden.test ", "signup_date": "20230709", "country_code": " fi", "is_active": "FALSE"},
        {"customer_id": "K9", "email": "ash@garden.test", "signup_date": "9/7/2023", "country_code": " ", "is_active": "off", "full_name": "NaN"},
    ), CUSTOMERS).orderBy("email").collect()
    assert [tuple(r) for r in rows] == [
        (None, "ash@garden.test", "NaN", dt.date(2023, 9, 7), None, True),
        (40, "ivy@garden.test", "Mira Okoye", dt.date(2023, 7, 9), "FI", False),
    ]


def test_customer_rules(spark):
    emails = {e: {"email": e} for e in ("mira.garden.test", "mira@@garden.test", "mira@garden", "mi ra@garden.test", " ")}
    found = by(customers(spark, *emails.values(), {"email": "late@garden.test", "signup_date": "2023-02-31"}), "email")
    assert found == dict.fromkeys(emails, "invalid_email_format") | {"late@garden.test": "invalid_signup_date"}


def test_earliest_signup_keeps_the_email(spark):
    tagged = customers(
        spark,
        {"customer_id": "50", "signup_date": "2023-03-09"},
        {"customer_id": "52", "signup_date": "2023-03-08", "email": "MIRA@garden.test"},
        {"customer_id": "51", "signup_date": "2023-03-08"},
        {"customer_id": "none", "signup_date": "2023-03-08"},
        {"customer_id": "49", "signup_date": "soon"},
    )
    assert by(tagged, "customer_id") == {
        "50": "duplicate_email", "52": "duplicate_email", "51": None, "none": "duplicate_email", "49": "invalid_signup_date",
    }


def test_repeated_customer_rows_leave_one(spark):
    assert clean_rows(customers(spark, *[{}] * 4), CUSTOMERS).count() == 1


def test_required_country_is_checked_before_repeats(spark):
    tagged = customers(spark, {"customer_id": "60", "signup_date": "2022-12-31", "country_code": ""}, {"customer_id": "61"}, settings=STRICT)
    assert by(tagged, "customer_id") == {"60": "missing_country_code", "61": None}


@pytest.mark.parametrize(("field", "value", "reason"), [
    ("order_ts", "2023-08-01T10:00Z", None),
    ("order_ts", "2023-08-01T10:00+0530", None),
    ("order_ts", "8/1/2023 7:05", None),
    ("order_ts", "10:00Z", "invalid_order_ts"),
    ("order_ts", None, "invalid_order_ts"),
    ("status", "\tRefunded", None),
    ("status", "lost", "invalid_status"),
    ("customer_id", "32.0", None),
    ("customer_id", 33, "missing_customer_fk"),
    ("customer_id", None, "missing_customer_fk"),
    ("total_amount", 0, None),
    ("total_amount", -0.01, "invalid_total_amount"),
    ("total_amount", "7,10", "invalid_total_amount"),
    ("total_amount", "Infinity", "invalid_total_amount"),
])
def test_order_rules(spark, field, value, reason):
    assert [r.quarantine_reason for r in orders(spark, {field: value}).collect()] == [reason]


def test_order_fields_are_typed(spark):
    row = clean_rows(orders(spark, {"order_ts": "2023-08-01T10:00+05:30", "total_amount": "3.005", "currency": " "}), ORDERS).first()
    assert tuple(row) == (7001, 31, dt.datetime(2023, 8, 1, 4, 30), "shipped", Decimal("3.01"), "ZAR")


def test_values_come_from_keys_of_the_line_itself(spark):
    # Made-up lines: an inner object and a note repeat the keys.
    line = '{"meta": {"total_amount": 9.99, "status": "lost"}, "total_amount": 250.50, "order_id": 8.0, "note": "\\"order_id\\": 5"}'
    row = scan_order_lines(order_lines(spark, line)).first()
    assert (row.total_amount, row.order_id, row.status, row.customer_id) == ("250.50", "8.0", None, None)


def test_text_that_looks_like_a_key_and_number_is_left_alone(spark):
    # Made-up lines: strings holding colons and digits, escaped quotes, nested objects and very many fields.
    odd = '{"status": ":5 x", "currency":":-1", "n": {"order_id": 1, "a": ["\\":2", 3]}, "order_id" : 7.50, "total_amount":-1e3}'
    wide = "{" + ", ".join(f'"k{i}": ":{i}", "n{i}": {i}' for i in range(20_000)) + ', "order_id": 8.0}'
    first, second = scan_order_lines(order_lines(spark, odd, wide)).collect()
    assert (first.status, first.currency, first.order_id, first.total_amount) == (":5 x", ":-1", "7.50", "-1e3")
    assert second.order_id == "8.0"


@pytest.mark.parametrize("line", ["plain words", "[7]", '{"order_id": 1}{"order_id": 2}', '{"order_id": 1} end', '{"order_id": 1}, {"order_id": 2}', ""])
def test_a_line_that_is_not_one_object_fails(spark, line):
    with pytest.raises(Exception, match="order line|MALFORMED|[Mm]alformed"):
        scan_order_lines(order_lines(spark, line)).count()


def test_rejected_order_keeps_its_text(spark):
    row = quarantine_rows(orders(spark, {"status": "Lost ", "total_amount": 4e30}), ORDER_COLUMNS, dt.datetime(2023, 9, 1)).first()
    assert (row.status, row.total_amount, row.quarantine_reason) == ("Lost ", "4e+30", "invalid_status")


def test_item_rules_and_types(spark):
    tagged = items(
        spark,
        {"line_no": "1", "quantity": "1.9", "unit_price": "0.125", "category": "nan"},
        {"line_no": "2", "quantity": "-2", "unit_price": "0"},
        {"line_no": "3", "unit_price": "free", "order_id": "1"},
        {"line_no": "4", "order_id": "7002"},
        {"line_no": "5", "order_id": ""},
    )
    assert by(tagged, "line_no") == {
        "1": None, "2": "non_positive_quantity", "3": "non_positive_unit_price", "4": "missing_order_fk", "5": "missing_order_fk",
    }
    row = clean_rows(tagged, ORDER_ITEMS).first()
    assert (row.order_id, row.quantity, row.unit_price, row.category) == (7001, 1, Decimal("0.12"), None)


def test_raw_text_is_kept_for_rejected_rows_only(spark):
    rows = spark.createDataFrame([("a", None), ("b", "invalid_status")], "status string, quarantine_reason string")
    tagged = rows.withColumn("raw", F.struct("status"))
    assert [(r.status, r.raw and r.raw.status) for r in text_where(tagged).collect()] == [("a", None), ("b", "b")]
