import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rowsieve.functions import (
    exact_mean,
    lower_strip,
    null_if_sentinel,
    parse_bool_default_true,
    parse_decimal,
    parse_mixed_date,
    parse_mixed_timestamp,
    parse_whole,
    round_half_even_cents,
    round_half_up_cents,
    strip,
    truncate_to_int,
)


def values(spark, fn, inputs):
    df = spark.createDataFrame([(v,) for v in inputs], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_strip_removes_unicode_white_space(spark):
    assert values(spark, strip, [" \t a b  ", "　x\n", None]) == ["a b", "x", None]


def test_lower_strip(spark):
    assert values(spark, lower_strip, ["  JOHN.Smith@Example.com\t"]) == ["john.smith@example.com"]


def test_parse_decimal_accepts_plain_numbers_only(spark):
    got = values(spark, parse_decimal, ["12", "-0.5", "1e3", " 3", "+5", ".5", "250.50"])
    assert got == [Decimal(12), Decimal("-0.5"), Decimal(1000), Decimal(3), Decimal(5), Decimal("0.5"), Decimal("250.5")]
    assert values(spark, parse_decimal, ["NaN", "inf", "12,50", "R12.00", "abc", "", None, "1e21", "two"]) == [None] * 9


def test_parse_whole_keeps_whole_numbers(spark):
    got = values(spark, lambda c: parse_whole(c, "int"), ["7.0", "1e3", " 133", "1.5", "C123", "", "99999999999"])
    assert got == [7, 1000, 133, None, None, None, None]


def test_truncate_and_round(spark):
    assert values(spark, lambda c: truncate_to_int(parse_decimal(c)), ["2.7", "0.5", "-1.5", "3.0"]) == [2, 0, -1, 3]
    assert values(spark, lambda c: round_half_even_cents(parse_decimal(c)), ["0.004", "12.345", "12.355"]) == [
        Decimal("0.00"), Decimal("12.34"), Decimal("12.36"),
    ]
    assert values(spark, lambda c: round_half_up_cents(parse_decimal(c)), ["12.345", "-12.345", "250.5"]) == [
        Decimal("12.35"), Decimal("-12.35"), Decimal("250.50"),
    ]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-01-01", dt.date(2024, 1, 1)),
        ("2021/01/15", dt.date(2021, 1, 15)),
        ("2021/1/5", dt.date(2021, 1, 5)),
        ("1/21/2022", dt.date(2022, 1, 21)),
        ("11/1/2021", dt.date(2021, 11, 1)),
        ("20210301", dt.date(2021, 3, 1)),
        ("2021-01-06 10:15:00", dt.date(2021, 1, 6)),
        (" 2021-01-06 ", dt.date(2021, 1, 6)),
        ("2023-02-30", None),
        ("0000-00-00", None),
        ("not-a-date", None),
        ("unknown", None),
        ("02.05.2021", None),
        ("25/12/2021", None),
        ("2023-05-01 junk", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_mixed_date(spark, text, expected):
    assert values(spark, parse_mixed_date, [text]) == [expected]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-03-01T08:00:00+02:00", dt.datetime(2024, 3, 1, 6, 0)),
        ("2024-03-01T06:00:00Z", dt.datetime(2024, 3, 1, 6, 0)),
        ("2024-03-03 11:30:00", dt.datetime(2024, 3, 3, 11, 30)),
        ("2024/03/04 12:00:00", dt.datetime(2024, 3, 4, 12, 0)),
        ("3/4/2024 12:00:00", dt.datetime(2024, 3, 4, 12, 0)),
        ("2023-01-08T03:29:59+0000", dt.datetime(2023, 1, 8, 3, 29, 59)),
        ("2023-01-01T18:58:37.431Z", dt.datetime(2023, 1, 1, 18, 58, 37, 431000)),
        ("2024-03-01", dt.datetime(2024, 3, 1)),
        ("12:30:00", None),
        ("yesterday", None),
        ("not-a-date", None),
        ("2024-02-30T00:00:00Z", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_mixed_timestamp(spark, text, expected):
    assert values(spark, parse_mixed_timestamp, [text]) == [expected]


def test_offset_moves_the_utc_day(spark):
    df = spark.createDataFrame([("2024-03-01T01:00:00+02:00",)], "v string")
    assert df.select(F.to_date(parse_mixed_timestamp("v"))).first()[0] == dt.date(2024, 2, 29)


def test_parse_bool_defaults_to_true(spark):
    got = values(spark, parse_bool_default_true, ["true", "1", " TRUE ", "yes", "no", "f", "", None, "false", "0", "False", " 0 "])
    assert got == [True] * 8 + [False] * 4


def test_null_sentinels(spark):
    got = values(spark, null_if_sentinel, ["None", "NaN", "nat", "<NA>", "Nat King", "", "Books"])
    assert got == [None, None, None, None, "Nat King", "", "Books"]


def test_exact_mean_does_not_round_twice(spark):
    # 10,000 orders of 0.01 and 10,001 of 0.00: the mean is 0.0049997..., so 0.00.
    df = spark.createDataFrame([(Decimal("100.00"), 20001), (Decimal("0.01"), 2), (Decimal("-0.01"), 2), (Decimal("1.00"), 3)],
                               "t decimal(22,2), n bigint")
    got = [r[0] for r in df.select(exact_mean(F.col("t"), F.col("n"))).collect()]
    assert got == [Decimal("0.00"), Decimal("0.01"), Decimal("-0.01"), Decimal("0.33")]
