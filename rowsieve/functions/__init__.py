"""Column builders for the cleaning rules: all native Spark expressions."""

from rowsieve.functions.money import exact_mean, round_half_even_cents, round_half_up_cents
from rowsieve.functions.parse import (
    parse_bool_default_true,
    parse_decimal,
    parse_mixed_date,
    parse_mixed_timestamp,
    parse_whole,
    truncate_to_int,
)
from rowsieve.functions.text import (
    blank_to_null,
    lower_strip,
    null_if_sentinel,
    strip,
    to_text,
    upper_strip,
)

__all__ = [
    "blank_to_null",
    "exact_mean",
    "lower_strip",
    "null_if_sentinel",
    "parse_bool_default_true",
    "parse_decimal",
    "parse_mixed_date",
    "parse_mixed_timestamp",
    "parse_whole",
    "round_half_even_cents",
    "round_half_up_cents",
    "strip",
    "to_text",
    "truncate_to_int",
    "upper_strip",
]
