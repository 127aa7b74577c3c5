"""Parsing raw text into numbers, dates, timestamps and flags.

Every parser returns NULL for text it does not accept instead of raising, so a
bad value becomes a rule failure rather than a failed job (ANSI casts raise).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowsieve.functions.text import _col, lower_strip, strip

# A plain decimal number with optional sign and exponent: "12", "-0.5", "1e3", ".5".
# "NaN", "inf", "12,50" and "R12.00" do not match.
NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Wide enough for any accepted value below 1e20 in magnitude; larger ones parse to NULL.
WIDE_DECIMAL = "decimal(38,18)"

_TIME = r"(?:[T ][0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,9})?)?)"
_ZONE = r"(?:Z|[+-][0-9]{2}:?[0-9]{2})"

# ISO date, optionally with a time, a fraction and a zone (Z, +hh:mm or +hhmm).
ISO_DATETIME = rf"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(?:{_TIME}{_ZONE}?)?$"
# Year first with slashes (yyyy/M/d), optionally with a time.
SLASH_YMD = rf"^[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}{_TIME}?$"
# Month first with slashes (M/d/yyyy), optionally with a time.
SLASH_MDY = rf"^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}{_TIME}?$"
# Compact date (yyyyMMdd).
COMPACT_YMD = r"^[0-9]{8}$"

_YMD_PATTERN = "yyyy/M/d[ H:m[:s][.SSSSSSSSS]]"
_MDY_PATTERN = "M/d/yyyy[ H:m[:s][.SSSSSSSSS]]"


def decimal_from_stripped(s: Column) -> Column:
    """Already stripped numeric text as ``decimal(38,18)``; NULL when not numeric or >= 1e20."""
    return F.when(s.rlike(NUMERIC_TEXT), s.try_cast(WIDE_DECIMAL))


def parse_decimal(c) -> Column:
    """Stripped numeric text as ``decimal(38,18)``; NULL when not numeric or >= 1e20."""
    return decimal_from_stripped(strip(c))


def whole_from_decimal(d: Column, data_type: str = "bigint") -> Column:
    """A decimal that is a whole number, as an integer type; NULL otherwise or
    when out of the type's range."""
    return F.when(d == F.floor(d), d.try_cast(data_type))


def parse_whole(c, data_type: str = "bigint") -> Column:
    """Numeric text that is a whole number ("7", "7.0", "1e3") as an integer type.

    A fraction, a non-numeric value or a value outside the type's range gives NULL.
    """
    return whole_from_decimal(parse_decimal(c), data_type)


def truncate_to_int(d: Column) -> Column:
    """A decimal with its fraction dropped, toward zero (2.7 gives 2, 0.5 gives 0)."""
    return d.try_cast("int")


def _slash_forms(s: Column):
    spaced = F.regexp_replace(s, "T", " ")
    ymd = F.when(s.rlike(SLASH_YMD), F.try_to_timestamp(spaced, F.lit(_YMD_PATTERN)))
    mdy = F.when(s.rlike(SLASH_MDY), F.try_to_timestamp(spaced, F.lit(_MDY_PATTERN)))
    return ymd, mdy


def _with_seconds(s: Column) -> Column:
    """Spark's cast wants seconds before a zone: 10:00Z becomes 10:00:00Z."""
    return F.regexp_replace(s, r"([T ][0-9]{1,2}:[0-9]{2})(Z|[+-][0-9]{2}:?[0-9]{2})$", "$1:00$2")


def timestamp_from_stripped(s: Column) -> Column:
    """``parse_mixed_timestamp`` for text that is already stripped."""
    iso = F.when(s.rlike(ISO_DATETIME), _with_seconds(s).try_cast("timestamp"))
    ymd, mdy = _slash_forms(s)
    return F.coalesce(iso, ymd, mdy)


def date_from_stripped(s: Column) -> Column:
    """``parse_mixed_date`` for text that is already stripped."""
    iso = F.when(s.rlike(ISO_DATETIME), _with_seconds(s).try_cast("timestamp_ntz"))
    ymd, mdy = _slash_forms(s)
    compact = F.when(s.rlike(COMPACT_YMD), F.try_to_date(s, "yyyyMMdd"))
    return F.coalesce(F.to_date(iso), F.to_date(ymd), F.to_date(mdy), compact)


def parse_mixed_timestamp(c) -> Column:
    """An instant from the accepted layouts; offsets convert to UTC, no zone means UTC.

    Accepted: ISO ``yyyy-MM-dd`` with optional ``T`` or space, time, fraction and
    zone; ``yyyy/M/d`` and ``M/d/yyyy`` with an optional time. A time without a
    date, and impossible dates or times, give NULL. Relies on a UTC session
    time zone (see ``rowsieve.session.configure``).
    """
    return timestamp_from_stripped(strip(c))


def parse_mixed_date(c) -> Column:
    """A calendar date as written, from ``yyyy-MM-dd``, ``yyyy/M/d``, ``M/d/yyyy``
    (each optionally followed by a time) or ``yyyyMMdd``; no zone conversion."""
    return date_from_stripped(strip(c))


def parse_bool_default_true(c) -> Column:
    """False only for ``false`` or ``0`` (any case, padded); everything else is true."""
    return F.coalesce(~lower_strip(_col(c)).isin("false", "0"), F.lit(True))
