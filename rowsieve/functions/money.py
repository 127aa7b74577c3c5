"""Money rounding and exact averages on decimals (no binary floats)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowsieve.schemas import MONEY


def round_half_up_cents(d: Column) -> Column:
    """Round to cents, half away from zero; NULL if it does not fit ``decimal(12,2)``."""
    return F.round(d, 2).try_cast(MONEY)


def round_half_even_cents(d: Column) -> Column:
    """Round to cents, half to even; NULL if it does not fit ``decimal(12,2)``."""
    return F.bround(d, 2).try_cast(MONEY)


def exact_mean(total: Column, count: Column, result_type: str = "decimal(22,2)") -> Column:
    """``total / count`` rounded half away from zero to cents, computed exactly.

    Decimal division in Spark first rounds the quotient to a fixed scale, which
    can round twice. Working in whole cents avoids that: with ``c`` the absolute
    total in cents, the rounded mean is ``floor((2c + n) / 2n)`` cents.
    """
    cents = F.abs(total * 100).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    num = cents * 2 + n
    den = n * 2
    quotient = ((num - num % den) / den).cast("decimal(38,0)")
    signed = F.when(total < 0, -quotient).otherwise(quotient)
    return F.when(count > 0, (signed / 100).cast(result_type))
