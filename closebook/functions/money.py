"""Exact money and ratio arithmetic on Spark columns.

Money is ``decimal(18,2)`` end to end, so sums are exact and rounding is the
decimal HALF_UP rule (half away from zero), never a rounding of doubles.
Ratios divide two scale-2 decimals, which Spark carries to 20 decimal
places, and only then round and convert to ``double``.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
RATE = "decimal(9,4)"
# Operand type of every ratio: scale-2 values with headroom for sums.
RATIO_OPERAND = "decimal(18,2)"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str, places: int = 2, dtype: str = MONEY) -> Column:
    """Round half away from zero to ``places`` and fix the output type."""
    return F.round(col(c), places).cast(dtype)


def fte(c: Column | str) -> Column:
    """Full-time equivalents are reported to one place."""
    return F.round(col(c), 1).cast("decimal(18,1)")


def ratio(numerator: Column | str, denominator: Column | str, places: int = 4) -> Column:
    """``numerator / denominator`` rounded to ``places``; NULL for a zero denominator."""
    n = col(numerator).cast(RATIO_OPERAND)
    d = col(denominator).cast(RATIO_OPERAND)
    return F.round(F.try_divide(n, d), places).cast("double")


def zero_money() -> Column:
    return F.lit(Decimal("0")).cast(MONEY)


def zero_if_null(c: Column | str) -> Column:
    return F.coalesce(col(c), F.lit(Decimal("0")))


def sum_where(condition: Column, value: Column | str) -> Column:
    """Conditional sum that is 0, not NULL, when no row qualifies."""
    return zero_if_null(F.sum(F.when(condition, col(value))))


def date_lit(day: dt.date) -> Column:
    return F.lit(day).cast("date")
