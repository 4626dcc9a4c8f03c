"""Null-propagating arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def div(a: Column | str, b: Column | str) -> Column:
    """a / b; null when either side is null or b is zero, never an error."""
    return F.try_divide(col(a).cast("double"), col(b).cast("double"))


def null_nan(c: Column | str) -> Column:
    """Turn NaN into null so it cannot win a max or spoil an average."""
    x = col(c).cast("double")
    return F.nanvl(x, F.lit(None).cast("double"))


def total(c: Column | str) -> Column:
    """Sum that skips nulls and is 0 when there is nothing to add."""
    return F.coalesce(F.sum(col(c)), F.lit(0.0))


def strict_total(c: Column | str) -> Column:
    """Sum that is null as soon as any value is missing."""
    x = col(c)
    return F.when(F.count(x) == F.count(F.lit(1)), F.sum(x))


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round to `digits` places with ties to even on the decimal value shown
    (6.25 -> 6.2); the inner rounding removes binary noise first."""
    scale = 10.0 ** digits
    return F.rint(F.round(col(c) * scale, 6)) / scale


# Decimal places kept in sort keys.
ORDER_KEY_DIGITS = 10


def order_key(c: Column | str) -> Column:
    """Sort key for a computed total or rate: rounded to ORDER_KEY_DIGITS
    places, so values that are equal up to summation-order noise tie and
    the stated tie-break (such as the id) decides between them."""
    return F.round(col(c), ORDER_KEY_DIGITS)
