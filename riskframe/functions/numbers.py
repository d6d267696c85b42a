"""Numeric helpers that keep Spark's defaults from changing results."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """Treat NaN as missing; Spark would otherwise propagate it through sums."""
    c = c.cast("double")
    return F.when(~F.isnan(c), c)


def is_missing(c: Column, floating: bool) -> Column:
    """NULL, or NaN for a floating column."""
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()


def round_cents(c: Column) -> Column:
    """Round half to even at 2 decimals on the double value: 0.125 -> 0.12, 1.015 -> 1.01."""
    return F.rint(c * F.lit(100.0)) / F.lit(100.0)


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the divisor is 0 (safe under ANSI mode)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))
