"""Exact decimal means.

Lab values are ``decimal(18,5)`` readings times ``decimal(18,6)`` factors.
Sums are kept as exact integers in units of 1e-11 and the mean is rounded
once, to five decimals with halves away from zero, so the result does not
depend on how Spark splits the sum between tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VALUE_SCALE = 11
"""Decimal places of a reading times its factor."""

OUTPUT_SCALE = 5

VALUE_LIMIT = 10**13
"""Magnitude limit of a ``numeric(18,5)`` value."""


def scaled_product(value: Column, factor: Column) -> Column:
    """``value * factor`` as an integer count of 1e-11 units (``decimal(38,0)``).

    ``value`` is a reading or an exact sum of readings."""
    v = (value.cast("decimal(28,5)") * F.lit(10**5)).cast("decimal(28,0)")
    f = (factor.cast("decimal(18,6)") * F.lit(10**6)).cast("decimal(20,0)")
    return (v * f).cast("decimal(38,0)")


def scaled_constant(number: int) -> Column:
    """A whole number in the same 1e-11 units."""
    return F.lit(number * 10**VALUE_SCALE).cast("decimal(38,0)")


WIDE = "decimal(38,5)"
"""Holds every mean exactly, also one that is too large for the output."""


def rounded_mean(sum_column: str, count_column: str, data_type: str = "decimal(18,5)") -> Column:
    """Mean of a sum in 1e-11 units over a count, rounded half away from zero.

    All steps stay in whole decimals: the remainder is taken off before the division, so
    the quotient is exact whatever the magnitude of the sum.
    """
    total = F.col(sum_column).cast("decimal(38,0)")
    size = F.abs(total)
    unit = (F.col(count_column).cast("decimal(19,0)") * F.lit(10 ** (VALUE_SCALE - OUTPUT_SCALE))).cast("decimal(27,0)")
    rest = (size % unit).cast("decimal(27,0)")
    whole = ((size - rest) / unit).cast("decimal(32,0)")
    steps = (whole + F.when(rest * 2 >= unit, 1).otherwise(0)).cast("decimal(33,0)")
    mean = (steps * F.lit("0.00001").cast("decimal(5,5)")).cast(WIDE)
    return F.when(total < 0, -mean).otherwise(mean).cast(data_type)
