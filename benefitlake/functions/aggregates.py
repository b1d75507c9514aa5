"""Aggregate expressions with exact, engine-independent arithmetic.

Means are an exact decimal sum divided by a count in double precision, so the
result does not depend on how an engine accumulates an average.  Rounding is
done in integer cents, half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean(x: Column) -> Column:
    """Mean of non-NULL values as a double; NULL without any."""
    return F.try_divide(F.sum(x).cast("double"), F.count(x).cast("double"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as doubles; NULL for a zero or NULL denominator."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def count_true(flag: Column) -> Column:
    """Rows where ``flag`` is TRUE; NULL counts as not TRUE."""
    return F.count_if(F.coalesce(flag, F.lit(False)))


def _int_div(a: Column, b: Column) -> Column:
    return F.try_divide(a - F.pmod(a, b), b).cast("bigint")


def round_ratio_half_away(numerator: Column, denominator: Column) -> Column:
    """round(numerator / denominator) to an integer, half away from zero, exactly.

    Both arguments are integers (for example cents and a count) and the
    denominator is positive.
    """
    magnitude = F.abs(numerator)
    rounded = _int_div(magnitude * 2 + denominator, denominator * 2)
    return F.when(numerator < 0, -rounded).otherwise(rounded)


def cents(amount: Column) -> Column:
    """A money amount with two decimals as an exact count of cents."""
    return (amount * 100).cast("decimal(38,0)")


def from_cents(value: Column, precision: int = 38) -> Column:
    return (value.cast("decimal(38,0)") / F.lit(100)).cast(f"decimal({precision},2)")
