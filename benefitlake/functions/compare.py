"""Exact threshold tests on ratios of decimals.

``a / b > t`` is decided by cross-multiplying in decimal arithmetic, so a ratio
that equals the threshold exactly is never pushed over it by rounding of the
division.  A zero or NULL denominator gives NULL, which ``when`` treats as not
met.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _threshold(value: str) -> Column:
    return F.lit(value).cast("decimal(10,4)")


def ratio_exceeds(numerator: Column, denominator: Column, threshold: str) -> Column:
    """numerator / denominator > threshold, exactly; NULL for a zero or NULL denominator."""
    bound = denominator * _threshold(threshold)
    return F.when(denominator > 0, numerator > bound).when(denominator < 0, numerator < bound)


def ratio_below(numerator: Column, denominator: Column, threshold: str) -> Column:
    """numerator / denominator < threshold, exactly; NULL for a zero or NULL denominator."""
    bound = denominator * _threshold(threshold)
    return F.when(denominator > 0, numerator < bound).when(denominator < 0, numerator > bound)


def ratio_at_most(numerator: Column, denominator: Column, threshold: str) -> Column:
    """numerator / denominator <= threshold, exactly; NULL for a zero or NULL denominator."""
    bound = denominator * _threshold(threshold)
    return F.when(denominator > 0, numerator <= bound).when(denominator < 0, numerator >= bound)
