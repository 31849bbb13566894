"""Numeric helpers for ratios, exact thresholds and logarithmic binning."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    floor,
    length,
    lit,
    try_divide,
    when,
)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Perform true division, returning null if the denominator is zero."""
    return try_divide(numerator, denominator)


def min_count_for_share(total: int, share: float) -> int:
    """Return the smallest count that is at least ``share`` of ``total``.

    The share is treated as an exact decimal, so 3 of 30 meets a threshold of 0.1 without
    being subject to floating-point rounding.
    """
    return math.ceil(total * Fraction(str(share)))


def min_count_for_share_col(total_col: str, share: float) -> Column:
    """Compute :func:`min_count_for_share` for a column of totals."""
    fraction = Fraction(str(share))
    scaled = col(total_col).cast("decimal(19,0)") * fraction.numerator + (
        fraction.denominator - 1
    )
    return call_function("div", scaled, lit(fraction.denominator))


def floor_power_of_two(count_col: str) -> Column:
    """Round a positive count down to a power of two."""
    return F.pow(2, length(F.bin(count_col)) - 1).cast("long")


def floor_power_of_ten(count_col: str) -> Column:
    """Round a count down to a power of ten, returning 0 for zero or null."""
    num_digits = length(col(count_col).cast("string"))
    return when(col(count_col) > 0, F.pow(10, num_digits - 1)).otherwise(0).cast("long")


def rounded_sort_key(score: str) -> Column:
    """Return a rounded sort key, so that scores differing only by floating-point summation order tie."""
    return floor(col(score) * 1e9 + 0.5)
