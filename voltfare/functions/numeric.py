"""Numeric expressions that represent missing values as null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    least,
    lit,
    nanvl,
    rint,
    try_divide,
    when,
)

# Fixed-point scale factors: the coarse part is in units of 1e-4, and the remainder in 1e-8 of a coarse unit.
COARSE_UNITS, FINE_UNITS = 1e4, 1e8


def finite(value: Column) -> Column:
    """Replace NaN and infinities with null. Spark sorts NaN above every number, so it must be removed early."""
    return when(F.abs(value) < math.inf, value)


def clip(
    value: Column, lower: float | Column, upper: float | Column | None = None
) -> Column:
    """Clip the value to the given bounds. Unlike ``greatest`` and ``least``, this preserves nulls."""
    clipped = greatest(value, lit(lower))
    if upper is not None:
        clipped = least(clipped, lit(upper))
    return when(value.isNotNull(), clipped)


def coalesce_zero(value: Column) -> Column:
    """Replace null with 0 of the same type."""
    return coalesce(value, lit(0))


def percent_change(new: Column, old: Column) -> Column:
    """Return the percentage change from ``old`` to ``new``, or null if ``old`` is 0."""
    return 100 * (try_divide(new, old) - 1)


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate the non-null values into a weighted mean, or null if their weights sum to 0."""
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))


def split_fixed_point(value: Column) -> tuple[Column, Column]:
    """Split a value, to twelve decimal places, into two integer-valued parts whose sums are independent of row order.

    Doubles add integers exactly up to 2^53, which here supports totals of at least 10^11 over 10^8 rows. Beyond
    that they only lose precision where a decimal would overflow, and they are several times faster.
    """
    scaled = value * COARSE_UNITS
    return rint(scaled), nanvl(rint((scaled - rint(scaled)) * FINE_UNITS), lit(0.0))


def combine_fixed_point(coarse: Column, fine: Column) -> Column:
    """Reconstruct a number from the summed parts of ``split_fixed_point``."""
    return (coarse + fine / FINE_UNITS) / COARSE_UNITS


def deterministic_sum(value: Column) -> Column:
    """Aggregate the values into a sum, to twelve decimal places, that is bit-identical for any row order."""
    return combine_fixed_point(*map(F.sum, split_fixed_point(value)))
