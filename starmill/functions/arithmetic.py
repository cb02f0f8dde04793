"""Exact integer arithmetic, so that rounded results don't depend on row order or floating-point error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trunc_div(dividend: Column, divisor: Column | int) -> Column:
    """Integer division, truncated toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Integer division by a positive number, rounded down."""
    return trunc_div(dividend - F.pmod(dividend, F.lit(divisor)), divisor)


def round_div(dividend: Column, divisor: Column) -> Column:
    """Integer division by a positive number, rounded to the nearest integer with ties away from zero."""
    return trunc_div(
        2 * dividend + F.when(dividend < 0, -divisor).otherwise(divisor), 2 * divisor
    )


def mean_hundredths(total: Column, count: Column) -> Column:
    """Return the mean of ``count`` integers that sum to ``total``, in integer hundredths; null if ``count`` is 0."""
    # Scale only the remainder before dividing, to avoid 64-bit overflow on very large totals.
    return F.when(
        count > 0,
        100 * trunc_div(total, count) + round_div(100 * (total % count), count),
    )


def rounded_mean(total: Column, count: Column) -> Column:
    """Return the mean rounded to two decimal places with ties away from zero; null if ``count`` is 0."""
    return mean_hundredths(total, count) / 100


def to_hundredths(rounded: Column) -> Column:
    """Convert a value already rounded to two decimal places to integer hundredths."""
    return F.rint(rounded * 100).cast("long")


def wide(number: Column) -> Column:
    """Widen an integer to ``decimal(38,0)`` so that multiplying two counts or totals cannot overflow."""
    return number.cast("decimal(38,0)")


def exact_stddev(value: Column, sample: bool = False) -> Column:
    """Return an aggregate that computes the standard deviation of small integers from exact sums.

    Spark's built-in aggregate merges running means, so equal values spread across tasks don't give exactly 0.
    """
    count = F.count(value)
    total = F.sum(value)
    sum_squares = F.sum(value * value)
    variance_numerator = (wide(count) * sum_squares - wide(total) * total).cast(
        "double"
    )
    return F.sqrt(
        F.try_divide(
            variance_numerator, count.cast("double") * (count - 1 if sample else count)
        )
    )
