"""Exact rounding of integer ratios.

Floating-point rounding mishandles ties: 203/200 is stored as 1.01499..., not as 1.015. These
expressions use the integer remainder instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def wide(count: Column | str) -> Column:
    """Cast a count to decimal to avoid 64-bit overflow when multiplying counts."""
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(19,0)")


def integer_divide(numerator: Column, denominator: Column) -> Column:
    """Return the integer quotient, or null when the denominator is 0."""
    return F.when(denominator != 0, F.call_function("div", numerator, denominator))


def divide_half_up(numerator: Column, denominator: Column) -> Column:
    """Round a non-negative ratio to the nearest integer, rounding ties up."""
    return integer_divide(2 * numerator + denominator, 2 * denominator)


def divide_half_even(numerator: Column, denominator: Column) -> Column:
    """Round a non-negative ratio to the nearest integer, rounding ties to even."""
    is_tie_above_even = 2 * F.try_mod(numerator, 2 * denominator) == denominator
    return divide_half_up(numerator, denominator) - is_tie_above_even.cast("long")
