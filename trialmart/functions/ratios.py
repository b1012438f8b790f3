"""Ratios of counts with exact decimal rounding.

Floating-point error affects ties: 23 of 80 is 28.75%, which rounds to 28.7 when computed with doubles. These
expressions divide and round as decimals, half away from zero, and cast only the rounded result.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

_INTEGER_DECIMAL_TYPE = "decimal(20,0)"


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide two integers and round: a bigint if `scale` is 0, otherwise a double. Division by zero returns null."""
    quotient = try_divide(
        numerator.cast(_INTEGER_DECIMAL_TYPE), denominator.cast(_INTEGER_DECIMAL_TYPE)
    )
    return F.round(quotient, scale).cast("double" if scale else "bigint")


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage rounded to one decimal place, or null if `denominator` is 0."""
    return rounded_ratio(numerator * 100, denominator, 1)


def total(amount: Column | str) -> Column:
    """Sum the column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(amount), lit(0))
