"""Division helpers that are safe against a zero denominator."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if the denominator is 0."""
    return F.try_divide(100.0 * numerator, denominator)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def ceil_percent_of(count: Column, percentage: Column | int) -> Column:
    """Return `percentage` percent of `count`, rounded up. Integer arithmetic avoids rounding 15% of 20 up to 4."""
    return F.call_function("div", count * percentage + 99, F.lit(100))
