"""Aggregates over decimal amounts that are stored as doubles.

Summing doubles such as 0.1 introduces floating-point errors that depend on row order and can
change a rounded mean. These aggregates sum whole hundredths and the remainder (in millionths of a
hundredth) separately. Both are integers, which doubles add exactly up to 2**53. Results therefore
match decimal arithmetic under any partitioning, at the speed of a plain sum, and extremely large
amounts lose precision instead of raising an overflow error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_SCALE = 1e6


def _sum_hundredths(amount: Column) -> Column:
    scaled = amount * 100
    rounded = F.rint(scaled)
    return (
        F.sum(rounded)
        + F.sum(F.rint((scaled - rounded) * _FRACTION_SCALE)) / _FRACTION_SCALE
    )


def rounded_sum(amount: Column) -> Column:
    """Return the sum rounded to two decimals (HALF_UP), or 0 if there are no values."""
    return F.coalesce(F.round(_sum_hundredths(amount)) / 100, F.lit(0.0))


def rounded_mean(amount: Column) -> Column:
    """Return the mean rounded to two decimals (HALF_UP), or null if there are no values."""
    return F.round(F.try_divide(_sum_hundredths(amount), F.count(amount))) / 100


def exact_sum(amount: Column) -> Column:
    """Return the unrounded sum for further aggregation, or null if there are no values."""
    return _sum_hundredths(amount) / 100


def exact_mean(amount: Column) -> Column:
    """Return the unrounded mean. Groups with equal decimal means yield identical doubles."""
    return F.try_divide(_sum_hundredths(amount), F.count(amount) * 100)


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Return the weighted mean of rows with both columns non-null, or null if total weight is 0."""
    effective_weight = F.when(F.col(value_col).isNotNull(), F.col(weight_col))
    return F.try_divide(
        F.sum(F.col(value_col) * F.col(weight_col)), F.sum(effective_weight)
    )


def sum_or_zero(count_col: Column | str) -> Column:
    """Return the sum of a count column, or 0 if there are no values."""
    return F.coalesce(F.sum(count_col), F.lit(0))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)
