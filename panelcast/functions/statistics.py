"""Aggregates that return null where a statistic is undefined, and statistics over small arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    bround,
    covar_pop,
    floor,
    get,
    lit,
    shiftright,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def total(value: Column | str) -> Column:
    """Return the sum of a group, or 0 if it has no non-null values."""
    return zeroifnull(F.sum(value))


def correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation over rows where both values are non-null, or null if either is constant.

    The built-in ``corr`` raises on a constant column under ANSI mode. Constant columns are detected with
    min and max, since their variance may not be exactly 0 after partial aggregates are merged.
    """
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    coefficient = try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    return when(both_vary, clamp(coefficient, -1.0, 1.0))


def partial_correlation(x: Column, y: Column, control: Column) -> Column:
    """Return the correlation of x and y adjusted for ``control``, over rows where all three are non-null."""
    is_complete = x.isNotNull() & y.isNotNull() & control.isNotNull()
    x, y, z = (when(is_complete, value) for value in (x, y, control))
    xy = correlation(x, y)
    xz = correlation(x, z)
    yz = correlation(y, z)
    unexplained = (1 - F.pow(xz, 2)) * (1 - F.pow(yz, 2))
    return when(unexplained > 1e-14, try_divide(xy - xz * yz, sqrt(unexplained)))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to a range. Unlike ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def nearest_whole(value: Column, tolerance: float = 1e-9) -> Column:
    """Round to the nearest integer, half to even. Values within ``tolerance`` of a half count as ties."""
    midpoint = floor(value) + 0.5
    return bround(
        when(F.abs(value - midpoint) <= tolerance, midpoint).otherwise(value)
    ).cast("long")


def sorted_median(values: Column) -> Column:
    """Return the interpolated median of a sorted array without nulls, or null if it is empty."""
    size = array_size(values)
    return (get(values, shiftright(size - 1, 1)) + get(values, shiftright(size, 1))) / 2


def array_mean(values: Column) -> Column:
    """Return the mean of an array without nulls, or null if it is empty."""
    value_sum = aggregate(values, lit(0.0), lambda acc, value: acc + value)
    return try_divide(value_sum, array_size(values))


def array_std(values: Column, sample: bool = False) -> Column:
    """Return the population or sample standard deviation of an array without nulls."""
    # Shifting by the first element keeps the squares small and yields exactly 0 for a constant array.
    first = get(values, 0)
    sum_squares = aggregate(values, lit(0.0), lambda acc, x: acc + F.pow(x - first, 2))
    shifted_sum = aggregate(values, lit(0.0), lambda acc, x: acc + (x - first))
    size = array_size(values)
    dof = size - 1 if sample else size
    return when(dof > 0, sqrt(F.abs(sum_squares - F.pow(shifted_sum, 2) / size) / dof))
