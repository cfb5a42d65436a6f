"""Exact histograms, stored as maps from value to count.

Histograms are mergeable and visitor counts have low cardinality, so a histogram can replace a series
of any length when computing its mean, median and standard deviation.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    create_map,
    element_at,
    floor,
    lit,
    map_entries,
    map_from_arrays,
    map_from_entries,
    map_zip_with,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
)

HISTOGRAM_TYPE = "map<double, bigint>"


def build_histogram(values: Column) -> Column:
    """Build a histogram from a numeric array without nulls."""
    distinct = array_distinct(values)
    counts = transform(
        distinct,
        lambda value: array_size(values) - array_size(array_remove(values, value)),
    )
    return map_from_arrays(distinct, counts).cast(HISTOGRAM_TYPE)


def collect(value_col: str, count_col: str) -> Column:
    """Aggregate (value, count) rows into a histogram. Values must be distinct within each group."""
    return map_from_entries(
        collect_list(struct(col(value_col).cast("double"), count_col))
    )


def merge(left: Column, right: Column) -> Column:
    """Merge two histograms by summing their counts. A null histogram is treated as empty."""
    left, right = (
        coalesce(histogram, create_map().cast(HISTOGRAM_TYPE))
        for histogram in (left, right)
    )
    return map_zip_with(
        left, right, lambda _, n_left, n_right: zeroifnull(n_left) + zeroifnull(n_right)
    )


def histogram_statistics(histogram: Column) -> Column:
    """Return a struct of ``mean``, interpolated ``median`` and sample ``std``, each null where undefined."""

    def summarize(bins: Column) -> Column:
        def finalize(sums: Column) -> Column:
            middle_sum = _value_at_rank(bins, floor((sums.n - 1) / 2)) + _value_at_rank(
                bins, floor(sums.n / 2)
            )
            return struct(
                when(sums.n > 0, sums.mean).alias("mean"),
                (middle_sum / 2).alias("median"),
                when(sums.n > 1, sqrt(sums.squares / (sums.n - 1))).alias("std"),
            )

        initial = struct(*(lit(0.0).alias(name) for name in ("n", "mean", "squares")))
        return aggregate(bins, initial, _update_moments, finalize)

    # Bind the bins to a lambda argument so they are sorted once rather than on every reference.
    return element_at(
        transform(array(sort_array(map_entries(histogram))), summarize), 1
    )


def _update_moments(sums: Column, entry: Column) -> Column:
    """Update the count, mean and sum of squared deviations with a weighted value (West's algorithm)."""
    n = sums.n + entry.value
    delta = entry.key - sums.mean
    mean = sums.mean + delta * (entry.value / n)
    squares = sums.squares + delta * delta * sums.n * entry.value / n
    return struct(n.alias("n"), mean.alias("mean"), squares.alias("squares"))


def _value_at_rank(bins: Column, rank: Column) -> Column:
    """Return the value at a zero-based rank in the sorted series."""

    def accumulate_bin(acc: Column, entry: Column) -> Column:
        value = when(acc.seen <= rank, entry.key).otherwise(acc.value)
        return struct((acc.seen + entry.value).alias("seen"), value.alias("value"))

    initial = struct(
        lit(0).cast("long").alias("seen"), lit(None).cast("double").alias("value")
    )
    return aggregate(bins, initial, accumulate_bin, lambda acc: acc.value)
