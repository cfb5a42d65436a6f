"""Distributed quantiles and histograms for columns too large for a single task."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    percentile,
    sequence,
    spark_partition_id,
    when,
    zeroifnull,
)

from panelcast.session import create_local_df
from panelcast.sources.storage import materialize

# Rows a task buffers for each sort. With 60 columns, this takes about 60 MB.
_ROWS_PER_SORT = 125_000


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    weight: str | None = None,
    interpolate: bool = True,
) -> DataFrame:
    """Compute exact quantiles of ``value`` per group; ``quantiles`` maps output columns to probabilities.

    The built-in ``percentile`` collects a group's distinct values in one task, which suits integer
    counts but not continuous features. This function range-partitions the value counts instead, uses
    the partition sizes to locate the target ranks, and sorts only the partitions that contain one.

    Nulls are ignored, and groups with a null key or no values produce no row. ``weight`` names an
    optional frequency column. Quantiles are linearly interpolated unless ``interpolate`` is false,
    in which case each is the smallest value whose cumulative fraction of rows reaches the probability.
    """
    keys = list(keys)
    row_count = F.sum(weight) if weight else F.count("*")
    counts_df = (
        df.dropna(subset=[*keys, value])
        .groupBy(*keys, value)
        .agg(row_count.alias("_rows"))
    )
    partitioned_df = counts_df.repartitionByRange(*keys, value).withColumn(
        "_slice", spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "value-slices")

    def quantile_position(probability: float) -> Column:
        total = col("_total")
        return (
            probability * (total - 1)
            if interpolate
            else greatest(ceil(probability * total) - 1, lit(0))
        )

    positions = {
        name: quantile_position(probability) for name, probability in quantiles.items()
    }
    ranks = [round_fn(pos) for pos in positions.values() for round_fn in (floor, ceil)]

    def contains_rank(rank: Column) -> Column:
        return (col("_start") <= rank) & (rank < col("_start") + col("_rows"))

    group_window = Window.partitionBy(*keys)
    partition_sizes_df = partitioned_df.groupBy(*keys, "_slice").agg(
        F.sum("_rows").alias("_rows")
    )
    partition_sizes_df = partition_sizes_df.withColumns(
        {
            "_start": _preceding_row_count(group_window.orderBy("_slice")),
            "_total": F.sum("_rows").over(group_window),
        }
    )
    target_partitions_df = partition_sizes_df.filter(
        reduce(or_, map(contains_rank, ranks))
    ).drop("_rows")

    partition_window = Window.partitionBy(*keys, "_slice").orderBy(value)
    ranked_df = partitioned_df.join(target_partitions_df, [*keys, "_slice"]).withColumn(
        "_start", col("_start") + _preceding_row_count(partition_window)
    )

    def interpolate_at(pos: Column) -> Column:
        low, high = (
            F.max(when(contains_rank(rank), col(value)))
            for rank in (floor(pos), ceil(pos))
        )
        return low + F.max(pos - floor(pos)) * (high - low)

    return ranked_df.groupBy(keys).agg(
        *(interpolate_at(pos).alias(name) for name, pos in positions.items())
    )


def build_quantile_sketch(
    df: DataFrame, columns: Sequence[str], accuracy: int
) -> DataFrame:
    """Build a compact quantile sketch with a column ``position``, a double ``value`` and its ``count``.

    Each task sorts every column in chunks and keeps the middle value of each small bucket.
    Total counts, null counts, minima and maxima stay exact. The relative rank error is at most
    ``1 / accuracy`` because each chunk is compressed only once.
    """
    values_df = df.selectExpr(
        *(f"double(`{name}`) AS _value_{i}" for i, name in enumerate(columns))
    )
    return values_df.mapInArrow(
        partial(_sketch_batches, accuracy), "position long, value double, count long"
    )


def frequency_quantiles(value: Column | str, probabilities: Sequence[float]) -> Column:
    """Return an array of interpolated quantiles for a frequency table weighted by ``count``."""
    return percentile(value, list(probabilities), col("count"))


def drop_outliers(
    frequencies: DataFrame, value: str, iqr_multiplier: float = 1.0
) -> DataFrame:
    """Filter a frequency table to values strictly within ``iqr_multiplier`` IQRs of the Q1-Q3 range."""
    q1, q3 = (frequency_quantiles(value, [0.25, 0.75])[i] for i in (0, 1))
    lower_bound = frequencies.agg(q1 - iqr_multiplier * (q3 - q1)).scalar()
    upper_bound = frequencies.agg(q3 + iqr_multiplier * (q3 - q1)).scalar()
    return frequencies.filter((col(value) > lower_bound) & (col(value) < upper_bound))


@dataclass(frozen=True)
class Bins:
    """Bin specification for one series: ``count`` equal-width bins from ``low`` to ``high``."""

    series: str
    low: float
    high: float
    count: int


def histogram(
    frequencies: DataFrame, bins: Sequence[Bins], tolerance: float = 0.0
) -> DataFrame:
    """Build a histogram, including empty bins, from a table of ``series``, ``value`` and ``count``.

    Each bin includes its lower edge, and the last also includes its upper edge. Values within
    ``tolerance`` of an edge are treated as equal to it. Out-of-range values are ignored, and a
    zero-width range produces no rows.
    """
    ranges_df = create_local_df(
        frequencies.sparkSession,
        [astuple(bin_spec) for bin_spec in bins if bin_spec.high > bin_spec.low],
        "series string, low double, high double, bins int",
    )
    value, low, high, num_bins = map(col, ("value", "low", "high", "bins"))
    raw_index = floor((value - low + tolerance) * num_bins / (high - low))
    bin_index = greatest(least(raw_index, num_bins - 1), lit(0)).cast("int")
    bin_counts_df = (
        frequencies.join(broadcast(ranges_df), "series")
        .filter(value.between(low - tolerance, high + tolerance))
        .groupBy("series", bin_index.alias("bin"))
        .agg(F.sum("count").alias("row_count"))
    )
    all_bins_df = ranges_df.withColumn("bin", explode(sequence(lit(0), num_bins - 1)))
    return all_bins_df.join(bin_counts_df, ["series", "bin"], "left").select(
        "series",
        "bin",
        (low + (high - low) * col("bin") / num_bins).alias("lower_edge"),
        (low + (high - low) * (col("bin") + 1) / num_bins).alias("upper_edge"),
        zeroifnull("row_count").alias("row_count"),
    )


def _sketch_batches(
    accuracy: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in _buffer_batches(batches):
        for position, column in enumerate(chunk.columns):
            values, counts = _compress_sorted_values(
                np.sort(column.drop_null().to_numpy()), accuracy
            )
            values = pa.concat_arrays([pa.array(values), pa.nulls(1, pa.float64())])
            counts = np.append(counts, column.null_count)
            yield pa.record_batch(
                {
                    "position": np.full(len(counts), position),
                    "value": values,
                    "count": counts,
                }
            )


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _ROWS_PER_SORT:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _compress_sorted_values(
    sorted_values: np.ndarray, accuracy: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bucket sorted values and return the buckets' distinct middle values with their weights.

    The minimum and maximum each get their own bucket.
    """
    size = len(sorted_values)
    inner_boundaries = np.arange(1, size, 2 * (size // accuracy) + 1)
    boundaries = np.unique([0, max(size - 1, 0), size, *inner_boundaries.tolist()])
    values, first_indices = np.unique(
        sorted_values[(boundaries[:-1] + boundaries[1:]) // 2], return_index=True
    )
    return values, np.diff(boundaries[first_indices], append=size)


def _preceding_row_count(window) -> Column:
    return F.sum("_rows").over(window) - col("_rows")
