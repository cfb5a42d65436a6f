"""Compute all per-store history features in a single pass over the sorted panel.

Spark re-aggregates the entire frame of a sliding window for every row, and each additional ordering
needs another sort. Here the panel is partitioned and sorted once, and each task processes many stores
per batch. Results match the window operators in ``history`` and ``add_booking_gap``.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, weekday
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from panelcast import columns as names
from panelcast.columns import (
    RESERVATIONS,
    DATE,
    RESERVATION_DIFF,
    OPEN_USUALLY,
    STORE,
    STORE_DAY,
    VISITORS,
    WEEKDAY,
)
from panelcast.operators.panel import repartition_by_entity
from panelcast.settings import LAGS, RECENT_WEEKS, WINDOWS

STORE_FEATURES = (
    *names.WEEKDAY_FEATURES,
    *names.RECENT_WEEKDAY_FEATURES,
    *names.LAG_FEATURES,
    *names.RESERVATION_DIFF_FEATURES,
    *names.ROLLING_FEATURES,
)

_INTEGER_FEATURES = {
    *names.LAG_FEATURES,
    RESERVATION_DIFF,
    *names.rolling_columns(VISITORS, ["max", "min"]),
}


def add_store_features(
    panel: DataFrame,
    features: Sequence[str] = STORE_FEATURES,
    sized_by: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add the requested ``STORE_FEATURES`` to a dense panel with bookings and ``open_usually``.

    Other names in ``features`` are ignored. No shuffle is needed if the panel is already partitioned by
    store into ``tasks`` partitions.
    """
    feature_names = [name for name in STORE_FEATURES if name in features]
    new_fields = [
        StructField(name, LongType() if name in _INTEGER_FEATURES else DoubleType())
        for name in feature_names
    ]
    df = (
        panel.repartition(tasks, STORE)
        if tasks
        else repartition_by_entity(panel, sized_by=sized_by)
    )
    df = df.sortWithinPartitions(STORE_DAY)
    return df.mapInArrow(
        partial(_append_features, feature_names),
        StructType([*panel.schema, *new_fields]).toNullable(),
    )


def add_incremental_weekday_features(
    panel: DataFrame, prior_counts: DataFrame
) -> DataFrame:
    """Compute expanding-window weekday features for new panel rows.

    ``prior_counts`` holds the number of earlier ``days`` per store, weekday and visitor count. These counts
    sort ahead of each store's new rows, so no row has to carry its full history.
    """
    base_df = panel.drop(*names.WEEKDAY_FEATURES)
    counts = prior_counts.filter(col(STORE).isNotNull())
    counts = counts.selectExpr(
        STORE, VISITORS, f"{WEEKDAY} AS _weekday", "days AS _days"
    )
    combined = base_df.withColumn("_weekday", weekday(DATE)).unionByName(
        counts, allowMissingColumns=True
    )
    combined = repartition_by_entity(combined, sized_by=panel).sortWithinPartitions(
        *STORE_DAY, VISITORS
    )
    new_fields = [StructField(name, DoubleType()) for name in names.WEEKDAY_FEATURES]
    return combined.mapInArrow(
        _compute_incremental_features,
        StructType(
            [*combined.drop("_weekday", "_days").schema, *new_fields]
        ).toNullable(),
    )


def add_full_window_means(
    panel: DataFrame,
    means: Mapping[str, str],
    days: int,
    keep: Sequence[str],
    tasks: int | None = None,
) -> DataFrame:
    """Return the ``keep`` columns plus a trailing mean for each output-to-source entry in ``means``.

    Each mean is the source column's sum over the previous ``days`` rows, divided by ``days``. It is null
    until the store has a full window of earlier rows, or if every value in the window is null.
    """
    sorted_df = (
        panel.repartition(tasks, STORE) if tasks else repartition_by_entity(panel)
    ).sortWithinPartitions(STORE_DAY)
    schema = StructType(
        [
            *(panel.schema[name] for name in keep),
            *(StructField(name, DoubleType()) for name in means),
        ]
    )
    return sorted_df.mapInArrow(
        partial(_compute_window_means, means, days, list(keep)), schema.toNullable()
    )


def _compute_window_means(
    means: Mapping[str, str],
    days: int,
    keep: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def compute_window_sums(values: np.ndarray) -> np.ndarray:
        padded = np.concatenate([np.zeros(days, values.dtype), values])
        return sum(padded[start : start + len(values)] for start in range(days))

    for batch in _rebatch_by_store(batches):
        store_codes = _encode_store_ids(batch)
        mean_columns = {}
        is_partial_window = (
            np.arange(len(batch)) - store_codes.searchsorted(store_codes) < days
        )
        for name, source in means.items():
            values, is_null = batch[source], is_partial_window
            if values.null_count:
                is_null = is_partial_window | (
                    compute_window_sums(
                        values.is_valid().to_numpy(zero_copy_only=False)
                    )
                    == 0
                )
            mean_columns[name] = pa.array(
                compute_window_sums(values.fill_null(0).to_numpy()) / days,
                pa.float64(),
                mask=is_null,
            )
        yield pa.record_batch({name: batch[name] for name in keep} | mean_columns)


def _compute_incremental_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_store(batches):
        is_panel_row = batch["_days"].is_null().to_numpy(zero_copy_only=False)
        repeats = batch["_days"].fill_null(1).to_numpy()
        weekdays = batch["_weekday"].fill_null(7).to_numpy()
        visitors = batch[VISITORS].to_numpy(zero_copy_only=False).astype(float)
        weekly = _Series((8 * _encode_store_ids(batch) + weekdays).repeat(repeats))
        with np.errstate(invalid="ignore", divide="ignore"):
            statistics = weekly.expanding(visitors.repeat(repeats))
        output_batch = batch.filter(is_panel_row).drop_columns(["_weekday", "_days"])
        for name, statistic in zip(names.WEEKDAY_FEATURES, names.BASIC_STATISTICS):
            values = statistics[statistic][is_panel_row.repeat(repeats)]
            output_batch = output_batch.append_column(
                name, pa.array(values, mask=np.isnan(values))
            )
        yield output_batch


def _append_features(
    wanted: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_store(batches):
        for name, values in zip(wanted, _features(batch, wanted)):
            column = pa.array(values, mask=np.isnan(values))
            batch = batch.append_column(
                name,
                (
                    column.cast(pa.int64(), safe=False)
                    if name in _INTEGER_FEATURES
                    else column
                ),
            )
        yield batch


def _rebatch_by_store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign batch boundaries so that no store is split across batches."""
    buffer = []
    for batch in filter(len, batches):
        if last_store_start := _encode_store_ids(batch).argmax():
            yield pa.concat_batches([*buffer, batch[:last_store_start]])
            buffer = []
        buffer.append(batch[last_store_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def _encode_store_ids(days: pa.RecordBatch) -> np.ndarray:
    return days[STORE].dictionary_encode(null_encoding="encode").indices.to_numpy()


def _features(days: pa.RecordBatch, wanted: Sequence[str]) -> list[np.ndarray]:
    """Compute the requested features for a sorted batch of complete stores, using NaN for null."""
    visitors, reservations, is_open = (
        days[name].to_numpy(zero_copy_only=False).astype(float)
        for name in (VISITORS, RESERVATIONS, OPEN_USUALLY)
    )
    store_codes = _encode_store_ids(days)
    dates = days[DATE].to_numpy(zero_copy_only=False)
    daily = _Series(store_codes)
    weekly = _Series(7 * store_codes + dates.astype(int) % 7)
    reservation_diffs = daily.lag(reservations - visitors, 1)

    @cache
    def get_rolling_frames(measure: str, window_size: int) -> Frames:
        lagged = daily.lag(
            reservation_diffs if measure == RESERVATION_DIFF else visitors, 1
        )
        masked = np.where((is_open == 0) & (lagged == 0), np.nan, lagged)
        return daily.frames(masked, range(window_size))

    get_weekday_frames = cache(
        lambda: weekly.frames(visitors, range(1, RECENT_WEEKS + 1), sample=True)
    )
    get_expanding_stats = cache(lambda: weekly.expanding(visitors))
    builders = {
        RESERVATION_DIFF: lambda: reservation_diffs,
        f"{VISITORS}_last_month": partial(_last_month, daily, visitors, dates),
    }
    builders |= {
        f"{VISITORS}_lag_{lag}": partial(daily.lag, visitors, lag) for lag in LAGS
    }
    for name in names.ALL_STATISTICS:
        builders[f"{VISITORS}_dow_{name}"] = lambda name=name: get_expanding_stats()[
            name
        ]
        builders[f"{VISITORS}_dow_{name}_{RECENT_WEEKS}"] = lambda name=name: getattr(
            get_weekday_frames(), name
        )
        for key in (
            (measure, window_size)
            for measure in (VISITORS, RESERVATION_DIFF)
            for window_size in WINDOWS
        ):
            builders[f"{key[0]}_{name}_{key[1]}"] = lambda name=name, key=key: getattr(
                get_rolling_frames(*key), name
            )
    with np.errstate(invalid="ignore", divide="ignore"):
        return [builders[name]() for name in wanted]


def _last_month(daily: "_Series", values: np.ndarray, dates: np.ndarray) -> np.ndarray:
    months = dates.astype("datetime64[M]")
    month_start, prev_month_start = (
        month.astype(dates.dtype) for month in (months, months - 1)
    )
    lagged = daily.lag(
        values,
        np.maximum(month_start - prev_month_start, dates - month_start + 1).astype(int),
    )
    return np.where(np.isnan(lagged), daily.lag(values, 28), lagged)


class _Series:
    """Window operations over rows grouped by key, preserving input order within each group."""

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys, kind="stable")
        self._places = np.argsort(self._order)
        self._earlier_rows = self._places - keys[self._order].searchsorted(keys)

    def lag(self, values: np.ndarray, offset: int | np.ndarray) -> np.ndarray:
        lag_indices = self._order.take(self._places - offset, mode="clip")
        return np.where(self._earlier_rows >= offset, values.take(lag_indices), np.nan)

    def frames(self, values: np.ndarray, lags: range, sample: bool = False) -> "Frames":
        return Frames(
            np.array([self.lag(values, offset) for offset in reversed(lags)]), sample
        )

    def expanding(self, values: np.ndarray) -> dict[str, np.ndarray]:
        """Return the expanding mean, median and sample standard deviation per key, excluding the current row."""
        ordered = values[self._order]
        medians = np.full(len(values), np.nan)
        sums = np.zeros(len(values))
        moments = np.zeros((3, len(values)))
        for count in range(1, self._earlier_rows.max() + 1):
            indices = np.flatnonzero(self._earlier_rows == count)
            prev_indices = self._order[self._places[indices] - 1]
            sums[indices] = sums[prev_indices] + np.nan_to_num(values[prev_indices])
            moments[:, indices] = _welford_update(
                moments[:, prev_indices], values[prev_indices]
            )
            medians[indices] = _median(
                ordered[self._places[indices, None] - np.arange(1, count + 1)]
            )
        return {
            "mean": sums / moments[0],
            "median": medians,
            "std": _stddev(moments, sample=True),
        }


class Frames:
    """Column-wise statistics over a matrix in which each column is one row's window frame, oldest value first."""

    def __init__(self, values: np.ndarray, sample: bool):
        self._values, self._sample = values, sample

    @property
    def mean(self) -> np.ndarray:
        return np.nansum(self._values, axis=0) / (~np.isnan(self._values)).sum(axis=0)

    @property
    def median(self) -> np.ndarray:
        return _median(self._values.T)

    @property
    def std(self) -> np.ndarray:
        return _stddev(
            reduce(_welford_update, self._values, (0, 0.0, 0.0)), self._sample
        )

    @property
    def max(self) -> np.ndarray:
        return np.fmax.reduce(self._values)

    @property
    def min(self) -> np.ndarray:
        return np.fmin.reduce(self._values)


def _welford_update(moments: Sequence[np.ndarray], values: np.ndarray) -> tuple:
    """Apply Welford's update to (count, mean, M2), following Spark's operation order to match its rounding."""
    (count, mean, m2), is_valid = moments, ~np.isnan(values)
    count = count + is_valid
    delta = np.where(is_valid, values - mean, 0)
    delta_n = delta / np.maximum(count, 1)
    return count, mean + delta_n, m2 + delta * (delta - delta_n)


def _stddev(moments: Sequence[np.ndarray], sample: bool) -> np.ndarray:
    count, _, m2 = moments
    return np.where(count > sample, np.sqrt(m2 / (count - sample)), np.nan)


def _median(windows: np.ndarray) -> np.ndarray:
    ordered = np.sort(windows)
    count = (~np.isnan(windows)).sum(axis=1)
    row_indices = np.arange(len(windows))
    return (
        ordered[row_indices, (count - 1) // 2] + ordered[row_indices, count // 2]
    ) / 2
