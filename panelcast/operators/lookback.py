"""History features for a single forecast date, computed from its lookback window.

Forecasting repeatedly needs each feature for a single date. Instead of using window functions over
a panel, each store has one row with an array of recent daily values, newest first, with null for
missing days. Advancing one day prepends one value. Spark would interpret array lambdas element by
element, so each task vectorizes the work across a batch of stores. The features match the panel
operators' output on a panel that starts where the lookback does. With an unlimited lookback, window
features use eight weeks of daily values, and the remaining features use a histogram per weekday.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cache, cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    datediff,
    lit,
    map_from_entries,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
)

from panelcast import columns as names
from panelcast.columns import (
    RESERVATIONS,
    CITY,
    CITY_RESERVATIONS,
    CITY_VISITORS,
    DATE,
    OPEN_USUALLY,
    STORE,
    VISITORS,
)
from panelcast.functions.dates import DateRange, month_before
from panelcast.operators.joins import HotKeys, join_lookup
from panelcast.operators.store_history import Frames
from panelcast.operators.weekday_counts import SAME_WEEKDAY
from panelcast.settings import LAGS, OPEN_THRESHOLD, RECENT_WEEKS, WINDOWS
from panelcast.sources.monthly import filter_by_periods

# The features that a forecast recomputes by default, followed by all those it can recompute.
RECOMPUTED_FEATURES = (
    OPEN_USUALLY,
    *names.ROLLING_FEATURES,
    *names.LAG_FEATURES,
    *names.WEEKDAY_FEATURES,
    *names.RECENT_WEEKDAY_FEATURES,
    *names.CITY_LAG_FEATURES,
    *names.CITY_ROLLING_FEATURES,
)
RECOMPUTABLE_FEATURES = (
    *RECOMPUTED_FEATURES,
    *names.CITY_WEEKDAY_FEATURES,
    *names.RESERVATION_DIFF_FEATURES,
    *names.CITY_RESERVATION_DIFF_FEATURES,
)

_CITY_LEVEL_FEATURES = {
    *names.CITY_LAG_FEATURES,
    *names.CITY_ROLLING_FEATURES,
    *names.CITY_WEEKDAY_FEATURES,
    *names.CITY_RESERVATION_DIFF_FEATURES,
}

_MAX_MONTH_DAYS = 31

# The booking gap is lagged by one day, so it needs one extra day of history.
_FEATURE_LOOKBACK_DAYS = max(*WINDOWS, *LAGS, 7 * RECENT_WEEKS) + 1

# If a store has no value that far back, fall back to its city's mean from four weeks ago.
_FALLBACK_FEATURE = f"{CITY_VISITORS}_lag_28"
_FEATURES_WITH_FALLBACK = (f"{VISITORS}_lag_28", f"{VISITORS}_last_month")

# A task flushes its partial sums to the shuffle once it has buffered this many cities.
_MAX_BUFFERED_CITIES = 50_000


@dataclass(frozen=True)
class Lookback:
    """The lookback window for forecast features: a calendar ``"month"``, a number of days, or ``"all"``."""

    span: int | str = "month"

    def __post_init__(self) -> None:
        if self.span not in ("month", "all") and not (
            isinstance(self.span, int) and self.span > 0
        ):
            raise ValueError(
                f"The lookback must be 'month', 'all' or a number of days, not {self.span!r}."
            )

    @property
    def is_unlimited(self) -> bool:
        """Whether the lookback covers the full history."""
        return self.span == "all"

    @property
    def kept_days(self) -> int:
        """The length of the history arrays. Masking a window's oldest day depends on the weeks before it."""
        return {
            "month": _MAX_MONTH_DAYS,
            "all": _FEATURE_LOOKBACK_DAYS + 7 * RECENT_WEEKS,
        }.get(self.span, self.span)

    @property
    def flagged_days(self) -> int:
        """The number of days, counting back from today, with the four weeks of history an open flag needs."""
        return max(self.kept_days - 7 * RECENT_WEEKS, 0) + 1

    def days_before(self, day: date) -> DateRange:
        """Return the date range within the history arrays that the features for ``day`` may use."""
        if self.span == "month":
            return last_month_range(day)
        return DateRange(day - timedelta(self.kept_days), day - timedelta(1))


def recent(measure: str) -> str:
    """Return the name of the array column that holds a measure's recent daily values."""
    return f"recent_{measure}"


def get_required_measures(features: Iterable[str]) -> list[str]:
    """Return the measures that ``features`` depend on: visitors, plus bookings for booking gap features."""
    has_gaps = not {
        *names.RESERVATION_DIFF_FEATURES,
        *names.CITY_RESERVATION_DIFF_FEATURES,
    }.isdisjoint(features)
    return [VISITORS, RESERVATIONS, CITY_RESERVATIONS] if has_gaps else [VISITORS]


def last_month_range(day: date) -> DateRange:
    """Return the one-month lookback range that ends the day before ``day``."""
    return DateRange(month_before(day), day - timedelta(1))


def build_recent_history(
    panel: DataFrame,
    stores: DataFrame,
    day: date,
    measures: Sequence[str] = (VISITORS,),
    span: Lookback = Lookback(),
) -> DataFrame:
    """Build one row per store with its ``city`` and each measure's ``recent`` array as of ``day``.

    The result includes all ``stores``, with or without history, and any other store with a row in
    the lookback window, since those contribute to their city's mean.
    """
    lookback_df = filter_by_periods(panel, span.days_before(day))
    values = struct(
        *(col(measure).cast("double").alias(measure) for measure in measures)
    )
    entries = lookback_df.select(
        STORE, CITY, struct(datediff(lit(day), DATE), values).alias("entry")
    )
    by_age = (
        entries.unionByName(stores.select(STORE, CITY), allowMissingColumns=True)
        .groupBy(STORE, CITY)
        .agg(map_from_entries(collect_list("entry")).alias("by_age"))
    )
    ages_sql = f"sequence(1, {span.kept_days})"
    array_exprs = [
        f"transform({ages_sql}, age -> by_age[age].{measure}) AS {recent(measure)}"
        for measure in measures
    ]
    return by_age.selectExpr(STORE, CITY, *array_exprs)


def shift_recent_values(
    measure: str, value: Column, days: int = 1, span: Lookback = Lookback()
) -> Column:
    """Advance a measure's ``recent`` array by ``days``, prepending today's ``value`` and nulls for skipped days."""
    null_padding = [lit(None).cast("double")] * min(days - 1, span.kept_days)
    return F.slice(
        concat(F.array(*null_padding, value.cast("double")), recent(measure)),
        1,
        span.kept_days,
    )


class LookbackFeatures:
    """Adds the ``wanted`` features to the output of ``build_recent_history``.

    City features are computed once per city, from partial sums shuffled by city, and then joined to the stores.
    Pass ``city_count`` and ``hot_cities``, if known, so that the join does not have to compute them. With an
    unlimited ``span``, store weekday features require the ``same_weekday`` column, and city weekday features
    must come from ``CityWeekdayHistory`` instead.
    """

    def __init__(
        self,
        wanted: Iterable[str] = RECOMPUTED_FEATURES,
        city_count: int | None = None,
        hot_cities: HotKeys | None = None,
        span: Lookback = Lookback(),
    ):
        self._city_count = city_count
        self._hot_cities = hot_cities
        self._span = span
        self._wanted = list(dict.fromkeys(wanted))
        self._of_stores = [
            name for name in self._wanted if name not in _CITY_LEVEL_FEATURES
        ]
        self._of_cities = [
            name for name in self._wanted if name in _CITY_LEVEL_FEATURES
        ]
        if _FALLBACK_FEATURE not in self._wanted and not set(
            _FEATURES_WITH_FALLBACK
        ).isdisjoint(self._wanted):
            self._of_cities.append(_FALLBACK_FEATURE)

    def add(self, stores: DataFrame, day: date) -> DataFrame:
        """Add the features for ``day``. The history arrays in ``stores`` must be as of that day."""
        df = stores = stores.drop(*self._wanted)
        if self._of_stores:
            schema = StructType(
                [*stores.schema, *map(_feature_field, self._of_stores)]
            ).toNullable()
            df = stores.mapInArrow(
                partial(_append_store_features, self._of_stores, day, self._span),
                schema,
            )
        if self._of_cities:
            df = join_lookup(
                df,
                self._cities(stores, day),
                [CITY],
                "left",
                self._city_count,
                self._hot_cities,
            )
        fallback_exprs = {
            name: f"coalesce({name}, {_FALLBACK_FEATURE}) AS {name}"
            for name in _FEATURES_WITH_FALLBACK
        }
        return df.selectExpr(
            *(f"`{name}`" for name in stores.columns),
            *map(fallback_exprs.get, self._wanted, self._wanted),
        )

    def _cities(self, stores: DataFrame, day: date) -> DataFrame:
        with_gaps = CITY_RESERVATIONS in get_required_measures(self._of_cities)
        city_stores = stores.filter(col(CITY).isNotNull())
        city_stores = city_stores.select(
            CITY,
            *map(recent, [VISITORS, CITY_RESERVATIONS] if with_gaps else [VISITORS]),
        )
        city_field = stores.schema[CITY]
        sums_schema = StructType(
            [city_field, StructField("sums", ArrayType(DoubleType()))]
        )
        partial_sums = city_stores.mapInArrow(
            partial(_sum_by_city, day, self._span, with_gaps), sums_schema
        )
        compute_features = partial(
            _compute_city_features, self._of_cities, self._span, with_gaps
        )
        return partial_sums.repartition(CITY).mapInArrow(
            compute_features,
            StructType([city_field, *map(_feature_field, self._of_cities)]),
        )


class _StoreHistoryBatch:
    """Recent history for a batch of stores, as matrices of shape (days, stores) with the newest day first."""

    def __init__(self, stores: pa.RecordBatch, day: date, span: Lookback):
        self._stores = stores
        self._flagged = span.flagged_days
        self._length = _matrix_days(span)
        self._seen = (day - span.days_before(day).start).days
        self.visitors = self.of(VISITORS)

    def of(self, measure: str) -> np.ndarray:
        """Return a measure's values within the lookback window, with nulls as NaN."""
        return _to_padded_matrix(
            self._stores[recent(measure)], self._length, self._seen
        )

    @cached_property
    def has_row(self) -> np.ndarray:
        """Whether the store has a row today and on each earlier day."""
        return np.vstack(
            [np.ones((1, len(self._stores)), bool), ~np.isnan(self.visitors)]
        )

    @cached_property
    def is_open(self) -> np.ndarray:
        """The ``open_usually`` flag for today and each earlier day with four weeks of history in the lookback."""
        flags = np.full(self.has_row.shape, np.nan)
        flagged_days = self._flagged
        weekday_values = np.sort(
            np.stack(
                [
                    self.visitors[7 * week + 6 :][:flagged_days]
                    for week in range(RECENT_WEEKS)
                ],
                axis=2,
            )
        )
        median = (
            weekday_values[..., (RECENT_WEEKS - 1) // 2]
            + weekday_values[..., RECENT_WEEKS // 2]
        ) / 2
        flags[:flagged_days] = np.where(
            self.has_row[:flagged_days] & ~np.isnan(weekday_values[..., -1]),
            median > OPEN_THRESHOLD,
            np.nan,
        )
        return flags

    def without_closed_zeros(self, values: np.ndarray, flag_offset: int) -> np.ndarray:
        """Mask zeros as NaN where the store is usually closed the next day (offset 0) or the same day (offset 1)."""
        return np.where(
            (self.is_open[flag_offset:][: len(values)] == 0) & (values == 0),
            np.nan,
            values,
        )

    def gaps(self) -> np.ndarray:
        """Return each store's booking gap for today and for earlier days that have a row."""
        return np.where(
            self.has_row[:-1], self.of(RESERVATIONS) - self.visitors, np.nan
        )


def _append_store_features(
    wanted: Sequence[str], day: date, span: Lookback, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        yield _with_features(batch, wanted, _store_feature_builders(batch, day, span))


def _store_feature_builders(
    stores: pa.RecordBatch, day: date, span: Lookback
) -> dict[str, Callable[[], np.ndarray]]:
    history = _StoreHistoryBatch(stores, day, span)
    visitors = history.visitors
    get_gaps = cache(history.gaps)
    month_lag = visitors[(day - month_before(day)).days - 1]

    def get_weekday_values() -> np.ndarray:
        return (
            _expand_histograms(stores[SAME_WEEKDAY])
            if span.is_unlimited
            else visitors[6::7]
        )

    return {
        OPEN_USUALLY: lambda: history.is_open[0],
        f"{VISITORS}_last_month": lambda: np.where(
            np.isnan(month_lag), visitors[27], month_lag
        ),
        names.RESERVATION_DIFF: lambda: get_gaps()[0],
        **_lags(VISITORS, visitors),
        **_rolling_feature_builders(
            VISITORS, lambda: history.without_closed_zeros(visitors, flag_offset=0)
        ),
        **_rolling_feature_builders(
            names.RESERVATION_DIFF,
            lambda: history.without_closed_zeros(get_gaps()[1:], flag_offset=0),
        ),
        **_weekdays(names.WEEKDAY_FEATURES, get_weekday_values),
        **_weekdays(
            names.RECENT_WEEKDAY_FEATURES, lambda: visitors[6::7][:RECENT_WEEKS]
        ),
    }


def _sum_by_city(
    day: date, span: Lookback, with_gaps: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate visitors and active store counts per city and day.

    If ``with_gaps`` is set, also include counts of stores with a row and stores expected to open, and city bookings.
    """

    def compute_contributions(stores: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
        history = _StoreHistoryBatch(stores, day, span)
        masked_visitors = history.without_closed_zeros(history.visitors, flag_offset=1)
        metrics = [
            np.where(np.isnan(masked_visitors), 0, masked_visitors),
            ~np.isnan(masked_visitors),
        ]
        if with_gaps:
            expected_open = (
                history.has_row[:-1] & history.has_row[1:] & (history.is_open[:-1] != 0)
            )
            metrics += [
                history.has_row[:-1],
                expected_open,
                history.of(CITY_RESERVATIONS),
            ]
        return stores[CITY], np.array(metrics)

    for cities, sums in _merge_partial_sums(
        map(compute_contributions, filter(len, batches)),
        with_gaps,
        _MAX_BUFFERED_CITIES,
    ):
        rows = sums.reshape(-1, len(cities)).T
        offsets = np.arange(len(cities) + 1, dtype=np.int32) * rows.shape[1]
        yield pa.record_batch(
            {CITY: cities, "sums": pa.ListArray.from_arrays(offsets, rows.ravel())}
        )


def _compute_city_features(
    wanted: Sequence[str],
    span: Lookback,
    with_gaps: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def unpack_sums(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
        values = batch["sums"].flatten().to_numpy(zero_copy_only=False)
        return batch[CITY], values.reshape(
            len(batch), -1, _matrix_days(span)
        ).transpose(1, 2, 0)

    for cities, sums in _merge_partial_sums(
        map(unpack_sums, filter(len, batches)), with_gaps
    ):
        yield _with_features(
            pa.record_batch({CITY: cities}), wanted, _city_feature_builders(*sums)
        )


def _city_feature_builders(
    total_visitors: np.ndarray, active_count: np.ndarray, *gap_inputs: np.ndarray
) -> dict[str, Callable[[], np.ndarray]]:
    visitors = total_visitors / np.where(active_count > 0, active_count, np.nan)

    @cache
    def get_gaps() -> np.ndarray:
        """Return city booking gaps for today and earlier days with a row, masking 0 if no store is expected to open."""
        row_count, expected_open_count, bookings = gap_inputs
        return np.where(
            (expected_open_count > 0) | (row_count > 0) & (bookings != visitors),
            bookings - visitors,
            np.nan,
        )

    return {
        names.CITY_RESERVATION_DIFF: lambda: get_gaps()[0],
        **_lags(CITY_VISITORS, visitors),
        **_rolling_feature_builders(CITY_VISITORS, lambda: visitors),
        **_rolling_feature_builders(
            names.CITY_RESERVATION_DIFF, lambda: get_gaps()[1:]
        ),
        **_weekdays(names.CITY_WEEKDAY_FEATURES, lambda: visitors[6::7]),
    }


def _merge_partial_sums(
    partials: Iterable[tuple[pa.Array, np.ndarray]],
    with_gaps: bool,
    flush_threshold: float = np.inf,
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Merge partial sums by city (the last axis). Bookings are already city-level, so they use max, not sum."""

    def reduce_by_city(
        cities: pa.Array, sums: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        encoded = cities.dictionary_encode()
        city_codes = encoded.indices.to_numpy()
        order = np.argsort(city_codes, kind="stable")
        group_starts = city_codes[order].searchsorted(
            np.arange(len(encoded.dictionary))
        )
        sums = sums.take(order, axis=2)
        merged = np.add.reduceat(sums, group_starts, axis=2)
        if with_gaps:
            merged[-1] = np.fmax.reduceat(sums[-1], group_starts, axis=1)
        return encoded.dictionary, merged

    buffer = None
    for cities, sums in partials:
        if buffer:
            cities, sums = pa.concat_arrays([buffer[0], cities]), np.concatenate(
                [buffer[1], sums], axis=2
            )
        buffer = reduce_by_city(cities, sums)
        if len(buffer[0]) >= flush_threshold:
            yield buffer
            buffer = None
    if buffer:
        yield buffer


def _lags(measure: str, series: np.ndarray) -> dict[str, Callable[[], np.ndarray]]:
    return {
        f"{measure}_lag_{days}": partial(series.__getitem__, days - 1) for days in LAGS
    }


def _rolling_feature_builders(
    measure: str, get_series: Callable[[], np.ndarray]
) -> dict[str, Callable[[], np.ndarray]]:
    get_series = cache(get_series)
    return {
        f"{measure}_{statistic}_{days}": lambda statistic=statistic, days=days: getattr(
            Frames(get_series()[:days], sample=False), statistic
        )
        for statistic in names.ALL_STATISTICS
        for days in WINDOWS
    }


def _weekdays(
    features: Sequence[str], get_weekday_values: Callable[[], np.ndarray]
) -> dict[str, Callable[[], np.ndarray]]:
    get_frames = cache(lambda: Frames(get_weekday_values(), sample=True))
    feature_statistics = zip(features, names.BASIC_STATISTICS)
    return {
        feature: lambda statistic=statistic: getattr(get_frames(), statistic)
        for feature, statistic in feature_statistics
    }


def _with_features(
    batch: pa.RecordBatch,
    wanted: Sequence[str],
    builders: dict[str, Callable[[], np.ndarray]],
) -> pa.RecordBatch:
    with np.errstate(invalid="ignore", divide="ignore"):
        for name in wanted:
            values = builders[name]()
            column = pa.array(values, mask=np.isnan(values))
            batch = batch.append_column(
                name, column.cast(pa.int32()) if name == OPEN_USUALLY else column
            )
    return batch


def _feature_field(feature: str) -> StructField:
    return StructField(
        feature, IntegerType() if feature == OPEN_USUALLY else DoubleType()
    )


def _matrix_days(span: Lookback) -> int:
    return max(span.kept_days, _FEATURE_LOOKBACK_DAYS, _MAX_MONTH_DAYS)


def _to_padded_matrix(arrays: pa.ListArray, length: int, max_values: int) -> np.ndarray:
    """Convert the first ``max_values`` elements of each array to a matrix column, NaN-padded to ``length``."""
    sizes = arrays.value_lengths().fill_null(0).to_numpy()
    values = arrays.flatten().to_numpy(zero_copy_only=False)
    matrix = np.full((len(arrays), max(length, sizes.max())), np.nan)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    matrix[:, max_values:] = np.nan
    return np.ascontiguousarray(matrix[:, :length].T)


def _expand_histograms(histograms: pa.MapArray) -> np.ndarray:
    """Expand each histogram into a matrix column, repeating each value by its count."""
    values, counts = (
        array.to_numpy(zero_copy_only=False)
        for array in (histograms.keys, histograms.items)
    )
    offsets = np.concatenate([[0], counts.cumsum()])[histograms.offsets.to_numpy()]
    max_length = max(np.diff(offsets).max(), 1)
    return _to_padded_matrix(
        pa.LargeListArray.from_arrays(offsets, values.repeat(counts)),
        max_length,
        max_length,
    )
