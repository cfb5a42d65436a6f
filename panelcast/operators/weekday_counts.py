"""Expanding-window weekday statistics from running counts, for incremental jobs that must avoid a full scan."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    expr,
    lit,
    median,
    stddev_samp,
    when,
)

from panelcast import columns as names
from panelcast.columns import (
    CITY,
    CITY_VISITORS,
    DATE,
    OPEN_USUALLY,
    STORE,
    VISITORS,
    WEEKDAY,
)
from panelcast.functions import histograms
from panelcast.operators.opening import add_open_usually
from panelcast.operators.store_history import add_incremental_weekday_features
from panelcast.sources.storage import materialize, new_scratch_dir, write_table

SAME_WEEKDAY = "same_weekday"
TRADING_VISITORS = "trading_visitors"

_COUNT_KEY = [STORE, WEEKDAY, VISITORS]


def count_days(panel: DataFrame) -> DataFrame:
    """Count ``days`` per store, weekday and visitor count."""
    return update_day_counts(_to_count_rows(panel, 1))


def update_day_counts(
    counts: DataFrame,
    added: Sequence[DataFrame] = (),
    removed: Sequence[DataFrame] = (),
) -> DataFrame:
    """Incrementally update a ``count_days`` result with added and removed panel rows."""
    deltas = [
        *(_to_count_rows(df, 1) for df in added),
        *(_to_count_rows(df, -1) for df in removed),
    ]
    combined = reduce(DataFrame.unionByName, deltas, counts)
    return (
        combined.groupBy(_COUNT_KEY).agg(F.sum("days").alias("days")).filter("days > 0")
    )


def update_weekday_statistics(panel: DataFrame, prior_counts: DataFrame) -> DataFrame:
    """Compute expanding-window weekday features for new panel rows, given the counts for all earlier days."""
    return add_incremental_weekday_features(panel, prior_counts)


def trading_visitors(visitors_col: str = VISITORS) -> Column:
    """Return the visitor count used in city means: null if the store is usually closed and had no visitors."""
    is_open = (col(visitors_col) != 0) | ~col(OPEN_USUALLY).eqNullSafe(0)
    return when(is_open, col(visitors_col)).alias(TRADING_VISITORS)


class StoreWeekdayHistory:
    """Per-store visitor histograms before ``day``, partitioned by weekday so each forecast day reads one partition."""

    def __init__(self, panel: DataFrame, stores: DataFrame, day: date):
        histogram_df = _build_histograms(
            count_days(panel.filter(col(DATE) < day))
        ).join(stores.select(STORE, CITY), STORE)
        stored_df = write_table(
            histogram_df,
            new_scratch_dir(panel.sparkSession, "weekdays"),
            partition_by=[WEEKDAY],
        )
        self._latest = {
            weekday: stored_df.filter(col(WEEKDAY) == weekday) for weekday in range(7)
        }

    def add_to(self, stores: DataFrame, day: date) -> DataFrame:
        """Add ``same_weekday``, each store's running visitor histogram for the weekday of ``day``."""
        latest = self._latest[day.weekday()].selectExpr(
            f"{STORE} AS _store", f"{CITY} AS _city", SAME_WEEKDAY
        )
        return stores.join(
            latest, expr(f"{STORE} = _store AND {CITY} <=> _city"), "left"
        ).drop("_store", "_city")

    @staticmethod
    def counting(value: Column) -> Column:
        """Merge ``value`` into the ``same_weekday`` histogram, ignoring nulls."""
        day_histogram = histograms.build_histogram(array_compact(array(value)))
        return histograms.merge(col(SAME_WEEKDAY), day_histogram).alias(SAME_WEEKDAY)

    def add_day(self, day: date, stores: DataFrame) -> None:
        """Replace this weekday's state with ``stores``, which must be materialized with the ``counting`` column."""
        self._latest[day.weekday()] = stores


class CityWeekdayHistory:
    """Daily mean visitors per city before ``day``, extended one forecast day at a time."""

    def __init__(self, panel: DataFrame, day: date):
        panel = panel.filter((col(DATE) < day) & col(CITY).isNotNull())
        panel = panel if OPEN_USUALLY in panel.columns else add_open_usually(panel)
        means = panel.groupBy(CITY, DATE).agg(
            avg(trading_visitors()).alias(CITY_VISITORS)
        )
        self._history = materialize(
            means.select(CITY, F.weekday(DATE).alias(WEEKDAY), CITY_VISITORS),
            "city-means",
        )
        self._added: dict[date, DataFrame] = {}

    def add_day(self, day: date, stores: DataFrame) -> None:
        """Record each city's mean ``trading_visitors`` for ``day``."""
        self._added[day] = stores.groupBy(CITY).agg(
            avg(TRADING_VISITORS).alias(CITY_VISITORS)
        )

    def features(self, day: date) -> DataFrame:
        """Return per-city statistics over all recorded days with the same weekday as ``day``."""
        added_means = [
            means
            for added_day, means in self._added.items()
            if added_day.weekday() == day.weekday()
        ]
        means = reduce(
            DataFrame.union,
            added_means,
            self._history.filter(col(WEEKDAY) == day.weekday()).drop(WEEKDAY),
        )
        aggregations = zip(names.CITY_WEEKDAY_FEATURES, (avg, median, stddev_samp))
        return means.groupBy(CITY).agg(
            *(agg_func(CITY_VISITORS).alias(name) for name, agg_func in aggregations)
        )


def _to_count_rows(panel: DataFrame, weight: int) -> DataFrame:
    return panel.select(
        STORE,
        F.weekday(DATE).alias(WEEKDAY),
        VISITORS,
        lit(weight).cast("long").alias("days"),
    )


def _build_histograms(counts: DataFrame) -> DataFrame:
    return counts.groupBy(STORE, WEEKDAY).agg(
        histograms.collect(VISITORS, "days").alias(SAME_WEEKDAY)
    )
