"""Build and load the feature tables used for model training and forecasting."""

import threading
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from panelcast import columns as names
from panelcast.columns import (
    CITY,
    DATE,
    GENRE,
    OPEN_DATE,
    STORE,
    STORE_DAY,
    VISITORS,
    WEEKDAY,
)
from panelcast.functions.dates import DateRange
from panelcast.operators import groups, history, leads, opening
from panelcast.operators.calendar import join_calendar
from panelcast.operators.joins import HotKeys, join_lookup
from panelcast.operators.panel import (
    repartition_by_entity,
    drop_warmup,
    get_entity_partition_count,
)
from panelcast.operators.splits import Fold, Timeline
from panelcast.operators.store_history import add_store_features
from panelcast.plans.inputs import Inputs
from panelcast.session import (
    COPARTITIONED_JOIN_CONF,
    NUMERIC_BATCH_CONF,
    copartitioned_joins_enabled,
    run_concurrently,
    sql_settings,
)
from panelcast.settings import LEADS
from panelcast.sources.monthly import filter_by_periods, write_by_month
from panelcast.sources.releases import ReleaseStore
from panelcast.sources.storage import (
    fingerprint,
    is_complete,
    materialize,
    new_scratch_dir,
    write_table,
)

_MONTH_PARTITIONED_TABLES = ("panel", "training")


class FeatureTables:
    """Reader for the feature job's output tables and their train/holdout split.

    If the directory contains releases, all reads are pinned to the release that was current at initialisation.
    """

    def __init__(self, spark: SparkSession, feature_dir: str):
        self.spark = spark
        self.folder = feature_dir
        self._release = ReleaseStore(spark, feature_dir).current()

    def table(self, name: str) -> DataFrame:
        """Read a feature table by name."""
        return (
            self._release.table(name)
            if self._release
            else self.spark.read.parquet(f"{self.folder}/{name}")
        )

    def fingerprint(self) -> list:
        """Return a fingerprint for detecting changes to the training table."""
        return (
            [self._release.path("")]
            if self._release
            else fingerprint(self.spark, f"{self.folder}/training")
        )

    def tables(self, *table_names: str) -> list[DataFrame]:
        """Load or build several tables concurrently."""
        return run_concurrently(
            self.spark, [partial(self.table, name) for name in table_names]
        )

    @cached_property
    def training(self) -> DataFrame:
        """One row per historical store-day with visitors and features. Partitioned by month, like the panel."""
        return self.table("training")

    @cached_property
    def future(self) -> DataFrame:
        """One row per store-day to forecast, with the features available at each lead time."""
        return self.table("future")

    @cached_property
    def panel(self) -> DataFrame:
        """The full visit panel, including the warm-up period, with city, genre and ``open_usually``."""
        return self.table("panel")

    @cached_property
    def timeline(self) -> Timeline:
        """The dates of the training table."""
        return Timeline(dict(sorted(self.table("dates").collect())))

    @property
    def train_dates(self) -> Timeline:
        """The dates in the training split."""
        return self.timeline.split()[0]

    @property
    def holdout_dates(self) -> Timeline:
        """The most recent dates, held out for evaluation."""
        return self.timeline.split()[1]

    def train_rows(self) -> DataFrame:
        """Return the training table's rows before the holdout period."""
        return self.train_dates.rows_of(self.training)

    def holdout_rows(self) -> DataFrame:
        """Return the training table's rows in the holdout period."""
        return self.holdout_dates.rows_of(self.training)

    def holdout_targets(self) -> DataFrame:
        """Return the holdout rows with bookings at every lead time, so they can be forecast like future rows."""
        return _add_lead_curves(
            self.holdout_rows(), self.table("store_curves"), self.table("city_curves")
        )

    def booked_panel(self) -> DataFrame:
        """Join daily store and city bookings to the panel, so booking gaps can be recomputed."""
        df = leads.add_store_curves(self.panel, self.table("store_bookings"))
        return join_lookup(
            df,
            self.table("city_days").select(CITY, DATE, names.CITY_RESERVATIONS),
            [CITY, DATE],
        )

    def with_split(self, df: DataFrame) -> DataFrame:
        """Add a ``split`` column labelling each training row as ``train`` or ``holdout``."""
        split = when(self.holdout_dates.covers(), "holdout").otherwise("train")
        return df.withColumn("split", split)

    def training_rows(self) -> DataFrame:
        """Return the training table for callers that scan it only once."""
        return self.training

    def store_curves(self, date_ranges: Sequence[DateRange] | None = None) -> DataFrame:
        """Return each primary store's bookings at every lead time, optionally filtered to ``date_ranges``."""
        return leads.store_curves(self._net_bookings(date_ranges), self._links())

    def city_means(self, date_ranges: Sequence[DateRange] | None = None) -> DataFrame:
        """Return each city's mean bookings, one row per lead time, optionally filtered to ``date_ranges``."""
        store_days, stores = self.tables("booked_days", "stores")
        store_days = (
            store_days
            if date_ranges is None
            else filter_by_periods(store_days, *date_ranges)
        )
        return leads.city_means(self._net_bookings(date_ranges), store_days, stores)

    def past_targets(self, folds: Sequence[Fold]) -> DataFrame:
        """Materialize the folds' test rows with bookings at every lead time, for backtesting."""
        test_ranges = [fold.test for fold in folds]
        curves = self.store_curves(test_ranges), leads.build_city_curves(
            self.city_means(test_ranges)
        )
        return materialize(
            _add_lead_curves(filter_by_periods(self.training, *test_ranges), *curves),
            "targets",
        )

    def at_random_leads(self, df: DataFrame) -> DataFrame:
        """Add the bookings known at a randomly sampled lead time per row. ``df`` must have a city column."""
        means = materialize(self.city_means(), "city-means")
        return leads.add_bookings_at_random_lead(
            df, self._net_bookings(), self._links(), means
        )

    def _net_bookings(
        self, date_ranges: Sequence[DateRange] | None = None
    ) -> DataFrame:
        return (
            self._all_net_bookings()
            if date_ranges is None
            else filter_by_periods(self._all_net_bookings(), *date_ranges)
        )

    def _all_net_bookings(self) -> DataFrame:
        return self.table("net_bookings")

    def _links(self) -> DataFrame:
        return self.table("links")


class LazyFeatureTables(FeatureTables):
    """Feature tables that are computed from the inputs and written on first access.

    Narrow tables are built first: the panel, daily bookings, and daily city and genre aggregates. The
    wide training table is then built in a single pass, with one shuffle by store for all history features.
    Only ``features`` are computed, and full booking curves only from the start of the holdout. With
    ``resume``, tables already complete in ``feature_dir`` are reused. With ``until``, the training table ends
    on that date. The remaining rows are unaffected, as the narrow tables still cover all dates.
    """

    def __init__(
        self,
        inputs: Inputs,
        features: Sequence[str] = tuple(names.FEATURES),
        feature_dir: str | None = None,
        resume: bool = False,
        until: date | None = None,
    ):
        super().__init__(
            inputs.spark, feature_dir or new_scratch_dir(inputs.spark, "features")
        )
        self._inputs = inputs
        self._features = [
            name for name in dict.fromkeys(features) if name in names.FEATURES
        ]
        self._with_means = not set(names.BOOKING_MEANS).isdisjoint(features)
        self._hot = {
            group_col: HotKeys(
                inputs.store_attributes(), [group_col], spread_by=[STORE]
            )
            for group_col in (CITY, GENRE)
        }
        self._resume, self._until = resume, until
        self._built: dict[str, DataFrame] = {}
        self._locks = defaultdict(threading.Lock)
        self._recipes = {
            "panel": lambda: self._with_status(inputs.panel),
            "dates": self._dates,
            "stores": lambda: inputs.stores().select("feed", "store_id", CITY),
            "links": lambda: inputs.links,
            "net_bookings": self._counted_bookings,
            # Day-ahead bookings: per feed and store, then combined across feeds per primary store.
            "booked_days": lambda: leads.aggregate_day_ahead_bookings(
                inputs.net_bookings
            ),
            "store_bookings": lambda: leads.store_curves(
                self.table("booked_days"), inputs.links, [1]
            ),
            # Bookings at every lead time, for holdout and future dates.
            "store_curves": lambda: self.store_curves(self._forecast_dates()),
            "city_curves": lambda: leads.build_city_curves(
                self.city_means(self._forecast_dates())
            ),
            # Daily time series by city and genre.
            "group_totals": lambda: groups.aggregate_daily_totals(
                self.panel.filter("catalogued"), [CITY, GENRE]
            ),
            "city_encoding": lambda: self._encoding(CITY),
            "genre_encoding": lambda: self._encoding(GENRE),
            "city_days": self._city_days,
            "training": self.training_rows,
            "future": self.future_rows,
        }
        if self._with_means:
            self._recipes["store_means"] = self._store_means
            self._recipes["all_city_curves"] = lambda: leads.build_city_curves(
                self.city_means()
            )

    def table(self, name: str) -> DataFrame:
        """Return a table, building it on first access. It is written only once, even under concurrent calls."""
        with self._locks[name]:
            if name not in self._built:
                with sql_settings(
                    self.spark,
                    NUMERIC_BATCH_CONF
                    | COPARTITIONED_JOIN_CONF
                    | self._inputs.shuffle_settings,
                ):
                    self._built[name] = self._write(name)
            return self._built[name]

    def write_all(self) -> FeatureTables:
        """Write all tables required by the model jobs."""
        self.tables("training", "future", "dates", "net_bookings", "links")
        return FeatureTables(self.spark, self.folder)

    def training_rows(self) -> DataFrame:
        """Build the training table without writing it, for callers that scan it only once."""
        _, city_days, genre_encoding = self.tables(
            "store_bookings", "city_days", "genre_encoding"
        )
        df = self._add_calendar(drop_warmup(self._store_days()))
        df = self._join_days(
            self._join_days(df, genre_encoding, GENRE), city_days, CITY
        )
        df = df.fillna(0.0, [names.CITY_RESERVATIONS]).withColumn(
            "opened_recently", opening.opened_recently()
        )
        return self._add_means(
            df.selectExpr(*STORE_DAY, VISITORS, GENRE, CITY, WEEKDAY, *self._features)
        )

    def future_rows(self) -> DataFrame:
        """Build the future table without writing it."""
        _, city_days, genre_encoding, *curves = self.tables(
            "store_bookings",
            "city_days",
            "genre_encoding",
            "store_curves",
            "city_curves",
        )
        df = self._add_calendar(self._requested_days()).join(
            self._openings(), STORE, "left"
        )
        df = self._add_unbookable(
            df.withColumn("opened_recently", opening.opened_recently()).drop(OPEN_DATE)
        )

        city_weekday_stats = city_days.select(CITY, DATE, *names.CITY_WEEKDAY_FEATURES)
        weekday_stats = self._join_days(
            self._final_weekdays(), city_weekday_stats, CITY
        ).drop(CITY, DATE)
        df = df.join(weekday_stats, [STORE, WEEKDAY], "left")

        totals = self.table("group_totals")
        for group_col, daily_encodings in [(CITY, city_days), (GENRE, genre_encoding)]:
            encoding_col = names.ENCODINGS[group_col]
            df = groups.add_latest_encoding(
                df,
                daily_encodings,
                totals,
                group_col,
                encoding_col,
                self._hot[group_col],
            )
        return self._add_means(_add_lead_curves(df, *curves, self._hot[CITY]))

    def booking_gaps(self) -> DataFrame:
        """Return the panel with recent booking shortfalls at store and city level."""
        store_bookings, city_days = self.tables("store_bookings", "city_days")
        df = leads.add_booking_gap(
            repartition_by_entity(
                leads.add_store_curves(self.panel, store_bookings), sized_by=self.panel
            )
        )
        return self._join_days(df, city_days, CITY)

    def encodings(self) -> DataFrame:
        """Return the panel rows of catalogued stores with their city and genre target encodings."""
        city_encoding, genre_encoding = self.tables("city_encoding", "genre_encoding")
        df = self._join_days(self.panel.filter("catalogued"), city_encoding, CITY)
        return self._join_days(df, genre_encoding, GENRE)

    def city_bookings(self) -> DataFrame:
        """Return each city's mean bookings as known one day ahead."""
        return self._city_bookings(self.tables("booked_days", "stores")[0])

    def in_bounded_tasks(
        self, build_df: Callable[[], DataFrame], name: str
    ) -> DataFrame:
        """Build a derived DataFrame, materializing it if it needs more shuffle partitions than the session default."""
        with sql_settings(self.spark, self._inputs.shuffle_settings):
            return (
                materialize(build_df(), name)
                if self._inputs.shuffle_settings
                else build_df()
            )

    def _write(self, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        if self._resume and is_complete(self.spark, path):
            return super().table(name)
        return (write_by_month if name in _MONTH_PARTITIONED_TABLES else write_table)(
            self._recipes[name](), path
        )

    def _dates(self) -> DataFrame:
        # The panel already has a catalogued flag, so no join with the catalogue is needed.
        store_days = join_calendar(
            drop_warmup(self.panel.filter("catalogued")),
            self._inputs.table("date_info"),
        )
        return store_days.groupBy(DATE).count()

    def _city_bookings(self, store_days: DataFrame) -> DataFrame:
        means = leads.city_means(store_days, None, self.table("stores"), max_lead=1)
        return means.selectExpr(
            CITY, DATE, f"total_mean AS {names.CITY_RESERVATIONS}_1"
        )

    def _all_net_bookings(self) -> DataFrame:
        return self._counted_bookings()

    def _counted_bookings(self) -> DataFrame:
        # Block on this table so that two threads don't both run the cross-feed deduplication.
        self.table("booked_days")
        return self._inputs.net_bookings

    def _links(self) -> DataFrame:
        return self._inputs.links

    def _forecast_dates(self) -> list[DateRange] | None:
        return [
            DateRange(start_date, date.max)
            for start_date in self.holdout_dates.dates[:1]
        ] or None

    def _with_status(self, panel: DataFrame) -> DataFrame:
        stores = self._inputs.store_attributes().withColumn("catalogued", lit(True))
        return (
            opening.add_open_usually(panel)
            .join(stores, STORE, "left")
            .fillna(False, ["catalogued"])
        )

    def _store_days(self) -> DataFrame:
        panel, store_bookings = self.panel.filter("catalogued"), self.table(
            "store_bookings"
        )
        if self._until:
            # Spark can't push this filter below the history pass. Filtering early is safe, as it never looks ahead.
            panel, store_bookings = (
                df.filter(col(DATE) <= self._until) for df in (panel, store_bookings)
            )
        return self._add_history(panel, store_bookings)

    def _add_history(
        self,
        panel: DataFrame,
        store_bookings: DataFrame,
        sized_by: DataFrame | None = None,
    ) -> DataFrame:
        """Add each store's bookings and any store history features not already in ``panel``."""
        num_partitions = get_entity_partition_count(
            self.spark, sized_by=panel if sized_by is None else sized_by
        )
        booked_dates = self._booked_dates()
        if copartitioned_joins_enabled(self.spark):
            # Co-partition by store so both joins and the features share one shuffle and one sort of the panel.
            panel, store_bookings, booked_dates = (
                df.repartition(num_partitions, STORE)
                for df in (panel, store_bookings, booked_dates)
            )
        df = leads.add_unbookable_flag(
            leads.add_store_curves(panel, store_bookings),
            booked_dates,
            self._inputs.outage,
        )
        return add_store_features(
            df,
            [name for name in self._features if name not in panel.columns],
            tasks=num_partitions,
        )

    def _booked_dates(self) -> DataFrame:
        return self.table("store_bookings")

    def _add_unbookable(self, df: DataFrame) -> DataFrame:
        return leads.add_unbookable_flag(df, self._booked_dates(), self._inputs.outage)

    def _requested_days(self) -> DataFrame:
        return self._inputs.future_days(self._inputs.store_attributes())

    def _openings(self) -> DataFrame:
        return self.panel.filter(col(DATE) == col(OPEN_DATE)).select(STORE, OPEN_DATE)

    def _final_weekdays(self) -> DataFrame:
        return history.final_weekday_statistics(
            self.panel.filter("catalogued"), keep=[CITY]
        )

    def _encoding(self, group_col: str) -> DataFrame:
        return groups.encode_target(
            self.table("group_totals"), group_col, names.ENCODINGS[group_col]
        )

    def _city_days(self) -> DataFrame:
        totals, city_encoding, *_ = self.tables(
            "group_totals", "city_encoding", "booked_days", "stores"
        )
        city_features = groups.add_city_booking_gap(
            groups.build_city_features(totals), self.city_bookings()
        )
        return city_features.drop("expected_open").join(city_encoding, [CITY, DATE])

    def _join_days(
        self, df: DataFrame, group_days: DataFrame, group_col: str
    ) -> DataFrame:
        return join_lookup(
            df,
            group_days,
            [group_col, DATE],
            hot=self._hot[group_col],
            hashed=self._has_bounded_tasks(),
        )

    def _has_bounded_tasks(self) -> bool:
        """Return whether the input-sized shuffle settings are active, so each lookup partition fits in memory."""
        return all(
            self.spark.conf.get(key, None) is not None
            for key in self._inputs.shuffle_settings
        )

    def _store_means(self) -> DataFrame:
        self._all_net_bookings()
        return self._inputs.rolling_bookings()

    def _add_means(self, df: DataFrame) -> DataFrame:
        if not self._with_means:
            return df
        means = self.tables("store_means", "all_city_curves")
        return leads.add_booking_means(
            df, *means, self._hot[CITY], self._has_bounded_tasks()
        )

    def _add_calendar(self, df: DataFrame) -> DataFrame:
        return join_calendar(
            df, self._inputs.calendar, [WEEKDAY, *names.CALENDAR_FEATURES]
        )


def load_or_build_features(
    spark: SparkSession,
    data_dir: str,
    feature_dir: str | None,
    features: Sequence[str] = names.MODEL_INPUTS,
    until: date | None = None,
) -> FeatureTables:
    """Load the feature job's tables from ``feature_dir``, or build them lazily if it is not given.

    ``until`` is the last date whose training rows the caller will read.
    """
    if feature_dir:
        return FeatureTables(spark, feature_dir)
    return LazyFeatureTables(Inputs(spark, data_dir), features, until=until)


def _add_lead_curves(
    df: DataFrame,
    store_curves: DataFrame,
    city_curves: DataFrame,
    hot: HotKeys | None = None,
) -> DataFrame:
    return leads.add_city_curves(
        leads.add_store_curves(df, store_curves, LEADS), city_curves, LEADS, hot
    )
