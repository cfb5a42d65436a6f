"""Cleaned views of the input tables, shared by queries and jobs."""

import copy
from collections.abc import Mapping, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from panelcast.columns import (
    CITY,
    DATE,
    GENRE,
    OPEN_DATE,
    PARTY_SIZE,
    STORE,
    STORE_DAY,
    VISITORS,
)
from panelcast.functions.dates import DateRange
from panelcast.operators import (
    bookings,
    catalogue,
    clustering,
    lead_patterns,
    leads,
    outage,
)
from panelcast.operators.calendar import enrich_calendar, join_calendar
from panelcast.operators.joins import join_lookup
from panelcast.operators.panel import (
    build_date_spine,
    densify,
    densify_from,
    drop_warmup,
    get_entity_partition_count,
    last_date,
)
from panelcast.operators.reshape import stack
from panelcast.session import (
    copartitioned_joins_enabled,
    get_shuffle_conf,
    create_local_df,
)
from panelcast.settings import FESTIVALS, LEADS, NUM_MARKETS, MAX_LEAD, OUTAGE
from panelcast.sources.storage import exists, fingerprint, materialize
from panelcast.sources.submission import parse_requests
from panelcast.sources.tables import (
    FORECAST_INPUTS,
    PERIODS,
    PERIODS_SCHEMA,
    InputError,
    register_run_inputs,
    read_table,
    table_path,
)


class Inputs:
    """Views of the tables in one directory. Each is built lazily, so unused tables aren't read.

    The outage and festival periods come from, in order of precedence: the arguments, the ``periods``
    table, and the settings. Entries in ``tables`` override tables of the same name in the directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        outage: DateRange | None = None,
        festivals: Sequence[DateRange] | None = None,
        tables: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self._tables = dict(tables or {})
        periods_by_kind = _read_periods(spark, data_dir, self._tables.get(PERIODS))
        self.outage = outage or next(iter(periods_by_kind["outage"]), OUTAGE)
        self.festivals = (
            (periods_by_kind["festival"] or FESTIVALS)
            if festivals is None
            else festivals
        )

    def table(self, name: str) -> DataFrame:
        """Return an input table without any cleaning."""
        return (
            self._tables[name]
            if name in self._tables
            else read_table(self.spark, self.data_dir, name)
        )

    def periods(self) -> DataFrame:
        """Return the effective outage and festival periods in the ``periods`` table schema."""
        labelled_periods = [
            ("outage", self.outage),
            *(("festival", festival) for festival in self.festivals),
        ]
        return create_local_df(
            self.spark,
            [(kind, period.start, period.end) for kind, period in labelled_periods],
            PERIODS_SCHEMA,
        )

    def bind_run(self, run_dir: str) -> None:
        """Register the table fingerprints and periods in ``run_dir``, so the run can't resume with different inputs."""
        paths = {name: table_path(self.data_dir, name) for name in FORECAST_INPUTS}
        fingerprints = {
            name: fingerprint(self.spark, path)
            for name, path in paths.items()
            if exists(self.spark, path)
        }
        register_run_inputs(
            self.spark,
            {
                **fingerprints,
                PERIODS: [str(period) for period in (self.outage, *self.festivals)],
            },
            run_dir,
        )

    @cached_property
    def shuffle_settings(self) -> dict[str, str]:
        """Shuffle settings scaled to the size of the report and booking tables in ``data_dir``."""
        paths = [
            table_path(self.data_dir, name)
            for name in ("air_visit_data", "air_reserve", "hpg_reserve")
        ]
        sizes = [
            fingerprint(self.spark, path)[0]
            for path in paths
            if exists(self.spark, path)
        ]
        return get_shuffle_conf(self.spark, sum(sizes))

    def replacing(
        self, **overrides: DataFrame | DateRange | Mapping[str, str]
    ) -> "Inputs":
        """Return a shallow copy with the given views overridden, for example by materialized versions."""
        updated = copy.copy(self)
        vars(updated).update(overrides)
        return updated

    @cached_property
    def reports(self) -> DataFrame:
        """The daily reports, deduplicated by keeping the maximum visitor count per store-day."""
        return (
            self.table("air_visit_data")
            .groupBy(STORE_DAY)
            .agg(F.max(VISITORS).alias(VISITORS))
        )

    @cached_property
    def panel(self) -> DataFrame:
        """One row per reporting store and day, with missing days filled with 0."""
        return densify(self.table("air_visit_data"))

    @cached_property
    def primary(self) -> DataFrame:
        """The primary feed's bookings."""
        return bookings.standardize_bookings(self.table("air_reserve"), "air")

    @cached_property
    def secondary(self) -> DataFrame:
        """The secondary feed's bookings."""
        return bookings.standardize_bookings(self.table("hpg_reserve"), "hpg")

    @cached_property
    def links(self) -> DataFrame:
        """The ID mapping for stores present in both feeds."""
        return self.table("store_id_relation")

    @cached_property
    def net_bookings(self) -> DataFrame:
        """Both feeds' bookings by lead time, excluding the outage and cross-feed duplicates."""
        return leads.net_bookings(self.primary, self.secondary, self.links, self.outage)

    @cached_property
    def calendar(self) -> DataFrame:
        """The calendar with its holiday and festival features."""
        return enrich_calendar(self.table("date_info"), self.festivals)

    @cached_property
    def requests(self) -> DataFrame:
        """The store-days to forecast."""
        return parse_requests(self.table("sample_submission"))

    @cached_property
    def air_stores(self) -> DataFrame:
        """The primary catalogue, with genres mapped to canonical names."""
        stores = catalogue.standardize_stores(self.table("air_store_info"), "air")
        return catalogue.apply_name_mappings(stores, self.table("name_merges"), "genre")

    @cached_property
    def hpg_stores(self) -> DataFrame:
        """The secondary catalogue, with cities mapped to canonical names and unknown cities imputed."""
        stores = catalogue.standardize_stores(self.table("hpg_store_info"), "hpg")
        mapped_stores = catalogue.apply_name_mappings(
            stores, self.table("name_merges"), CITY
        )
        return catalogue.fill_city_from_nearest(mapped_stores)

    def panel_since(self, start_date: date, until: date = date.max) -> DataFrame:
        """Build the panel from ``start_date`` through ``until``, without generating rows outside that range."""
        reports = self.table("air_visit_data")
        store_starts = reports.groupBy(STORE).agg(
            greatest(F.min(DATE), lit(start_date)).alias(OPEN_DATE)
        )
        end_date = least(last_date(reports), lit(until))
        return densify_from(
            reports.filter(DateRange(start_date, until).contains(DATE)),
            store_starts,
            end_date,
        ).drop(OPEN_DATE)

    def rolling_bookings(self, window_days: int = 7) -> DataFrame:
        """Compute rolling mean bookings at every lead time per store-day, extending into the forecast period."""
        reports = self.table("air_visit_data")
        curves = leads.store_curves(self.net_bookings, self.links)
        date_spine = build_date_spine(reports, days_ahead=MAX_LEAD)
        num_partitions = get_entity_partition_count(self.spark, sized_by=reports)
        # The date spine is already partitioned by store, so only the booking curves need a shuffle.
        curves = (
            curves.repartition(num_partitions, STORE)
            if copartitioned_joins_enabled(self.spark)
            else curves
        )
        store_bookings = leads.add_store_curves(date_spine, curves, LEADS)
        return leads.add_rolling_curves(
            store_bookings, days=window_days, keep=STORE_DAY, tasks=num_partitions
        )

    def stores(self) -> DataFrame:
        """Union both cleaned catalogues, with a ``feed`` column identifying the source."""
        return stack({"air": self.air_stores, "hpg": self.hpg_stores}, "feed")

    def store_attributes(self) -> DataFrame:
        """Return each catalogued primary store's genre and city, using the panel's column names."""
        return self.air_stores.selectExpr(
            f"store_id AS {STORE}", f"genre AS {GENRE}", CITY
        )

    def store_cities(self) -> DataFrame:
        """Return each primary store's city as listed in the catalogue, for queries that don't need the genre."""
        stores = catalogue.standardize_stores(self.table("air_store_info"), "air")
        return stores.selectExpr(f"store_id AS {STORE}", CITY)

    def catalogued(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to stores in the primary catalogue."""
        return df.join(self.table("air_store_info"), STORE, "left_semi")

    def model_rows(self, panel: DataFrame) -> DataFrame:
        """Filter the panel to rows eligible for training: catalogued, in the calendar and past warm-up."""
        return self.catalogued(
            join_calendar(drop_warmup(panel), self.table("date_info"))
        )

    def future_days(self, stores: DataFrame, cutoff: Column | None = None) -> DataFrame:
        """Join ``stores`` to the forecast requests for calendar dates after ``cutoff`` (default: last report date)."""
        future_requests = self.requests.filter(
            col(DATE)
            > (last_date(self.table("air_visit_data")) if cutoff is None else cutoff)
        )
        return join_calendar(future_requests, self.table("date_info")).join(
            stores, STORE
        )

    def activity(self, distinct_reports: bool = False) -> DataFrame:
        """Union all three feeds into the columns ``source``, ``store_id``, ``visit_date`` and ``guests``."""
        reports = self.reports if distinct_reports else self.table("air_visit_data")
        booking_exprs = ["store_id", DATE, f"{PARTY_SIZE} AS guests"]
        feeds = {
            "air_visit_data": reports.toDF("store_id", DATE, "guests"),
            "air_reserve": self.primary.selectExpr(booking_exprs),
            "hpg_reserve": self.secondary.selectExpr(booking_exprs),
        }
        return stack(feeds, "source")

    def booking_history(self, count_duplicates: bool = False) -> DataFrame:
        """Return both feeds' daily bookings per primary store, materialized for reuse."""
        mapped_secondary = bookings.map_to_primary_ids(self.secondary, self.links)
        df = bookings.union_feeds(self.primary, mapped_secondary)
        if count_duplicates:
            df = bookings.deduplicate_bookings(df)
        return outage.booking_history(bookings.aggregate_store_days(df), self.outage)

    def imputed_leads(self, other_outages: Sequence[DateRange] = ()) -> DataFrame:
        """Estimate booked guests by lead time during the outage, also ignoring bookings in ``other_outages``."""
        estimates = outage.estimate_outage(
            self.booking_history(), outage=self.outage, other_outages=other_outages
        )
        weights = lead_patterns.compute_lead_weights(
            self.primary, [self.outage, *other_outages]
        )
        return lead_patterns.allocate_to_leads(
            materialize(estimates, "estimates"), weights
        )

    def with_imputed_bookings(self) -> "Inputs":
        """Return a copy that includes the imputed outage bookings in every booking feature."""
        imputed = materialize(
            lead_patterns.to_net_bookings(self.imputed_leads()), "imputed-bookings"
        )
        return self.replacing(net_bookings=self.net_bookings.unionByName(imputed))

    def markets(self, num_markets: int = NUM_MARKETS) -> DataFrame:
        """Cluster each feed's cities into markets, labelled by ``cluster_city``."""
        clusters = clustering.cluster_points(
            clustering.build_city_points(self.stores()), [num_markets]
        )
        return clustering.name_clusters(clusters).drop("k")

    def stores_by_market(self, markets: DataFrame) -> DataFrame:
        """Return both cleaned catalogues with each store's ``cluster_city``, or null if its city has no market."""
        return join_lookup(
            self.stores(), markets.select("feed", CITY, "cluster_city"), ["feed", CITY]
        )

    def with_markets_as_cities(
        self, air_stores: DataFrame, hpg_stores: DataFrame
    ) -> "Inputs":
        """Return a copy with each store's city replaced by its ``cluster_city``."""
        market = col("cluster_city")
        return self.replacing(
            air_stores=air_stores.withColumn(CITY, market).drop("feed"),
            hpg_stores=hpg_stores.withColumn(CITY, market).drop("feed"),
        )


def _read_periods(
    spark: SparkSession, data_dir: str, periods_df: DataFrame | None
) -> dict[str, list[DateRange]]:
    periods = {"outage": [], "festival": []}
    path = table_path(data_dir, PERIODS)
    if periods_df is None and exists(spark, path):
        periods_df = spark.read.schema(PERIODS_SCHEMA).parquet(path)
    rows = [] if periods_df is None else set(periods_df.collect())
    for kind, start, end in rows:
        if (
            kind not in periods
            or not (start and end and start <= end)
            or kind == "outage"
            and periods[kind]
        ):
            raise InputError(
                f"{path} may hold one outage and any festivals, each with its first and last date."
            )
        periods[kind].append(DateRange(start, end))
    return {
        kind: sorted(ranges, key=lambda period: period.start)
        for kind, ranges in periods.items()
    }
