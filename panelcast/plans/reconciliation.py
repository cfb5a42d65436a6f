"""Reconciliation of visitors with bookings: the store-day table and the reports derived from it."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    median,
    percentile,
    struct,
    try_divide,
    weekday,
    when,
)

from panelcast.columns import (
    CITY,
    DATE,
    GENRE,
    HOLIDAY,
    OPEN_DATE,
    STORE,
    STORE_DAY,
    VISITORS,
    WEEKDAY,
)
from panelcast.functions.dates import DateRange, in_any_range
from panelcast.functions.statistics import correlation, total
from panelcast.operators import bookings
from panelcast.operators.calendar import join_calendar
from panelcast.operators.outage import estimate_outage
from panelcast.operators.reconciliation import RECONCILED_COLUMNS, reconcile
from panelcast.operators.reshape import (
    ALL,
    GROUP_KEY,
    explode_by_dimension,
    explode_by_period,
    add_overall_group,
)
from panelcast.plans.inputs import Inputs
from panelcast.session import create_local_df
from panelcast.sources.storage import resolve_output_dir, write_table

__all__ = [
    "booking_reconciliation",
    "booking_visit_correlation",
    "overbooking_rates",
    "overbooking_calendar_profile",
    "walk_in_report",
    "never_booked_stores",
]

# Many stores joined in July 2016, just before the outage.
PERIODS_BEFORE_OUTAGE = {
    "june": DateRange(date(2016, 6, 1), date(2016, 6, 30)),
    "july": DateRange(date(2016, 7, 1), date(2016, 7, 25)),
}


def booking_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile visitors with both feeds' bookings for each catalogued store-day, imputing the outage.

    Writes and returns the ``reconciled`` table, and also writes its overbooked rows to ``overbooked``.
    """
    output_root = resolve_output_dir(spark, output_dir)
    store_days = _reconcile_store_days(Inputs(spark, data_dir)).select(
        RECONCILED_COLUMNS
    )
    store_days = write_table(store_days, f"{output_root}/reconciled")
    write_table(store_days.filter("overbooked"), f"{output_root}/overbooked")
    return store_days


def booking_visit_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate visitors with primary, total and net booked guests, on all days and on bookable days."""
    scopes = {ALL: col(VISITORS), "bookable": when(col("bookable"), col(VISITORS))}
    metrics = [
        struct(
            lit(scope).alias("scope"),
            lit(measure).alias("measure"),
            count(visitors).alias("store_days"),
            correlation(col(measure), visitors).alias("correlation"),
        )
        for scope, visitors in scopes.items()
        for measure in ("air_guests", "total_guests", "net_guests")
    ]
    store_days = _reconcile_store_days(Inputs(spark, data_dir))
    return store_days.agg(array(*metrics).alias("cells")).select(inline("cells"))


def overbooking_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count store-days where booked guests exceed visitors, overall and by genre, city and date.

    Bookings are measured four ways: the primary feed, the larger feed, the total of both feeds, and
    the total after cross-feed deduplication.
    """
    inputs = Inputs(spark, data_dir)
    booking_measures = {
        "air_over": col("air_guests"),
        "larger_over": greatest("air_guests", "hpg_guests"),
        "total_over": col("total_guests"),
        "net_over": col("net_guests"),
    }
    counts = (
        _reconcile_store_days(inputs, inputs.store_attributes())
        .groupBy(GENRE, CITY, DATE)
        .agg(
            count("*").alias("store_days"),
            *(
                count_if(guests > col(VISITORS)).alias(name)
                for name, guests in booking_measures.items()
            ),
            F.sum("difference").alias("difference"),
        )
    )
    dimensions = {
        ALL: lit(ALL),
        "genre": col(GENRE),
        "city": col(CITY),
        "date": col(DATE).cast("string"),
    }
    return (
        explode_by_dimension(counts, dimensions)
        .groupBy(GROUP_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in ["store_days", *booking_measures]),
            expr(
                "100 * nullif(sum(total_over), 0) / sum(store_days) AS total_over_pct"
            ),
            expr("sum(difference) / sum(store_days) AS mean_difference"),
        )
    )


def overbooking_calendar_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median daily overbooking rate by weekday and by holiday, over dates with a nonzero rate."""
    inputs = Inputs(spark, data_dir)
    rate = expr("100 * count_if(overbooked) / count(*) AS rate")
    daily_rates = (
        _reconcile_store_days(inputs).groupBy(DATE).agg(rate).filter("rate > 0")
    )
    daily_rates = join_calendar(daily_rates, inputs.table("date_info"), [HOLIDAY])
    return (
        explode_by_dimension(
            daily_rates, {WEEKDAY: weekday(DATE), HOLIDAY: col(HOLIDAY)}
        )
        .groupBy("dimension", col("group_name").alias("group_value"))
        .agg(count("*").alias("day_count"), median("rate").alias("median_pct"))
    )


def walk_in_report(
    spark: SparkSession, data_dir: str, busy_above: int = 10
) -> DataFrame:
    """Count busy, bookable store-days with no bookings, per date and overall.

    Also counts those at linked stores, during the outage, or after the store's first month.
    ``median_unbooked`` is the median of visitors minus net booked guests on days with bookings.
    """
    inputs = Inputs(spark, data_dir)
    is_walk_in = (
        col("bookable") & (col("net_guests") == 0) & (col(VISITORS) > busy_above)
    )
    conditions = {
        "bookable_days": col("bookable"),
        "walk_in_days": is_walk_in,
        "linked_days": is_walk_in & col("linked"),
        "outage_days": is_walk_in & inputs.outage.contains(DATE),
        "established_days": is_walk_in & (col(DATE) > add_months(OPEN_DATE, 1)),
    }
    unbooked = expr(f"{VISITORS} - nullif(net_guests, 0) AS unbooked")
    counts = (
        _reconcile_store_days(inputs)
        .groupBy(DATE, unbooked)
        .agg(
            count("*").alias("days"),
            *(
                count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
        )
    )
    return (
        add_overall_group(counts, "period", col(DATE))
        .groupBy("period")
        .agg(
            *(total(name).alias(name) for name in conditions),
            try_divide(F.sum("walk_in_days"), F.sum("bookable_days")).alias(
                "walk_in_share"
            ),
            percentile("unbooked", 0.5, col("days")).alias("median_unbooked"),
        )
    )


def never_booked_stores(
    spark: SparkSession,
    data_dir: str,
    periods: Mapping[str, DateRange] = PERIODS_BEFORE_OUTAGE,
) -> DataFrame:
    """Compare periods by visitors, booked guests, and the number of bookable stores with no bookings."""
    inputs = Inputs(spark, data_dir)
    overlaps_outage = any(
        p.start <= inputs.outage.end and inputs.outage.start <= p.end
        for p in periods.values()
    )
    # Guest counts outside the periods are only needed to impute the outage.
    store_days = (
        _reconcile_store_days(inputs)
        if overlaps_outage
        else _get_bookings_in_periods(inputs, list(periods.values()))
    )
    store_stats = (
        explode_by_period(
            store_days,
            {name: period.contains(DATE) for name, period in periods.items()},
        )
        .groupBy("period", STORE)
        .agg(
            count("*").alias("days"),
            F.sum(VISITORS).alias(VISITORS),
            F.sum("total_guests").alias("total_guests"),
            F.max(when(col("bookable"), col("total_guests"))).alias("most_booked"),
        )
    )
    all_periods = create_local_df(spark, [(name,) for name in periods], "period string")
    return (
        store_stats.unionByName(all_periods, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            total(VISITORS).alias(VISITORS),
            total("total_guests").alias("total_guests"),
            (F.sum(VISITORS) / F.sum("days")).alias("mean_visitors"),
            count("most_booked").alias("bookable_stores"),
            count_if(col("most_booked") == 0).alias("never_booked_stores"),
        )
    )


def _get_bookings_in_periods(inputs: Inputs, periods: Sequence[DateRange]) -> DataFrame:
    """Return the catalogued store-days within ``periods``, with ``total_guests`` and the ``bookable`` flag."""
    start_date = min((period.start for period in periods), default=date.max)
    end_date = max((period.end for period in periods), default=date.max)
    store_days = inputs.catalogued(inputs.panel_since(start_date, end_date)).filter(
        in_any_range(periods, DATE)
    )
    all_bookings = bookings.union_feeds(
        inputs.primary, bookings.map_to_primary_ids(inputs.secondary, inputs.links)
    )
    date_ranges = bookings.get_booking_date_ranges(
        all_bookings.withColumnRenamed("store_id", STORE)
    )
    guests = bookings.aggregate_daily_guests(
        all_bookings.filter(in_any_range(periods, DATE))
    ).toDF(*STORE_DAY, "total_guests")
    store_days = (
        store_days.join(date_ranges, STORE, "left")
        .join(guests, STORE_DAY, "left")
        .fillna(0, ["total_guests"])
    )
    return store_days.withColumn("bookable", bookings.is_bookable())


def _reconcile_store_days(inputs: Inputs, stores: DataFrame | None = None) -> DataFrame:
    """Return reconciled store-days for the catalogued stores, with the columns of ``stores`` if given."""
    history = inputs.booking_history(count_duplicates=True)
    panel = (
        inputs.catalogued(inputs.panel)
        if stores is None
        else inputs.panel.join(stores, STORE)
    )
    return reconcile(
        panel,
        history,
        inputs.links,
        estimate_outage(history, outage=inputs.outage),
        inputs.outage,
    )
