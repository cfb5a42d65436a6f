"""Imputation of the primary feed's bookings during an outage.

All estimates are derived from ``booking_history``, which has one row per store and booked day.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    percentile,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from panelcast.columns import DATE, PARTY_SIZE, STORE, STORE_DAY, WEEKDAY
from panelcast.functions.dates import DateRange, in_any_range, same_weekday_count
from panelcast.functions.statistics import nearest_whole
from panelcast.operators.panel import PanelSpec, densify, last_date
from panelcast.settings import OUTAGE
from panelcast.sources.storage import materialize

REFERENCE_WINDOW_DAYS = 60


def booking_history(store_days: DataFrame, outage: DateRange = OUTAGE) -> DataFrame:
    """Materialize ``aggregate_store_days`` output with the per-store columns needed for imputation.

    ``first_primary`` is the first booked day in the primary feed, ``last_booked`` is the last booked
    day in either feed, and ``covered`` indicates whether there are secondary bookings in the outage.
    """
    store_window = Window.partitionBy(STORE)
    store_columns = {
        "first_primary": F.min(when(col("air_rows") > 0, col(DATE))).over(store_window),
        "last_booked": F.max(DATE).over(store_window),
        "covered": F.max((col("hpg_rows") > 0) & outage.contains(DATE)).over(
            store_window
        ),
    }
    return materialize(store_days.withColumns(store_columns), "booking-history")


def compute_scale_factors(
    history: DataFrame, outages: Sequence[DateRange] = (OUTAGE,)
) -> DataFrame:
    """Compute the mean primary-to-secondary guest ratio per store, and the median over all store-days.

    Uses non-outage days with a secondary booking, from the store's first primary booking to the end
    of the primary feed. A secondary guest total of 0 is treated as 1.
    """
    feed_end = last_date(history.filter("air_rows > 0"))
    overlap_df = history.filter(
        (col("hpg_rows") > 0)
        & ~in_any_range(outages, DATE)
        & col(DATE).between(col("first_primary"), feed_end)
    )
    ratios_df = overlap_df.selectExpr(
        STORE, "air_guests / greatest(hpg_guests, 1) AS ratio"
    )
    # Ratios of daily guest counts have low cardinality, so their frequency table stays small.
    median_df = (
        ratios_df.groupBy("ratio").count().agg(percentile("ratio", 0.5, col("count")))
    )
    store_factors_df = ratios_df.groupBy(STORE).agg(
        count("*").alias("day_count"), avg("ratio").alias("scale")
    )
    return store_factors_df.withColumn("overall_median", median_df.scalar())


def estimate_from_secondary(
    history: DataFrame,
    outage: DateRange = OUTAGE,
    other_outages: Sequence[DateRange] = (),
) -> DataFrame:
    """Estimate ``guests`` on outage days with secondary bookings by applying the store's scale factor."""
    factors_df = materialize(
        compute_scale_factors(history, [outage, *other_outages]), "scale-factors"
    )
    scale = coalesce(
        "scale", factors_df.agg(F.max("overall_median")).scalar(), lit(1.0)
    )
    outage_days_df = history.filter((col("hpg_rows") > 0) & outage.contains(DATE))
    scaled_df = outage_days_df.join(factors_df, STORE, "left").select(
        *STORE_DAY, (greatest("hpg_guests", lit(1)) * scale).alias("guests")
    )
    return scaled_df.withColumn("guests", nearest_whole(col("guests")))


def estimate_from_weekdays(
    history: DataFrame,
    days_before: int = REFERENCE_WINDOW_DAYS,
    days_after: int = 0,
    outage: DateRange = OUTAGE,
) -> DataFrame:
    """Estimate ``guests`` for each primary store and outage day from the store's same-weekday mean.

    Observations come from the reference periods before and after the outage: the party size of each
    booking, plus a 0 for each bookable day without one. Those days are counted without generating
    rows. The estimate is the mean rounded half to even, or 0 after the store's last booked day.
    """
    reference_periods = [
        DateRange(outage.start - timedelta(days_before), outage.start - timedelta(1)),
        DateRange(outage.end + timedelta(1), outage.end + timedelta(days_after)),
    ]
    weekday_totals_df = (
        history.filter((col("air_rows") > 0) & in_any_range(reference_periods, DATE))
        .groupBy(STORE, weekday(DATE).alias(WEEKDAY))
        .agg(
            F.sum("air_guests").alias("booked"),
            F.sum(col("air_rows") - 1).alias("extra_rows"),
        )
    )
    outage_days_df = (
        history.filter(col(DATE) == col("first_primary"))
        .select(
            STORE, "first_primary", "last_booked", explode(outage.days()).alias(DATE)
        )
        .withColumn(WEEKDAY, weekday(DATE))
    )
    bookable_days = sum(
        same_weekday_count(
            col(DATE),
            greatest("first_primary", lit(period.start)),
            least("last_booked", lit(period.end)),
        )
        for period in reference_periods
    )
    joined_df = outage_days_df.join(
        weekday_totals_df, [STORE, WEEKDAY], "left"
    ).withColumn("evidence_count", bookable_days + zeroifnull("extra_rows"))
    mean = bround(try_divide("booked", "evidence_count")).cast("long")
    guests = zeroifnull(when(col(DATE) <= col("last_booked"), mean))
    return joined_df.select(*STORE_DAY, "evidence_count", guests.alias("guests"))


def estimate_outage(
    history: DataFrame,
    days_before: int = REFERENCE_WINDOW_DAYS,
    days_after: int = 0,
    use_secondary: bool = True,
    outage: DateRange = OUTAGE,
    other_outages: Sequence[DateRange] = (),
) -> DataFrame:
    """Estimate primary ``guests`` per store and outage day, recording the method in ``source``.

    Stores covered by the secondary feed get ``scaled`` estimates, only on days with a secondary
    booking. Other stores, or all stores if ``use_secondary`` is false, get ``weekday`` estimates.
    Days in ``other_outages`` are excluded from the scale factors.
    """
    uncovered_df = history.filter("NOT covered") if use_secondary else history
    estimates_df = estimate_from_weekdays(uncovered_df, days_before, days_after, outage)
    estimates_df = estimates_df.drop("evidence_count").withColumn(
        "source", lit("weekday")
    )
    if not use_secondary:
        return estimates_df
    scaled_df = estimate_from_secondary(history, outage, other_outages).withColumn(
        "source", lit("scaled")
    )
    return estimates_df.unionByName(scaled_df)


def densify_non_outage_days(
    history: DataFrame, outage: DateRange = OUTAGE
) -> DataFrame:
    """Return primary ``guests`` for every non-outage day, starting at each store's first booked day.

    ``source`` is ``feed``, or ``filled`` for a day without bookings.
    """
    booked_df = history.filter("air_rows > 0").select(
        *STORE_DAY, col("air_guests").alias("guests")
    )
    dense_df = densify(booked_df, spec=PanelSpec(target="guests")).filter(
        ~outage.contains(DATE)
    )
    source = when(col("reported"), "feed").otherwise("filled")
    return dense_df.select(*STORE_DAY, "guests", source.alias("source"))


def to_booking_rows(daily_guests: DataFrame) -> DataFrame:
    """Convert daily guest totals to the bookings schema.

    The timestamps are null, so these rows are not counted at any lead time.
    """
    null_timestamp = lit(None).cast("timestamp_ntz")
    return daily_guests.select(
        col(STORE).alias("store_id"),
        null_timestamp.alias("visit_datetime"),
        null_timestamp.alias("reserve_datetime"),
        col("guests").alias(PARTY_SIZE),
        DATE,
        "source",
    )


def impute_outage_bookings(
    primary: DataFrame, history: DataFrame, outage: DateRange = OUTAGE
) -> DataFrame:
    """Replace primary bookings in the outage with estimates, and zero-fill other days without bookings."""
    observed_df = primary.filter(~outage.contains(DATE)).withColumn(
        "source", lit("feed")
    )
    zero_filled_df = densify_non_outage_days(history, outage).filter(
        "source = 'filled'"
    )
    imputed_df = estimate_outage(history, outage=outage).unionByName(zero_filled_df)
    return observed_df.unionByName(to_booking_rows(imputed_df))
