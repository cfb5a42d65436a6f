"""Streaming aggregations over the feeds, to be written in update output mode.

Rows may arrive months late and must not be dropped, so there is no watermark. Each function is a single
aggregation: rows are partially aggregated before the shuffle, a hot key needs only one state row like
any other, and results do not depend on arrival order or micro-batch boundaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_set,
    count,
    current_timestamp,
    get,
    greatest,
    sort_array,
    struct,
    weekday,
    when,
)

from panelcast.columns import (
    DATE,
    HPG_STORE,
    PARTY_SIZE,
    STORE,
    STORE_DAY,
    VISITORS,
    WEEKDAY,
)
from panelcast.functions.statistics import array_mean, array_std, sorted_median, total
from panelcast.operators.bookings import (
    BOOKING_KEY,
    has_dedup_key,
    lead_days,
    map_to_primary_ids,
)
from panelcast.operators.joins import join_lookup
from panelcast.operators.reshape import stack
from panelcast.settings import RECENT_WEEKS

TOTALS_KEY = ["feed", "store_id", DATE]
DUPLICATE_KEY = [STORE, *BOOKING_KEY[1:]]
PROFILE_KEY = [STORE, WEEKDAY]


def aggregate_booking_totals(
    primary_df: DataFrame, secondary_df: DataFrame
) -> DataFrame:
    """Aggregate bookings, guests, advance guests and the latest booking time per feed, store and visit date."""
    return (
        stack({"air": primary_df, "hpg": secondary_df}, "feed")
        .groupBy(TOTALS_KEY)
        .agg(
            count("*").alias("bookings"),
            total(PARTY_SIZE).alias("guests"),
            total(when(lead_days() > 0, col(PARTY_SIZE))).alias("advance_guests"),
            F.max("reserve_datetime").alias("last_booked_at"),
        )
    )


def detect_cross_feed_duplicates(
    primary_df: DataFrame, secondary_df: DataFrame, id_mapping_df: DataFrame
) -> DataFrame:
    """Emit each booking present in both feeds once, in the micro-batch where it is first matched.

    State tracks each feed's first arrival by micro-batch timestamp, which is deterministic on replay.
    """
    feeds = {
        "air": join_lookup(
            primary_df.withColumnRenamed("store_id", STORE),
            id_mapping_df,
            [STORE],
            "inner",
        ),
        "hpg": map_to_primary_ids(secondary_df, id_mapping_df).withColumnRenamed(
            "store_id", STORE
        ),
    }
    arrivals_df = (
        stack(feeds, "feed")
        .filter(has_dedup_key())
        .withColumn("arrived", current_timestamp())
    )
    first_seen_cols = [
        F.min(when(col("feed") == feed, col("arrived"))).alias(feed) for feed in feeds
    ]
    matched_df = (
        arrivals_df.groupBy(*DUPLICATE_KEY, HPG_STORE)
        .agg(*first_seen_cols)
        .dropna(subset=list(feeds))
    )
    return matched_df.filter(greatest(*feeds) >= current_timestamp()).drop(*feeds)


def detect_overbooking(
    reports_df: DataFrame,
    primary_df: DataFrame,
    secondary_df: DataFrame,
    id_mapping_df: DataFrame,
) -> DataFrame:
    """Return the store-days where booked guests across both feeds exceed reported visitors.

    Booked guest totals never decrease and duplicate reports agree, so an alert is never retracted.
    """
    bookings_df = stack(
        {"air": primary_df, "hpg": map_to_primary_ids(secondary_df, id_mapping_df)},
        "feed",
    )
    events_df = bookings_df.select(
        col("store_id").alias(STORE), DATE, PARTY_SIZE
    ).unionByName(reports_df, allowMissingColumns=True)
    daily_df = events_df.groupBy(STORE_DAY).agg(
        F.max(VISITORS).alias(VISITORS), total(PARTY_SIZE).alias("booked_guests")
    )
    return daily_df.withColumn("excess", col("booked_guests") - col(VISITORS)).filter(
        "excess > 0"
    )


def build_weekday_profiles(
    reports_df: DataFrame, num_recent: int = RECENT_WEEKS
) -> DataFrame:
    """Compute the report count and the mean, standard deviation and recent median of visitors per store and weekday.

    The state for each key is a set of reports that grows by 52 a year. The set deduplicates repeated
    reports and allows late arrivals to be sorted into date order.
    """
    history_df = (
        reports_df.filter(col(VISITORS).isNotNull())
        .groupBy(STORE, weekday(DATE).alias(WEEKDAY))
        .agg(
            sort_array(collect_set(struct(DATE, VISITORS)), asc=False).alias("reports")
        )
    )
    visitor_counts = col(f"reports.{VISITORS}")
    return history_df.select(
        *PROFILE_KEY,
        array_size(visitor_counts).cast("long").alias("day_count"),
        array_mean(visitor_counts).alias("mean_visitors"),
        array_std(visitor_counts, sample=True).alias("std_visitors"),
        get(f"reports.{DATE}", 0).alias("latest_date"),
        sorted_median(sort_array(F.slice(visitor_counts, 1, num_recent))).alias(
            "recent_median"
        ),
    )
