"""Analysis of the two booking feeds: cross-feed duplicates, correlation and lead times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx, try_divide, when

from panelcast.columns import DATE, HPG_STORE, PARTY_SIZE, STORE
from panelcast.functions.statistics import correlation, total
from panelcast.operators import bookings, leads
from panelcast.operators.joins import join_lookup
from panelcast.operators.reshape import stack, add_overall_group
from panelcast.plans.feature_tables import LazyFeatureTables
from panelcast.plans.inputs import Inputs
from panelcast.sources.storage import materialize, resolve_output_dir, write_table

__all__ = [
    "booking_cutoff_split",
    "cross_feed_dedup",
    "duplicate_booking_report",
    "feed_daily_correlation",
    "booking_lead_curves",
    "city_booking_curves",
    "approx_lead_quantiles",
]


def booking_cutoff_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split both feeds at the forecast cutoff into ``occurred`` and ``target`` visits.

    The target period starts on the earliest requested date. Rows are written to ``bookings`` with the
    mapped primary store ID, partitioned by feed and side. Returns a summary per store and side.
    """
    inputs = Inputs(spark, data_dir)
    feeds = {
        "air": inputs.primary.withColumn(STORE, col("store_id")),
        "hpg": bookings.add_primary_store_id(inputs.secondary, inputs.links),
    }
    cutoff = inputs.requests.agg(F.min(DATE)).scalar()
    split_label = when(col(DATE) >= cutoff, "target").otherwise("occurred")
    path = f"{resolve_output_dir(spark, output_dir)}/bookings"
    split_df = write_table(
        stack(feeds, "feed").withColumn("side", split_label), path, ["feed", "side"]
    )
    return split_df.groupBy("feed", "store_id", "side", STORE).agg(
        count("*").alias("bookings"),
        total(PARTY_SIZE).alias("guests"),
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
    )


def cross_feed_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bookings across feeds by setting the secondary copy's party size to 0."""
    inputs = Inputs(spark, data_dir)
    deduped_df = bookings.zero_out_duplicates(
        inputs.primary, inputs.secondary, inputs.links
    )
    return deduped_df.select(
        col("store_id").alias(HPG_STORE), STORE, *bookings.BOOKING_KEY[1:], "repeated"
    )


def duplicate_booking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cross-feed duplicate bookings for linked stores, per visit date and overall."""
    inputs = Inputs(spark, data_dir)
    linked_ids = inputs.links.select(col(STORE).alias("store_id"))
    combined = bookings.union_feeds(
        join_lookup(inputs.primary, linked_ids, ["store_id"], "inner"),
        bookings.map_to_primary_ids(inputs.secondary, inputs.links),
    )
    sum_cols = ["air_rows", "hpg_rows", "duplicates", "duplicate_guests"]
    daily_totals = (
        bookings.deduplicate_bookings(combined)
        .withColumnRenamed("duplicate_rows", "duplicates")
        .withColumn("duplicate_guests", col("duplicates") * col(PARTY_SIZE))
        .groupBy(DATE)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
    )
    by_period = add_overall_group(daily_totals, "period", col(DATE)).groupBy("period")
    return by_period.agg(*(total(name).alias(name) for name in sum_cols)).select(
        "period",
        *sum_cols[:3],
        try_divide("duplicate_guests", "duplicates").alias("mean_size"),
        try_divide("duplicates", "air_rows").alias("air_share"),
        try_divide("duplicates", "hpg_rows").alias("hpg_share"),
    )


def feed_daily_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the feeds' daily mean guests per booked store, including and excluding the outage."""
    inputs = Inputs(spark, data_dir)
    feeds = {"air": inputs.primary, "hpg": inputs.secondary}
    store_days = stack(
        {feed: bookings.aggregate_daily_guests(df) for feed, df in feeds.items()},
        "feed",
    )
    mean_exprs = [
        expr(f"avg(if(feed = '{feed}', guests, NULL)) AS {feed}_daily")
        for feed in feeds
    ]
    daily_means = materialize(store_days.groupBy(DATE).agg(*mean_exprs), "feed-days")

    corr_expr = correlation(col("air_daily"), col("hpg_daily"))
    return daily_means.withColumns(
        {
            "correlation": daily_means.agg(corr_expr).scalar(),
            "correlation_outside_outage": daily_means.filter(
                ~inputs.outage.contains(DATE)
            )
            .agg(corr_expr)
            .scalar(),
        }
    )


def booking_lead_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum booked guests per store-day as of 1 to 39 days before the visit, for both feeds."""
    return leads.build_lead_curves(Inputs(spark, data_dir).net_bookings)


def city_booking_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the lead curves over each city's booked stores, with one row per city, date and lead time."""
    return LazyFeatureTables(Inputs(spark, data_dir)).city_means()


def approx_lead_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 1000
) -> DataFrame:
    """Compute approximate lead time percentiles per store, with a relative rank error of ``1 / accuracy``."""
    inputs = Inputs(spark, data_dir)
    timestamped_df = stack(
        {"air": inputs.primary, "hpg": inputs.secondary}, "feed"
    ).filter(col("reserve_datetime").isNotNull())
    percentiles = (50, 90, 99)
    lead_quantiles = percentile_approx(
        bookings.lead_days(), [p / 100 for p in percentiles], accuracy
    )
    return timestamped_df.groupBy("feed", "store_id").agg(
        count("*").alias("bookings"),
        *(lead_quantiles[i].alias(f"lead_p{p}") for i, p in enumerate(percentiles)),
    )
