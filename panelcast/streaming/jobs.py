"""Streaming jobs that backfill from the stored feeds and return the table they maintain.

When rerun with the same ``output_dir``, a job resumes from its last committed batch and ingests
any files added to the source tables since then.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelcast.columns import STORE_DAY
from panelcast.operators.bookings import standardize_bookings
from panelcast.session import run_concurrently
from panelcast.sources.storage import resolve_output_dir
from panelcast.sources.tables import read_table
from panelcast.streaming import aggregates
from panelcast.streaming.feeds import backfill_feed
from panelcast.streaming.sinks import start_upsert_stream

__all__ = [
    "stream_booking_totals",
    "stream_cross_feed_duplicates",
    "stream_overbooking_alerts",
    "stream_weekday_profile",
]

_BOOKING_TABLES = ["air_reserve", "hpg_reserve"]


def stream_booking_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the total booked guests per store-day as bookings arrive from both feeds."""
    folder = resolve_output_dir(spark, output_dir)
    totals = aggregates.aggregate_booking_totals(
        *_start_booking_streams(spark, data_dir, folder)
    )
    return _backfill_table(
        totals, aggregates.TOTALS_KEY, folder, data_dir, _BOOKING_TABLES
    )


def stream_cross_feed_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each booking that appears in both feeds, regardless of arrival order."""
    folder = resolve_output_dir(spark, output_dir)
    store_id_mapping = read_table(spark, data_dir, "store_id_relation")
    duplicates = aggregates.detect_cross_feed_duplicates(
        *_start_booking_streams(spark, data_dir, folder), store_id_mapping
    )
    return _backfill_table(
        duplicates, aggregates.DUPLICATE_KEY, folder, data_dir, _BOOKING_TABLES
    )


def stream_overbooking_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of the store-days with more booked guests than reported visitors."""
    folder = resolve_output_dir(spark, output_dir)
    alerts = aggregates.detect_overbooking(
        backfill_feed(spark, data_dir, "air_visit_data", folder),
        *_start_booking_streams(spark, data_dir, folder),
        read_table(spark, data_dir, "store_id_relation"),
    )
    return _backfill_table(
        alerts, STORE_DAY, folder, data_dir, ["air_visit_data", *_BOOKING_TABLES]
    )


def stream_weekday_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each store's weekday statistics from reports that may be late or duplicated."""
    folder = resolve_output_dir(spark, output_dir)
    profiles = aggregates.build_weekday_profiles(
        backfill_feed(spark, data_dir, "air_visit_data", folder)
    )
    return _backfill_table(
        profiles, aggregates.PROFILE_KEY, folder, data_dir, ["air_visit_data"]
    )


def _backfill_table(
    updates: DataFrame,
    keys: list[str],
    folder: str,
    data_dir: str,
    source_tables: list[str],
) -> DataFrame:
    row_count = sum(
        read_table(updates.sparkSession, data_dir, name).count()
        for name in source_tables
    )
    return start_upsert_stream(updates, keys, folder, expected_rows=row_count).result()


def _start_booking_streams(
    spark: SparkSession, data_dir: str, folder: str
) -> list[DataFrame]:
    def read_booking_stream(feed: str) -> DataFrame:
        return standardize_bookings(
            backfill_feed(spark, data_dir, f"{feed}_reserve", folder), feed
        )

    return run_concurrently(
        spark,
        [partial(read_booking_stream, "air"), partial(read_booking_stream, "hpg")],
    )
