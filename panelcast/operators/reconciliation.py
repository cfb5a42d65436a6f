"""Reconciliation of actual visitors against booked guests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from panelcast.columns import DATE, STORE, STORE_DAY, VISITORS
from panelcast.functions.dates import DateRange
from panelcast.operators.bookings import get_booking_date_ranges, is_bookable
from panelcast.settings import OUTAGE

_GUEST_COLUMNS = ["air_guests", "hpg_guests", "duplicate_guests"]

RECONCILED_COLUMNS = [
    *STORE_DAY,
    VISITORS,
    "air_guests",
    "hpg_guests",
    "total_guests",
    "difference",
    "overbooked",
    "duplicate_guests",
    "net_guests",
    "bookable",
    "linked",
]


def reconcile(
    panel: DataFrame,
    history: DataFrame,
    links: DataFrame,
    estimates: DataFrame | None = None,
    outage: DateRange = OUTAGE,
) -> DataFrame:
    """Join both feeds' booked guests to the panel and compare their total with actual visitors.

    ``history`` is a ``booking_history`` result with duplicate counts. If given, ``estimates`` replaces
    its primary guests during the outage. ``net_guests`` deduplicates bookings present in both feeds.
    """
    booked_df = history.select(*STORE_DAY, *_GUEST_COLUMNS)
    if estimates is not None:
        estimated_df = estimates.select(*STORE_DAY, col("guests").alias("air_guests"))
        booked_df = (
            booked_df.withColumn(
                "air_guests", when(~outage.contains(DATE), col("air_guests"))
            )
            .unionByName(estimated_df, allowMissingColumns=True)
            .groupBy(STORE_DAY)
            .agg(*(F.sum(name).alias(name) for name in _GUEST_COLUMNS))
        )
    joined_df = (
        panel.join(get_booking_date_ranges(history), STORE, "left")
        .join(links.select(STORE, lit(True).alias("linked")), STORE, "left")
        .join(booked_df, STORE_DAY, "left")
        .fillna(0, _GUEST_COLUMNS)
    )
    total_guests = col("air_guests") + col("hpg_guests")
    return joined_df.withColumns(
        {
            "total_guests": total_guests,
            "difference": total_guests - col(VISITORS),
            "overbooked": total_guests > col(VISITORS),
            "net_guests": total_guests - col("duplicate_guests"),
            "bookable": is_bookable(),
            "linked": col("linked").isNotNull(),
        }
    ).drop("first_booked", "last_booked")
