"""Store ID mapping, deduplication and daily aggregation for the two booking feeds.

A feed may be heavily skewed towards one store or one frequently duplicated booking. Bookings are
therefore either aggregated before they are shuffled or joined through ``join_lookup``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit, when

from panelcast.columns import DATE, HPG_STORE, PARTY_SIZE, STORE
from panelcast.functions.statistics import total
from panelcast.operators.joins import (
    join_high_cardinality,
    join_lookup,
    prefilter_by_keys,
)

# Deduplication key: bookings are duplicates if all of these columns are equal and non-null.
BOOKING_KEY = ["store_id", "visit_datetime", "reserve_datetime", PARTY_SIZE]


def standardize_bookings(bookings_df: DataFrame, feed: str) -> DataFrame:
    """Rename the feed's store ID to ``store_id``, select the booking key and add ``visit_date``."""
    renamed_df = bookings_df.withColumnRenamed(f"{feed}_store_id", "store_id").select(
        BOOKING_KEY
    )
    return _with_visit_date(renamed_df)


def lead_days() -> Column:
    """Return the calendar days from booking to visit: negative if entered late, null if unknown."""
    return datediff(DATE, col("reserve_datetime").cast("date"))


def map_to_primary_ids(secondary_df: DataFrame, id_mapping_df: DataFrame) -> DataFrame:
    """Map the secondary feed's ``store_id`` to the primary ID, dropping unmapped stores.

    The original ID is kept in ``hpg_store_id``.
    """
    renamed_df = secondary_df.withColumnRenamed("store_id", HPG_STORE)
    return join_lookup(
        renamed_df, id_mapping_df, [HPG_STORE], "inner"
    ).withColumnRenamed(STORE, "store_id")


def map_to_secondary_ids(primary_df: DataFrame, id_mapping_df: DataFrame) -> DataFrame:
    """Map the primary feed's ``store_id`` to the secondary ID, dropping unmapped stores."""
    renamed_df = primary_df.withColumnRenamed("store_id", STORE)
    return join_lookup(renamed_df, id_mapping_df, [STORE], "inner").withColumnRenamed(
        HPG_STORE, "store_id"
    )


def add_primary_store_id(
    secondary_df: DataFrame, id_mapping_df: DataFrame
) -> DataFrame:
    """Add ``air_store_id``, null if unmapped, to the secondary feed without dropping or duplicating rows."""
    lookup_df = id_mapping_df.groupBy(col(HPG_STORE).alias("store_id")).agg(
        F.min(STORE).alias(STORE)
    )
    return join_lookup(secondary_df, lookup_df, ["store_id"])


def union_feeds(primary_df: DataFrame, secondary_df: DataFrame) -> DataFrame:
    """Union two feeds that use the same store IDs, counting each row's source in ``air_rows`` and ``hpg_rows``."""
    air_df = primary_df.selectExpr(
        *BOOKING_KEY, DATE, "1L AS air_rows", "0L AS hpg_rows"
    )
    hpg_df = secondary_df.selectExpr(
        *BOOKING_KEY, DATE, "0L AS air_rows", "1L AS hpg_rows"
    )
    return air_df.unionByName(hpg_df)


def deduplicate_bookings(bookings_df: DataFrame) -> DataFrame:
    """Deduplicate the output of ``union_feeds`` by booking key and add ``duplicate_rows``.

    ``duplicate_rows`` counts the secondary rows that duplicate a primary booking. Grouping instead of
    joining avoids a many-to-many row explosion when both feeds contain many copies.
    """
    deduplicated_df = bookings_df.groupBy(BOOKING_KEY).agg(
        F.sum("air_rows").alias("air_rows"), F.sum("hpg_rows").alias("hpg_rows")
    )
    in_primary = (col("air_rows") > 0) & has_dedup_key()
    duplicate_count = when(in_primary, col("hpg_rows")).otherwise(0)
    return _with_visit_date(deduplicated_df).withColumn(
        "duplicate_rows", duplicate_count
    )


def find_secondary_duplicates(
    primary_df: DataFrame, secondary_df: DataFrame, id_mapping_df: DataFrame
) -> DataFrame:
    """Return the distinct secondary bookings that duplicate a primary booking, with their ``duplicate_rows``."""
    candidates_df = prefilter_by_keys(
        secondary_df, id_mapping_df.select(col(HPG_STORE).alias("store_id"))
    )
    deduplicated_df = deduplicate_bookings(
        union_feeds(map_to_secondary_ids(primary_df, id_mapping_df), candidates_df)
    )
    return deduplicated_df.filter("duplicate_rows > 0").drop("air_rows", "hpg_rows")


def has_dedup_key() -> Column:
    """Return whether a booking has the reservation time and party size needed to match it across feeds."""
    return col("reserve_datetime").isNotNull() & col(PARTY_SIZE).isNotNull()


def zero_out_duplicates(
    primary_df: DataFrame, secondary_df: DataFrame, id_mapping_df: DataFrame
) -> DataFrame:
    """Return all secondary rows, flagging duplicates of primary bookings as ``repeated`` with party size 0."""
    keys_df = primary_df.filter(has_dedup_key()).select(BOOKING_KEY).distinct()
    keys_df = keys_df.withColumnRenamed("store_id", STORE).withColumn(
        "repeated", lit(True)
    )
    joined_df = join_high_cardinality(
        add_primary_store_id(secondary_df, id_mapping_df),
        keys_df,
        [STORE, *BOOKING_KEY[1:]],
    )
    is_duplicate = col("repeated").isNotNull()
    party_size = when(is_duplicate, 0).otherwise(col(PARTY_SIZE))
    return joined_df.withColumns({"repeated": is_duplicate, PARTY_SIZE: party_size})


def aggregate_daily_guests(bookings_df: DataFrame) -> DataFrame:
    """Sum booked ``guests`` per store and visit date, treating a null party size as 0."""
    return bookings_df.groupBy("store_id", DATE).agg(total(PARTY_SIZE).alias("guests"))


def aggregate_store_days(bookings_df: DataFrame) -> DataFrame:
    """Aggregate the output of ``union_feeds`` or ``deduplicate_bookings`` by primary store and visit date.

    Each ``<prefix>_rows`` count is summed, and the guest total of those rows is added as ``<prefix>_guests``.
    """
    prefixes = [
        name.removesuffix("_rows")
        for name in bookings_df.columns
        if name.endswith("_rows")
    ]
    return bookings_df.groupBy(col("store_id").alias(STORE), DATE).agg(
        *(F.sum(f"{prefix}_rows").alias(f"{prefix}_rows") for prefix in prefixes),
        *(
            total(col(f"{prefix}_rows") * col(PARTY_SIZE)).alias(f"{prefix}_guests")
            for prefix in prefixes
        ),
    )


def get_booking_date_ranges(store_days_df: DataFrame) -> DataFrame:
    """Return each store's ``first_booked`` and ``last_booked`` visit dates."""
    return store_days_df.groupBy(STORE).agg(
        F.min(DATE).alias("first_booked"), F.max(DATE).alias("last_booked")
    )


def is_bookable() -> Column:
    """Return whether the row's date is in its store's range from ``get_booking_date_ranges``; false if it has none."""
    in_range = col(DATE).between(col("first_booked"), col("last_booked"))
    return coalesce(in_range, lit(False))


def _with_visit_date(bookings_df: DataFrame) -> DataFrame:
    return bookings_df.withColumn(DATE, col("visit_datetime").cast("date"))
