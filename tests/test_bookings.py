"""Tests for cross-feed deduplication, lead-time curves and outage imputation."""

from datetime import date, datetime, time, timedelta

import numpy as np
import pytest

from panelcast.columns import CITY_RESERVATIONS, LEAD_DAYS
from panelcast.operators import bookings, leads, outage
from panelcast.settings import OUTAGE
from tests.frames import table, to_pandas

# A Tuesday, like the first day of the outage.
PRE_OUTAGE_DATE = OUTAGE.start - timedelta(7)


def make_booking(store_id, visit_date, party_size, lead_days=1):
    visit_time = datetime.combine(visit_date, time(19))
    return (
        store_id,
        visit_time,
        None if lead_days is None else visit_time - timedelta(lead_days),
        party_size,
    )


def create_booking_feeds(spark, air_rows, hpg_rows):
    return (
        bookings.standardize_bookings(table(spark, "air_reserve", air_rows), "air"),
        bookings.standardize_bookings(table(spark, "hpg_reserve", hpg_rows), "hpg"),
        table(spark, "store_id_relation", [("a", "h")]),
    )


def build_booking_history(spark, air_rows, hpg_rows):
    primary_df, secondary_df, id_mapping_df = create_booking_feeds(
        spark, air_rows, hpg_rows
    )
    combined_df = bookings.union_feeds(
        primary_df, bookings.map_to_primary_ids(secondary_df, id_mapping_df)
    )
    return outage.booking_history(bookings.aggregate_store_days(combined_df))


def test_duplicates_are_zeroed_without_join_fanout_or_null_matches(spark):
    def make_rows(store_id):
        return [make_booking(store_id, PRE_OUTAGE_DATE, 4)] * 2 + [
            make_booking(store_id, PRE_OUTAGE_DATE, None),
            make_booking(store_id, PRE_OUTAGE_DATE, 5, None),
        ]

    result_df = bookings.zero_out_duplicates(
        *create_booking_feeds(
            spark,
            make_rows("a"),
            make_rows("h") + [make_booking("unlinked", PRE_OUTAGE_DATE, 4)],
        )
    )
    assert sorted(
        (row.store_id, row.repeated, str(row.reserve_visitors))
        for row in result_df.collect()
    ) == [
        ("h", False, "5"),
        ("h", False, "None"),
        ("h", True, "0"),
        ("h", True, "0"),
        ("unlinked", False, "4"),
    ]


def test_lead_curves_count_each_booking_up_to_its_lead_time(spark):
    air_rows = [
        make_booking("a", PRE_OUTAGE_DATE, party_size, lead_days)
        for lead_days, party_size in [(0, 2), (1, 3), (3, 5), (-1, 7), (None, 11)]
    ]
    air_rows.append(make_booking("a", OUTAGE.start, 100))
    curves_df = leads.build_lead_curves(
        leads.net_bookings(*create_booking_feeds(spark, air_rows, [])), [1, 2, 3, 4]
    )
    assert [tuple(row)[3:] for row in curves_df.collect()] == [(28, 8, 5, 5, 0)]


def test_select_bookings_at_lead_applies_to_all_measures_with_lead_columns(spark):
    df = spark.range(1, 4).selectExpr(
        "id", "0 AS x", "11 AS x_1", "12 AS x_2", "0 AS y", "21 AS y_1", "22 AS y_2"
    )
    result_df = leads.select_bookings_at_lead(df, df["id"], max_lead=2)
    assert result_df.columns == ["id", "x", "y", LEAD_DAYS]
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 11, 21, 1),
        (2, 12, 22, 2),
        (3, 12, 22, 2),
    ]
    with pytest.raises(ValueError, match="no measure"):
        leads.select_bookings_at_lead(df, df["id"])


def test_covered_stores_are_imputed_by_scaling_secondary_feed(spark):
    next_date = PRE_OUTAGE_DATE + timedelta(1)
    air_rows = [make_booking("a", PRE_OUTAGE_DATE, 6), make_booking("a", next_date, 4)]
    hpg_rows = [
        make_booking("h", PRE_OUTAGE_DATE, 2),
        make_booking("h", next_date, 0),
        make_booking("h", OUTAGE.end, 3),
    ]
    history_df = build_booking_history(spark, air_rows, hpg_rows)
    assert [
        tuple(row) for row in outage.compute_scale_factors(history_df).collect()
    ] == [("a", 2, 3.5, 3.5)]
    assert [tuple(row) for row in outage.estimate_outage(history_df).collect()] == [
        ("a", OUTAGE.end, 10, "scaled")
    ]

    primary_only_pdf = to_pandas(
        outage.estimate_outage(history_df, use_secondary=False)
    )
    assert list(primary_only_pdf["source"]) == ["weekday"] * 93


def test_uncovered_stores_are_imputed_by_weekday_until_last_booking(spark):
    last_date = date(2016, 8, 2)
    air_rows = [
        make_booking("a", PRE_OUTAGE_DATE, 2),
        make_booking("a", PRE_OUTAGE_DATE, 3),
        make_booking("a", last_date, 50),
    ]
    estimates_df = outage.estimate_from_weekdays(
        build_booking_history(spark, air_rows, [])
    ).where("guests > 0")
    assert sorted(map(tuple, estimates_df.collect())) == [
        ("a", OUTAGE.start, 2, 2),
        ("a", last_date, 2, 2),
    ]
