"""Tests for lead time imputation of estimated bookings, using hand-computed cases."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from panelcast.columns import DATE
from panelcast.functions.dates import DateRange
from panelcast.operators import lead_patterns
from panelcast.operators.bookings import standardize_bookings
from panelcast.plans.outage import imputed_lead_backtest
from panelcast.session import create_local_df
from panelcast.settings import OUTAGE
from tests.comparison import ExpectedResults, assert_same_rows
from tests.frames import day, table
from tests.odd_tables import write_edge_case_tables

pytestmark = pytest.mark.usefixtures("started_jobs")


def make_booking(
    store_id: str, visit_date: date, lead_days: int | None, party_size: int | None
) -> tuple:
    visit_time = datetime(visit_date.year, visit_date.month, visit_date.day, 19)
    return (
        store_id,
        visit_time,
        None if lead_days is None else visit_time - timedelta(lead_days),
        party_size,
    )


def distribute_over_lead_times(
    spark, bookings: list[tuple], **guests_by_store: int
) -> list[tuple]:
    primary_df = standardize_bookings(table(spark, "air_reserve", bookings), "air")
    estimates = [
        (store_id, day(20), count) for store_id, count in guests_by_store.items()
    ]
    estimates = create_local_df(
        spark, estimates, "air_store_id string, visit_date date, guests bigint"
    )
    weights = lead_patterns.compute_lead_weights(
        primary_df, [DateRange(day(10), day(30))]
    )
    return sorted(
        map(
            tuple,
            lead_patterns.allocate_to_leads(estimates, weights).drop(DATE).collect(),
        )
    )


def test_allocation_uses_store_weights_with_pooled_fallback(spark):
    eligible = [
        make_booking("a", day(0), -2, 1),
        make_booking("a", day(1), 3, 1),
        make_booking("a", day(2), 90, 1),
    ]
    ignored = [
        make_booking("a", day(15), 7, 50),
        make_booking("b", day(0), None, 50),
        make_booking("b", day(0), 5, 0),
    ]
    assert distribute_over_lead_times(
        spark, [*eligible, *ignored, make_booking("c", day(0), 3, 5)], a=5, b=3, c=0
    ) == [
        ("a", 0, "store", 2, 5),
        ("a", 3, "store", 2, 3),
        ("a", 39, "store", 1, 1),
        ("b", 0, "pooled", 1, 3),
        ("b", 3, "pooled", 2, 2),
    ]
    assert distribute_over_lead_times(spark, ignored, a=4) == [("a", 0, "none", 4, 4)]


def test_apportion_compares_remainders_exactly_beyond_double_precision(spark):
    df = create_local_df(
        spark,
        [(n, 10**10 + 1, 10**18 + n) for n in (0, 1)],
        "place int, seats long, votes long",
    )
    shares_df = lead_patterns.apportion(
        df.withColumn("house", lit(1)), "seats", "votes", ["house"], "place"
    )
    assert [row.seats for row in sorted(shares_df.collect())] == [
        5 * 10**9,
        5 * 10**9 + 1,
    ]


def test_backtest_does_not_leak_held_out_bookings(spark, tmp_path):
    regular_bookings = [make_booking("a", day(offset), 2, 4) for offset in (0, 7, 21)]
    write_edge_case_tables(
        tmp_path,
        air_reserve=[*regular_bookings, make_booking("a", day(14), 5, 9)],
        hpg_reserve=[],
    )
    errors = sorted(
        map(
            tuple,
            imputed_lead_backtest(
                spark, str(tmp_path), DateRange(day(14), day(14))
            ).collect(),
        )
    )
    assert errors[:6] == [
        (1, 1, 9, 4, 5),
        (2, 1, 9, 4, 5),
        *((n, 1, 9, 0, 9) for n in (3, 4, 5)),
        (6, 1, 0, 0, 0),
    ]
    assert len(errors) == 39


@pytest.mark.job(
    "imputed_booking_leads", period=DateRange(date(2016, 5, 1), date(2016, 6, 15))
)
def test_curves_are_imputed_during_outage_and_unchanged_elsewhere(job, spark, odd_dir):
    expected = ExpectedResults(odd_dir)
    curves_df = spark.read.parquet(f"{job.folder}/curves")
    regular_curves = expected.query(
        "FROM booking_lead_curves WHERE feed = 'air'", "booking_lead_curves"
    )
    assert_same_rows(
        curves_df.filter(~OUTAGE.contains(DATE)).select(regular_curves.column_names),
        regular_curves,
    )
    estimates = expected.query(
        """SELECT air_store_id AS store_id, visit_date, any_value(e.guests) AS guests,
                  coalesce(max(known_guests) FILTER (lead_days >= 2), 0) AS guests_2
           FROM booking_outage_repair e JOIN imputed_booking_leads USING (air_store_id, visit_date) GROUP BY ALL""",
        "imputed_booking_leads",
    )
    assert_same_rows(
        curves_df.filter(OUTAGE.contains(DATE)).select(estimates.column_names),
        estimates,
    )
    assert (
        spark.read.parquet(f"{job.folder}/lead_errors")
        .filter("estimated_guests > 0")
        .count()
        == 39
    )
