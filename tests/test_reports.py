"""Tests for report jobs, using small tables with hand-computed results."""

from datetime import datetime, time

import numpy as np
import pytest

from panelcast import cli
from panelcast.functions.dates import DateRange
from panelcast.plans import (
    bookings,
    errors,
    opening,
    outage,
    reconciliation,
    screening,
    stores,
)
from panelcast.session import create_local_df
from panelcast.sources.storage import write_table
from tests.frames import day, to_pandas
from tests.odd_tables import write_edge_case_tables

CALENDAR = [(day(n), f"{day(n):%A}", 0) for n in range(70)]


def make_booking(store_id: str, offset: int, party_size: int) -> tuple:
    return (
        store_id,
        datetime.combine(day(offset), time(19)),
        datetime.combine(day(offset - 3), time(9)),
        party_size,
    )


@pytest.fixture(scope="module")
def two_stores(tmp_path_factory) -> str:
    """Write three weeks of data for two stores, starting on a Monday, and return the directory.

    Store a has 20 visitors a day. It has bookings for 30 guests on day 0, 4 in each feed on day 7,
    and 8 (air) versus 3 (hpg) on day 14. Store b has 5 visitors a day from the second week and no
    hpg mapping. It has bookings for 2 guests before it opens, 6 on day 8 and 9 on day 15.
    """
    input_dir = tmp_path_factory.mktemp("two-stores")
    primary_bookings = [
        ("a", 0, 30),
        ("a", 7, 4),
        ("a", 14, 8),
        ("b", 1, 2),
        ("b", 8, 6),
        ("b", 15, 9),
    ]
    write_edge_case_tables(
        input_dir,
        air_visit_data=[("a", day(n), 20) for n in range(21)]
        + [("b", day(n), 5) for n in range(7, 21)],
        air_reserve=[make_booking(*row) for row in primary_bookings],
        hpg_reserve=[
            make_booking("h", 7, 4),
            make_booking("h", 14, 3),
            make_booking("other", 22, 7),
        ],
        store_id_relation=[("a", "h")],
        air_store_info=[
            ("a", "Soup", "Ash Row 1", 1.0, 1.0),
            ("b", "Tea", "Ash Row 2", 1.0, 2.0),
        ],
        hpg_store_info=[("h", "Bar", "Ash Row 1", 1.0, 1.0)],
        date_info=CALENDAR,
        sample_submission=[(f"a_{day(21)}", 0.0)],
    )
    return str(input_dir)


def collect_by_key(df, *columns: str) -> dict:
    """Return a dict mapping the first of the given columns to a tuple of the remaining ones."""
    return {key: tuple(values) for key, *values in df.select(*columns).collect()}


def test_overbooked_days_are_written_and_counted(spark, two_stores, tmp_path):
    reconciliation.booking_reconciliation(spark, two_stores, str(tmp_path))
    overbooked_df = spark.read.parquet(f"{tmp_path}/overbooked")
    assert collect_by_key(overbooked_df, "visit_date", "air_store_id") == {
        day(0): ("a",),
        day(8): ("b",),
        day(15): ("b",),
    }

    rates = reconciliation.overbooking_rates(spark, two_stores)
    rates = collect_by_key(rates, "group_name", "total_over_pct")
    assert [rates[name][0] for name in ("Soup", "Tea", "Ash")] == pytest.approx(
        [100 / 21, 200 / 14, 300 / 35]
    )

    profile_df = reconciliation.overbooking_calendar_profile(spark, two_stores).where(
        "dimension = 'day_of_week'"
    )
    assert collect_by_key(profile_df, "group_value", "day_count", "median_pct") == {
        0: (1, 100),
        1: (2, 50),
    }


def test_walk_in_days_are_limited_to_booking_date_range_of_busy_stores(
    spark, two_stores
):
    overall = (
        reconciliation.walk_in_report(spark, two_stores).where("period = 'all'").first()
    )
    # Store a has 15 bookable days, 3 of them with bookings. Store b has 9 and never qualifies as busy.
    assert tuple(overall)[1:6] == (24, 12, 12, 0, 0)
    assert overall.median_unbooked == np.median(
        [20 - 30, 20 - 4, 20 - 11, 5 - 6, 5 - 9]
    )


def test_store_counts_as_never_booked_in_period_between_bookings(spark, two_stores):
    periods = {"gap": DateRange(day(9), day(14)), "before": DateRange(day(-9), day(-1))}
    result_df = reconciliation.never_booked_stores(spark, two_stores, periods)
    assert collect_by_key(result_df, *result_df.columns) == {
        "gap": (150, 11, 12.5, 2, 1),
        "before": (0, 0, None, 0, 0),
    }


def test_bookings_are_split_at_cutoff(spark, two_stores, tmp_path):
    bookings.booking_cutoff_split(spark, two_stores, str(tmp_path))
    totals_df = (
        spark.read.parquet(f"{tmp_path}/bookings")
        .groupBy("feed", "side")
        .sum("reserve_visitors")
    )
    assert sorted(totals_df.collect()) == [
        ("air", "occurred", 59),
        ("hpg", "occurred", 7),
        ("hpg", "target", 7),
    ]


def test_detects_store_that_starts_closing_on_mondays(spark, tmp_path):
    write_edge_case_tables(
        tmp_path,
        air_visit_data=[("a", day(n), 10) for n in range(56) if n < 28 or n % 7],
    )
    assert opening.schedule_changes(spark, str(tmp_path)).collect() == [
        ("a", day(42), 0, "open_to_closed", 5, 0)
    ]
    assert sorted(opening.periodic_zero_rate(spark, str(tmp_path)).collect()) == [
        ("a", 7, 0.5, 0),
        ("a", 14, 0.5, 0),
    ]


def test_backtest_imputes_held_out_week_from_remaining_data(
    spark, two_stores, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "create_session", lambda master: spark)
    cli_args = [
        "--set",
        f"period={day(14)}..{day(20)}",
        "--set",
        "outage=2015-01-01..2015-01-31",
    ]
    cli.main(
        [
            "outage_repair_backtest",
            "--data",
            two_stores,
            "--output",
            str(tmp_path),
            *cli_args,
        ]
    )
    # Store a's feeds match on day 7, so its scale factor is 1. Store b's remaining bookings precede the held-out week.
    result_df = spark.read.parquet(f"{tmp_path}/result")
    assert collect_by_key(
        result_df, "source", "store_days", "true_guests", "estimated_guests", "mae"
    ) == {
        "scaled": (1, 8, 3, 5.0),
        "weekday": (7, 9, 0, 9 / 7),
        "none": (0, 0, 0, None),
        "all": (8, 17, 3, 14 / 8),
    }
    full_period_df = outage.outage_repair_backtest(
        spark, two_stores, period=DateRange(day(0), day(20))
    )
    assert collect_by_key(full_period_df, "source", "store_days", "true_guests")[
        "none"
    ] == (4, 47)


def test_error_reports_detect_alternating_errors_and_outlier(
    spark, two_stores, tmp_path
):
    residuals = {"a": [1, -1, 1, -1], "b": [1, 2, 3, 4, 100]}
    rows = [
        (store, day(n), 200, 200.0 - error)
        for store, series in residuals.items()
        for n, error in enumerate(series)
    ]
    forecast_df = create_local_df(
        spark,
        rows,
        "air_store_id string, visit_date date, actual long, predicted double",
    )
    write_table(forecast_df, str(tmp_path))

    acf_df = errors.error_autocorrelation(
        spark, two_stores, str(tmp_path), max_lag=4
    ).where("group_name = 'Soup'")
    assert collect_by_key(acf_df, "lag_days", "day_count", "acf") == {
        1: (4, -0.75),
        2: (4, 0.5),
        3: (4, -0.25),
        4: (4, 0),
    }
    box_stats = (
        errors.error_box_stats(spark, two_stores, str(tmp_path))
        .where("group_name = 'Tea'")
        .first()
    )
    assert tuple(box_stats)[2:] == (5, 2, 3, 4, 1, 4, 1)


def test_correlation_report_is_written_as_csv(spark, odd_dir, odd_features, tmp_path):
    screening.feature_correlation_matrix(
        spark, odd_dir, str(tmp_path), odd_features.folder
    )
    report_df = spark.read.csv(
        f"{tmp_path}/correlations.csv", header=True, inferSchema=True
    )
    correlations = collect_by_key(
        report_df.where("feature_a = 'visitors'"), "feature_b", "correlation"
    )
    train_pdf = to_pandas(odd_features.training)
    assert report_df.count() == 62 * 61 / 2
    assert correlations["visitors_lag_7"][0] == pytest.approx(
        train_pdf["visitors"].corr(train_pdf["visitors_lag_7"])
    )
