"""Tests for reports on small synthetic datasets with hand-calculated expected values."""

from datetime import date, datetime, time
from statistics import correlation

import pytest

from panelcast.cli import get_jobs
from panelcast.operators import screening
from panelcast.session import create_local_df
from tests.frames import day


def make_booking(store_id: str, visit_date: date, party_size: int | None) -> tuple:
    return (
        store_id,
        datetime.combine(visit_date, time(19)),
        datetime(2016, 1, 1),
        party_size,
    )


THREE_DAY_TABLES = {
    "air_visit_data": [("a", day(n), 10 * (n + 1)) for n in (0, 0, 1, 2)]
    + [("b", day(1), 4), ("b", day(2), None)],
    "air_reserve": [make_booking("a", day(n), 2 * (n + 1)) for n in range(3)],
    "hpg_reserve": [
        *[make_booking("h", day(0), 2)] * 2,
        make_booking("h", day(1), 5),
        make_booking("free", day(1), 1),
        make_booking("free", day(2), None),
    ],
    "store_id_relation": [("a", "h")],
    "air_store_info": [
        ("a", "Pub", "X 1", 0.0, 0.0),
        ("b", "Café", "X 2", 0.0, 0.0),
        ("c", "Pub", "Y 1", 0.0, 0.0),
    ],
}
# Bookings fall on two Tuesdays, one just before the outage and one just after it.
OUTAGE_BOUNDARY_TABLES = {
    "air_visit_data": [("a", date(2016, 7, 26), 10), ("a", date(2016, 7, 27), 0)],
    "air_reserve": [
        make_booking("a", date(2016, 7, 19), 6),
        make_booking("a", date(2016, 11, 1), 2),
    ],
    "hpg_reserve": [],
}
MONDAY_CLOSURE_TABLES = {
    "air_visit_data": [("a", day(n), 10 if n % 7 else 0) for n in range(35)]
}

FEED_CORRELATION = correlation([2, 4, 6], [4, 3, 0])


def assert_rows_approx_equal(actual: list, expected: list[tuple]) -> None:
    assert sorted(map(tuple, actual)) == [pytest.approx(row) for row in expected]


def test_filter_scores_and_median_drift(spark):
    df = create_local_df(
        spark,
        [(n, 2 * n, -n, 7) for n in range(5)],
        "visitors int, up int, down int, flat int",
    )
    features = ["up", "down", "flat"]
    # The values 0 to 4 have a sample variance of 2.5 and an interquartile range of 2.
    assert_rows_approx_equal(
        screening.compute_filter_scores(df, features, "visitors").collect(),
        [
            ("down", 0.625, False, -1, True, 1),
            ("flat", 0, True, None, True, 3),
            ("up", 0.625, False, 1, False, 2),
        ],
    )
    drift_df = screening.compute_median_drift(
        df.filter("visitors < 3"), df.filter("visitors >= 3"), features
    )
    assert_rows_approx_equal(
        drift_df.collect(),
        [("down", -1, -3.5, -2.5), ("flat", 7, 7, 0), ("up", 2, 7, 5)],
    )
