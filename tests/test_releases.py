"""Tests for read isolation in versioned releases: interrupted writes, concurrent commits and time travel."""

from datetime import date

import pytest

from panelcast.columns import FEATURES
from panelcast.functions.dates import DateRange
from panelcast.session import create_local_df
from panelcast.sources import releases
from panelcast.sources.monthly import get_month_starts, get_month_ranges
from panelcast.sources.releases import ConcurrentReleaseError, ReleaseStore

JANUARY, FEBRUARY, MARCH = (date(2016, month, 1) for month in (1, 2, 3))

pytestmark = pytest.mark.usefixtures("started_jobs")


@pytest.fixture
def store(spark, tmp_path):
    return ReleaseStore(spark, tmp_path)


@pytest.fixture
def days(spark):
    return lambda *rows: create_local_df(
        spark, rows, "visit_date date, visitors bigint"
    )


def visitors(release, table_name: str) -> list[int]:
    return sorted(row.visitors for row in release.table(table_name).collect())


def test_concurrent_drafts_publish_only_first_commit(store, days):
    drafts = store.draft(), store.draft()
    for index, draft in enumerate(drafts):
        draft.write("days", days((JANUARY, index)))
    drafts[1].commit()
    with pytest.raises(ConcurrentReleaseError):
        drafts[0].commit()
    assert store.versions() == [1] and visitors(store.open(), "days") == [1]


def test_month_starts_and_ranges():
    assert get_month_starts(DateRange(date(2015, 12, 31), FEBRUARY)) == [
        date(2015, 12, 1),
        JANUARY,
        FEBRUARY,
    ]
    assert get_month_starts(DateRange(date(2016, 1, 9), date(2016, 1, 2))) == []
    periods = get_month_ranges([date(2016, 4, 9), date(2016, 2, 2), JANUARY, FEBRUARY])
    assert list(map(str, periods)) == [
        "2016-01-01..2016-02-29",
        "2016-04-01..2016-04-30",
    ]
