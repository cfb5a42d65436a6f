"""Tests for feature table partitioning, joins and scans."""

import re
from datetime import date

import pytest

from panelcast.columns import DATE, MONTH
from panelcast.operators import lookback
from panelcast.plans import bookings, reconciliation
from panelcast.plans.feature_tables import LazyFeatureTables
from panelcast.plans.inputs import Inputs
from panelcast.sources.monthly import filter_by_periods, write_by_month
from tests.comparison import ExpectedResults, assert_same_rows
from tests.frames import get_physical_plan


def count_scanned_partitions(df) -> int:
    """Return the number of partition directories read by the file scan of a simple filter query."""
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.selectedPartitions().partitionCount()


def test_fold_holdout_and_last_month_filters_prune_partitions(odd_features):
    fold = odd_features.train_dates.folds(test_days=1, max_train_days=40)[0]
    assert count_scanned_partitions(odd_features.training) == 9
    assert (
        count_scanned_partitions(filter_by_periods(odd_features.training, fold.test))
        == 1
    )
    assert (
        count_scanned_partitions(filter_by_periods(odd_features.training, fold.train))
        == 2
    )
    assert count_scanned_partitions(odd_features.holdout_rows()) == 1
    assert (
        count_scanned_partitions(
            filter_by_periods(
                odd_features.panel, lookback.last_month_range(date(2016, 11, 29))
            )
        )
        == 2
    )
    assert filter_by_periods(
        odd_features.training, fold.train
    ).count() == odd_features.timeline.row_count(fold.train)


def test_empty_table_can_be_read_back(spark, tmp_path):
    write_by_month(
        spark.createDataFrame([], f"{DATE} date, visitors long"), str(tmp_path)
    )
    assert spark.read.parquet(str(tmp_path)).columns == [DATE, "visitors", MONTH]


def test_panel_since_matches_filtered_panel_and_pushes_down_date_filter(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    start = date(2016, 10, 29)
    assert_same_rows(
        inputs.panel_since(start),
        inputs.panel.filter(f"{DATE} >= '{start}'").drop("open_date"),
    )
    assert "GreaterThanOrEqual(visit_date,2016-10-29)" in get_physical_plan(
        inputs.panel_since(start)
    )


def test_never_booked_stores_avoids_materializing_or_matching_all_bookings(
    spark, odd_dir, written_plans
):
    written_plans.clear()
    plan = get_physical_plan(reconciliation.never_booked_stores(spark, odd_dir))
    assert not written_plans and "reserve_datetime" not in plan
    assert "GreaterThanOrEqual(visit_date,2016-06-01)" in plan


@pytest.mark.usefixtures("without_broadcasts")
def test_hot_key_detection_skips_bookings_and_windowed_rows(
    spark, odd_dir, odd_features, written_plans
):
    assert_same_rows(
        bookings.cross_feed_dedup(spark, odd_dir),
        ExpectedResults(odd_dir)["cross_feed_dedup"],
    )
    hot_key_plans = [plan for path, plan in written_plans.items() if "hot-keys" in path]
    assert len(hot_key_plans) == 1 and "reserve_datetime" not in hot_key_plans[0]

    assert_same_rows(
        LazyFeatureTables(Inputs(spark, odd_dir)).training, odd_features.training
    )
    assert not any(
        re.search(r"\bWindow\b", plan)
        for path, plan in written_plans.items()
        if "hot-keys" in path
    )
