"""Tests for large-table scans, shuffles and sorts in the feature job, with broadcast joins off to mimic a cluster."""

import re

import pytest
from pyspark.sql.functions import col, weekday

from panelcast.columns import CITY, DATE, STORE, WEEKDAY, WEEKDAY_FEATURES
from panelcast.operators import history, leads
from panelcast.operators.splits import Timeline
from panelcast.plans.feature_tables import LazyFeatureTables
from panelcast.plans.inputs import Inputs
from panelcast.session import sql_settings
from tests.comparison import assert_same_rows
from tests.frames import day, panel, get_physical_plan

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def build(spark, odd_dir, written_plans):
    with sql_settings(spark, NO_BROADCAST_CONF, override=True):
        feature_tables = LazyFeatureTables(Inputs(spark, odd_dir))
        feature_tables.tables("training", "dates")
    return feature_tables


@pytest.fixture(scope="module")
def plans(build, written_plans):
    return {
        name: written_plans[f"{build.folder}/{name}"]
        for name in ("training", "dates", "city_days")
    }


def test_training_plan_avoids_extra_store_shuffle_and_city_sort(
    build, plans, odd_features
):
    assert not re.search(
        rf"hashpartitioning\({STORE}#.*ENSURE_REQUIREMENTS", plans["training"]
    )
    assert (
        f"ShuffledHashJoin [{CITY}#" in plans["training"]
        and f"Sort [{CITY}#" not in plans["training"]
    )
    assert_same_rows(build.training, odd_features.training)


def test_dates_are_counted_without_store_shuffle(build, plans):
    assert f"hashpartitioning({STORE}" not in plans["dates"]
    assert build.timeline == Timeline.of(build.training)


def test_day_ahead_city_means_read_each_store_day_once(build, plans):
    assert "Union" not in plans["city_days"]
    booked_days_df, stores_df = build.tables("booked_days", "stores")
    assert_same_rows(
        *(
            leads.city_means(booked_days_df, store_days_df, stores_df, max_lead=1)
            for store_days_df in (None, booked_days_df)
        ),
        tolerance=0,
    )


def test_final_weekday_medians_avoid_percentile_aggregate(spark):
    panel_df = panel(spark, a=[n * n % 23 for n in range(38)], b=[4])
    actual_df = history.final_weekday_statistics(panel_df)
    assert not re.search(r"partial_(percentile|median)", get_physical_plan(actual_df))
    expected_df = (
        history.add_weekday_statistics(panel_df)
        .filter(col(DATE) > day(30))
        .withColumn(WEEKDAY, weekday(DATE))
    )
    assert_same_rows(
        actual_df, expected_df.select(STORE, WEEKDAY, DATE, *WEEKDAY_FEATURES)
    )
