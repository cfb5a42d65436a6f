"""Tests for the features computed and state persisted at each daily step of a recursive forecast."""

import statistics

import pytest
from pyspark.sql.functions import lit

from panelcast.columns import CITY, DATE, STORE, VISITORS, WEEKDAY_FEATURES
from panelcast.models.linear import LinearModel, LinearTerm
from panelcast.models.recursive import forecast_recursively, score_recursive_forecasts
from panelcast.operators.lookback import (
    RECOMPUTED_FEATURES,
    Lookback,
    LookbackFeatures,
    recent,
)
from panelcast.session import create_local_df, sql_settings
from tests.frames import (
    collect_columns_by_date,
    day,
    compute_rmsle,
    panel,
    get_physical_plan,
)

STATE_SCHEMA = f"{STORE} string, {CITY} string, {recent(VISITORS)} array<double>"
TARGETS_SCHEMA = f"{STORE} string, {DATE} date, {CITY} string"


def make_linear_model(intercept: float, **slopes: float) -> LinearModel:
    return LinearModel(
        intercept,
        tuple(
            LinearTerm(name, 0, 1, slope, True, slope) for name, slope in slopes.items()
        ),
    )


def test_city_features_aggregate_across_batches_and_tasks_without_array_lambdas(spark):
    rows = [(f"s{n}", "xy"[n % 2], [float(n), None, 1.0]) for n in range(40)] + [
        ("new", "x", None)
    ]
    stores_df = create_local_df(spark, rows, STATE_SCHEMA).repartition(3)
    with sql_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}, override=True
    ):
        features_df = LookbackFeatures(RECOMPUTED_FEATURES, city_count=2).add(
            stores_df, day(40)
        )
        actual = features_df.select(
            STORE, "visitors_mean_7", "visitors_nbrs_lag_1", "visitors_nbrs_mean_7"
        ).collect()

    expected = {
        f"s{n}": ((n + 1) / 2, 19 + n % 2, 10 + n % 2 / 2) for n in range(40)
    } | {"new": (None, 19, 10)}
    assert {row[0]: row[1:] for row in actual} == expected
    assert "lambdafunction" not in get_physical_plan(features_df)


def test_daily_state_holds_only_current_weekday_and_carries_into_later_weeks(
    spark, tmp_path
):
    history_df = panel(spark, a=range(14)).withColumn(CITY, lit("x"))
    targets_df = create_local_df(
        spark, [("a", day(n), "x") for n in (14, 15, 28)], TARGETS_SCHEMA
    )
    options = {
        "update_bookings": False,
        "span": Lookback("all"),
        "keep": WEEKDAY_FEATURES,
    }
    result = collect_columns_by_date(
        forecast_recursively(
            make_linear_model(20), targets_df, history_df, str(tmp_path), **options
        )
    )

    weekday_histories = [[0, 7], [1, 8], [0, 7, 20]]
    for name, agg_func in zip(
        WEEKDAY_FEATURES, (statistics.fmean, statistics.median, statistics.stdev)
    ):
        assert result[name] == pytest.approx(list(map(agg_func, weekday_histories)))
    state_row = spark.read.parquet(f"{tmp_path}/{day(15)}").first()
    assert [value for value in state_row if isinstance(value, dict)] == [
        {1: 1, 8: 1, 20: 1}
    ]


def test_models_scored_together_share_targets_but_not_predictions(spark, written_plans):
    history_df = panel(spark, a=[2], b=[6]).withColumn(CITY, lit("x"))
    targets_df = create_local_df(
        spark,
        [(store_id, day(n), "x") for store_id in "ab" for n in (1, 2)],
        TARGETS_SCHEMA,
    )
    targets_df = targets_df.withColumns(
        {VISITORS: lit(9)} | {f"total_reservations_{h}": lit(0) for h in range(1, 40)}
    )
    models = [
        make_linear_model(1, visitors_lag_1=2),
        make_linear_model(3, visitors_nbrs_lag_1=1),
    ]

    written_plans.clear()
    scores = score_recursive_forecasts(models, targets_df, history_df)
    assert scores == pytest.approx(
        [compute_rmsle(9, predicted) for predicted in ([5, 11, 13, 27], [7, 10, 7, 10])]
    )
    shared_paths = [
        path
        for path in list(written_plans)
        if "/known-inputs-" in path or "/recent-days-" in path
    ]
    assert sorted(spark.read.parquet(path).count() for path in shared_paths) == [2, 4]
