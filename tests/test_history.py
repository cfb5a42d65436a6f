"""Tests for panel densification and per-store history features."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, get, lit, spark_partition_id, weekday

from panelcast.columns import ALL_STATISTICS, DATE, OPEN_USUALLY, VISITORS
from panelcast.operators import groups, history, opening
from panelcast.operators.calendar import enrich_calendar
from panelcast.operators.panel import PanelSpec, densify
from panelcast.operators.series import autocorrelation, lagged_correlation
from panelcast.session import create_local_df
from tests.comparison import assert_same_rows
from tests.frames import collect_columns_by_date, day, panel, table


def add_history_features(df):
    df = history.add_last_month(history.add_lags(opening.add_open_usually(df)))
    df = history.add_rolling_statistics(df, ALL_STATISTICS, open_flag=OPEN_USUALLY)
    return history.add_weekday_statistics(df)


def test_densify_fills_each_entity_through_global_max_date(spark):
    rows = [("a", day(0), 5), ("a", day(0), 5), ("a", day(2), None), ("b", day(3), 2)]
    sales_df = create_local_df(spark, rows, "shop string, sold_on date, units long")
    dense_df = densify(sales_df, spec=PanelSpec("shop", "sold_on", "units"))
    assert sorted(map(tuple, dense_df.collect())) == [
        ("a", day(0), 5, True, day(0)),
        ("a", day(1), 0, False, day(0)),
        ("a", day(2), 0, True, day(0)),
        ("a", day(3), 0, False, day(0)),
        ("b", day(3), 2, True, day(3)),
    ]


def test_last_month_is_clamped_to_month_end(spark):
    result = collect_columns_by_date(
        history.add_last_month(panel(spark, date(2017, 2, 28), a=range(100, 132)))
    )
    assert result["visitors_last_month"][-5:] == [None, 100, 100, 100, 100]


def test_rolling_statistics_mask_zero_when_next_day_is_usually_closed(spark):
    open_flag = get(lit([1, 1, 0, 0, 1]), datediff(DATE, lit(day(0))))
    df = panel(spark, a=[10, 0, 20, 0, 30]).withColumn("open", open_flag)

    result = collect_columns_by_date(
        history.add_rolling_statistics(df, windows=[3], open_flag="open")
    )
    assert (
        result["visitors_mean_3"]
        == result["visitors_median_3"]
        == [None, 10, 10, 15, 10]
    )
    assert result["visitors_std_3"] == [None, 0, 0, 5, 10]

    same_day_df = history.add_rolling_statistics(
        df, ["mean"], [3], "open", same_day=True
    )
    assert collect_columns_by_date(same_day_df)["visitors_mean_3"] == [
        None,
        10,
        5,
        10,
        10,
    ]


def test_rolling_statistics_accept_custom_aggregate(spark):
    result = collect_columns_by_date(
        history.add_rolling_statistics(panel(spark, a=[1, 2, 4, 8]), [F.sum], [2])
    )
    assert result["visitors_sum_2"] == [None, 1, 3, 6]


def test_weekday_statistics_and_open_flag(spark):
    df = opening.add_open_usually(
        history.add_weekday_statistics(panel(spark, step=7, a=[0, 0, 0, 8, 6, 4]))
    )
    mondays = collect_columns_by_date(df.filter(weekday(DATE) == 0))
    assert mondays["visitors_dow_mean"] == [None, 0, 0, 0, 2, 2.8]
    assert mondays["visitors_dow_mean_4"] == [None, 0, 0, 0, 2, 3.5]
    assert mondays["visitors_dow_std"] == [
        None,
        None,
        0,
        0,
        4,
        pytest.approx(3.8987, abs=1e-4),
    ]
    assert mondays[OPEN_USUALLY] == [None, None, None, None, 0, 1]


def test_features_do_not_leak_same_day_future_or_cross_store_data(spark):
    rng = random.Random(1)
    counts = [rng.choice([0, 0, 3, 20]) for _ in range(70)]
    original_df = add_history_features(panel(spark, a=counts, b=counts))
    modified_df = add_history_features(
        panel(spark, a=counts[:50] + [999] * 20, b=[7] * 70)
    )
    up_to_change = (col(DATE) <= day(50)) & (col("air_store_id") == "a")
    assert_same_rows(
        modified_df.filter(up_to_change).drop(VISITORS),
        original_df.filter(up_to_change).drop(VISITORS),
    )


def test_history_features_add_no_extra_shuffles(spark):
    def count_shuffles(df):
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("Exchange hashpartitioning")
        )

    dense_df = panel(spark, a=[1, 2, 3], b=[4])
    assert count_shuffles(add_history_features(dense_df)) == count_shuffles(dense_df)


def test_forward_fill_uses_last_non_null_value_per_column(spark):
    past = [("a", day(0), 1, 10), ("a", day(7), 2, None), ("a", day(8), 3, 30)]
    past = create_local_df(
        spark, past, "air_store_id string, visit_date date, x int, y int"
    )
    targets_df = create_local_df(
        spark, [("a", day(14)), ("b", day(15))], "air_store_id string, visit_date date"
    )
    result = collect_columns_by_date(
        history.forward_fill_by_weekday(targets_df, past, ["x", "y"])
    )
    assert (result["x"], result["y"]) == ([2, None], [10, None])


def test_target_encoding_blends_historical_means(spark):
    df = panel(spark, a=[10, 20, 60], b=[30, 40]).withColumn(
        "kind", col("air_store_id")
    )
    totals_df = groups.aggregate_daily_totals(opening.add_open_usually(df), ["kind"])
    encoded_df = groups.encode_target(totals_df, "kind", "code", min_rows=1)
    assert collect_columns_by_date(encoded_df.filter("kind = 'a'"))["code"] == [
        None,
        15,
        pytest.approx(17.6894, abs=1e-4),
    ]
    assert collect_columns_by_date(encoded_df.filter("kind = 'b'"))["code"] == [
        None,
        25,
        25,
    ]

    future_df = create_local_df(spark, [("a",), ("unseen",), (None,)], "kind string")
    latest_encodings = dict(
        groups.add_latest_encoding(
            future_df, encoded_df, totals_df, "kind", "code"
        ).collect()
    )
    assert latest_encodings == pytest.approx(
        {"a": 17.6894, "unseen": 25, None: 25}, abs=1e-4
    )


@pytest.mark.parametrize(
    ("holidays", "distances", "last_days"),
    [
        (
            [0, 0, 1, 0, 0, 0, 1, 1, 0],
            [-2, -1, 0, 1, 2, -1, 0, 0, 1],
            [0, 0, 1, 0, 0, 0, 0, 1, 0],
        ),
        ([0, 1], [-1, 0], [0, 0]),
        ([0, 0], [None, None], [0, 0]),
    ],
)
def test_holiday_features(spark, holidays, distances, last_days):
    calendar_df = table(
        spark, "date_info", [(day(n), "", flag) for n, flag in enumerate(holidays)]
    )
    result = collect_columns_by_date(enrich_calendar(calendar_df), "calendar_date")
    assert (result["days_from_holiday"], result["holiday_to_workday_flg"]) == (
        distances,
        last_days,
    )


def test_autocorrelation_differs_from_lagged_correlation_on_trend(spark):
    df = panel(spark, trend=[1, 2, 3, 4, 5], flat=[2] * 5)

    def compute_at_lag_one(correlation_fn):
        return dict(
            correlation_fn(df, ["air_store_id"], VISITORS, 1)
            .select("air_store_id", "acf")
            .collect()
        )

    assert compute_at_lag_one(autocorrelation) == {
        "trend": pytest.approx(0.4),
        "flat": None,
    }
    assert compute_at_lag_one(lagged_correlation) == {
        "trend": pytest.approx(1.0),
        "flat": None,
    }


def test_densify_scales_partition_count_with_panel_size(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr("panelcast.operators.panel._DAYS_PER_TASK", 1000)
    num_stores = 200 * max(8, 2 * spark.sparkContext.defaultParallelism)
    bounds_expr = f"explode(array(DATE '{day(0)}', DATE '{day(19)}')) AS {DATE}"
    dense_df = densify(
        spark.range(num_stores).selectExpr(
            "string(id) AS air_store_id", bounds_expr, f"1L AS {VISITORS}"
        )
    )
    partition_sizes = [
        size for _, size in dense_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 20 * num_stores and max(partition_sizes) < 2000
