"""Tests that city statistics for a forecast day are computed once per city instead of once per store."""

from panelcast.columns import CITY, STORE, VISITORS
from panelcast.operators.lookback import LookbackFeatures, recent
from panelcast.session import create_local_df
from tests.frames import day


def test_city_features_are_computed_before_store_join(spark):
    rows = [
        ("a", "x", [2.0, 4.0]),
        ("b", "x", [4.0, 10.0]),
        ("c", "y", [1.0, None]),
        ("d", None, [5.0, 5.0]),
    ]
    stores_df = create_local_df(
        spark, rows, f"{STORE} string, {CITY} string, {recent(VISITORS)} array<double>"
    )
    feature_columns = [
        "visitors_nbrs_std_28",
        "visitors_lag_1",
        "visitors_nbrs_median_14",
    ]
    features_df = LookbackFeatures(feature_columns, city_count=3).add(
        stores_df, day(40)
    )

    assert features_df.columns[3:] == feature_columns
    assert sorted(
        map(tuple, features_df.select(STORE, *feature_columns).collect())
    ) == [
        ("a", 2, 2, 5),
        ("b", 2, 4, 5),
        ("c", 0, 1, 1),
        ("d", None, 5, None),
    ]
    post_join_plan, _ = (
        features_df._jdf.queryExecution().optimizedPlan().toString().split("Join", 1)
    )
    assert "sort_array" not in post_join_plan
