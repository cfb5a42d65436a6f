"""Tests for configurable forecast lookbacks and the histograms that summarize the full history."""

import statistics
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, size, when

from panelcast.columns import DATE, STORE_DAY, WEEKDAY_FEATURES
from panelcast.functions import histograms
from panelcast.models.linear import LinearModel, LinearTerm
from panelcast.models.recursive import forecast_recursively
from panelcast.operators import history, weekday_counts
from panelcast.operators.lookback import RECOMPUTABLE_FEATURES, Lookback
from panelcast.session import create_local_df
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.frames import get_physical_plan, to_pandas

pytestmark = pytest.mark.usefixtures("started_jobs")


def assert_matches_simulation(forecast_pdf, predict, tables, lookback) -> None:
    reference = brute_force.forecast_with_features(
        predict, to_pandas(tables.future), to_pandas(tables.booked_panel()), lookback
    )
    forecast_pdf = forecast_pdf.set_index(STORE_DAY)
    assert set(forecast_pdf.index) == set(reference)
    for name in {"predicted", *RECOMPUTABLE_FEATURES} & set(forecast_pdf.columns):
        expected = np.array([reference[key][name] for key in forecast_pdf.index], float)
        np.testing.assert_allclose(
            forecast_pdf[name].astype(float),
            expected,
            rtol=1e-6,
            atol=1e-6,
            err_msg=name,
        )


def test_merged_histogram_statistics_match_concatenated_series(spark):
    cases = [
        ([], []),
        ([4], []),
        ([1, 1, 9], [1, 2]),
        ([0.1] * 3, [0.1] * 4),
        ([10**9, 0], [10**9 + 1, 3]),
    ]
    df = create_local_df(spark, cases, "a array<double>, b array<double>")
    left_histogram, right_histogram = (
        histograms.build_histogram(col(name)) for name in "ab"
    )
    merged = histograms.merge(left_histogram, when(size("b") > 0, right_histogram))
    for (actual,), (left, right) in zip(
        df.select(histograms.histogram_statistics(merged)).collect(), cases
    ):
        stat_specs = (
            (statistics.fmean, 1),
            (statistics.median, 1),
            (statistics.stdev, 2),
        )
        expected = [
            stat_fn(left + right) if len(left + right) >= min_size else None
            for stat_fn, min_size in stat_specs
        ]
        assert list(actual) == pytest.approx(expected)


def test_incremental_weekday_statistics_match_full_recompute(odd_features):
    panel_df = odd_features.panel
    is_new = col(DATE) >= date(2016, 10, 12)
    prior_counts = weekday_counts.update_day_counts(
        weekday_counts.count_days(panel_df), removed=[panel_df.where(is_new)]
    )
    incremental_df = weekday_counts.update_weekday_statistics(
        panel_df.where(is_new), prior_counts
    )
    recomputed_df = history.add_weekday_statistics(panel_df).where(is_new)
    assert_same_rows(
        *(
            df.select(*STORE_DAY, *WEEKDAY_FEATURES)
            for df in (incremental_df, recomputed_df)
        )
    )


def test_incremental_weekday_statistics_avoid_per_day_histogram_aggregation(
    odd_features,
):
    panel_df = odd_features.panel
    incremental_df = weekday_counts.update_weekday_statistics(
        panel_df, weekday_counts.count_days(panel_df.limit(0))
    )
    recomputed_df = history.add_weekday_statistics(panel_df)
    assert (
        "lambdafunction" not in get_physical_plan(incremental_df).partition("Window")[0]
    )
    assert_same_rows(
        *(
            df.select(*STORE_DAY, *WEEKDAY_FEATURES)
            for df in (incremental_df, recomputed_df)
        )
    )


@pytest.mark.parametrize("lookback", ["all", 45, 5])
def test_recomputed_features_respect_lookback(odd_features, written_plans, lookback):
    coefs = dict(
        zip(
            RECOMPUTABLE_FEATURES,
            np.random.default_rng(4)
            .uniform(-0.02, 0.02, len(RECOMPUTABLE_FEATURES))
            .tolist(),
        )
    )
    # These coefficients forecast 0 on closed days, which exercises the masking logic over the whole horizon.
    coefs |= {"visitors_dow_median_4": 0.8, "visitors_lag_1": 0.1}
    model = LinearModel(
        -3,
        tuple(LinearTerm(name, 0, 1, coef, True, coef) for name, coef in coefs.items()),
    )

    def predict(features: dict) -> float:
        return -3 + sum(coef * (features[name] or 0) for name, coef in coefs.items())

    written_plans.clear()
    settings = {
        "refresh": RECOMPUTABLE_FEATURES,
        "span": Lookback(lookback),
        "keep": RECOMPUTABLE_FEATURES,
    }
    forecast_df = forecast_recursively(
        model, odd_features.future, odd_features.booked_panel(), **settings
    )
    assert_matches_simulation(to_pandas(forecast_df), predict, odd_features, lookback)
    daily_plans = [
        plan for path, plan in list(written_plans.items()) if "/forecast-" in path
    ]
    assert daily_plans and not any("visit_month" in plan for plan in daily_plans)


@pytest.mark.parametrize("span", [0, -3, "year", 1.5])
def test_lookback_rejects_invalid_span(span):
    with pytest.raises(ValueError, match="lookback"):
        Lookback(span)
