"""Tests for distributed quantiles, moments, sketches, sampling and feature screening."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from panelcast.columns import FEATURES
from panelcast.operators import quantiles, screening
from panelcast.operators.moments import collect_moments
from panelcast.operators.sampling import sample_rows
from panelcast.plans import bookings, demand, opening
from panelcast.plans.feature_tables import LazyFeatureTables
from panelcast.plans.inputs import Inputs
from panelcast.session import create_local_df
from tests.comparison import ExpectedResults, assert_same_rows
from tests.frames import to_pandas

pytestmark = pytest.mark.usefixtures("started_jobs")


def create_partitioned_df(spark, pdf: pd.DataFrame):
    return spark.createDataFrame(
        pa.Table.from_pandas(pdf, preserve_index=False)
    ).repartition(5)


def eliminate_collinear_features(
    pdf: pd.DataFrame, features: list[str], target: str
) -> dict:
    """Return the expected VIF elimination steps, using one least-squares fit per feature and step."""
    # QR decomposition preserves every residual sum of squares and reduces the data to one row per column.
    matrix = pdf[[*features, target]].assign(constant=1).astype(float)
    r_factor = pd.DataFrame(np.linalg.qr(matrix, mode="r"), columns=list(matrix))

    def compute_rss(y, x):
        return ((y - x @ np.linalg.lstsq(x, y, rcond=None)[0]) ** 2).sum()

    def compute_vif(name, selected):
        y = r_factor[name].to_numpy()
        rss = compute_rss(
            y, r_factor[[other for other in selected if other != name]].to_numpy()
        )
        return math.inf if rss <= 1e-13 * (y @ y) else (y @ y) / rss

    def compute_adjusted_r2(selected):
        x = r_factor[[*selected, "constant"]].to_numpy()
        y = r_factor[target].to_numpy()
        return (
            1
            - compute_rss(y, x)
            / (len(pdf) - np.linalg.matrix_rank(x))
            / pdf[target].var()
        )

    selected, steps = sorted(features), {}
    while True:
        candidate = max(selected, key=lambda name: compute_vif(name, selected))
        if compute_vif(candidate, selected) <= 10:
            return steps
        remaining = [name for name in selected if name != candidate]
        status = (
            "restored"
            if compute_adjusted_r2(selected) - compute_adjusted_r2(remaining) > 0.01
            else "collinear"
        )
        steps[candidate] = (
            status,
            len(steps) + 1,
            pytest.approx(compute_vif(candidate, selected), rel=1e-6),
        )
        if status == "restored":
            return steps
        selected = remaining


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(0)
    groups = {
        "smooth": rng.normal(size=3001),
        "one hot value": np.r_[np.zeros(2000), rng.exponential(size=1500)],
        "pair": np.array([1.0, 4.0]),
        "single": np.array([-7.0]),
    }
    rows = [
        (name, value) for name, values in groups.items() for value in values.tolist()
    ]
    df = create_local_df(
        spark, rows + [("empty", None), ("pair", None)], "key string, x double"
    )
    probabilities = {
        "lowest": 0.0,
        "p1": 0.01,
        "median": 0.5,
        "p75": 0.75,
        "highest": 1.0,
    }

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        result = {
            row[0]: row[1:]
            for row in quantiles.exact_quantiles(
                df, ["key"], "x", probabilities
            ).collect()
        }
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert result.keys() == groups.keys()
    for name, values in groups.items():
        assert result[name] == pytest.approx(
            np.quantile(values, list(probabilities.values()))
        )


def test_outlier_bounds_are_exclusive(spark):
    counts_df = create_local_df(
        spark, [(value, 1) for value in (1, 2, 3, 4, 6)], "x long, count long"
    )
    assert sorted(
        row.x for row in quantiles.drop_outliers(counts_df, "x").collect()
    ) == [1, 2, 3, 4]


def test_histogram_bin_edges(spark):
    values = [-0.5, 0.0, 1 - 1e-12, 1.0, 3.0, 3.1]
    rows = [(series, value, 1) for series in ("wide", "flat") for value in values]
    df = create_local_df(spark, rows, "series string, value double, count long")
    bins = [quantiles.Bins("wide", 0.0, 3.0, 3), quantiles.Bins("flat", 1.0, 1.0, 3)]
    assert sorted(
        map(tuple, quantiles.histogram(df, bins, tolerance=1e-9).collect())
    ) == [
        ("wide", 0, 0, 1, 1),
        ("wide", 1, 1, 2, 2),
        ("wide", 2, 2, 3, 1),
    ]


def test_correlations_exclude_nulls_pairwise_and_are_stable_with_large_offsets(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=900)
    pdf = pd.DataFrame(
        {
            "base": base,
            "offset": 1e9 + base + rng.normal(size=900),
            "gappy": np.where(base > 0.5, np.nan, rng.normal(size=900) - base),
            "flat_where_gappy_is_known": np.where(base > 0.5, base, 0.1),
            "constant": 0.3,
            "missing": np.nan,
        }
    )
    pairs = screening.compute_pairwise_correlations(
        create_partitioned_df(spark, pdf), list(pdf)
    ).collect()
    assert len(pairs) == 15
    for pair in pairs:
        non_null = pdf[[pair.feature_a, pair.feature_b]].dropna()
        expected = (
            pytest.approx(np.corrcoef(non_null.T)[0, 1], abs=1e-7)
            if non_null.nunique().min() > 1
            else None
        )
        assert (pair.row_count, pair.correlation) == (len(non_null), expected)


def test_moments_of_overlapping_and_empty_subsets(spark):
    pdf = pd.DataFrame(
        np.random.default_rng(2).normal(5, 2, (500, 3)), columns=list("abc")
    )
    predicates = [col("a") > 4, lit(True), lit(False)]
    filtered, overall, empty = collect_moments(
        create_partitioned_df(spark, pdf), list("abc"), predicates
    )
    for moments, subset_pdf in [(filtered, pdf[pdf["a"] > 4]), (overall, pdf)]:
        assert moments.count == len(subset_pdf)
        np.testing.assert_allclose(moments.means, subset_pdf.mean())
        np.testing.assert_allclose(
            moments.scatter, subset_pdf.cov() * (len(subset_pdf) - 1)
        )
    assert empty.count == 0


def test_screening_drops_perfectly_collinear_features_and_restores_predictive_ones(
    spark,
):
    a, b, noise = np.random.default_rng(4).normal(size=(3, 600))
    pdf = pd.DataFrame(
        {"a": a, "a_near": a + 0.1 * noise, "b": b, "b_twice": 2 * b, "negative": -a}
    )
    pdf["y"] = a + b + noise
    screened_df = screening.screen_features(
        create_partitioned_df(spark, pdf), list(pdf)[:-1], "y"
    )
    result = {row[0]: row[1:] for row in screened_df.collect()}

    expected_steps = eliminate_collinear_features(
        pdf, ["a", "a_near", "b", "b_twice"], "y"
    )
    assert [status for status, *_ in expected_steps.values()] == [
        "collinear",
        "restored",
    ]
    assert result["b"] == ("collinear", 1, math.inf)
    assert result["negative"] == ("weak", None, None)
    assert {name: result[name] for name in expected_steps} == expected_steps


@pytest.mark.job("correlation_shift")
def test_market_grouping_changes_only_city_feature_correlations(job, spark, odd_dir):
    shifts = job.rows.to_pandas()
    expected_before = ExpectedResults(odd_dir)["feature_correlation_matrix"].to_pandas()
    joined_pdf = shifts.merge(expected_before, validate="one_to_one")
    assert len(joined_pdf) == len(expected_before)
    np.testing.assert_allclose(
        joined_pdf["correlation_before"], joined_pdf["correlation"], atol=1e-9
    )

    has_city_feature = (shifts["feature_a"] + shifts["feature_b"]).str.contains(
        "nbr|air_city_te"
    )
    assert (shifts.loc[~has_city_feature, "shift"].dropna() == 0).all()
    assert shifts.loc[has_city_feature, "shift"].abs().max() > 0

    inputs = Inputs(spark, odd_dir)
    stores_df = inputs.stores_by_market(inputs.markets())
    market_inputs = inputs.with_markets_as_cities(
        stores_df.where("feed = 'air'"), stores_df.where("feed = 'hpg'")
    )
    corr_matrix = to_pandas(LazyFeatureTables(market_inputs).training_rows()).corr(
        numeric_only=True
    )
    expected_after = [
        corr_matrix.loc[pair] for pair in zip(shifts["feature_a"], shifts["feature_b"])
    ]
    np.testing.assert_allclose(shifts["correlation_after"], expected_after, atol=1e-9)
    for name in ("before", "after"):
        assert spark.read.csv(
            f"{job.folder}/correlations_{name}.csv", header=True
        ).count() == len(expected_before)


@pytest.mark.job("approx_feature_quartiles")
def test_approximate_quartiles_are_within_rank_error_bound(job, odd_features):
    training_pdf = to_pandas(odd_features.training)
    profiles = job.result.collect()
    assert {profile.feature for profile in profiles} == {"visitors", *FEATURES}
    for profile in profiles:
        values = np.sort(training_pdf[profile.feature].dropna())
        assert profile[1:4] == (
            len(values),
            len(training_pdf) - len(values),
            pytest.approx(values[0]),
        )
        assert profile.max_value == pytest.approx(values[-1])
        for prob, estimate in [
            (0.25, profile.q1),
            (0.5, profile.median),
            (0.75, profile.q3),
        ]:
            low = math.floor((prob - 0.001) * len(values)) - 1
            high = math.ceil((prob + 0.001) * len(values))
            assert values[low] - 1e-9 <= estimate <= values[high] + 1e-9


def test_approximate_lead_time_quantiles_are_within_rank_error_bound(spark, odd_dir):
    lead_times = ExpectedResults(odd_dir).query(
        """SELECT feed, store_id, list_sort(list(visit_date - reserve_datetime::DATE)) AS leads
           FROM all_bookings WHERE reserve_datetime IS NOT NULL GROUP BY ALL""",
        "all_bookings",
    )
    joined_pdf = to_pandas(bookings.approx_lead_quantiles(spark, odd_dir)).merge(
        lead_times.to_pandas(), how="outer"
    )
    for store in joined_pdf.itertuples():
        assert store.bookings == len(store.leads)
        for prob, estimate in [
            (0.5, store.lead_p50),
            (0.9, store.lead_p90),
            (0.99, store.lead_p99),
        ]:
            ranks = np.flatnonzero(store.leads == estimate) + 1
            assert (
                np.abs(ranks - prob * store.bookings).min() <= 0.01 * store.bookings + 1
            )


def test_sampling_is_independent_of_partitioning_and_size_hint(spark):
    df = spark.range(50_000)
    sample_df = sample_rows(df, ["id"], 2_000)
    assert_same_rows(
        sample_rows(df.repartition(3), ["id"], 2_000, at_least=50_000), sample_df
    )

    sample_pdf = to_pandas(sample_df)
    assert sorted(sample_pdf["draw_no"]) == list(range(1, 2_001))
    assert np.abs(np.bincount(sample_pdf["id"] // 5_000) / 2_000 - 0.1).max() < 0.03
    assert set(sample_pdf["id"]) != {
        row.id for row in sample_rows(df, ["id"], 2_000, seed=1).collect()
    }


def test_row_sample_is_subset_of_panel(spark, data_dir):
    panel = ExpectedResults(data_dir)["visit_panel"].to_pandas()
    assert (
        len(
            to_pandas(demand.panel_row_sample(spark, data_dir, 500)).merge(
                panel, validate="1:1"
            )
        )
        == 500
    )
    assert demand.panel_row_sample(spark, data_dir).count() == min(len(panel), 10_000)


def test_store_sample_has_exact_weekday_medians(spark, odd_dir):
    weekdays = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]
    medians = [
        f"median(visitors) FILTER (isodow(visit_date) = {n}) AS median_{x}"
        for n, x in enumerate(weekdays, 1)
    ]
    expected = ExpectedResults(odd_dir).query(
        f"""SELECT air_store_id, count(*) AS day_count, {", ".join(medians)}
            FROM visit_panel JOIN store_status_flags USING (air_store_id, visit_date)
            WHERE closed = 0 GROUP BY ALL""",
        "store_status_flags",
    )
    assert_same_rows(
        opening.store_sample_profile(spark, odd_dir).drop("draw_no"), expected
    )

    sample = opening.store_sample_profile(spark, odd_dir, count=3).toArrow()
    assert sorted(sample["draw_no"].to_pylist()) == [1, 2, 3]
    assert_same_rows(
        sample.drop("draw_no"),
        expected.join(sample, "air_store_id", join_type="left semi"),
    )
