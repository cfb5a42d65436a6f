"""Tests for clustering cities into markets."""

import itertools
from functools import partial

import numpy as np
import pandas as pd
import pytest

from panelcast.operators import clustering
from panelcast.plans.stores import city_clusters, cluster_elbow
from panelcast.session import run_concurrently, create_local_df
from tests.frames import to_pandas

POINTS_SCHEMA = "feed string, city string, store_count long, x double, latitude double"


def compute_min_inertia(cities_pdf, k):
    """Return the minimum weighted inertia over all assignments of cities to k clusters."""
    points = cities_pdf[["x", "latitude"]].to_numpy()
    points, weights = points - points.mean(axis=0), cities_pdf["store_count"].to_numpy()
    labels = np.array(
        [(0, *rest) for rest in itertools.product(range(k), repeat=len(points) - 1)]
    )
    between_cluster_ss = 0
    for cluster in range(k):
        member_weights = (labels == cluster) * weights
        between_cluster_ss += ((member_weights @ points) ** 2).sum(axis=1) / np.maximum(
            member_weights.sum(axis=1), 1
        )
    return weights @ (points**2).sum(axis=1) - between_cluster_ss.max()


def test_markets_are_near_optimal_converged_and_named_after_largest_city(
    spark, odd_dir, tmp_path
):
    result_pdf = to_pandas(city_clusters(spark, odd_dir, str(tmp_path)))
    for _, cities_pdf in result_pdf.groupby("feed"):
        longitude_scale = np.cos(np.radians(cities_pdf["latitude"].mean()))
        assert list(cities_pdf["x"]) == pytest.approx(
            list(cities_pdf["longitude"] * longitude_scale)
        )

        markets = dict(list(cities_pdf.groupby("cluster_city")))
        assert len(markets) == min(4, len(cities_pdf))
        centroids = [
            np.average(m[["x", "latitude"]], axis=0, weights=m["store_count"])
            for m in markets.values()
        ]
        sq_distances = (
            (cities_pdf[["x", "latitude"]].to_numpy()[:, None] - centroids) ** 2
        ).sum(axis=2)
        assert [list(markets)[n] for n in sq_distances.argmin(axis=1)] == list(
            cities_pdf["cluster_city"]
        )
        assert (
            cities_pdf["store_count"] @ sq_distances.min(axis=1)
            <= 1.05 * compute_min_inertia(cities_pdf, 4) + 1e-9
        )
        for name, market in markets.items():
            assert name == min(zip(-market["store_count"], market["city"]))[1]

    market_by_store = {
        row.store_id: row.cluster_city
        for row in spark.read.parquet(f"{tmp_path}/stores").collect()
    }
    assert len(market_by_store) == 22
    assert (
        market_by_store["air_nowhere"] is None
        and market_by_store["hpg_unplaced"] is None
    )
    assert market_by_store["air_gone"] == market_by_store["air_july"] is not None


def test_elbow_inertia_is_near_optimal_and_zero_with_at_most_k_cities(spark, odd_dir):
    cities_pdf = to_pandas(city_clusters(spark, odd_dir)).query("feed == 'air'")
    inertias = {
        (row.feed, row.k): row.inertia
        for row in cluster_elbow(spark, odd_dir).collect()
    }
    for k in (3, 4, 5, 6):
        assert inertias["air", k] == pytest.approx(
            compute_min_inertia(cities_pdf, k), rel=0.05
        )
        assert inertias["hpg", k] == 0


def test_recovers_synthetic_clusters(spark):
    rng = np.random.default_rng(5)
    rows = [
        ("air", f"{label}-{n}", 1 + n, *rng.normal(centroid, 0.2).tolist())
        for label, centroid in enumerate([(0, 0), (10, 0), (0, 10)])
        for n in range(12)
    ]
    points_df = create_local_df(spark, rows, POINTS_SCHEMA)
    result_pdf = to_pandas(clustering.cluster_points(points_df, [3]))
    assert len(result_pdf) == 36
    assert (
        len(set(zip(result_pdf["city"].str[0], result_pdf["cluster"])))
        == result_pdf["cluster"].nunique()
        == 3
    )


@pytest.mark.parametrize("k", [1, 3, 7])
def test_find_best_merge_matches_brute_force(k):
    rng = np.random.default_rng(k)
    weights = rng.integers(1, 50, 7)
    centroids = rng.normal(135, 3, (7, 2))
    cities_pdf = pd.DataFrame(centroids, columns=["x", "latitude"]).assign(
        store_count=weights
    )
    added_inertia, labels = clustering.find_best_merge(weights, centroids, k)
    assert (
        added_inertia == pytest.approx(compute_min_inertia(cities_pdf, k), abs=1e-6)
        and len(set(labels)) == k
    )
    assert added_inertia == pytest.approx(
        sum(
            compute_min_inertia(group, 1)
            for _, group in cities_pdf.groupby(np.array(labels))
        ),
        abs=1e-6,
    )


def test_merging_finer_clusters_reaches_optimum_with_single_restart(spark):
    rng = np.random.default_rng(2)
    rows = [
        ("air", f"city {n}", 1 + n**3, *rng.normal(0, 1, 2).tolist()) for n in range(8)
    ]
    points_df = create_local_df(spark, rows, POINTS_SCHEMA)
    inertia_df = clustering.compute_cluster_inertia(
        clustering.cluster_points(points_df, [1, 4], restarts=1)
    )
    expected = {k: compute_min_inertia(to_pandas(points_df), k) for k in (1, 4)}
    assert {row.k: row.inertia for row in inertia_df.collect()} == pytest.approx(
        expected
    )


def count_misassigned_cities(cities_pdf: pd.DataFrame) -> int:
    """Count the cities that are not assigned to their nearest centroid."""
    clusters = dict(list(cities_pdf.groupby("cluster")))
    centroids = [
        np.average(group[["x", "latitude"]], axis=0, weights=group["store_count"])
        for group in clusters.values()
    ]
    nearest = (
        ((cities_pdf[["x", "latitude"]].to_numpy()[:, None] - centroids) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    return sum(np.array(list(clusters))[nearest] != cities_pdf["cluster"])


def test_cities_are_assigned_to_nearest_centroid_after_merge(spark, monkeypatch):
    def cluster_random_cities(seed: int) -> pd.DataFrame:
        rng = np.random.default_rng(seed)
        rows = [
            (
                "air",
                f"city {n}",
                int(rng.integers(1, 60)),
                *rng.uniform(0, 9, 2).tolist(),
            )
            for n in range(30)
        ]
        return to_pandas(
            clustering.cluster_points(
                create_local_df(spark, rows, POINTS_SCHEMA).coalesce(1), [4], restarts=1
            )
        )

    def settle_spy(cities_df):
        misassigned_counts.append(
            count_misassigned_cities(to_pandas(cities_df.drop("features")))
        )
        return original_settle(cities_df)

    misassigned_counts = []
    original_settle = clustering.settle
    monkeypatch.setattr(clustering, "settle", settle_spy)
    results = run_concurrently(
        spark, [partial(cluster_random_cities, seed) for seed in range(20)]
    )
    assert any(misassigned_counts)
    assert [
        (count_misassigned_cities(pdf), pdf["cluster"].nunique()) for pdf in results
    ] == [(0, 4)] * 20
