"""Cluster cities into markets with k-means, weighted by store count.

Stores are first aggregated to one point per feed and city, so only that aggregation scales with
the size of the catalogue.
"""

import math
from collections.abc import Sequence
from functools import cache, partial, reduce

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    avg,
    ceil,
    col,
    cos,
    count,
    explode,
    lit,
    min_by,
    radians,
    struct,
    when,
)

from panelcast.columns import CITY
from panelcast.operators.joins import join_lookup
from panelcast.operators.nearest import COORDINATE_COLUMNS
from panelcast.session import run_concurrently
from panelcast.settings import SEED
from panelcast.sources.storage import materialize, get_shared_dir

RESTARTS = 6

_FINE_CLUSTERS = 10
_TIE_TOLERANCE = 1e-9
_MEAN_CITY_REPLICAS = 8
_CITIES_PER_TASK = 50_000
_MAX_ITERATIONS = 300
_AXES = ["x", "latitude"]
_CLUSTER_KEY = ["feed", "k", "cluster"]


def build_city_points(stores: DataFrame) -> DataFrame:
    """Return ``store_count``, mean coordinates and projected longitude ``x`` per feed and city.

    ``x`` is longitude scaled by the cosine of the feed's mean city latitude, so that one unit
    covers about the same distance as a degree of latitude.
    """
    cities = (
        stores.dropna(subset=[CITY, *COORDINATE_COLUMNS])
        .groupBy("feed", CITY)
        .agg(
            count("*").alias("store_count"),
            *(avg(axis).alias(axis) for axis in COORDINATE_COLUMNS),
        )
    )
    cities = materialize(cities, "cities")
    scale_factors = cities.groupBy("feed").agg(cos(radians(avg("latitude"))).alias("x"))
    return join_lookup(cities, scale_factors, ["feed"]).withColumn(
        "x", col("x") * col("longitude")
    )


def cluster_points(
    points: DataFrame, ks: Sequence[int], seed: int = SEED, restarts: int = RESTARTS
) -> DataFrame:
    """Cluster the output of ``build_city_points`` per feed for each k, adding ``k`` and ``cluster``.

    Each clustering is the best of ``restarts`` weighted MLlib fits. These often converge to a poor local
    optimum, so if optimally merging a finer fit into k clusters costs less, that merge is refined with
    Lloyd's algorithm and used instead. In both cases, every city is assigned to its nearest centroid.
    """
    feed_stats = points.groupBy("feed").agg(count("*"), avg("store_count")).collect()
    seeds = range(seed, seed + restarts)
    tasks = [
        partial(_cluster_feed, points.filter(col("feed") == feed), *stats, ks, seeds)
        for feed, *stats in feed_stats
    ]
    feed_clusters = run_concurrently(points.sparkSession, tasks)
    empty_df = points.limit(0).withColumns({"k": lit(0), "cluster": col(CITY)})
    return materialize(
        reduce(DataFrame.unionByName, feed_clusters, empty_df), "clusters"
    )


def name_clusters(clusters: DataFrame) -> DataFrame:
    """Replace each cluster id with ``cluster_city``, the cluster's city with the most stores."""
    largest_city = min_by(CITY, struct(-col("store_count"), CITY))
    cluster_names = clusters.groupBy(_CLUSTER_KEY).agg(
        largest_city.alias("cluster_city")
    )
    return join_lookup(clusters, cluster_names, _CLUSTER_KEY).drop("cluster")


def compute_cluster_inertia(clusters: DataFrame) -> DataFrame:
    """Return ``city_count`` and the store-weighted sum of squared distances to centroids per feed and k."""
    weight = col("store_count")

    def centroid_expr(axis: str):
        weighted_mean = F.sum(weight * col(axis)) / F.sum(weight)
        return (
            when(F.min(axis) == F.max(axis), F.min(axis))
            .otherwise(weighted_mean)
            .alias(f"mid_{axis}")
        )

    centroids = clusters.groupBy(_CLUSTER_KEY).agg(*map(centroid_expr, _AXES))
    squared_distance = sum(F.pow(col(axis) - col(f"mid_{axis}"), 2) for axis in _AXES)
    return (
        join_lookup(clusters, centroids, _CLUSTER_KEY)
        .groupBy("feed", "k")
        .agg(
            count("*").alias("city_count"),
            F.sum(weight * squared_distance).alias("inertia"),
        )
    )


def find_best_merge(
    weights: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[float, list[int]]:
    """Optimally merge a small set of clusters into k groups; return the added inertia and each cluster's group."""
    n_clusters = len(weights)
    subset_weights = (
        np.arange(1 << n_clusters)[:, None] >> np.arange(n_clusters) & 1
    ) * weights
    centroids = centroids - centroids.mean(axis=0)
    mean_correction = ((subset_weights @ centroids) ** 2).sum(axis=1) / np.maximum(
        subset_weights.sum(axis=1), 1
    )
    merge_costs = (
        subset_weights @ (centroids**2).sum(axis=1) - mean_correction
    ).tolist()

    # Cluster subsets are bitmasks. The next group always contains the first remaining cluster.
    @cache
    def find_best_grouping(
        remaining: int, n_groups: int
    ) -> tuple[float, tuple[int, ...]]:
        if n_groups == 1:
            return merge_costs[remaining], (remaining,)
        candidates = [(math.inf, ())]
        submask = remaining & (remaining - 1)
        while submask:
            cost, other_masks = find_best_grouping(submask, n_groups - 1)
            candidates.append(
                (
                    cost + merge_costs[remaining ^ submask],
                    (remaining ^ submask, *other_masks),
                )
            )
            submask = (submask - 1) & remaining & (remaining - 1)
        return min(candidates)

    cost, masks = find_best_grouping((1 << n_clusters) - 1, k)
    return cost, [
        next(group for group, mask in enumerate(masks) if mask >> i & 1)
        for i in range(n_clusters)
    ]


def settle(cities: DataFrame) -> DataFrame:
    """Run Lloyd's algorithm from the existing ``cluster`` assignments until convergence or the iteration limit."""
    assignments = cities
    for _ in range(_MAX_ITERATIONS):
        distances = [
            struct(
                sum(
                    F.pow(col(axis) - coord, 2) for axis, coord in zip(_AXES, centroid)
                ),
                lit(label).alias("label"),
            )
            for label, _, *centroid in _compute_centroids(assignments)
        ]
        nearest_cluster = array_min(array(*distances)).label
        if assignments.filter(nearest_cluster != col("cluster")).isEmpty():
            break
        assignments = cities.withColumn("cluster", nearest_cluster)
    return assignments


def _compute_centroids(cities: DataFrame) -> list[tuple]:
    """Collect each cluster's label, store count and store-weighted centroid."""
    weight = col("store_count")
    centroid_exprs = [F.sum(weight * col(axis)) / F.sum(weight) for axis in _AXES]
    return sorted(
        cities.groupBy("cluster").agg(F.sum(weight), *centroid_exprs).collect()
    )


def _cluster_feed(
    cities: DataFrame,
    n_cities: int,
    mean_stores: float,
    ks: Sequence[int],
    seeds: range,
) -> DataFrame:
    spark = cities.sparkSession
    store_count = col("store_count")
    cities = cities.withColumn("features", array_to_vector(array(*_AXES)))
    # MLlib uses weights for centroid updates but not for initialisation, so replicate each city in
    # proportion to its store count. Initialisation depends on row order, so sort for determinism.
    n_replicas = ceil(_MEAN_CITY_REPLICAS * store_count / mean_stores).cast("int")
    sorted_df = cities.repartition(
        math.ceil(n_cities / _CITIES_PER_TASK), CITY
    ).sortWithinPartitions(CITY)
    get_shared_dir(spark)
    training_df = sorted_df.select(
        "features",
        explode(array_repeat(store_count / n_replicas, n_replicas)).alias("weight"),
    )
    training_df = training_df.checkpoint()

    def fit_kmeans(k: int, seed: int) -> KMeansModel:
        return KMeans(
            k=k, weightCol="weight", maxIter=_MAX_ITERATIONS, tol=0, seed=seed
        ).fit(training_df)

    def fit_with_restarts(k: int) -> tuple[float, DataFrame]:
        if k >= n_cities:
            return 0.0, cities.withColumn("cluster", col(CITY))
        models = run_concurrently(
            spark, [partial(fit_kmeans, k, seed) for seed in seeds]
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        clusters = best_model.transform(cities).withColumn(
            "cluster", col("prediction").cast("string")
        )
        return best_model.summary.trainingCost, clusters.drop("prediction")

    fine_cost, fine_clusters = fit_with_restarts(_FINE_CLUSTERS)
    labels, weights, *centroid_coords = zip(
        *_compute_centroids(fine_clusters), strict=True
    )

    def assign_clusters(k: int) -> DataFrame:
        # MLlib does not support k=1, so the merge below handles that case.
        cost, clusters = fit_with_restarts(k) if k > 1 else (math.inf, None)
        if k <= len(labels):
            merge_cost, groups = find_best_merge(
                np.array(weights), np.transpose(centroid_coords), k
            )
            if cost and fine_cost + merge_cost < (1 - _TIE_TOLERANCE) * cost:
                clusters = settle(
                    fine_clusters.replace(
                        list(labels), [f"merged {group}" for group in groups], "cluster"
                    )
                )
        return clusters.withColumn("k", lit(k)).drop("features")

    return reduce(DataFrame.unionByName, map(assign_clusters, ks))
