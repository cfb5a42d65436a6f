"""Tests for the skew-resistant lookup join and the nearest-neighbour join."""

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from panelcast.operators.joins import join_lookup
from panelcast.operators.nearest import find_nearest_sites
from panelcast.session import create_local_df
from tests.comparison import assert_same_rows

COORDINATES_SCHEMA = "latitude double, longitude double"


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: 50% of the rows are duplicates of one row and 20% have a null join key."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 1 WHEN id % 10 < 4 THEN NULL ELSE id % 997 END"
    )
    return spark.range(0, 20_000, 1, 64).selectExpr(
        f"{key_expr} AS key", "if(id % 2 = 0, 0, id) AS payload"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(500).selectExpr("id AS key", "id * 10 AS found")


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join(without_broadcasts, facts, lookup, how):
    assert_same_rows(
        join_lookup(facts, lookup, ["key"], how), facts.join(lookup, "key", how)
    )


def test_salted_join_distributes_hot_and_null_keys_across_partitions(
    spark, without_broadcasts, facts, lookup
):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined_df = join_lookup(facts, lookup, ["key"]).withColumn(
            "task", spark_partition_id()
        )
        partition_sizes = np.bincount(joined_df.toArrow()["task"].to_numpy())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert partition_sizes.max() < 0.3 * partition_sizes.sum()


def test_lookup_is_broadcast_only_within_threshold(facts, lookup):
    def is_salted(**kwargs):
        return (
            "_salt"
            in join_lookup(facts, lookup, ["key"], **kwargs)
            ._jdf.queryExecution()
            .toString()
        )

    assert not is_salted()
    assert is_salted(lookup_rows=10**9)


@pytest.mark.parametrize("leaf_size", [2, 256])
def test_nearest_sites_match_brute_force(spark, leaf_size):
    rng = np.random.default_rng(3)
    clustered_points = rng.normal([35.0, 139.0], 0.01, (400, 2))
    uniform_points = rng.uniform([-90, -180], [90, 180], (150, 2))
    boundary_points = [[0.0, 179.999], [0.0, -179.9], [89.99, 10.0], [-90.0, 0.0]]
    sites = np.vstack([clustered_points[:300], uniform_points[:50], boundary_points])
    positions = np.vstack(
        [
            clustered_points[280:],
            uniform_points[50:],
            [[0.0, -179.999], [89.99, -170.0]],
        ]
    )

    result_df = find_nearest_sites(
        create_local_df(spark, positions.tolist() + [(None, 1.0)], COORDINATES_SCHEMA),
        create_local_df(
            spark,
            [(*site, n) for n, site in enumerate(sites.tolist())],
            f"{COORDINATES_SCHEMA}, site int",
        ),
        leaf_size,
    )

    def to_cartesian(points):
        lat, lon = np.radians(points).T
        return np.column_stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )

    nearest_ids = np.linalg.norm(
        to_cartesian(positions)[:, None] - to_cartesian(sites), axis=2
    ).argmin(axis=1)
    assert sorted(map(tuple, result_df.collect())) == sorted(
        zip(*positions.T, nearest_ids)
    )


def test_nearest_sites_break_ties_by_smallest_site(spark, without_broadcasts):
    sites = [(10.0, 21.0, "c"), (10.0, 19.0, "d"), (10.0, 19.0, "b"), (10.0, None, "a")]
    result_df = find_nearest_sites(
        create_local_df(spark, [(10.0, 20.0)] * 3, COORDINATES_SCHEMA),
        create_local_df(spark, sites, f"{COORDINATES_SCHEMA}, site string"),
    )
    assert [row.site for row in result_df.collect()] == ["b"]


def test_nearest_sites_result_is_empty_without_sites(spark):
    positions_df = create_local_df(spark, [(1.0, 2.0)], COORDINATES_SCHEMA)
    assert find_nearest_sites(
        positions_df, create_local_df(spark, [], f"{COORDINATES_SCHEMA}, site int")
    ).isEmpty()
