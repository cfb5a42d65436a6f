"""Tests for histogram-based tree training."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD

from panelcast.columns import DATE
from panelcast.models.boosted import (
    BoostedForecaster,
    fit_forecasters,
    build_training_vectors,
)
from panelcast.session import sql_settings
from tests.comparison import assert_same_rows

FEATURE_COLUMNS = ("a", "b", "c")
FORECASTER = BoostedForecaster(FEATURE_COLUMNS, trees=4, learning_rate=0.3, max_depth=3)


@pytest.fixture(scope="module")
def rows(spark):
    feature_exprs = [
        f"pmod(hash(id, {size}), {size}) - 2 AS {name}"
        for name, size in zip(FEATURE_COLUMNS, (1000, 90, 5))
    ]
    df = spark.range(20_000).selectExpr(
        "string(id) AS air_store_id", f"DATE '2016-01-04' AS {DATE}", *feature_exprs
    )
    return df.selectExpr("*", "abs(a * b) div 100 + 40 * abs(c) AS visitors")


def test_batched_fits_match_individual_fits(rows):
    forecasters = [
        replace(FORECASTER, trees=3, max_depth=1),
        replace(FORECASTER, trees=2, min_leaf_rows=3000),
    ]
    for forecaster, model in zip(
        forecasters,
        fit_forecasters(forecasters, build_training_vectors(rows, FEATURE_COLUMNS)),
    ):
        assert_same_rows(model.transform(rows), forecaster.fit(rows).transform(rows))


def test_blocks_are_cached_deserialized_and_unpersisted_after_fit(rows, monkeypatch):
    persist_calls, persist = [], RDD.persist
    monkeypatch.setattr(
        RDD,
        "persist",
        lambda rdd, level: persist_calls.append((rdd, level)) or persist(rdd, level),
    )
    replace(FORECASTER, trees=2, max_depth=1).fit(rows)
    assert persist_calls and all(
        level.deserialized and level.useDisk and not rdd.is_cached
        for rdd, level in persist_calls
    )


def test_trees_are_independent_of_arrow_batch_size(spark, rows):
    with sql_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}, override=True
    ):
        small_batch_model = FORECASTER.fit(rows)
    assert_same_rows(
        small_batch_model.transform(rows), FORECASTER.fit(rows).transform(rows)
    )
