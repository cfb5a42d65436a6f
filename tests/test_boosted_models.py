"""Tests for boosted trees and their explanations. Ensembles are kept small because each tree triggers Spark jobs."""

import inspect
import itertools
import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext

from panelcast.columns import DATE
from panelcast.models.boosted import BoostedForecaster, BoostedModel
from panelcast.session import create_local_df
from tests.comparison import assert_same_rows
from tests.frames import day, compute_rmsle, to_pandas

FEATURE_COLUMNS = ("a", "b", "c", "constant")
FORECASTER = BoostedForecaster(
    FEATURE_COLUMNS, trees=4, learning_rate=0.3, max_depth=4, min_leaf_rows=5
)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(8)
    data = []
    for n in range(400):
        a, b, c = rng.integers(0, 12, 3).tolist()
        data.append(
            (
                f"s{n % 40}",
                day(n // 40),
                a,
                b,
                None if c == 0 else c,
                1,
                a * b + 5 * (c > 6) + n % 3,
            )
        )
    schema = "air_store_id string, visit_date date, a int, b int, c int, constant int, visitors long"
    return create_local_df(spark, data, schema)


@pytest.fixture(scope="module")
def model(rows):
    return FORECASTER.fit(rows)


def compute_conditional_expectation(nodes, row, known_features):
    """Return the model's expected output conditioned on the row's values for ``known_features``."""

    def evaluate_node(tree_id, node_id):
        node = nodes[tree_id, node_id]
        if node.feature is None:
            return node.value
        if node.feature in known_features:
            return evaluate_node(
                tree_id,
                node.left if (row[node.feature] or 0) <= node.threshold else node.right,
            )
        return sum(
            evaluate_node(tree_id, n) * nodes[tree_id, n].rows / node.rows
            for n in (node.left, node.right)
        )

    return sum(evaluate_node(tree_id, 0) for tree_id, node_id in nodes if node_id == 0)


def test_save_and_load_preserves_predictions(spark, model, rows, tmp_path):
    model.save(str(tmp_path))
    assert_same_rows(
        BoostedModel.load(spark, str(tmp_path)).transform(rows), model.transform(rows)
    )


def test_log_target_lowers_rmsle_and_is_persisted(spark, model, rows, tmp_path):
    replace(FORECASTER, log_target=True).fit(rows).save(str(tmp_path))
    log_pdf, baseline_pdf = (
        to_pandas(m.transform(rows))
        for m in (BoostedModel.load(spark, str(tmp_path)), model)
    )
    assert compute_rmsle(
        baseline_pdf["visitors"], log_pdf["predicted"]
    ) < compute_rmsle(baseline_pdf["visitors"], baseline_pdf["predicted"])


def test_truncated_ensemble_matches_smaller_fit_regardless_of_row_order(model, rows):
    two_tree_model = replace(FORECASTER, trees=2).fit(rows.repartition(3))
    assert_same_rows(
        model.first_trees(2).transform(rows), two_tree_model.transform(rows)
    )


def test_tree_update_equals_learning_rate_times_mean_residual(model, rows):
    one_tree_pdf, two_tree_pdf = (
        to_pandas(model.first_trees(n).transform(rows)) for n in (1, 2)
    )
    prediction_delta = (two_tree_pdf["predicted"] - one_tree_pdf["predicted"]).round(9)
    mean_residuals = (
        (one_tree_pdf["visitors"] - one_tree_pdf["predicted"])
        .groupby(prediction_delta)
        .mean()
    )
    np.testing.assert_allclose(
        mean_residuals.index, FORECASTER.learning_rate * mean_residuals, atol=1e-8
    )


def test_fit_is_independent_of_core_count(spark, monkeypatch):
    feature_exprs = [
        f"pmod(hash(id, {seed}), 1000) AS {name}"
        for seed, name in enumerate(FEATURE_COLUMNS)
    ]
    df = spark.range(90_000).selectExpr(
        "string(id) AS air_store_id", f"DATE '2016-01-04' AS {DATE}", *feature_exprs
    )
    df = df.selectExpr("*", "a * b div 1000 + c div 100 AS visitors")
    predictions = []
    for cores in (1, 16):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        predictions.append(
            replace(FORECASTER, trees=2).fit(df.repartition(cores)).transform(df)
        )
    assert_same_rows(*predictions)
