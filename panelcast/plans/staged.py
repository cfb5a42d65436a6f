"""Training, tuning, persistence and evaluation of Spark ML forecasting pipelines built from reusable stages."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from panelcast.columns import (
    ACTUAL,
    FEATURES,
    MODEL_INPUTS,
    PREDICTED,
    STORE_DAY,
    VISITORS,
)
from panelcast.models import tuning
from panelcast.models.base import prepare_model_inputs
from panelcast.models.chain_search import grid_search_pipeline
from panelcast.models.chains import (
    baseline_chain,
    boosted_chain,
    ridge_chain,
    with_settings,
)
from panelcast.models.stages import ForecastScorer
from panelcast.operators.moments import compute_pairwise_moments
from panelcast.operators.reshape import stack
from panelcast.plans.boosted import search_folder
from panelcast.plans.feature_tables import load_or_build_features
from panelcast.session import NUMERIC_BATCH_CONF, run_concurrently, sql_settings
from panelcast.settings import FOLD_SCHEMES
from panelcast.sources.monthly import filter_by_periods
from panelcast.sources.releases import ReleaseStore
from panelcast.sources.storage import resolve_output_dir

__all__ = ["staged_model_job", "staged_model_search"]

# A variant of the default linear forecaster with fewer features and stronger regularisation.
PARAM_OVERRIDES = {
    "ColumnChooser.keepCount": 20,
    "LassoSelector.alpha": 0.1,
    "LassoSelector.threshold": "mean",
    "RidgeRegressor.alpha": 100.0,
}

PIPELINE_BUILDERS = {"ridge": ridge_chain, "boosted": boosted_chain}
PIPELINE_PARAM_GRIDS = {
    "ridge": {
        "ColumnChooser.keepCount": [0, 15],
        "LassoSelector.alpha": [0.1, 1.0],
        "RidgeRegressor.alpha": [1, 1000],
    },
    "boosted": {
        "ColumnChooser.keepCount": [0, 15],
        "GBTRegressor.maxDepth": [4, 5],
        "GBTRegressor.maxIter": [25],
    },
}


def staged_model_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature_dir: str | None = None,
    adjustments: Mapping[str, object] = PARAM_OVERRIDES,
    metric: str = "rmsle",
) -> DataFrame:
    """Fit the ``baseline``, ``ridge`` and ``adjusted`` ridge pipelines, and evaluate them on the holdout.

    All three are saved as one release in ``chains``, and the predictions come from the reloaded models.
    Features are ranked by correlation with visitors so that ``adjustments`` can select the top ones.
    """
    tables = load_or_build_features(spark, data_dir, feature_dir, FEATURES)
    train = tables.train_rows()
    holdout = tables.holdout_rows()
    ridge = ridge_chain(rank_by_correlation(train, MODEL_INPUTS))
    pipelines = {
        "baseline": baseline_chain(),
        "ridge": ridge,
        "adjusted": with_settings(ridge, adjustments),
    }
    draft = ReleaseStore(
        spark, f"{resolve_output_dir(spark, output_dir)}/chains"
    ).draft()
    evaluator = ForecastScorer(metricName=metric)

    def fit_and_evaluate(name: str, pipeline: Pipeline) -> DataFrame:
        pipeline.fit(train).save(draft.release.path(name))
        predictions = PipelineModel.load(draft.release.path(name)).transform(holdout)
        score = lit(evaluator.evaluate(predictions)).alias(metric)
        return predictions.select(
            *STORE_DAY, col(VISITORS).alias(ACTUAL), PREDICTED, score
        )

    results = run_concurrently(
        spark, [partial(fit_and_evaluate, *item) for item in pipelines.items()]
    )
    scored = draft.write("scored", stack(dict(zip(pipelines, results)), "chain"))
    draft.commit()
    return scored


def staged_model_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature_dir: str | None = None,
    chain: str = "ridge",
    grid: tuning.Grid | Sequence[tuning.Grid] | None = None,
) -> DataFrame:
    """Grid-search the ``ridge`` or ``boosted`` pipeline on time-ordered folds, and publish the best model.

    The feature count is tuned like any other hyperparameter. Features are ranked on the first fold's training
    dates to avoid leaking test data. The best pipeline is refitted on all training rows and published with
    the leaderboard as one version. The output directory can then be used as any job's ``model_dir``.
    """
    if chain not in PIPELINE_BUILDERS:
        raise ValueError(
            f"chain must be one of {', '.join(PIPELINE_BUILDERS)}, not {chain}."
        )
    search_dir = search_folder(spark, data_dir, feature_dir, output_dir)
    tables = load_or_build_features(spark, data_dir, feature_dir, FEATURES)
    train = tables.train_rows()
    folds = tables.train_dates.folds(**FOLD_SCHEMES[chain])
    pipeline = PIPELINE_BUILDERS[chain](
        rank_by_correlation(filter_by_periods(train, folds[0].train), MODEL_INPUTS)
    )
    trials = grid_search_pipeline(
        pipeline,
        train,
        folds,
        grid or PIPELINE_PARAM_GRIDS[chain],
        record_dir=f"{search_dir}/scores",
    )

    draft = ReleaseStore(spark, search_dir).draft()
    with_settings(pipeline, tuning.best_trial(trials).settings).fit(train).save(
        draft.release.path("model")
    )
    serialized_trials = [
        replace(trial, settings={"settings": json.dumps(trial.settings)})
        for trial in trials
    ]
    leaderboard = draft.write(
        "leaderboard", tuning.leaderboard(spark, serialized_trials).coalesce(1)
    )
    draft.commit()
    return leaderboard


def rank_by_correlation(df: DataFrame, inputs: Sequence[str]) -> list[str]:
    """Rank features by descending absolute correlation with visitors.

    Null values are treated as 0. Undefined correlations sort last, and ties are broken by name.
    """
    moments = compute_pairwise_moments(
        prepare_model_inputs(df, inputs, [VISITORS]), [*inputs, VISITORS]
    )
    moments = moments.filter(
        (col("feature_b") == VISITORS) & (col("feature_a") != VISITORS)
    )
    abs_correlation = coalesce(F.round(F.abs("correlation"), 12), lit(-1.0))
    with sql_settings(df.sparkSession, NUMERIC_BATCH_CONF):
        feature_scores = dict(moments.select("feature_a", abs_correlation).collect())
    return sorted(inputs, key=lambda name: (-feature_scores.get(name, -1.0), name))
