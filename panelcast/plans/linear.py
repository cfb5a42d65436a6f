"""Feature selection, training, tuning, attribution and the forecast job for the linear model."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from panelcast.columns import MODEL_INPUTS, PREDICTED, STORE_DAY, VISITORS
from panelcast.functions.metrics import regression_metrics
from panelcast.models import tuning
from panelcast.models.attribution import explain_linear
from panelcast.models.linear import LinearModel, RidgeForecaster, meets_threshold
from panelcast.models.saved import load_model
from panelcast.plans.feature_tables import FeatureTables, load_or_build_features
from panelcast.plans.publishing import publish, stored_features
from panelcast.session import create_local_df
from panelcast.settings import FOLD_SCHEMES
from panelcast.sources.storage import resolve_output_dir, write_table

__all__ = [
    "lasso_selection",
    "ridge_model_fit",
    "saved_model_scoring",
    "linear_attribution",
    "ridge_grid_search",
    "ridge_forecast_job",
]


def lasso_selection(
    spark: SparkSession, data_dir: str, feature_dir: str | None = None
) -> DataFrame:
    """Standardise the model inputs and report which features the lasso selects under three thresholds."""
    terms = _fit_in_one_pass(load_or_build_features(spark, data_dir, feature_dir)).terms
    coefficients = np.array([term.lasso_coefficient for term in terms])
    selected_by_mean, selected_by_median = (
        meets_threshold(coefficients, rule).tolist() for rule in ("mean", "median")
    )
    rows = [
        (
            term.feature,
            term.mean,
            term.std,
            term.lasso_coefficient,
            term.selected,
            *selection_flags,
        )
        for term, *selection_flags in zip(terms, selected_by_mean, selected_by_median)
    ]
    schema = (
        "feature string, mean double, std double, coefficient double, "
        "selected boolean, selected_by_mean boolean, selected_by_median boolean"
    )
    return create_local_df(spark, rows, schema)


def ridge_model_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature_dir: str | None = None,
) -> DataFrame:
    """Fit the default linear model, save it to ``model`` and return its standardised coefficients."""
    model = _fit_in_one_pass(load_or_build_features(spark, data_dir, feature_dir))
    model.save(f"{resolve_output_dir(spark, output_dir)}/model")
    rows = [
        *((term.feature, term.coefficient) for term in model.terms),
        ("intercept", model.intercept),
    ]
    return create_local_df(spark, rows, "feature string, coefficient double")


def saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    feature_dir: str | None = None,
) -> DataFrame:
    """Score every row directly with a saved model and return training and holdout metrics.

    Without ``model_dir``, the default linear model is fitted and saved first. Predictions are written to ``scored``.
    """
    target_dir = resolve_output_dir(spark, output_dir)
    model = load_model(spark, model_dir) if model_dir else None
    tables = load_or_build_features(
        spark, data_dir, feature_dir, model.inputs if model else MODEL_INPUTS
    )
    if not model:
        RidgeForecaster().fit(tables.train_rows()).save(f"{target_dir}/model")
        model = load_model(spark, f"{target_dir}/model")

    scored_df = tables.with_split(model.transform(tables.training))
    scored_df = write_table(
        scored_df.select(*STORE_DAY, "split", VISITORS, PREDICTED),
        f"{target_dir}/scored",
    )
    return scored_df.groupBy("split").agg(
        count("*").alias("row_count"),
        count_if(col(PREDICTED) < 0).alias("negative_count"),
        *regression_metrics(VISITORS, PREDICTED),
    )


def linear_attribution(
    spark: SparkSession,
    data_dir: str,
    feature_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Decompose each of the linear model's holdout predictions into additive feature contributions."""
    model = LinearModel.load(spark, model_dir) if model_dir else None
    tables = load_or_build_features(
        spark, data_dir, feature_dir, model.inputs if model else MODEL_INPUTS
    )
    return explain_linear(
        model or RidgeForecaster().fit(tables.train_rows()),
        tables.holdout_rows(),
        keep=STORE_DAY,
    )


def ridge_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature_dir: str | None = None,
) -> DataFrame:
    """Rank 240 hyperparameter combinations on one-day folds, then refit and save the best linear model."""
    trials, best_model = _tune_ridge(
        load_or_build_features(spark, data_dir, feature_dir)
    )
    best_model.save(f"{resolve_output_dir(spark, output_dir)}/model")
    return tuning.leaderboard(spark, trials)


def ridge_forecast_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature_dir: str | None = None,
) -> DataFrame:
    """Tune and refit the linear model, then forecast the holdout and future periods one day at a time.

    Loads the feature job's tables from ``feature_dir``, or builds them. Writes the model, a JSON
    summary and the submission, and returns both forecasts.
    """
    tables = stored_features(spark, data_dir, feature_dir, MODEL_INPUTS)
    trials, model = _tune_ridge(tables)
    selected_features = [term.feature for term in model.terms if term.selected]
    summary = {
        "best_candidate": tuning.best_trial(trials).as_row(),
        "selected_features": selected_features,
        "selected_count": len(selected_features),
    }
    return publish(model, tables, resolve_output_dir(spark, output_dir), summary)


def _fit_in_one_pass(tables: FeatureTables) -> LinearModel:
    """Fit the default model, computing any features that are not yet materialized on the fly."""
    training_df = tables.training_rows()
    return RidgeForecaster().fit(tables.train_dates.rows_of(training_df))


def _tune_ridge(tables: FeatureTables) -> tuple[list[tuning.Trial], LinearModel]:
    train_df = tables.train_rows()
    return tuning.search_ridge(
        train_df, tables.train_dates.folds(**FOLD_SCHEMES["ridge"])
    )
