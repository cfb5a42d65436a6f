"""Forecast error reports.

Each report evaluates the baseline's holdout forecast by default. Pass ``forecast_dir`` to evaluate a
stored forecast instead, such as the ``holdout`` table written by a model job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from panelcast.columns import ACTUAL, CITY, PREDICTED
from panelcast.operators import evaluation
from panelcast.operators.reshape import ALL, GROUP_KEY, explode_by_dimension
from panelcast.operators.series import autocorrelation
from panelcast.plans.baseline import baseline_residuals
from panelcast.plans.inputs import Inputs
from panelcast.sources.storage import materialize

__all__ = [
    "forecast_metrics",
    "daily_errors",
    "error_profile",
    "error_autocorrelation",
    "error_box_stats",
    "forecast_histograms",
]


def forecast_metrics(
    spark: SparkSession, data_dir: str, forecast_dir: str | None = None
) -> DataFrame:
    """Compute a forecast's RMSLE, MAE, MSE and R-squared, overall and per city and genre."""
    return evaluation.score(
        _explode_residual_groups(_load_residuals(spark, data_dir, forecast_dir)),
        GROUP_KEY,
    )


def daily_errors(
    spark: SparkSession, data_dir: str, forecast_dir: str | None = None
) -> DataFrame:
    """Compute daily means of actuals, predictions and errors, overall and per city and genre."""
    return evaluation.daily_means(
        _explode_residual_groups(_load_residuals(spark, data_dir, forecast_dir)),
        GROUP_KEY,
    )


def error_profile(
    spark: SparkSession, data_dir: str, forecast_dir: str | None = None
) -> DataFrame:
    """Profile daily errors per city and genre: bias, dispersion, extremes and autocorrelation.

    The ``_scaled`` columns are relative to the worst group in the same dimension.
    """
    daily = daily_errors(spark, data_dir, forecast_dir).filter(col("dimension") != ALL)
    profiles = evaluation.profile_errors(materialize(daily, "daily-errors"), GROUP_KEY)
    return evaluation.add_scaled(
        materialize(profiles, "error-profiles"),
        "dimension",
        evaluation.PROFILE_MEASURES,
    )


def error_autocorrelation(
    spark: SparkSession,
    data_dir: str,
    forecast_dir: str | None = None,
    max_lag: int = 14,
) -> DataFrame:
    """Compute the autocorrelation of daily errors, overall and per group, to detect residual seasonality."""
    return autocorrelation(
        daily_errors(spark, data_dir, forecast_dir), GROUP_KEY, "mean_error", max_lag
    )


def error_box_stats(
    spark: SparkSession, data_dir: str, forecast_dir: str | None = None
) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts of the daily mean error per city and genre."""
    daily = daily_errors(spark, data_dir, forecast_dir).filter(col("dimension") != ALL)
    return evaluation.box_statistics(daily, GROUP_KEY)


def forecast_histograms(
    spark: SparkSession, data_dir: str, forecast_dir: str | None = None
) -> DataFrame:
    """Build histograms of actual and predicted visitors (19 shared bins) and of errors (29 separate bins)."""
    residuals = materialize(_load_residuals(spark, data_dir, forecast_dir), "residuals")
    return evaluation.shared_histograms(
        residuals, [([ACTUAL, PREDICTED], 19), (["error"], 29)]
    )


def _load_residuals(
    spark: SparkSession, data_dir: str, forecast_dir: str | None
) -> DataFrame:
    if forecast_dir is None:
        return baseline_residuals(spark, data_dir)
    return evaluation.residuals(
        spark.read.parquet(forecast_dir), Inputs(spark, data_dir).store_attributes()
    )


def _explode_residual_groups(residuals: DataFrame) -> DataFrame:
    return explode_by_dimension(
        residuals, {ALL: lit(ALL), "city": col(CITY), "genre": col("genre")}
    )
