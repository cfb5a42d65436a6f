"""Forecast accuracy metrics, as aggregate expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, log1p, sqrt, try_divide, var_pop, when

# A scorer maps the actual and predicted columns to an aggregate for which lower is better.
Scorer = Callable[[Column, Column], Column]


def floor_at_zero(predicted: Column) -> Column:
    """Clip negative predictions to 0, preserving nulls."""
    return when(predicted < 0, 0.0).otherwise(predicted)


def rmsle(actual: Column, predicted: Column) -> Column:
    """Return the root mean squared logarithmic error, with negative predictions clipped to 0."""
    return sqrt(avg(F.pow(log1p(floor_at_zero(predicted)) - log1p(actual), 2)))


def mae(actual: Column, predicted: Column) -> Column:
    """Return the mean absolute error."""
    return avg(F.abs(actual - predicted))


def mse(actual: Column, predicted: Column) -> Column:
    """Return the mean squared error."""
    return avg(F.pow(actual - predicted, 2))


def r2(actual: Column, predicted: Column) -> Column:
    """Return the coefficient of determination, or null if the actual values are constant."""
    unexplained = try_divide(mse(actual, predicted), var_pop(actual))
    return when(F.min(actual) < F.max(actual), 1 - unexplained)


SCORERS: dict[str, Scorer] = {"rmsle": rmsle, "mae": mae, "mse": mse}


def regression_metrics(actual: str, predicted: str) -> list[Column]:
    """Return all four metrics, aliased as ``rmsle``, ``mae``, ``mse`` and ``r2``."""
    return [
        metric(col(actual), col(predicted)).alias(metric.__name__)
        for metric in (rmsle, mae, mse, r2)
    ]
