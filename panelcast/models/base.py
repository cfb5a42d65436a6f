"""Forecasting model interfaces and helpers for selecting and preparing input features."""

from collections.abc import Collection, Sequence
from typing import Protocol

from pyspark.sql import DataFrame


class Model(Protocol):
    """A fitted model."""

    @property
    def inputs(self) -> Sequence[str]:
        """The feature columns used for prediction."""

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``predicted`` column."""

    def save(self, path: str) -> None:
        """Save the model so that the class's ``load`` method can restore it."""


class Forecaster(Protocol):
    """An unfitted estimator that holds a model's configuration."""

    def fit(self, df: DataFrame) -> Model:
        """Fit a model that predicts ``visitors``."""


def select_input_columns(
    features: Sequence[str],
    drop: Collection[str] = (),
    ranked: Sequence[str] = (),
    keep_count: int | None = None,
) -> tuple[str, ...]:
    """Return ``features``, excluding those in ``drop`` and those ``ranked`` below the top ``keep_count``.

    Unknown names are ignored, and unranked features are kept.
    """
    excluded = {*drop, *(ranked[keep_count:] if keep_count else ())}
    return tuple(name for name in features if name not in excluded)


def input_sql(name: str) -> str:
    """Return SQL that casts a feature to double and fills nulls with 0, as all models expect."""
    return f"coalesce(double(`{name}`), 0D)"


def prepare_model_inputs(
    df: DataFrame, input_cols: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Select the ``keep`` columns unchanged, followed by the input columns converted with ``input_sql``."""
    return df.selectExpr(
        *keep, *(f"{input_sql(name)} AS `{name}`" for name in input_cols)
    )


def double_literal_sql(value: float) -> str:
    """Format a value as a SQL double literal without losing precision."""
    return f"({float(value)!r}D)"
