"""The linear forecaster: standardise, select features with the lasso, then fit ridge regression.

All three steps depend on the training data only through its means and cross products. These sufficient
statistics are collected in one distributed pass, after which any number of penalties and thresholds can
be evaluated on a small matrix whose size depends only on the number of features.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from panelcast.columns import DATE, MODEL_INPUTS, PREDICTED, VISITORS
from panelcast.functions.dates import DateRange
from panelcast.models.base import prepare_model_inputs, double_literal_sql, input_sql
from panelcast.operators.moments import Moments, collect_moments
from panelcast.session import create_local_df
from panelcast.sources.monthly import filter_by_periods
from panelcast.sources.storage import read_json, write_json

VARIANT = "variant"

_MAX_ITERATIONS = 20_000


@dataclass(frozen=True)
class LinearTerm:
    """One feature of a linear model. Both coefficients are on the standardised scale."""

    feature: str
    mean: float
    std: float
    lasso_coefficient: float
    selected: bool
    coefficient: float

    def contribution_sql(self) -> str:
        """Return the SQL expression for this feature's contribution to the prediction."""
        if not self.coefficient:
            return "0D"
        slope = double_literal_sql(self.coefficient / self.std)
        return (
            f"{slope} * ({input_sql(self.feature)} - {double_literal_sql(self.mean)})"
        )


@dataclass(frozen=True)
class LinearModel:
    """Fitted scaling, feature selection and coefficients, applied as a single SQL expression."""

    intercept: float
    terms: tuple[LinearTerm, ...]

    @property
    def inputs(self) -> tuple[str, ...]:
        """The features with a non-zero coefficient."""
        return tuple(term.feature for term in self.terms if term.coefficient)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``predicted`` column. Predictions may be negative."""
        term_exprs = [
            term.contribution_sql() for term in self.terms if term.coefficient
        ]
        return df.withColumn(
            PREDICTED,
            expr(" + ".join([double_literal_sql(self.intercept), *term_exprs])),
        )

    def raw_weights(self, features: Sequence[str]) -> tuple[float, ...]:
        """Return the intercept and one slope per feature on the original, unstandardised scale."""
        active_terms = [term for term in self.terms if term.coefficient]
        slopes = {term.feature: term.coefficient / term.std for term in active_terms}
        raw_intercept = self.intercept - sum(
            slopes[term.feature] * term.mean for term in active_terms
        )
        return raw_intercept, *(slopes.get(name, 0.0) for name in features)

    def save(self, path: str) -> None:
        """Save the model as a single JSON document."""
        write_json(SparkSession.active(), asdict(self), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a saved model."""
        model_data = read_json(spark, path)
        return cls(
            model_data["intercept"],
            tuple(LinearTerm(**term) for term in model_data["terms"]),
        )


class LinearVariants:
    """Several linear models applied together. Each row's ``variant`` is the index of the model that predicts it."""

    def __init__(self, spark: SparkSession, models: Sequence[LinearModel]):
        features = sorted({name for model in models for name in model.inputs})
        self.inputs = (VARIANT, *features)
        weight_cols = [f"_weight_{index}" for index in range(len(features) + 1)]
        rows = [
            (index, *model.raw_weights(features)) for index, model in enumerate(models)
        ]
        self._weights = create_local_df(
            spark,
            rows,
            ", ".join([f"{VARIANT} int", *(f"{name} double" for name in weight_cols)]),
        )
        self._sum = " + ".join(
            f"{w} * {value}"
            for w, value in zip(weight_cols, ["1", *map(input_sql, features)])
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``predicted``, which may be negative, using a broadcast join to the weights (one row per model)."""
        joined_df = df.join(broadcast(self._weights), VARIANT, "left")
        return joined_df.withColumn(PREDICTED, expr(self._sum)).drop(
            *self._weights.columns[1:]
        )


@dataclass(frozen=True)
class RidgeForecaster:
    """Hyperparameters for the linear forecaster.

    The lasso minimises half the mean squared error plus ``lasso_alpha`` times the L1 norm of the
    coefficients. Features whose absolute coefficient is at least ``threshold`` (a number, ``"mean"`` or
    ``"median"``) are selected. Ridge then minimises the sum of squared errors plus ``ridge_alpha`` times
    the squared L2 norm. The intercept is never penalised. A threshold of 0 selects every feature.
    """

    inputs: tuple[str, ...] = MODEL_INPUTS
    ridge_alpha: float = 1.0
    lasso_alpha: float = 1.0
    threshold: float | str = 1e-5

    def fit(self, df: DataFrame) -> LinearModel:
        """Fit a model in one pass over ``df``."""
        train_df = prepare_model_inputs(df, self.inputs, keep=[VISITORS])
        (moments,) = collect_moments(train_df, [*self.inputs, VISITORS])
        return self.solve(LeastSquares(moments))

    def fit_periods(
        self, df: DataFrame, periods: Sequence[DateRange]
    ) -> list[LinearModel]:
        """Fit a separate model on each period, all in one pass over ``df``. The periods may overlap."""
        train_df = prepare_model_inputs(
            filter_by_periods(df, *periods), self.inputs, keep=[DATE, VISITORS]
        )
        filters = [period.contains(DATE) for period in periods]
        return [
            self.solve(LeastSquares(moments))
            for moments in collect_moments(train_df, [*self.inputs, VISITORS], filters)
        ]

    def solve(self, problem: "LeastSquares") -> LinearModel:
        """Fit a model from precomputed sufficient statistics."""
        lasso_coefs = (
            problem.lasso(self.lasso_alpha)
            if self.threshold
            else np.zeros(len(problem.features))
        )
        selected = meets_threshold(lasso_coefs, self.threshold)
        ridge_coefs = problem.ridge(self.ridge_alpha, selected)
        term_fields = (
            problem.means,
            problem.deviations,
            lasso_coefs,
            selected,
            ridge_coefs,
        )
        terms = map(
            LinearTerm, problem.features, *(values.tolist() for values in term_fields)
        )
        return LinearModel(problem.intercept, tuple(terms))


def meets_threshold(coefficients: np.ndarray, threshold: float | str) -> np.ndarray:
    """Return a mask of the absolute coefficients that are at least a number, or their own ``mean`` or ``median``."""
    magnitudes = np.abs(coefficients)
    statistic = {"mean": np.mean, "median": np.median}.get(threshold)
    return magnitudes >= (statistic(magnitudes) if statistic else float(threshold))


class LeastSquares:
    """The regression of the last column of ``moments`` on the others, which are standardised by default.

    A constant feature standardises to 0, so its coefficient is always 0.
    """

    def __init__(self, moments: Moments, standardise: bool = True):
        if not moments.count:
            raise ValueError("There are no training rows.")
        self.features = moments.columns[:-1]
        self.means = moments.means[:-1]
        self.intercept = float(moments.means[-1])
        self.deviations = moments.deviations()[:-1]

        scale = np.where(standardise & (self.deviations > 0), self.deviations, 1.0)
        covariance = moments.scatter / moments.count
        self._count = moments.count
        self._gram = covariance[:-1, :-1] / np.outer(scale, scale)
        self._pull = covariance[:-1, -1] / scale
        self._lassos: dict[float, np.ndarray] = {}

    def ridge(self, alpha: float, selected: np.ndarray) -> np.ndarray:
        """Return ridge coefficients for the selected features and 0 for the others."""
        active = selected & (self.deviations > 0)
        penalty = np.eye(active.sum()) * alpha / self._count
        coefficients = np.zeros(len(active))
        penalised_gram = self._gram[np.ix_(active, active)] + penalty
        coefficients[active] = np.linalg.lstsq(
            penalised_gram, self._pull[active], rcond=None
        )[0]
        return coefficients

    def lasso(self, alpha: float) -> np.ndarray:
        """Return lasso coefficients, cached per ``alpha``. Eliminated features get exactly 0."""
        if alpha not in self._lassos:
            self._lassos[alpha] = self._descend(alpha)
        return self._lassos[alpha]

    def _descend(self, alpha: float) -> np.ndarray:
        """Run coordinate descent until the coefficient signs match the optimum, then solve exactly.

        The features are so collinear that the values would take many thousands of iterations to converge.
        """
        weights = np.zeros(len(self._pull))
        for _ in range(_MAX_ITERATIONS):
            previous_weights = weights.copy()
            for j in np.flatnonzero(self.deviations):
                partial_residual_cov = (
                    self._pull[j]
                    - self._gram[j] @ weights
                    + self._gram[j, j] * weights[j]
                )
                weights[j] = (
                    partial_residual_cov - max(-alpha, min(partial_residual_cov, alpha))
                ) / self._gram[j, j]
            if not np.array_equal(np.sign(weights), np.sign(previous_weights)):
                exact_solution = self._optimum_with_signs(np.sign(weights), alpha)
                if exact_solution is not None:
                    return exact_solution
            if np.abs(weights - previous_weights).max() < 1e-12:
                return weights
        raise ArithmeticError(
            f"The lasso with alpha {alpha} did not converge in {_MAX_ITERATIONS} sweeps."
        )

    def _optimum_with_signs(self, signs: np.ndarray, alpha: float) -> np.ndarray | None:
        """Solve the lasso for the given signs with one linear solve. Return None if the KKT conditions fail."""
        active = signs != 0
        weights = np.zeros(len(signs))
        rhs = (self._pull - alpha * signs)[active]
        weights[active] = np.linalg.lstsq(
            self._gram[np.ix_(active, active)], rhs, rcond=1e-12
        )[0]
        neg_gradient = self._pull - self._gram @ weights
        is_stationary = np.allclose(
            neg_gradient[active], alpha * signs[active], rtol=0, atol=1e-9
        )
        inactive_within_bounds = np.all(np.abs(neg_gradient[~active]) <= alpha + 1e-12)
        is_optimal = (
            np.array_equal(np.sign(weights), signs)
            and is_stationary
            and inactive_within_bounds
        )
        return weights if is_optimal else None
