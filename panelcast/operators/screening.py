"""Feature scoring and selection before model training."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    var_samp,
    zeroifnull,
)

from panelcast.functions.statistics import correlation
from panelcast.operators.moments import (
    Moments,
    moments_from_pairs,
    compute_pairwise_moments,
)
from panelcast.operators.quantiles import exact_quantiles, build_quantile_sketch
from panelcast.operators.reshape import (
    unpivot_features,
    restore_feature_names,
    rank_features,
)
from panelcast.session import NUMERIC_BATCH_CONF, create_local_df, sql_settings
from panelcast.sources.storage import materialize

MIN_CORRELATION = 0.2
MIN_SCALED_VARIANCE = 0.01
STRONG_CORRELATION = 0.8
MAX_VIF = 10.0
MAX_FIT_LOSS = 0.01

# A unit-diagonal matrix with an eigenvalue below this is treated as having linearly dependent columns.
_SINGULARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class EliminationStep:
    """One step of ``eliminate_collinear``. ``restored`` means the drop was reverted to preserve the fit."""

    feature: str
    vif: float
    restored: bool


def compute_pairwise_correlations(
    df: DataFrame, features: Sequence[str], threshold: float = STRONG_CORRELATION
) -> DataFrame:
    """Correlate each unique feature pair over rows where both are non-null, and flag strong correlations."""
    join_keys = ["feature_a", "feature_b"]
    feature_pairs = [(a, b) for a in features for b in features if a < b]
    pairs_df = create_local_df(
        df.sparkSession, feature_pairs, "feature_a string, feature_b string"
    )
    return pairs_df.join(
        compute_pairwise_moments(df, features), join_keys, "left"
    ).select(
        *join_keys,
        zeroifnull("row_count").alias("row_count"),
        "correlation",
        coalesce(F.abs("correlation") > threshold, lit(False)).alias("strong"),
    )


def split_correlations_by_variant(
    pairs: DataFrame, variants: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``compute_pairwise_correlations`` output in which some features also have a variant column.

    The first result uses the original features. The second uses the variants under the original names.
    """
    a, b = col("feature_a"), col("feature_b")

    def exclude_features(names: Collection[str]) -> DataFrame:
        return pairs.filter(~a.isin(*names) & ~b.isin(*names))

    renamed_df = exclude_features(variants).replace(
        list(variants.values()), list(variants), ["feature_a", "feature_b"]
    )
    return exclude_features(variants.values()), renamed_df.withColumns(
        {"feature_a": least(a, b), "feature_b": greatest(a, b)}
    )


def compare_correlations(before: DataFrame, after: DataFrame) -> DataFrame:
    """Join two ``compute_pairwise_correlations`` results and add the ``shift`` in absolute correlation."""
    join_keys = ["feature_a", "feature_b"]
    joined_df = before.selectExpr(*join_keys, "correlation AS correlation_before").join(
        after.selectExpr(*join_keys, "correlation AS correlation_after"),
        join_keys,
        "left",
    )
    shift = F.abs("correlation_after") - F.abs("correlation_before")
    return joined_df.withColumn("shift", bround(shift, 2))


def compute_filter_scores(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    min_variance: float = MIN_SCALED_VARIANCE,
    min_correlation: float = MIN_CORRELATION,
    absolute: bool = False,
) -> DataFrame:
    """Compute each feature's IQR-scaled variance and target correlation, and flag low scores.

    An IQR of 0 is treated as 1. Unless ``absolute`` is set, the signed correlation is compared with
    the threshold, so features with a strong negative correlation are also flagged as ``weak``.
    """
    moments = unpivot_features(df, features, keep=[target]).groupBy("position")
    moments = moments.agg(
        var_samp("value").alias("variance"),
        correlation(col("value"), col(target)).alias("target_correlation"),
    )
    values_df = unpivot_features(df, features)
    quartiles_df = exact_quantiles(
        values_df, ["position"], "value", {"q1": 0.25, "q3": 0.75}
    )
    quartiles_df = restore_feature_names(quartiles_df, features)

    scaled_variance = expr("variance / if(q3 > q1, pow(q3 - q1, 2), 1)")
    correlation_score = (
        F.abs("target_correlation") if absolute else col("target_correlation")
    )
    scores_df = _join_feature_results(
        features, restore_feature_names(moments, features), quartiles_df
    ).select(
        "feature",
        scaled_variance.alias("scaled_variance"),
        coalesce(scaled_variance < min_variance, lit(False)).alias("low_variance"),
        "target_correlation",
        coalesce(correlation_score < min_correlation, lit(True)).alias("weak"),
    )
    # Round so that identical features tie despite floating-point error in their sums.
    return rank_features(scores_df, bround(F.abs("target_correlation"), 13))


def compute_median_drift(
    train: DataFrame, holdout: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's exact train and holdout medians and their difference (holdout minus train)."""
    combined_df = train.withColumn("later", lit(False)).unionByName(
        holdout.withColumn("later", lit(True))
    )
    values_df = unpivot_features(combined_df, features, keep=["later"])
    medians_df = exact_quantiles(
        values_df, ["position", "later"], "value", {"median": 0.5}
    )
    pivoted_df = medians_df.groupBy("position").agg(
        expr("max(if(later, NULL, median)) AS median_train"),
        expr("max(if(later, median, NULL)) AS median_holdout"),
    )
    difference = col("median_holdout") - col("median_train")
    return _join_feature_results(
        features, restore_feature_names(pivoted_df, features)
    ).withColumn("difference", difference)


def profile_features(
    df: DataFrame, features: Sequence[str], accuracy: int = 4000
) -> DataFrame:
    """Compute each feature's exact counts and range, and quartiles with rank error at most ``1 / accuracy``."""
    sketch_df = materialize(
        build_quantile_sketch(df, features, accuracy), "value-summary"
    )
    stats_df = sketch_df.groupBy("position").agg(
        expr("sum(if(value IS NULL, 0, count)) AS value_count"),
        expr("sum(if(value IS NULL, count, 0)) AS null_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    probabilities = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    quartiles_df = exact_quantiles(
        sketch_df,
        ["position"],
        "value",
        probabilities,
        weight="count",
        interpolate=False,
    )
    profiles_df = stats_df.join(quartiles_df, "position", "left").select(
        col("position").cast("int"),
        "value_count",
        "null_count",
        "min_value",
        *probabilities,
        "max_value",
    )
    return _join_feature_results(
        features, restore_feature_names(profiles_df, features)
    ).fillna(0, ["value_count", "null_count"])


def screen_features(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    exempt_features: Collection[str] = (),
    min_correlation: float = MIN_CORRELATION,
) -> DataFrame:
    """Assign each feature a ``status``: ``weak``, ``collinear``, ``restored`` or ``kept``.

    Features whose signed target correlation is too low are dropped first, unless they are listed in
    ``exempt_features``. All remaining features go through ``eliminate_collinear``, using only rows
    with no nulls in any column. Both steps share a single pass over the data.
    """
    columns = [*features, target]
    is_complete = expr(" AND ".join(f"`{name}` IS NOT NULL" for name in df.columns))
    with sql_settings(df.sparkSession, NUMERIC_BATCH_CONF):
        pairs = compute_pairwise_moments(
            df, columns, [lit(True), is_complete]
        ).toArrow()

    correlated_features = {
        pair["feature_a"]
        for pair in pairs.to_pylist()
        if (pair["subset"], pair["feature_b"]) == (0, target)
        and pair["correlation"] is not None
        and pair["correlation"] >= min_correlation
    }
    candidates = [
        name
        for name in features
        if name in correlated_features or name in exempt_features
    ]
    results = {
        name: ("kept" if name in candidates else "weak", None, None)
        for name in features
    }
    steps = eliminate_collinear(
        moments_from_pairs(pairs, columns, 1), candidates, target
    )
    for step_number, step in enumerate(steps, start=1):
        results[step.feature] = (
            "restored" if step.restored else "collinear",
            step_number,
            step.vif,
        )

    rows = [(name, *result) for name, result in results.items()]
    schema = "feature string, status string, drop_step int, vif double"
    return create_local_df(df.sparkSession, rows, schema)


def eliminate_collinear(
    moments: Moments,
    features: Sequence[str],
    target: str,
    max_vif: float = MAX_VIF,
    max_fit_loss: float = MAX_FIT_LOSS,
) -> list[EliminationStep]:
    """Drop the feature with the highest variance inflation factor (VIF) until none exceeds ``max_vif``.

    Ties are broken by ascending feature name. A drop that lowers the adjusted R-squared by more than
    ``max_fit_loss`` is reverted and stops the elimination.
    """
    selected, steps = sorted(features), []
    while selected and moments.count:
        vifs = compute_vif(moments.select(selected))
        drop_index = int(np.argmax(vifs >= vifs.max() * (1 - 1e-10)))
        if vifs[drop_index] <= max_vif:
            break
        remaining = selected[:drop_index] + selected[drop_index + 1 :]
        fit_loss = adjusted_r2(moments, selected, target) - adjusted_r2(
            moments, remaining, target
        )
        steps.append(
            EliminationStep(
                selected[drop_index], float(vifs[drop_index]), fit_loss > max_fit_loss
            )
        )
        if steps[-1].restored:
            break
        selected = remaining
    return steps


def compute_vif(moments: Moments) -> np.ndarray:
    """Compute each column's uncentred VIF, which is infinite for perfectly collinear columns.

    The VIFs are the diagonal of the inverse of the normalised Gram matrix, so one eigendecomposition
    replaces a regression per column.
    """
    gram = moments.scatter + moments.count * np.outer(moments.means, moments.means)
    eigenvalues, eigenvectors = np.linalg.eigh(_scale_to_unit_diagonal(gram))
    is_singular = eigenvalues < _SINGULARITY_TOLERANCE
    squared_loadings = eigenvectors**2
    vifs = (squared_loadings[:, ~is_singular] / eigenvalues[~is_singular]).sum(axis=1)
    return np.where(squared_loadings[:, is_singular].sum(axis=1) > 1e-9, np.inf, vifs)


def adjusted_r2(moments: Moments, features: Sequence[str], target: str) -> float:
    """Return the adjusted R-squared of the target regressed on the features and an intercept; NaN if undefined."""
    correlations = _scale_to_unit_diagonal(moments.select([*features, target]).scatter)
    target_correlations = correlations[:-1, -1]
    coefficients, _, rank, _ = np.linalg.lstsq(
        correlations[:-1, :-1], target_correlations, rcond=_SINGULARITY_TOLERANCE
    )
    degrees_of_freedom = moments.count - rank - 1
    if degrees_of_freedom <= 0 or correlations[-1, -1] == 0:
        return float("nan")
    return float(
        1
        - (1 - coefficients @ target_correlations)
        * (moments.count - 1)
        / degrees_of_freedom
    )


def _scale_to_unit_diagonal(matrix: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.diag(matrix))
    norms[norms == 0] = 1
    return matrix / np.outer(norms, norms)


def _join_feature_results(features: Sequence[str], *results: DataFrame) -> DataFrame:
    """Left-join the results onto the full feature list, returning one row per feature."""
    joined_df = create_local_df(
        results[0].sparkSession, [(name,) for name in features], "feature string"
    )
    for result_df in results:
        joined_df = joined_df.join(result_df, "feature", "left")
    return joined_df
