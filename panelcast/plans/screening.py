"""Profiling and screening of the training table's features for feature selection."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelcast.columns import (
    CANDIDATE_INPUTS,
    CITY,
    CITY_RESERVATIONS,
    CITY_FEATURES,
    DATE,
    FEATURES,
    STORE,
    VISITORS,
)
from panelcast.operators import screening
from panelcast.operators.joins import join_lookup
from panelcast.plans.feature_tables import LazyFeatureTables, load_or_build_features
from panelcast.plans.inputs import Inputs
from panelcast.session import run_concurrently
from panelcast.sources.csv_files import write_csv
from panelcast.sources.storage import materialize, resolve_output_dir

__all__ = [
    "feature_correlation_matrix",
    "correlation_shift",
    "feature_filter_scores",
    "feature_median_drift",
    "approx_feature_quartiles",
    "feature_screening",
]


def feature_correlation_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature_dir: str | None = None,
) -> DataFrame:
    """Compute pairwise correlations of the features and visitors, and flag nearly redundant pairs.

    Each pair uses the rows where both values are non-null. The report is written to ``correlations.csv``.
    """
    correlations = _materialize_correlations(
        load_or_build_features(spark, data_dir, feature_dir, FEATURES).training_rows()
    )
    write_csv(correlations, f"{resolve_output_dir(spark, output_dir)}/correlations.csv")
    return correlations


def correlation_shift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature_dir: str | None = None,
) -> DataFrame:
    """Compare feature correlations before and after merging cities into markets.

    Only the city features change, so each row holds both versions and both reports are computed in
    a single pass. They are written to ``correlations_before.csv`` and ``correlations_after.csv``.
    """
    inputs = Inputs(spark, data_dir)
    stores = materialize(inputs.stores_by_market(inputs.markets()), "stores")
    market_inputs = inputs.with_markets_as_cities(
        stores.filter("feed = 'air'"), stores.filter("feed = 'hpg'")
    )
    load_training = load_or_build_features(
        spark, data_dir, feature_dir, FEATURES
    ).training_rows
    training, market_days = run_concurrently(
        spark,
        [load_training, partial(LazyFeatureTables(market_inputs).table, "city_days")],
    )

    market_renames = {name: f"market_{name}" for name in CITY_FEATURES}
    training = training.join(
        market_inputs.store_attributes().selectExpr(STORE, f"{CITY} AS market"), STORE
    )
    training = join_lookup(
        training,
        market_days.withColumnsRenamed({CITY: "market", **market_renames}),
        ["market", DATE],
    )
    correlations = _materialize_correlations(
        training.fillna(0.0, [market_renames[CITY_RESERVATIONS]]),
        *market_renames.values(),
    )

    before, after = screening.split_correlations_by_variant(
        correlations, market_renames
    )
    output_root = resolve_output_dir(spark, output_dir)
    write_csv(before, f"{output_root}/correlations_before.csv")
    write_csv(after, f"{output_root}/correlations_after.csv")
    return screening.compare_correlations(before, after)


def feature_filter_scores(
    spark: SparkSession, data_dir: str, feature_dir: str | None = None
) -> DataFrame:
    """Score each feature by its dispersion and its correlation with visitors, and flag weak features."""
    training = load_or_build_features(spark, data_dir, feature_dir, FEATURES).training
    return screening.compute_filter_scores(training, FEATURES, VISITORS)


def feature_median_drift(
    spark: SparkSession, data_dir: str, feature_dir: str | None = None
) -> DataFrame:
    """Measure the drift in each feature's median between the training period and the holdout."""
    tables = load_or_build_features(spark, data_dir, feature_dir, FEATURES)
    return screening.compute_median_drift(
        tables.train_rows(), tables.holdout_rows(), FEATURES
    )


def approx_feature_quartiles(
    spark: SparkSession, data_dir: str, feature_dir: str | None = None
) -> DataFrame:
    """Profile every feature's nulls, range and approximate quartiles in a single pass."""
    training = load_or_build_features(
        spark, data_dir, feature_dir, FEATURES
    ).training_rows()
    return screening.profile_features(training, [VISITORS, *FEATURES])


def feature_screening(
    spark: SparkSession, data_dir: str, feature_dir: str | None = None
) -> DataFrame:
    """Drop features weakly related to visitors, then remove collinear ones one at a time.

    The Golden Week flag is exempt from the weak-feature filter: it is rarely set, but that week is unusually busy.
    """
    training = load_or_build_features(
        spark, data_dir, feature_dir, FEATURES
    ).training_rows()
    return screening.screen_features(
        training, CANDIDATE_INPUTS, VISITORS, ["golden_week_flg"]
    )


def _materialize_correlations(training: DataFrame, *extra_features: str) -> DataFrame:
    return materialize(
        screening.compute_pairwise_correlations(
            training, [VISITORS, *FEATURES, *extra_features]
        ),
        "correlations",
    )
