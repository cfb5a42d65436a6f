"""Recursive multi-step forecasting: each day's predictions are fed back as history.

Each day depends on earlier days, and the stores of a city depend on each other through the city mean, so
each day runs as one distributed job over all stores. Its result, one row per store, is checkpointed to shared
storage. This keeps query plans at a small, constant size and lets a run resume from the last completed day.
"""

from collections.abc import Collection, Sequence
from datetime import date
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, sequence, when

from panelcast import columns as names
from panelcast.columns import (
    ACTUAL,
    RESERVATIONS,
    CITY,
    CITY_RESERVATIONS,
    DATE,
    OPEN_USUALLY,
    PREDICTED,
    STORE,
    VISITORS,
)
from panelcast.functions.metrics import Scorer, floor_at_zero, rmsle
from panelcast.models.base import Forecaster, Model
from panelcast.models.linear import (
    VARIANT,
    LinearModel,
    LinearVariants,
    RidgeForecaster,
)
from panelcast.operators import lookback
from panelcast.operators.joins import HotKeys, join_lookup
from panelcast.operators.leads import select_bookings_at_lead
from panelcast.operators.panel import repartition_by_entity
from panelcast.operators.splits import Fold, Timeline
from panelcast.operators.weekday_counts import (
    CityWeekdayHistory,
    StoreWeekdayHistory,
    trading_visitors,
)
from panelcast.session import NUMERIC_BATCH_CONF, run_concurrently, sql_settings
from panelcast.sources.monthly import filter_by_periods
from panelcast.sources.storage import (
    list_complete_subdirs,
    materialize,
    new_scratch_dir,
    write_table,
)

STEP = "step"
FORECAST_COLUMNS = [STORE, DATE, STEP, ACTUAL, PREDICTED]

# Maps each measure to the column that is appended to its history after each forecast day.
_FEEDBACK_COLUMNS = {
    VISITORS: PREDICTED,
    RESERVATIONS: "booked_day_ahead",
    CITY_RESERVATIONS: "city_booked_day_ahead",
}


def forecast_recursively(
    model: Model,
    targets_df: DataFrame,
    history_df: DataFrame,
    run_dir: str | None = None,
    update_bookings: bool = True,
    refresh: Collection[str] = lookback.RECOMPUTED_FEATURES,
    span: lookback.Lookback = lookback.Lookback(),
    keep: Sequence[str] = (),
    variants: int = 0,
) -> DataFrame:
    """Forecast ``targets_df`` in date order; ``step`` is the 1-based index of each date.

    ``targets_df`` has one row per store-day with its city and the features known in advance. ``history_df``
    is a panel with cities, of which only the days before the first target date are read. For each date:

    - the features in ``refresh`` are recomputed from history and earlier predictions within ``span`` (to
      refresh booking gaps, ``history_df`` needs both booking totals, as in the training table);
    - with ``update_bookings``, bookings are those known ``step`` days ahead, taken from the
      targets' per-lead columns;
    - the prediction is clipped at 0, and later days use the clipped value.

    Null or missing features are treated as 0. The targets' own ``visitors``, if any, are only passed
    through as ``actual``, and the features in ``keep`` are returned as passed to the model. History is
    read only at the start, regardless of the span. Days already completed in ``run_dir`` are not recomputed.

    If ``variants`` is non-zero, each target is forecast independently that many times, identified by ``variant``
    in both the model input and the result. All variants share one read of the history and the targets.
    """
    if unsupported := set(refresh) - set(lookback.RECOMPUTABLE_FEATURES):
        raise ValueError(
            f"These features can't be recomputed from history: {', '.join(sorted(unsupported))}"
        )
    spark = targets_df.sparkSession
    timeline = Timeline.of(targets_df)
    # With an unlimited lookback, the city means depend on which stores are usually open on each forecast day.
    required_cols = list(
        dict.fromkeys(
            [*model.inputs, *keep, *([OPEN_USUALLY] if span.is_unlimited else [])]
        )
    )
    refresh_cols = [name for name in required_cols if name in refresh]
    variant_cols = [VARIANT] if variants else []
    exogenous_df = _select_exogenous_inputs(
        targets_df,
        timeline,
        set(required_cols) - {*refresh_cols, *variant_cols},
        update_bookings,
    )
    dates = timeline.dates
    output_cols = [*FORECAST_COLUMNS, *keep, *variant_cols]
    if not dates:
        placeholder_cols = dict.fromkeys(
            [PREDICTED, *refresh_cols], lit(0.0)
        ) | dict.fromkeys(variant_cols, lit(0))
        return exogenous_df.withColumns(placeholder_cols).select(output_cols)

    inputs_dir = new_scratch_dir(spark, "known-inputs")
    _, state = run_concurrently(
        spark,
        [
            lambda: write_table(
                exogenous_df.hint("rebalance", DATE), inputs_dir, partition_by=[DATE]
            ),
            lambda: _ForecastState(
                history_df, targets_df, dates[0], refresh_cols, span, variants
            ),
        ],
    )
    inputs_reader = spark.read.schema(exogenous_df.schema).option(
        "basePath", inputs_dir
    )
    get_checkpoint_cols = cache(
        lambda days_to_next: [*map(col, output_cols), *state.moved_on(days_to_next)]
    )

    def forecast_day(day: date, days_to_next: int) -> DataFrame:
        features_df = state.features(day).join(
            inputs_reader.parquet(f"{inputs_dir}/{DATE}={day}"), STORE, "left"
        )
        prediction = when(col(STEP).isNotNull(), floor_at_zero(col(PREDICTED)))
        return (
            model.transform(features_df)
            .withColumn(PREDICTED, prediction)
            .select(get_checkpoint_cols(days_to_next))
        )

    run_dir = run_dir or new_scratch_dir(spark, "forecast")
    completed_days = set(list_complete_subdirs(spark, run_dir))
    for day, next_day in zip(dates, [*dates[1:], dates[-1]]):
        if str(day) in completed_days:
            checkpoint_df = spark.read.parquet(f"{run_dir}/{day}")
        else:
            with sql_settings(spark, NUMERIC_BATCH_CONF):
                checkpoint_df = write_table(
                    forecast_day(day, (next_day - day).days), f"{run_dir}/{day}"
                )
        state.remember(day, checkpoint_df)

    forecast_df = spark.read.schema(checkpoint_df.schema).parquet(
        *(f"{run_dir}/{day}" for day in dates)
    )
    return forecast_df.filter(col(STEP).isNotNull()).select(output_cols)


def backtest(
    forecaster: Forecaster,
    train_df: DataFrame,
    targets_df: DataFrame,
    history_df: DataFrame,
    folds: Sequence[Fold],
    scorer: Scorer = rmsle,
) -> list[float]:
    """Score each fold by fitting on its training dates in ``train_df`` and forecasting its test dates in ``targets_df``.

    Folds are independent, so they run concurrently. Linear models are all fitted in one pass over ``train_df``.
    """
    periods, models_by_period = [fold.train for fold in folds], {}
    if periods and isinstance(forecaster, RidgeForecaster):
        models_by_period = dict(zip(periods, forecaster.fit_periods(train_df, periods)))

    def score_fold(fold: Fold) -> float:
        model = models_by_period.get(fold.train) or forecaster.fit(
            filter_by_periods(train_df, fold.train)
        )
        forecast_df = forecast_recursively(
            model, filter_by_periods(targets_df, fold.test), history_df
        )
        return forecast_df.agg(scorer(col(ACTUAL), col(PREDICTED))).first()[0]

    return run_concurrently(
        train_df.sparkSession, [partial(score_fold, fold) for fold in folds]
    )


def score_recursive_forecasts(
    models: Sequence[LinearModel],
    targets_df: DataFrame,
    history_df: DataFrame,
    scorer: Scorer = rmsle,
) -> list[float]:
    """Score the recursive forecasts of many linear models with as many Spark jobs as a single model needs.

    Each model gets its own copy of every store's recent history, so predictions don't leak between models.
    """
    combined_model = LinearVariants(targets_df.sparkSession, models)
    by_model = forecast_recursively(
        combined_model, targets_df, history_df, variants=len(models)
    ).groupBy(VARIANT)
    return [
        score
        for _, score in sorted(
            by_model.agg(scorer(col(ACTUAL), col(PREDICTED))).collect()
        )
    ]


class _ForecastState:
    """State carried between forecast days instead of the full history: one row per store, plus the city means."""

    def __init__(
        self,
        panel: DataFrame,
        stores: DataFrame,
        day: date,
        feature_names: Sequence[str],
        span: lookback.Lookback,
        variants: int,
    ):
        if variants and span.is_unlimited:
            raise ValueError("Variants can only be forecast with a limited lookback.")
        full_history_features = set(feature_names) if span.is_unlimited else set()
        self._span = span
        self._measures = lookback.get_required_measures(feature_names)
        self._of_cities = [
            name
            for name in names.CITY_WEEKDAY_FEATURES
            if name in full_history_features
        ]
        if self._of_cities and OPEN_USUALLY not in feature_names:
            raise ValueError(
                f"To refresh the cities' weekday features over all history, refresh {OPEN_USUALLY} too."
            )
        self._cities = CityWeekdayHistory(panel, day) if self._of_cities else None

        state_df = lookback.build_recent_history(
            panel, stores, day, self._measures, span
        )
        self._state = materialize(state_df, "recent-days")
        if variants:
            self._state = _replicate_per_variant(self._state, variants)
        self._columns = self._state.columns
        weekday_features = full_history_features.intersection(names.WEEKDAY_FEATURES)
        self._weekdays = (
            StoreWeekdayHistory(panel, self._state, day) if weekday_features else None
        )
        self._hot_cities = HotKeys(self._state, [CITY], spread_by=[STORE])
        self._city_count = self._state.select(CITY).distinct().count()
        lookback_features = [
            name for name in feature_names if name not in self._of_cities
        ]
        self._features = lookback.LookbackFeatures(
            lookback_features, self._city_count, self._hot_cities, span
        )

    def features(self, day: date) -> DataFrame:
        """Return every store with its features recomputed from the current state for the next forecast ``day``."""
        stores_df = self._state.selectExpr(self._columns)
        stores_df = self._features.add(
            self._weekdays.add_to(stores_df, day) if self._weekdays else stores_df, day
        )
        if not self._cities:
            return stores_df
        cities_df = self._cities.features(day).select(CITY, *self._of_cities)
        return join_lookup(
            stores_df,
            cities_df,
            [CITY],
            lookup_rows=self._city_count,
            hot=self._hot_cities,
        )

    def moved_on(self, days: int) -> list[Column | str]:
        """Return the state columns, advanced by ``days``, that a day's checkpoint must include for ``remember``."""
        columns = [
            lookback.shift_recent_values(
                name, col(_FEEDBACK_COLUMNS[name]), days, self._span
            ).alias(lookback.recent(name))
            for name in self._measures
        ]
        if self._weekdays:
            columns.append(self._weekdays.counting(col(PREDICTED)))
        if self._cities:
            columns.append(trading_visitors(PREDICTED))
        return [CITY, *columns]

    def remember(self, day: date, checkpoint_df: DataFrame) -> None:
        """Update the state from a completed day's checkpoint."""
        self._state = checkpoint_df
        for weekday_history in filter(None, (self._weekdays, self._cities)):
            weekday_history.add_day(day, checkpoint_df)


def _replicate_per_variant(stores: DataFrame, variants: int) -> DataFrame:
    """Replicate each store per ``variant``, prefixing its city with the variant to keep city aggregates separate."""
    # Tasks are sized before the explode multiplies the rows, so repartition the stores first.
    stores = repartition_by_entity(stores).withColumn(
        VARIANT, explode(sequence(lit(0), lit(variants - 1)))
    )
    return materialize(
        stores.withColumn(CITY, expr(f"concat({VARIANT}, '/', {CITY})")), "variant-days"
    )


def _select_exogenous_inputs(
    targets_df: DataFrame,
    timeline: Timeline,
    inputs: Collection[str],
    update_bookings: bool,
) -> DataFrame:
    """Select the targets' keys, steps and actual values, plus the features that don't depend on history."""
    missing_cols = {VISITORS, RESERVATIONS, CITY_RESERVATIONS, *inputs} - set(
        targets_df.columns
    )
    df = targets_df.withColumns({name: lit(None).cast("long") for name in missing_cols})
    day_ahead_cols = {
        _FEEDBACK_COLUMNS[name]: col(name) for name in (RESERVATIONS, CITY_RESERVATIONS)
    }
    df = df.withColumns({STEP: timeline.position(), **day_ahead_cols})
    if update_bookings:
        df = select_bookings_at_lead(df, col(STEP))
    return df.selectExpr(
        STORE, DATE, STEP, f"{VISITORS} AS {ACTUAL}", *day_ahead_cols, *sorted(inputs)
    )
