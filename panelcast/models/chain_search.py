"""Grid search for any ``pyspark.ml`` pipeline on time-ordered folds.

Grid candidates mostly differ in their last stages, so they are fitted as a prefix tree: candidates with
the same leading stages reuse those fitted stages. A grid of 2 feature selectors and 8 penalties thus
fits the scaler once and the selector twice per fold, where ``CrossValidator`` would fit both 16 times.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.param import Params
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from panelcast.columns import PREDICTED, VISITORS
from panelcast.functions.metrics import Scorer, rmsle
from panelcast.models.chains import with_settings
from panelcast.models.tuning import Grid, Trial, describe_scorer, expand_grid
from panelcast.operators.splits import Fold
from panelcast.session import run_concurrently
from panelcast.sources.monthly import filter_by_periods
from panelcast.sources.storage import materialize, remembered


def grid_search_pipeline(
    pipeline: Pipeline,
    df: DataFrame,
    folds: Sequence[Fold],
    grid: Grid | Sequence[Grid],
    scorer: Scorer = rmsle,
    record_dir: str | None = None,
) -> list[Trial]:
    """Score every candidate's direct (non-recursive) predictions. Parameters are named as in ``settings_of``.

    Each stage is fitted only on the fold's training dates. Scores are saved to ``record_dir`` as each
    fold completes, so a search restarted on the same data skips completed folds.
    """
    candidates = expand_grid(grid)
    if not candidates or not folds:
        raise ValueError("There must be candidates and folds.")
    candidate_stages = {
        index: with_settings(pipeline, params).getStages()
        for index, params in enumerate(candidates)
    }
    cache_key = [
        list(map(_stage_signature, stages)) for stages in candidate_stages.values()
    ], describe_scorer(scorer)

    def score_fold(fold: Fold) -> list[float]:
        test_df, scores = (
            materialize(
                filter_by_periods(df, fold.test).hint("rebalance"), "test-rows"
            ),
            {},
        )
        for indices, predictions_df in _predict_candidates(
            candidate_stages, filter_by_periods(df, fold.train), test_df
        ):
            scores |= dict.fromkeys(
                indices,
                predictions_df.agg(scorer(col(VISITORS), col(PREDICTED))).first()[0],
            )
        if None in scores.values():
            raise ValueError(f"There is no row to score in {fold.test}.")
        return [scores[index] for index in candidate_stages]

    spark = df.sparkSession
    tasks = [
        partial(
            remembered, spark, record_dir, (*cache_key, fold), partial(score_fold, fold)
        )
        for fold in folds
    ]
    scores_by_candidate = zip(*run_concurrently(spark, tasks))
    return [
        Trial(index, candidates[index], list(scores))
        for index, scores in enumerate(scores_by_candidate)
    ]


def _predict_candidates(
    candidate_stages: Mapping[int, Sequence[Params]],
    train_df: DataFrame,
    test_df: DataFrame,
) -> Iterator[tuple[list[int], DataFrame]]:
    """Yield the candidate indices and transformed test data for each distinct sequence of remaining stages."""
    if not any(candidate_stages.values()):
        yield list(candidate_stages), test_df
        return
    indices_by_signature = defaultdict(list)
    for index, (stage, *_) in candidate_stages.items():
        indices_by_signature[_stage_signature(stage)].append(index)
    for indices in indices_by_signature.values():
        stage = candidate_stages[indices[0]][0]
        transformer = stage.fit(train_df) if isinstance(stage, Estimator) else stage
        remaining_stages = {index: candidate_stages[index][1:] for index in indices}
        yield from _predict_candidates(
            remaining_stages,
            transformer.transform(train_df),
            transformer.transform(test_df),
        )


def _stage_signature(stage: Params) -> str:
    """Identify a stage by its class and parameters, which, unlike its uid, are stable across runs."""
    params = sorted(
        (param.name, repr(value)) for param, value in stage.extractParamMap().items()
    )
    return f"{type(stage).__name__}{params}"
