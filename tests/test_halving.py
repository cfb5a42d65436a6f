"""Tests for successive halving over boosted tree hyperparameters."""

import numpy as np
import pytest

from panelcast.columns import DATE
from panelcast.models.boosted import BoostedForecaster, build_training_vectors
from panelcast.sources.monthly import filter_by_periods
from tests.frames import to_pandas

SMALL_SEARCH_CONFIG = {
    "grid": {"learning_rate": [0.1, 1.9], "max_depth": [1, 3]},
    "rungs": [(4, 3), (2, 6), (1, 9)],
}

pytestmark = pytest.mark.usefixtures("started_jobs")


@pytest.fixture(scope="module")
def fold(odd_features):
    return odd_features.train_dates.folds(5, count=1)[0]


def test_fit_stops_early_and_excludes_validation_rows_from_training(odd_features, fold):
    forecaster = BoostedForecaster(trees=60, learning_rate=0.6, max_depth=2)
    train_df = odd_features.train_rows()
    model = forecaster.fit_vectors(
        build_training_vectors(train_df, forecaster.inputs), fold.test.contains(DATE)
    )
    validation_df = build_training_vectors(
        filter_by_periods(train_df, fold.test), forecaster.inputs
    )
    losses = model.ensemble.evaluateEachIteration(validation_df, "squared")
    assert len(losses) < 60 and all(np.diff(losses) <= 0)
    assert model.nodes().where(
        "node = 0"
    ).first().rows == odd_features.timeline.row_count(fold.train)
