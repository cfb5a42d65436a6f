"""Tests that backtests run shared computations once instead of per fold or forecast."""

import pytest

from panelcast.columns import CITY, DATE, STORE
from panelcast.models import linear, recursive
from panelcast.models.linear import RidgeForecaster
from panelcast.operators.splits import Timeline
from panelcast.sources.monthly import filter_by_periods
from panelcast.sources.storage import materialize


def test_single_pass_linear_fit_matches_per_fold_fits(spark, monkeypatch):
    # The `late` feature is constant over the first fold's training dates.
    key_exprs = [
        f"string(id % 9) AS {STORE}",
        f"DATE '2016-01-04' + int(id div 9) AS {DATE}",
        f"'x' AS {CITY}",
    ]
    value_exprs = [
        "id * id % 11 AS a",
        "if(id < 72, 0.1D, id % 5) AS late",
        "id * id % 11 * 3 + id % 5 AS visitors",
    ]
    df = materialize(
        spark.range(90, numPartitions=2).selectExpr(*key_exprs, *value_exprs), "rows"
    )
    forecaster = RidgeForecaster(("a", "late"), threshold=0)
    folds = Timeline.of(df).folds(count=2)
    per_fold_models = [
        forecaster.fit(filter_by_periods(df, fold.train)) for fold in folds
    ]

    calls = []
    models = {}
    original_collect = linear.collect_moments

    def fake_forecast(model, targets_df, _):
        models[targets_df.first()[DATE]] = model
        return model.transform(targets_df).withColumnRenamed("visitors", "actual")

    monkeypatch.setattr(
        linear,
        "collect_moments",
        lambda *args: calls.append(1) or original_collect(*args),
    )
    monkeypatch.setattr(recursive, "forecast_recursively", fake_forecast)
    assert len(recursive.backtest(forecaster, df, df, df, folds)) == 2
    assert len(calls) == 1
    assert [models[fold.test.start].inputs for fold in folds] == [("a",), ("a", "late")]
    for fold, expected in zip(folds, per_fold_models):
        actual = models[fold.test.start]
        assert actual.raw_weights(forecaster.inputs) == pytest.approx(
            expected.raw_weights(forecaster.inputs)
        )
