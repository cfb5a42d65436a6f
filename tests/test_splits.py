"""Tests for holdout splits, cross-validation folds and hyperparameter search helpers."""

import itertools

import pytest
from panelcast.models.base import select_input_columns
from panelcast.operators.splits import Timeline
from panelcast.session import create_local_df
from tests.frames import collect_columns_by_date, day


def timeline(num_days):
    return Timeline({day(n): n for n in range(1, num_days + 1)})


def test_folds_test_on_latest_windows_and_train_on_preceding_dates():
    folds = timeline(10).folds(test_days=2, max_train_days=5, count=3)
    bounds = [
        (fold.train.start, fold.train.end, fold.test.start, fold.test.end)
        for fold in folds
    ]
    assert bounds == [
        tuple(map(day, offsets))
        for offsets in [(1, 4, 5, 6), (2, 6, 7, 8), (4, 8, 9, 10)]
    ]
    assert timeline(10).row_count(folds[0].test) == 11


def test_folds_require_at_least_one_training_date():
    with pytest.raises(ValueError, match="no training date"):
        timeline(10).folds(test_days=2, count=5)


@pytest.mark.parametrize(
    ("dates", "held_out"), [(0, 0), (1, 1), (10, 1), (11, 2), (70, 7)]
)
def test_holdout_is_ten_percent_of_dates_rounded_up(dates, held_out):
    train, holdout = timeline(dates).split(0.1)
    assert (len(train.dates), len(holdout.dates)) == (dates - held_out, held_out)


def test_buckets(spark):
    week_timeline = timeline(7)
    df = create_local_df(
        spark, [(date,) for date in week_timeline.dates], "visit_date date"
    )
    assert collect_columns_by_date(df.withColumn("bucket", week_timeline.bucket(5)))[
        "bucket"
    ] == [0, 0, 1, 2, 2, 3, 4]


def test_select_input_columns_ignores_unknown_and_keeps_unranked_columns():
    assert select_input_columns(
        "abcde", drop=["b", "z"], ranked=["d", "a", "c"], keep_count=1
    ) == ("d", "e")
