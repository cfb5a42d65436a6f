"""Tests for column expression helpers."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import add_months, col, lit

from panelcast.functions import dates, metrics, statistics, text
from panelcast.session import create_local_df


def evaluate(spark, data_type, values, function):
    df = create_local_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(function(col("x"))).collect()]


def test_strict_date_parses_only_valid_zero_padded_dates(spark):
    date_strings = [
        "2016-02-29",
        "2017-02-29",
        "2016-2-29",
        "2016-02-29 ",
        "2016-02-29\n",
        "0000-01-01",
        "",
        None,
    ]
    assert (
        evaluate(spark, "string", date_strings, dates.strict_date)
        == [date(2016, 2, 29)] + [None] * 7
    )


def test_strict_timestamp_parses_only_valid_timestamps(spark):
    timestamp_strings = [
        "2016-03-13 02:30:00",
        "2016-03-13 24:00:00",
        "2016-03-13 10:00:60",
        "2016-03-13 10:00",
    ]
    parsed = evaluate(spark, "string", timestamp_strings, dates.strict_timestamp)
    assert [value and str(value) for value in parsed] == [
        timestamp_strings[0],
        None,
        None,
        None,
    ]


def test_month_before_matches_spark_add_months(spark):
    days = [date(2016, 1, 1) + timedelta(n) for n in range(800)]
    assert evaluate(spark, "date", days, lambda x: add_months(x, -1)) == list(
        map(dates.month_before, days)
    )


def test_same_weekday_count_matches_brute_force(spark):
    anchor = date(2016, 8, 1)
    offsets = [(start, end) for start in range(-16, 17, 3) for end in range(-16, 17)]
    rows = [
        (anchor + timedelta(start), anchor + timedelta(end)) for start, end in offsets
    ]
    count_expr = dates.same_weekday_count(lit(anchor), col("a"), col("b"))
    actual = [
        row[0]
        for row in create_local_df(spark, rows, "a date, b date")
        .select(count_expr)
        .collect()
    ]
    assert actual == [
        sum(n % 7 == 0 for n in range(start, end + 1)) for start, end in offsets
    ]


def test_leading_words_treats_each_space_as_delimiter(spark):
    names = ["a b c", "a  b", " a b", "a", None]
    assert evaluate(spark, "string", names, lambda x: text.leading_words(x, 2)) == [
        "a b",
        "a ",
        " a",
        "a",
        None,
    ]


def test_csv_fields(spark):
    lines = ["a,,c,", '"a,b","say ""hi""", x ', '"open,end', 'mid"dle,""']
    assert evaluate(spark, "string", lines, text.csv_fields) == [
        ["a", "", "c", ""],
        ["a,b", 'say "hi"', " x "],
        ['"open', "end"],
        ['mid"dle', ""],
    ]


def test_rounds_half_to_even_despite_floating_point_error(spark):
    values = [2.5, 3.5, 10.5 + 1e-12, 11.5 - 1e-12, 10.501, 0.2, None]
    assert evaluate(spark, "double", values, statistics.nearest_whole) == [
        2,
        4,
        10,
        12,
        11,
        0,
        None,
    ]


def test_array_statistics(spark):
    arrays = [[], [3.0], [0.1, 0.1, 0.1], [1.0, 2.0, 4.0, 9.0]]

    def compute_statistic(function):
        return evaluate(spark, "array<double>", arrays, function)

    assert compute_statistic(statistics.sorted_median) == [None, 3.0, 0.1, 3.0]
    assert compute_statistic(statistics.array_mean) == [
        None,
        3.0,
        pytest.approx(0.1),
        4.0,
    ]
    assert compute_statistic(statistics.array_std) == [
        None,
        0.0,
        0.0,
        pytest.approx(9.5**0.5),
    ]
    assert compute_statistic(lambda x: statistics.array_std(x, sample=True))[:3] == [
        None,
        None,
        0.0,
    ]


def test_correlation_is_null_for_constant_column_across_partitions(spark):
    df = spark.range(0, 343, 1, 7).selectExpr(
        "id", "0.1D AS constant", "if(id < 300, 2 * id, NULL) AS twice"
    )
    correlations = [
        statistics.correlation(col("id"), col(name)) for name in ("constant", "twice")
    ]
    assert tuple(df.agg(*correlations).first()) == (None, pytest.approx(1.0))


def test_regression_metrics_clip_negative_predictions_for_rmsle_only(spark):
    df = create_local_df(
        spark, [(0, -1.0), (3, 1.0), (7, 7.0)], "actual long, predicted double"
    )
    scores = df.agg(*metrics.regression_metrics("actual", "predicted")).first().asDict()
    assert scores == pytest.approx(
        {"rmsle": 0.400189, "mae": 1, "mse": 5 / 3, "r2": 0.797297}, abs=1e-6
    )
