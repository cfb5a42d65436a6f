"""Tests that quantile sketches preserve counts and min/max values with bounded rank error."""

import numpy as np
from pyspark.sql.functions import col

from panelcast.operators.quantiles import build_quantile_sketch
from panelcast.operators.screening import profile_features
from panelcast.session import create_local_df
from tests.frames import to_pandas


def test_quantile_sketch_is_compact_with_bounded_rank_error(spark):
    df = spark.range(300_000, numPartitions=2).selectExpr(
        "hash(id) AS scattered",
        "if(id % 5 = 0, NULL, id * id) AS rising",
        "id % 3 AS tied",
    )
    sketch_pdf = to_pandas(build_quantile_sketch(df, df.columns, 1000))
    input_pdf = to_pandas(df)
    assert len(sketch_pdf) < input_pdf.size / 100
    for position, name in enumerate(df.columns):
        values = np.sort(input_pdf[name].dropna())
        column_sketch = sketch_pdf[sketch_pdf["position"] == position]
        assert column_sketch["count"].sum() == len(input_pdf)
        column_sketch = column_sketch.dropna().sort_values("value")
        estimates = np.repeat(column_sketch["value"].to_numpy(), column_sketch["count"])
        assert (len(estimates), estimates[0], estimates[-1]) == (
            len(values),
            values[0],
            values[-1],
        )
        rank_tol = len(values) // 1000
        assert (values[:-rank_tol] <= estimates[rank_tol:]).all() and (
            estimates[:-rank_tol] <= values[rank_tol:]
        ).all()


def test_feature_profiles_are_exact_for_small_inputs(spark):
    df = create_local_df(
        spark,
        [(4, None, 7), (1, None, None), (3, None, None), (2, None, None)],
        "a int, b int, c int",
    )
    assert sorted(map(tuple, profile_features(df, df.columns).collect())) == [
        ("a", 4, 0, 1, 1, 2, 3, 4),
        ("b", 0, 4, None, None, None, None, None),
        ("c", 1, 3, 7, 7, 7, 7, 7),
    ]
    empty_profile_df = profile_features(df.where(col("a") > 9), ["a"])
    assert [tuple(row) for row in empty_profile_df.collect()] == [
        ("a", 0, 0, None, None, None, None, None)
    ]
