"""Tests that numeric scans apply temporary Spark settings to any session and restore the originals."""

import numpy as np
import pytest

from panelcast.operators import moments, screening
from panelcast.sources.storage import materialize

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
CODEGEN_FIELDS = "spark.sql.codegen.maxFields"


@pytest.fixture
def rows(spark):
    session = spark.newSession()
    session.conf.unset(CODEGEN_FIELDS)
    return session.range(50).selectExpr(
        "id AS a", "id % 7 AS b", "id + id % 7 * 9 + id % 3 AS c"
    )


def get_spark_settings(df) -> tuple:
    return tuple(
        df.sparkSession.conf.get(key, None) for key in (BATCH_BYTES, CODEGEN_FIELDS)
    )


def capture_spark_settings(monkeypatch, target, method_name: str, df) -> list[tuple]:
    captured = []
    original_method = getattr(target, method_name)

    def spy(*args, **kwargs):
        captured.append(get_spark_settings(df))
        return original_method(*args, **kwargs)

    monkeypatch.setattr(target, method_name, spy)
    return captured


def test_collect_moments_disables_per_row_arrow_batch_size_check(rows, monkeypatch):
    captured = capture_spark_settings(monkeypatch, type(rows), "toArrow", rows)
    assert moments.collect_moments(rows, ["a", "b"])[0].count == 50
    assert captured == [(str(2**31 - 1), "50")] and get_spark_settings(rows) == (
        None,
        None,
    )


def test_materialize_keeps_arrow_batch_limit_to_allow_long_strings(rows, monkeypatch):
    captured = capture_spark_settings(monkeypatch, type(rows.write), "parquet", rows)
    materialize(rows, "numbers")
    assert captured == [(None, "50")]


def test_screening_limits_whole_stage_codegen_for_wide_rows(rows, monkeypatch):
    captured = capture_spark_settings(monkeypatch, type(rows), "toArrow", rows)
    assert screening.screen_features(rows, ["a", "b"], "c").count() == 2
    assert captured == [(str(2**31 - 1), "50")] and get_spark_settings(rows) == (
        None,
        None,
    )


def test_pair_sums_compute_extra_matrix_products_only_for_columns_with_nulls():
    operand_widths = []

    class MatmulSpy(np.ndarray):
        def __matmul__(self, other):
            operand_widths.append(other.shape[1])
            return np.asarray(self) @ np.asarray(other)

    values = np.random.default_rng(1).normal(size=(30, 6))
    values[[3, 8], 4] = np.nan
    pair_sums = moments._PairSums(np.zeros(6))
    pair_sums.add(values.view(MatmulSpy))

    valid_mask = 1.0 - np.isnan(values)
    filled = np.nan_to_num(values)
    expected = (
        valid_mask.T @ valid_mask,
        filled.T @ valid_mask,
        (filled**2).T @ valid_mask,
        filled.T @ filled,
    )
    np.testing.assert_allclose(
        [pair_sums.counts, pair_sums.sums, pair_sums.squares, pair_sums.products],
        expected,
    )
    assert operand_widths.count(6) == 1
