"""Helpers for running the SQL statements in DuckDB and comparing tables regardless of row order."""

import shutil
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from panelcast.columns import FEATURES
from panelcast.sources.tables import SCHEMAS, table_path
from panelcast.statements import resolve_statement_dependencies


class ExpectedResults:
    """SQL statement results for one data directory. Each is computed once and cached as a table."""

    def __init__(self, data_dir: str):
        self._connection = duckdb.connect()
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            self._connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)

    def __getitem__(self, name: str) -> pa.Table:
        return self.query(f"SELECT * FROM {name}", name)

    def query(self, sql: str, *statements: str) -> pa.Table:
        """Run SQL over the input tables and the results of the named statements."""
        for statement in statements:
            for name, statement_sql in resolve_statement_dependencies(
                statement
            ).items():
                self._connection.execute(
                    f"CREATE TABLE IF NOT EXISTS {name} AS {statement_sql}"
                )
        return pa.table(self._connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats within ``tolerance``."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows

    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_cols.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, _ in sort_keys:
        if name in float_cols:
            assert (
                actual[name].is_null() == expected[name].is_null()
            ), f"nulls differ in {name}"
            actual_values, expected_values = (
                table[name].drop_null().to_numpy() for table in (actual, expected)
            )
            np.testing.assert_allclose(
                actual_values,
                expected_values,
                tolerance,
                tolerance,
                False,
                err_msg=name,
            )
        elif actual[name] != expected[name]:
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            raise AssertionError(
                next(f"{a} != {b}" for a, b in row_pairs if a[name] != b[name])
            )


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]
