"""Helpers for building small DataFrames and collecting their columns."""

from collections.abc import Sequence
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from panelcast.columns import DATE
from panelcast.operators.panel import densify
from panelcast.session import create_local_df
from panelcast.sources.tables import SCHEMAS

MONDAY = date(2016, 1, 4)


def day(offset: int) -> date:
    return MONDAY + timedelta(offset)


def table(spark: SparkSession, name: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return create_local_df(spark, rows, SCHEMAS[name])


def panel(
    spark: SparkSession,
    start: date = MONDAY,
    step: int = 1,
    **counts_by_store: Sequence[int]
) -> DataFrame:
    """Build a dense panel from each store's visitor counts, reported every ``step`` days."""
    rows = [
        (store, start + timedelta(step * n), count)
        for store, counts in counts_by_store.items()
        for n, count in enumerate(counts)
    ]
    return densify(table(spark, "air_visit_data", rows))


def collect_columns_by_date(df: DataFrame, sort_col: str = DATE) -> dict[str, list]:
    """Collect each column as a list, ordered by ``sort_col`` (the date by default)."""
    return df.toArrow().sort_by(sort_col).to_pydict()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def compute_rmsle(actual, predicted) -> float:
    """Compute RMSLE independently of the library implementation."""
    return float(
        np.sqrt(np.mean((np.log1p(np.maximum(predicted, 0)) - np.log1p(actual)) ** 2))
    )
