"""Deterministic sampling by key hash, independent of row order, partitioning and task retries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, row_number, shiftrightunsigned, xxhash64

from panelcast.settings import SEED


def deterministic_uniform(keys: Sequence[str], seed: int = SEED) -> Column:
    """Return a uniform value in [0, 1) determined by the seed and the row's key."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / 2**53


def sample_rows(
    df: DataFrame,
    keys: Sequence[str],
    sample_size: int,
    seed: int = SEED,
    at_least: int = 0,
) -> DataFrame:
    """Uniformly sample ``sample_size`` rows from a table unique on ``keys``, numbered by ``draw_no``.

    A smaller table is returned in full. ``at_least`` is a known lower bound on the table's row count.
    If set, rows with high random values are filtered out early, so the final merge receives little
    more than ``sample_size`` rows in total instead of that many from every task.
    """
    candidates_df = df.withColumn("_draw", deterministic_uniform(keys, seed))
    if at_least:
        # The probability that fewer than `sample_size` rows pass this filter is below 1e-40.
        candidates_df = candidates_df.filter(
            col("_draw") < (sample_size + 15 * sample_size**0.5 + 200) / at_least
        )
    sort_keys = ["_draw", *keys]
    sampled_df = candidates_df.orderBy(*sort_keys).limit(sample_size)
    return sampled_df.select(
        row_number().over(Window.orderBy(*sort_keys)).alias("draw_no"), *df.columns
    )
