"""Autocorrelation of daily time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lag,
    posexplode,
    try_divide,
    when,
)

from panelcast.columns import DATE
from panelcast.functions.statistics import correlation, total


def autocorrelation(
    df: DataFrame, keys: Sequence[str], value: str, max_lag: int
) -> DataFrame:
    """Compute the sample autocorrelation ``acf`` per series and ``lag_days``, using the full-series mean.

    The result is 0 if the series is too short for the lag, and null if the series is constant.
    """
    mean = avg(value).over(Window.partitionBy(*keys))
    pairs_df = _build_lagged_pairs(
        df.withColumn("_deviation", col(value) - mean), keys, "_deviation", max_lag
    )
    deviation = col("_deviation")
    acf = try_divide(total(deviation * col("earlier")), F.sum(deviation * deviation))
    return pairs_df.groupBy(*keys, "lag_days").agg(
        count("*").alias("day_count"),
        when(F.min(deviation) < F.max(deviation), acf).alias("acf"),
    )


def lagged_correlation(
    df: DataFrame, keys: Sequence[str], value: str, max_lag: int
) -> DataFrame:
    """Compute the Pearson correlation ``acf`` of current and lagged values per series and ``lag_days``."""
    pairs_df = _build_lagged_pairs(df, keys, value, max_lag)
    acf = correlation(col(value), col("earlier"))
    return pairs_df.groupBy(*keys, "lag_days").agg(acf.alias("acf"))


def _build_lagged_pairs(
    df: DataFrame, keys: Sequence[str], value: str, max_lag: int
) -> DataFrame:
    """Explode each row into one row per lag, with the lagged value in ``earlier``. Lags are row offsets."""
    window = Window.partitionBy(*keys).orderBy(DATE)
    lags = array(*(lag(value, offset).over(window) for offset in range(1, max_lag + 1)))
    pairs_df = df.select(*keys, value, lags.alias("_lags")).select(
        *keys, value, posexplode("_lags").alias("lag_days", "earlier")
    )
    return pairs_df.withColumn("lag_days", col("lag_days") + 1)
