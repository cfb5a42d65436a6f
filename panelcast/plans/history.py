"""Build the visit panel and the features derived only from each store's or city's own history."""

from pyspark.sql import DataFrame, SparkSession

from panelcast import columns as names
from panelcast.columns import CITY, DATE, OPEN_USUALLY, STORE, STORE_DAY
from panelcast.operators import groups, history
from panelcast.operators.opening import add_open_usually
from panelcast.plans.inputs import Inputs

__all__ = [
    "visit_panel",
    "visitor_lags",
    "rolling_visitor_stats",
    "weekday_visitor_stats",
    "city_visitor_features",
    "carry_last_features",
]


def visit_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Densify the daily reports to one row per store and day, filling missing days with 0."""
    return Inputs(spark, data_dir).panel


def visitor_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visitor lags of one day, one week, four weeks and one calendar month for each store-day."""
    lagged_df = history.add_last_month(history.add_lags(visit_panel(spark, data_dir)))
    return lagged_df.select(*STORE_DAY, *names.LAG_FEATURES)


def rolling_visitor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7-, 14- and 28-day visitor statistics per store, excluding zeros from regular closing days."""
    panel = add_open_usually(visit_panel(spark, data_dir))
    rolling_df = history.add_rolling_statistics(
        panel, names.ALL_STATISTICS, open_flag=OPEN_USUALLY
    )
    return rolling_df.select(*STORE_DAY, *names.ROLLING_FEATURES)


def weekday_visitor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visitor statistics per store and weekday, over all prior weeks and over the last four."""
    panel = history.add_weekday_statistics(visit_panel(spark, data_dir))
    return panel.select(
        *STORE_DAY, *names.WEEKDAY_FEATURES, *names.RECENT_WEEKDAY_FEATURES
    )


def city_visitor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's daily mean visitors with its lag, rolling and weekday features."""
    inputs = Inputs(spark, data_dir)
    panel = add_open_usually(inputs.panel).join(inputs.store_cities(), STORE)
    return groups.build_city_features(
        groups.aggregate_daily_totals(panel, [CITY])
    ).select(
        CITY,
        DATE,
        names.CITY_VISITORS,
        *names.CITY_LAG_FEATURES,
        *names.CITY_ROLLING_FEATURES,
        *names.CITY_WEEKDAY_FEATURES,
    )


def carry_last_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill four features to the requested dates from each store's latest values on the same weekday."""
    inputs = Inputs(spark, data_dir)
    panel = history.add_lags(add_open_usually(inputs.panel), [28])
    panel = history.add_rolling_statistics(panel, ["mean", "std"], [7], OPEN_USUALLY)
    fill_cols = [OPEN_USUALLY, "visitors_mean_7", "visitors_std_7", "visitors_lag_28"]
    return history.forward_fill_by_weekday(inputs.requests, panel, fill_cols)
