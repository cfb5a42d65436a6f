"""Per-entity history features: lags, rolling statistics and weekday statistics.

All features expect a dense panel with one row per entity and day, and none uses the current or a
future target value. When chained, they share a single shuffle by entity.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    date_sub,
    datediff,
    get,
    lag,
    lit,
    max_by,
    sort_array,
    stddev_pop,
    stddev_samp,
    try_element_at,
    weekday,
    when,
)

from panelcast.columns import BASIC_STATISTICS, WEEKDAY
from panelcast.functions.statistics import sorted_median
from panelcast.operators.panel import VISITS_PANEL_SPEC, PanelSpec, last_date
from panelcast.settings import LAGS, RECENT_WEEKS, WINDOWS

# One of "mean", "median", "std", "max" and "min", or an aggregate function such as `F.sum`.
Statistic = str | Callable[[Column], Column]

_MONTH_LENGTHS = (28, 29, 30, 31)
_ORDER_STATISTICS = {
    "median": sorted_median,
    "min": lambda values: get(values, 0),
    "max": lambda values: try_element_at(values, lit(-1)),
}


def add_lags(
    panel: DataFrame, lags: Sequence[int] = LAGS, spec: PanelSpec = VISITS_PANEL_SPEC
) -> DataFrame:
    """Add ``<target>_lag_<n>``: the value n days earlier, or null if that precedes the entity's first day."""
    entity_window = spec.timeline()
    return panel.withColumns(
        {
            f"{spec.target}_lag_{days}": lag(spec.target, days).over(entity_window)
            for days in lags
        }
    )


def add_last_month(panel: DataFrame, spec: PanelSpec = VISITS_PANEL_SPEC) -> DataFrame:
    """Add ``<target>_last_month``: the value one calendar month earlier, falling back to the 28-day lag.

    That date is always 28 to 31 days back, so four lags avoid a self-join.
    """
    entity_window = spec.timeline()
    lags = [lag(spec.target, days).over(entity_window) for days in _MONTH_LENGTHS]
    days_back = datediff(spec.date, add_months(spec.date, -1))
    last_month_value = coalesce(
        get("_lags", days_back - _MONTH_LENGTHS[0]), get("_lags", 0)
    )
    lagged_df = panel.withColumn("_lags", array(*lags))
    return lagged_df.withColumn(f"{spec.target}_last_month", last_month_value).drop(
        "_lags"
    )


def masked_lag(
    open_flag: str, same_day: bool = False, spec: PanelSpec = VISITS_PANEL_SPEC
) -> Column:
    """Return the one-day lag, masked to null if it is zero and ``open_flag`` marks a regular closure.

    The flag is read from the current row by default, or from the lagged row with ``same_day``.
    A null flag never masks the value.
    """
    previous_value = lag(spec.target).over(spec.timeline())
    is_open = lag(open_flag).over(spec.timeline()) if same_day else col(open_flag)
    return when((is_open == 0) & (previous_value == 0), None).otherwise(previous_value)


def add_rolling_statistics(
    panel: DataFrame,
    statistics: Sequence[Statistic] = BASIC_STATISTICS,
    windows: Sequence[int] = WINDOWS,
    open_flag: str | None = None,
    same_day: bool = False,
    spec: PanelSpec = VISITS_PANEL_SPEC,
) -> DataFrame:
    """Add ``<target>_<statistic>_<w>`` over the w days before each row.

    With ``open_flag``, closure-day zeros are masked as in ``masked_lag``; the window is not extended
    to replace them. Only one non-null value is required, and ``std`` is the population standard deviation.
    """
    entity_window = spec.timeline()
    if open_flag:
        panel, frame_end = (
            panel.withColumn("_value", masked_lag(open_flag, same_day, spec)),
            0,
        )
    else:
        panel, frame_end = panel.withColumn("_value", col(spec.target)), -1
    frames = {
        f"_{days}": entity_window.rowsBetween(frame_end - days + 1, frame_end)
        for days in windows
    }
    return _add_window_statistics(
        panel, "_value", spec.target, frames, statistics, stddev_pop
    ).drop("_value")


def add_weekday_statistics(
    panel: DataFrame,
    statistics: Sequence[Statistic] = BASIC_STATISTICS,
    recent_weeks: int | None = RECENT_WEEKS,
    spec: PanelSpec = VISITS_PANEL_SPEC,
) -> DataFrame:
    """Add ``<target>_dow_<statistic>`` over all earlier dates with the same weekday.

    Columns ending in ``_<recent_weeks>`` use only that many preceding weeks. Zeros are included,
    and ``std`` is the sample standard deviation.
    """
    weekday_window = spec.weekday_timeline()
    frames = {"": weekday_window.rowsBetween(Window.unboundedPreceding, -1)}
    if recent_weeks:
        frames[f"_{recent_weeks}"] = weekday_window.rowsBetween(-recent_weeks, -1)
    return _add_window_statistics(
        panel, spec.target, f"{spec.target}_dow", frames, statistics, stddev_samp
    )


def final_weekday_statistics(
    panel: DataFrame, keep: Sequence[str] = (), spec: PanelSpec = VISITS_PANEL_SPEC
) -> DataFrame:
    """Compute the ``add_weekday_statistics`` values for the latest row per entity and ``day_of_week``.

    Those rows are the panel's last seven days, so one aggregation replaces the windows. ``keep``
    lists pass-through columns, which must be constant within an entity.
    """
    date_col = col(spec.date)
    before_last_week = date_col <= date_sub(last_date(panel, spec.date), 7)
    history_df = panel.withColumn("_earlier", when(before_last_week, col(spec.target)))
    prefix = f"{spec.target}_dow"
    return history_df.groupBy(spec.entity, *keep, weekday(date_col).alias(WEEKDAY)).agg(
        F.max(date_col).alias(spec.date),
        avg("_earlier").alias(f"{prefix}_mean"),
        # Sorting a weekday's few values is cheaper than `percentile`, whose partial results are slow to serialise.
        sorted_median(sort_array(collect_list(col("_earlier").cast("double")))).alias(
            f"{prefix}_median"
        ),
        stddev_samp("_earlier").alias(f"{prefix}_std"),
    )


def forward_fill_by_weekday(
    df: DataFrame,
    panel: DataFrame,
    columns: Sequence[str],
    spec: PanelSpec = VISITS_PANEL_SPEC,
) -> DataFrame:
    """Set ``columns`` on new rows to the entity's last non-null values on the same weekday.

    Each column is filled independently, so a row's values may come from different dates.
    """
    last_value_exprs = [
        max_by(name, when(col(name).isNotNull(), col(spec.date))).alias(name)
        for name in columns
    ]
    latest_df = panel.groupBy(spec.entity, weekday(spec.date).alias("_weekday")).agg(
        *last_value_exprs
    )
    keyed_df = df.drop(*columns).withColumn("_weekday", weekday(spec.date))
    return keyed_df.join(latest_df, [spec.entity, "_weekday"], "left").drop("_weekday")


def _add_window_statistics(
    panel: DataFrame,
    value_col: str,
    prefix: str,
    frames: Mapping[str, WindowSpec],
    statistics: Sequence[Statistic],
    stddev_func: Callable[[Column], Column],
) -> DataFrame:
    """Add ``<prefix>_<statistic><suffix>`` for each statistic and window frame. ``frames`` is keyed by suffix."""
    agg_funcs = {"mean": avg, "std": stddev_func, "max": F.max, "min": F.min}
    # Sorting a frame's few values is cheaper than `percentile`, and also provides the min and max.
    order_stats = _ORDER_STATISTICS if "median" in statistics else {}

    window_exprs = {}
    derived_exprs = {}
    temp_cols = []
    for suffix, frame in frames.items():
        if order_stats:
            temp_cols.append(f"_sample{suffix}")
            window_exprs[temp_cols[-1]] = sort_array(
                collect_list(value_col).over(frame)
            )
        for statistic in statistics:
            output_col = f"{prefix}_{getattr(statistic, '__name__', statistic)}{suffix}"
            if statistic in order_stats:
                derived_exprs[output_col] = order_stats[statistic](col(temp_cols[-1]))
            else:
                agg_func = statistic if callable(statistic) else agg_funcs[statistic]
                window_exprs[output_col] = agg_func(col(value_col)).over(frame)
    return panel.withColumns(window_exprs).withColumns(derived_exprs).drop(*temp_cols)
