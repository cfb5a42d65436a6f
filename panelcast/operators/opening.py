"""Store opening status flags, open rates and schedule changes, computed from a dense panel."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    explode,
    get,
    lag,
    lit,
    min_by,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from panelcast.columns import HOLIDAY, OPEN_DATE, OPEN_USUALLY, WEEKDAY, WEEKDAY_NAMES
from panelcast.functions.statistics import flag, sorted_median
from panelcast.operators.panel import VISITS_PANEL_SPEC, PanelSpec
from panelcast.settings import OPEN_THRESHOLD, RECENT_WEEKS

WEEKDAY_RATES = [f"open_{name}" for name in WEEKDAY_NAMES]


def opened_recently(months: int = 6, spec: PanelSpec = VISITS_PANEL_SPEC) -> Column:
    """Return 1 if ``open_date`` is at most ``months`` calendar months ago, or 0 if older or null."""
    return flag(col(OPEN_DATE) >= add_months(spec.date, -months))


def add_open_usually(
    panel: DataFrame,
    threshold: float = OPEN_THRESHOLD,
    weeks: int = RECENT_WEEKS,
    spec: PanelSpec = VISITS_PANEL_SPEC,
) -> DataFrame:
    """Add ``open_usually``: whether the trailing same-weekday median exceeds ``threshold``.

    The flag is null until ``weeks`` weeks of history exist. It uses only past data, so it is safe
    to use as a model feature.
    """
    median_df = _add_weekday_median(panel, OPEN_USUALLY, range(1, weeks + 1), spec)
    return median_df.withColumn(
        OPEN_USUALLY, (col(OPEN_USUALLY) > threshold).cast("int")
    )


def add_open_usually_static(
    panel: DataFrame, min_rate_ratio: float = 0.5, spec: PanelSpec = VISITS_PANEL_SPEC
) -> DataFrame:
    """Add ``open_usually_static``, flagging the weekdays on which an entity is usually open.

    The flag is 1 if the weekday's open rate is at least ``min_rate_ratio`` times the entity's highest
    weekday open rate. For analysis only: it uses the full history and so leaks future data.
    """
    weekday_window = Window.partitionBy(spec.entity, F.weekday(spec.date))
    rates_df = panel.withColumn(
        "_rate", avg(flag(col(spec.target) != 0)).over(weekday_window)
    )
    is_usually_open = col("_rate") >= min_rate_ratio * F.max("_rate").over(spec.whole())
    return rates_df.withColumn("open_usually_static", flag(is_usually_open)).drop(
        "_rate"
    )


def add_closed(panel: DataFrame, spec: PanelSpec = VISITS_PANEL_SPEC) -> DataFrame:
    """Add ``closed``: 1 after the entity's last non-zero day. For analysis only: it leaks future data."""
    date_col = col(spec.date)
    last_active_date = F.max(when(col(spec.target) != 0, date_col)).over(spec.whole())
    return panel.withColumn("closed", flag(date_col > last_active_date))


def drop_closed(panel: DataFrame, spec: PanelSpec = VISITS_PANEL_SPEC) -> DataFrame:
    """Drop rows after an entity's permanent closure. All-zero entities keep all their rows."""
    return add_closed(panel, spec).filter("closed = 0").drop("closed")


def count_open_days(panel: DataFrame, spec: PanelSpec = VISITS_PANEL_SPEC) -> DataFrame:
    """Count total ``days`` and non-zero ``open_days`` per entity, weekday and ``holiday_flg``."""
    return panel.groupBy(spec.entity, F.weekday(spec.date).alias(WEEKDAY), HOLIDAY).agg(
        count("*").alias("days"), count_if(col(spec.target) != 0).alias("open_days")
    )


def open_rate_aggregates() -> list[Column]:
    """Return aggregates over ``count_open_days`` for the per-weekday, holiday and non-holiday open rates."""
    is_holiday = col(HOLIDAY) == 1
    conditions = {
        name: col(WEEKDAY) == weekday for weekday, name in enumerate(WEEKDAY_RATES)
    }
    conditions |= {"open_holiday": is_holiday, "open_non_holiday": ~is_holiday}

    def open_rate(condition: Column) -> Column:
        open_days, days = (
            F.sum(when(condition, col(name))) for name in ("open_days", "days")
        )
        return zeroifnull(try_divide(open_days, days))

    return [open_rate(condition).alias(name) for name, condition in conditions.items()]


def recent_open_share(
    weeks: int = RECENT_WEEKS, spec: PanelSpec = VISITS_PANEL_SPEC
) -> Column:
    """Return the same-weekday non-zero rate over the previous ``weeks`` weeks, or null if any is missing."""
    window = spec.timeline()
    lagged_values = [
        lag(spec.target, 7 * week).over(window) for week in range(1, weeks + 1)
    ]
    return sum((value != 0).cast("int") for value in lagged_values) / weeks


def find_schedule_changes(
    panel: DataFrame, weeks: int = RECENT_WEEKS, spec: PanelSpec = VISITS_PANEL_SPEC
) -> DataFrame:
    """Find the dates on which the rolling same-weekday median changes to or from 0.

    The median covers ``weeks`` weeks, including the current day.
    """
    medians_df = _add_weekday_median(panel, "median_after", range(weeks), spec)
    medians_df = medians_df.withColumn(
        "median_before", lag("median_after", 7).over(spec.timeline())
    )
    was_closed = col("median_before") == 0
    is_closed = col("median_after") == 0
    return medians_df.filter(was_closed != is_closed).select(
        spec.entity,
        spec.date,
        F.weekday(spec.date).alias(WEEKDAY),
        when(was_closed, "closed_to_open").otherwise("open_to_closed").alias("change"),
        "median_before",
        "median_after",
    )


def compute_periodic_zero_rates(
    panel: DataFrame, periods: Sequence[int], spec: PanelSpec = VISITS_PANEL_SPEC
) -> DataFrame:
    """Return the highest zero-day rate and its phase for each entity and period length."""
    periods_df = panel.withColumn("period_days", explode(lit(list(periods))))
    phase = datediff(spec.date, OPEN_DATE) % col("period_days")
    rates_df = periods_df.groupBy(spec.entity, "period_days", phase.alias("phase")).agg(
        avg(flag(col(spec.target) == 0)).alias("rate")
    )
    return rates_df.groupBy(spec.entity, "period_days").agg(
        F.max("rate").alias("max_zero_rate"),
        min_by("phase", struct(-col("rate"), "phase")).alias("phase"),
    )


def _add_weekday_median(
    panel: DataFrame, output_col: str, week_lags: Iterable[int], spec: PanelSpec
) -> DataFrame:
    """Add the median of the target at the given weekly lags, or null if any lag is missing."""
    # Lagging over the entity's date window avoids the second sort that a per-weekday window would need.
    window = spec.timeline()
    lagged_values = [lag(spec.target, 7 * weeks).over(window) for weeks in week_lags]
    sorted_lags_df = panel.withColumn(output_col, sort_array(array(*lagged_values)))
    has_all_lags = get(output_col, 0).isNotNull()
    return sorted_lags_df.withColumn(
        output_col, when(has_all_lags, sorted_median(col(output_col)))
    )
