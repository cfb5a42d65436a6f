"""Holiday and festival features.

The calendar has one row per day regardless of the size of the other tables, so it is sorted in a
single partition and broadcast in joins.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, datediff, desc, lead, when, year

from panelcast.columns import DATE, HOLIDAY
from panelcast.functions.dates import DateRange, date_parts, in_any_range
from panelcast.functions.statistics import flag
from panelcast.settings import FESTIVALS

DAY = "calendar_date"


def enrich_calendar(
    calendar: DataFrame, festivals: Sequence[DateRange] = FESTIVALS
) -> DataFrame:
    """Add date parts, holiday features and festival flags to the calendar."""
    date_part_cols = [expr.alias(name) for name, expr in date_parts(DAY).items()]
    dates_df = calendar.select(DAY, *date_part_cols, HOLIDAY)
    return add_festival_flags(add_holiday_features(dates_df), festivals)


def add_holiday_features(calendar: DataFrame) -> DataFrame:
    """Add ``days_from_holiday`` and ``holiday_to_workday_flg``.

    The distance is negative before the nearest holiday, positive after it or on a tie, and null
    if there is no holiday. The flag marks a holiday whose next calendar row is a working day.
    """
    date_window = Window.orderBy(DAY)
    is_holiday = col(HOLIDAY) == 1
    holiday_date = when(is_holiday, col(DAY))
    distances_df = calendar.withColumns(
        {
            "_since": datediff(DAY, F.max(holiday_date).over(date_window)),
            "_until": datediff(
                F.min(holiday_date).over(Window.orderBy(desc(DAY))), DAY
            ),
        }
    )
    days_since = col("_since")
    days_until = col("_until")
    return distances_df.withColumns(
        {
            "days_from_holiday": when(
                days_since.isNull() | (days_until < days_since), -days_until
            ).otherwise(days_since),
            "holiday_to_workday_flg": flag(
                is_holiday & (lead(HOLIDAY).over(date_window) != 1)
            ),
        }
    ).drop("_since", "_until")


def add_festival_flags(
    calendar: DataFrame, festivals: Sequence[DateRange]
) -> DataFrame:
    """Flag festival days (``golden_week_flg``) and the week after each year's last one (``week_after_gw_flg``)."""
    is_festival = in_any_range(festivals, DAY)
    last_festival_date = F.max(when(is_festival, col(DAY))).over(
        Window.partitionBy(year(DAY))
    )
    return calendar.withColumns(
        {
            "golden_week_flg": flag(is_festival),
            "week_after_gw_flg": flag(datediff(DAY, last_festival_date).between(1, 7)),
        }
    )


def join_calendar(
    df: DataFrame, calendar: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Inner join to the calendar on visit date, adding the given calendar ``columns``."""
    return df.join(broadcast(calendar.select(col(DAY).alias(DATE), *columns)), DATE)
