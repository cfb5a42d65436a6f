"""Date ranges, strict parsing and calendar arithmetic."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    col,
    date_format,
    datediff,
    dayname,
    dayofmonth,
    floor,
    greatest,
    lit,
    month,
    sequence,
    weekday,
    weekofyear,
    when,
    year,
)

_DAY_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"\d{2}:\d{2}:\d{2}"


@dataclass(frozen=True)
class DateRange:
    """A date range with inclusive start and end."""

    start: date
    end: date

    def __str__(self) -> str:
        return f"{self.start}..{self.end}"

    def contains(self, column: str) -> Column:
        """Check whether the date in ``column`` is within the range."""
        return col(column).between(self.start, self.end)

    def days(self) -> Column:
        """Return an array of all dates in the range."""
        return sequence(lit(self.start), lit(self.end))


def in_any_range(ranges: Iterable[DateRange], column: str) -> Column:
    """Check whether the date in ``column`` is within any of the ranges."""
    return reduce(or_, (period.contains(column) for period in ranges), lit(False))


def strict_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date; null if invalid. A plain cast would also accept ``2017-4`` and padding."""
    return when(text.rlike(rf"\A{_DAY_PATTERN}\z"), text.try_cast("date"))


def strict_timestamp(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp without time zone; null if invalid."""
    well_formed = text.rlike(rf"\A{_DAY_PATTERN} {_TIME_PATTERN}\z")
    return when(well_formed, text.try_cast("timestamp_ntz"))


def date_parts(column: str) -> dict[str, Column]:
    """Return year, month, day, ISO week, weekday (Monday is 0), day name and year-month, keyed by column name."""
    return {
        "year": year(column),
        "month": month(column),
        "day": dayofmonth(column),
        "week": weekofyear(column),
        "day_str": dayname(column),
        "year_month": date_format(column, "y_M"),
        "day_of_week": weekday(column),
    }


def same_weekday_count(day: Column, start: Column, end: Column) -> Column:
    """Count the dates from ``start`` to ``end``, inclusive, with the same weekday as ``day``."""
    weeks_to_end = floor(datediff(end, day) / 7)
    weeks_to_start = ceil(datediff(start, day) / 7)
    return greatest(weeks_to_end - weeks_to_start + 1, lit(0))


def month_before(day: date) -> date:
    """Return the same day of the previous month, clamped to the month end like ``add_months``."""
    month_end = day.replace(day=1) - timedelta(days=1)
    return month_end.replace(day=min(day.day, month_end.day))
