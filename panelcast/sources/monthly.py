"""Month-partitioned tables, which allow partition pruning when reading a fold, the holdout or recent weeks."""

from calendar import monthrange
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import trunc

from panelcast.columns import DATE, MONTH
from panelcast.functions.dates import DateRange, in_any_range
from panelcast.sources.storage import has_files, write_table


def write_by_month(rows: DataFrame, path: str) -> DataFrame:
    """Write or overwrite a table partitioned by ``visit_month``, the first day of the visit date's month."""
    rows = rows.withColumn(MONTH, trunc(DATE, "month"))
    written_df = write_table(rows, path, partition_by=[MONTH])
    if has_files(rows.sparkSession, f"{path}/{MONTH}=*"):
        return written_df
    # An empty partitioned write creates no data files, so write unpartitioned to let readers infer the schema.
    return write_table(rows.limit(0), path)


def filter_by_periods(rows: DataFrame, *periods: DateRange) -> DataFrame:
    """Filter to rows dated within any of the periods, pruning month partitions where present."""
    if MONTH in rows.columns:
        rows = rows.filter(
            in_any_range(
                [
                    DateRange(period.start.replace(day=1), period.end)
                    for period in periods
                ],
                MONTH,
            )
        )
    return rows.filter(in_any_range(periods, DATE))


def get_month_starts(period: DateRange) -> list[date]:
    """Return the first day of each month overlapping the period, or an empty list if it ends before it starts."""
    first_month, last_month = (
        day.year * 12 + day.month - 1 for day in (period.start, period.end)
    )
    return [
        date(month // 12, month % 12 + 1, 1)
        for month in range(first_month, last_month + 1)
        if period.start <= period.end
    ]


def get_month_ranges(dates: Iterable[date]) -> list[DateRange]:
    """Return whole-month ranges covering the given dates, merging consecutive months into one range."""
    periods = []
    for month_start in sorted({day.replace(day=1) for day in dates}):
        month_end = month_start.replace(
            day=monthrange(month_start.year, month_start.month)[1]
        )
        is_consecutive = periods and month_start - periods[-1].end == timedelta(1)
        periods.append(
            DateRange(periods.pop().start if is_consecutive else month_start, month_end)
        )
    return periods
