"""Time-series holdout splits and cross-validation folds.

Splits are sized by distinct dates, not rows. Only the dates are collected to the driver, and each split
is a date range, so its filter can be pushed down to the scan.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, floor, lit

from panelcast.columns import DATE
from panelcast.functions.dates import DateRange
from panelcast.settings import NUM_FOLDS, HOLDOUT_FRACTION
from panelcast.sources.monthly import filter_by_periods


@dataclass(frozen=True)
class Fold:
    """A training date range and the test date range that follows it."""

    train: DateRange
    test: DateRange


@dataclass(frozen=True)
class Timeline:
    """A table's sorted distinct dates and the row count for each."""

    rows_per_date: dict[date, int]

    @classmethod
    def of(cls, df: DataFrame) -> "Timeline":
        """Build a timeline by counting rows per visit date."""
        return cls(dict(sorted(df.groupBy(DATE).count().collect())))

    @property
    def dates(self) -> list[date]:
        """The dates in ascending order."""
        return list(self.rows_per_date)

    def row_count(self, period: DateRange | None = None) -> int:
        """Return the total row count, optionally restricted to ``period``."""
        date_counts = self.rows_per_date.items()
        return sum(
            n
            for day, n in date_counts
            if period is None or period.start <= day <= period.end
        )

    def covers(self) -> Column:
        """Return a predicate that is true for rows within this timeline's date range."""
        dates = self.dates
        return DateRange(dates[0], dates[-1]).contains(DATE) if dates else lit(False)

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to this timeline's date range."""
        return (
            filter_by_periods(df, _span(self.dates))
            if self.dates
            else filter_by_periods(df)
        )

    def split(
        self, fraction: float = HOLDOUT_FRACTION
    ) -> tuple["Timeline", "Timeline"]:
        """Return training and holdout timelines, holding out the last ``ceil(n * fraction)`` dates."""
        date_counts = list(self.rows_per_date.items())
        split_index = len(date_counts) - math.ceil(
            len(date_counts) * Fraction(str(fraction))
        )
        return Timeline(dict(date_counts[:split_index])), Timeline(
            dict(date_counts[split_index:])
        )

    def folds(
        self,
        test_days: int = 1,
        max_train_days: int | None = None,
        count: int = NUM_FOLDS,
    ) -> list[Fold]:
        """Return walk-forward folds that test on the last ``count`` blocks of ``test_days`` dates."""
        dates = self.dates
        if len(dates) <= count * test_days:
            raise ValueError(
                f"{count} folds of {test_days} test date(s) leave no training date "
                f"among {len(dates)} date(s)."
            )
        folds = []
        for _ in range(count):
            dates, test_dates = dates[:-test_days], dates[-test_days:]
            train_dates = dates[-max_train_days:] if max_train_days else dates
            folds.append(Fold(_span(train_dates), _span(test_dates)))
        return folds[::-1]

    def fold_for(self, test_period: DateRange) -> Fold | None:
        """Return a fold that trains on all dates before ``test_period``, or None if there are none."""
        train_dates = [day for day in self.dates if day < test_period.start]
        return Fold(_span(train_dates), test_period) if train_dates else None

    def position(self) -> Column:
        """Return the 1-based index of each row's date in this timeline."""
        return array_position(lit(self.dates).cast("array<date>"), col(DATE)).cast(
            "int"
        )

    def bucket(self, count: int) -> Column:
        """Return each row's 0-based bucket among ``count`` contiguous date ranges of nearly equal size."""
        return floor((self.position() - 1) * count / max(len(self.dates), 1)).cast(
            "int"
        )


def _span(dates: Sequence[date]) -> DateRange:
    return DateRange(dates[0], dates[-1])
