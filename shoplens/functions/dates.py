"""Date and time helpers that use wall-clock time, independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    hour,
    lit,
    make_dt_interval,
    minute,
    sequence,
    trunc,
    unix_date,
)

MINUTES_PER_DAY = 24 * 60


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"a period needs at least one day, got {self.first} to {self.last}"
            )

    @classmethod
    def days_ending(cls, end_date: date, days: int) -> Period:
        return cls(end_date - timedelta(days - 1), end_date)

    @classmethod
    def months_ending(cls, end_date: date, months: int) -> Period:
        """Return the month-to-date period ending on ``end_date``, extended back by ``months - 1`` full months."""
        year, month = divmod(end_date.year * 12 + end_date.month - months, 12)
        return cls(date(year, month + 1, 1), end_date)

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1

    @property
    def eve(self) -> date:
        """The day before the period starts."""
        return self.first - timedelta(1)

    def previous(self) -> Period:
        """Return the immediately preceding period of the same length."""
        return Period.days_ending(self.eve, self.days)

    def previous_months(self) -> Period:
        """Return the period ending on ``eve`` that spans the same number of calendar months, e.g. the prior quarter."""
        months = (
            12 * (self.last.year - self.first.year)
            + self.last.month
            - self.first.month
            + 1
        )
        return Period.months_ending(self.eve, months)

    def holds(self, time_col: Column | str) -> Column:
        """Check whether a date or timestamp is in the period. Spark pushes this down to the scan as a range filter."""
        return day_of(time_col).between(self.first, self.last)

    def month_starts(self) -> Column:
        """Return an array with the first day of each month that overlaps the period."""
        return sequence(
            lit(self.first.replace(day=1)), lit(self.last), expr("interval 1 month")
        )


def day_of(time_col: Column | str) -> Column:
    return (col(time_col) if isinstance(time_col, str) else time_col).cast("date")


def week_of(time_col: Column | str) -> Column:
    """Truncate a date or timestamp to the start of its week (Monday)."""
    return trunc(day_of(time_col), "week")


def month_of(time_col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(day_of(time_col), "month")


def time_bucket(time_col: Column | str, minutes: int) -> Column:
    """Return the index of the ``minutes``-long bucket containing a timestamp, counted from the Unix epoch."""
    epoch_minutes = (
        unix_date(day_of(time_col)).cast("long") * MINUTES_PER_DAY
        + hour(time_col) * 60
        + minute(time_col)
    )
    return floor(epoch_minutes / minutes)


def time_bucket_start(bucket: Column, minutes: int) -> Column:
    """Return the start timestamp of a bucket from :func:`time_bucket`."""
    return lit(date(1970, 1, 1)).cast("timestamp_ntz") + bucket * minutes_interval(
        minutes
    )


def minutes_interval(minutes: int) -> Column:
    return make_dt_interval(mins=lit(minutes))
