"""Calendar arithmetic on dates and ``timestamp_ntz`` values, independent of the session time zone."""

from collections.abc import Collection
from datetime import date, timedelta
from enum import Enum

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

# The first month for which the source has records.
FIRST_MONTH = date(2015, 2, 1)


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or naive datetime to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def truncate_to_month(column: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(column.cast("date"), "month")


def is_in_dates(column: str, days: Collection[date]) -> Column:
    """Check whether the date in ``column`` is one of ``days``."""
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return F.expr(f"`{column}` IN ({date_literals})" if date_literals else "false")


def unpartitioned_calendar_window() -> WindowSpec:
    """Return an unpartitioned window for results with one row per day, month or year.

    It runs in a single task, which is safe only because the row count is bounded by the calendar, not by data volume.
    """
    return Window.partitionBy()


class Grain(Enum):
    """The time granularity of a batch."""

    MONTH = "month"
    DAY = "day"

    @property
    def control_table(self) -> str:
        """The control table for this grain. Monthly and daily batches are tracked separately."""
        return "batch_control" if self is Grain.MONTH else "daily_control"

    @property
    def key(self) -> str:
        """The key column of this grain's control table."""
        return f"{self.value}_start"

    def start_of(self, day: Column) -> Column:
        """Return the start date of the period containing ``day``."""
        return truncate_to_month(day) if self is Grain.MONTH else day

    def following(self, start: date) -> date:
        """Return the start date of the next period."""
        if self is Grain.DAY:
            return start + timedelta(days=1)
        return date(start.year + start.month // 12, start.month % 12 + 1, 1)

    def starts(self, first: Column, last: Column) -> Column:
        """Return the start dates of the periods covering ``first`` through ``last``; null if there are none."""
        if self is Grain.DAY:
            max_offset, add_periods = F.datediff(last, first), F.date_add
        else:
            max_offset, add_periods = (F.year(last) - F.year(first)) * 12 + F.month(
                last
            ) - F.month(first), F.add_months
        start = self.start_of(first)
        return F.when(
            max_offset >= 0,
            F.transform(
                F.sequence(F.lit(0), max_offset), lambda i: add_periods(start, i)
            ),
        )
