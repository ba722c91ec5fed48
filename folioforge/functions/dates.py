"""Date arithmetic that is independent of the session time zone."""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.expr(
        f"date_from_unix_date(floor(unix_seconds({timestamp_col}) / {_SECONDS_PER_DAY}))"
    )


def utc_midnight(date_col: str) -> Column:
    """Convert a date column to a timestamp at midnight UTC."""
    return F.expr(
        f"timestamp_seconds(bigint(unix_date({date_col})) * {_SECONDS_PER_DAY})"
    )


def month_range_sql(start: str, end: str) -> str:
    """Build SQL for the array of month start dates from ``start`` to ``end``, inclusive.

    Requires ``start <= end``. Uses month offsets because a ``sequence`` of dates is evaluated at
    local midnight, which some time zones skip.
    """
    offsets = f"sequence(0, int(months_between({end}, {start})))"
    return f"transform({offsets}, offset -> add_months({start}, offset))"


def add_months(day: date, months: int) -> date:
    """Add calendar months to a date, clamping to the last day of a shorter month."""
    year, month_index = divmod(day.year * 12 + day.month - 1 + months, 12)
    last_day = calendar.monthrange(year, month_index + 1)[1]
    return date(year, month_index + 1, min(day.day, last_day))


def return_periods(as_of: date, years: int) -> list[date]:
    """List the months in the trailing window, excluding the first, which cannot have a return."""
    return [
        add_months(as_of.replace(day=1), -lag) for lag in reversed(range(12 * years))
    ]
