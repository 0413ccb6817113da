"""Calendar features of a date column, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, quarter, trunc, weekday, when

SATURDAY, SUNDAY = 5, 6
DAYS_PER_WEEK = 7


def weekend_flag(date: Column | str) -> Column:
    """Return 1 for Saturdays and Sundays, and 0 for other days or a null date."""
    return when(weekday(date).isin(SATURDAY, SUNDAY), 1).otherwise(0)


def season_code(date: Column | str) -> Column:
    """Return the zero-based quarter, from 0 (January to March) to 3 (October to December)."""
    return quarter(date) - 1


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return date_sub(date, weekday(date))


def month_start(date: Column | str) -> Column:
    """Return the first day of the date's month."""
    return trunc(date, "month")
