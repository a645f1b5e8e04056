"""Reporting periods and their labels."""

from pyspark.sql import Column
from pyspark.sql.functions import date_format, month, trunc, year

ALL_PERIODS = "all"


def month_start(date: Column | str = "date") -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def month_label(date: Column | str = "date") -> Column:
    """Format a date as a month label, such as '2024-03'."""
    return date_format(date, "yyyy-MM")


def quarter_label(date: Column | str = "date") -> Column:
    """Format a date as a quarter label, such as '2024-Q1'."""
    return date_format(date, "yyyy-'Q'Q")


def year_label(date: Column | str = "date") -> Column:
    """Format a date as a year label, such as '2024'."""
    return date_format(date, "yyyy")


def calendar_months_between(end: Column | str, start: Column | str) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)
