"""Date arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_interval(end: Column, start: Column) -> Column:
    """Return the absolute number of days between two dates, or null if either is null.

    Counts calendar days rather than seconds, so DST transitions do not affect the result.
    """
    return F.abs(F.datediff(end, start))


def format_month(date_col: Column) -> Column:
    """Format a date as `yyyy-MM`."""
    return F.substring(date_col.cast("string"), 1, 7)


def date_range(start: date, end: date) -> Column:
    """Return an array of all dates from `start` to `end`, inclusive."""
    if end < start:
        raise ValueError(f"the span from {start} to {end} has no day")
    return F.sequence(F.lit(start), F.lit(end))
