"""Date and time functions for timestamps stored as an offset in seconds from an origin."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    floor,
    lit,
    month,
    substring_index,
    timestamp_add,
    year,
)

from tillwatch.functions.sql_text import as_column

ORIGIN = datetime(2017, 11, 30)
SECONDS_PER_DAY = 86_400


def elapsed_days(seconds: Column | str) -> Column:
    """Return the fractional number of days since the origin."""
    return as_column(seconds) / float(SECONDS_PER_DAY)


def anchor_delta(days_since: Column | str, seconds: Column | str) -> Column:
    """Subtract the elapsed days from a "days since event" value, giving a constant per event."""
    return as_column(days_since) - elapsed_days(seconds)


def first_use_day(seconds: Column | str, days_in_use: Column | str) -> Column:
    """Return the day index of first use. A null ``days_in_use`` is treated as -1."""
    return floor(elapsed_days(seconds) - coalesce(days_in_use, lit(-1.0)))


def offset_timestamp(seconds: Column | str, origin: datetime = ORIGIN) -> Column:
    """Convert an offset to a ``TIMESTAMP_NTZ``, which is independent of the session time zone."""
    origin_ts = expr(f"TIMESTAMP_NTZ '{origin.isoformat()}'")
    return timestamp_add("SECOND", as_column(seconds).cast("bigint"), origin_ts)


def month_index(seconds: Column | str, origin: datetime = ORIGIN) -> Column:
    """Return the month index of an offset, where January of the origin's year is 1."""
    timestamp = offset_timestamp(seconds, origin)
    return (year(timestamp) - origin.year) * 12 + month(timestamp)


def month_label(seconds: Column | str, origin: datetime = ORIGIN) -> Column:
    """Format the calendar month of an offset as ``yyyy-MM``, e.g. ``2018-01``."""
    return substring_index(
        offset_timestamp(seconds, origin).cast("date").cast("string"), "-", 2
    )


def gap_flag(
    left: Column | str,
    right: Column | str,
    tolerance: float = 3.0,
    missing_flag: int = 0,
) -> Column:
    """Return 1 if two day counts differ by more than ``tolerance``, otherwise 0.

    If either is null, return ``missing_flag``.
    """
    exceeds_tolerance = F.abs(as_column(left) - as_column(right)) > tolerance
    return coalesce(exceeds_tolerance.cast("int"), lit(missing_flag))
