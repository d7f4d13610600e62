"""Date and time expressions. All use wall-clock values, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandsync.config import Horizon

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def parse_delivery_date(text: Column | str) -> Column:
    """Parse a yyyy-MM-dd date, ignoring any suffix that starts with 'T'; null if invalid."""
    return F.regexp_extract(text, rf"\A({_DATE_PATTERN})(T|\z)", 1).try_cast("date")


def parse_calendar_time(text: Column | str) -> Column:
    """Parse yyyy-MM-ddTHH:mm:ssZ, treating Z as a literal rather than UTC; null if invalid."""
    return F.regexp_extract(
        text, rf"\A({_DATE_PATTERN}T{_TIME_PATTERN})Z\z", 1
    ).try_cast("timestamp_ntz")


def format_calendar_time(day: Column, time: str) -> Column:
    """Combine a date and a time of day into the format that `parse_calendar_time` expects."""
    return F.concat(day.cast("string"), F.lit(f"T{time}Z"))


def format_month(day: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return F.date_format(day, "yyyy-MM")


def floor_time(timestamp: Column, minutes: int) -> Column:
    """Round a timestamp down to the start of its interval. `minutes` must divide 60 evenly."""
    minute = F.minute(timestamp) - F.minute(timestamp) % minutes
    return F.make_timestamp_ntz(
        F.year(timestamp),
        F.month(timestamp),
        F.day(timestamp),
        F.hour(timestamp),
        minute,
        F.lit(0),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return exact wall-clock seconds. `timestamp_diff` would apply the session time zone's DST."""
    return (end - start).cast("decimal(18,6)")


def in_horizon(col_name: str, horizon: Horizon) -> Column:
    """Check whether a date column is in the horizon, using a range predicate to allow pruning."""
    return F.col(col_name).between(horizon.first, horizon.last)


def days_ahead(booked_at_col: str = "booked_at") -> Column:
    """Return the booking lead time, in calendar days before `flight_date`."""
    return F.datediff("flight_date", F.col(booked_at_col).cast("date"))
