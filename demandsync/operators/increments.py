"""Find the days affected by new bookings, so that only those days are recomputed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandsync.operators.bookings import filter_dated_flights, filter_to_flights
from demandsync.operators.narrowing import KeyFilter
from demandsync.schemas import DAY_KEY
from demandsync.session import materialize
from demandsync.sources.tables import BookingTables


def filter_newer_versions(incoming: DataFrame, current: DataFrame) -> DataFrame:
    """Return incoming versions newer than the current one, if any. Both have one row per flight."""
    existing = KeyFilter(incoming.select("flight_id")).prefilter(current)
    joined = existing.withColumnRenamed("booking_id", "known_id").join(
        incoming, "flight_id", "right"
    )
    is_newer = F.col("known_id").isNull() | (F.col("booking_id") > F.col("known_id"))
    return joined.filter(is_newer).drop("known_id")


def filter_versions_with_new_lines(
    current: DataFrame, new_lines: DataFrame
) -> DataFrame:
    """Return the current versions that have at least one new line."""
    return KeyFilter(materialize(new_lines.select("booking_id").distinct())).keep(
        current
    )


def find_affected_days(flights: DataFrame, changed: DataFrame) -> DataFrame:
    """Return the distinct customer and service date pairs of the flights in `changed`."""
    affected = KeyFilter(changed.select("flight_id")).keep(
        filter_dated_flights(flights)
    )
    return materialize(
        affected.select("customer_id", "flight_date").toDF(*DAY_KEY).distinct()
    )


def filter_to_days(tables: BookingTables, days: DataFrame) -> BookingTables:
    """Filter the tables to the rows needed to compute demand for the given days."""
    flights = KeyFilter(days.withColumnRenamed("service_date", "flight_date")).keep(
        tables.flights
    )
    return filter_to_flights(tables, materialize(flights))
