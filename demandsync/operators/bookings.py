"""Select each flight's latest booking and join it to its lines, meal types and extra orders."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandsync.config import Horizon
from demandsync.functions.amounts import coalesce_zero, sum_positive
from demandsync.functions.channels import classify_channel
from demandsync.functions.dates import days_ahead, in_horizon
from demandsync.operators.narrowing import KeyFilter, prefilter_by_keys
from demandsync.operators.skew import PartitionLayout, join_many_to_one
from demandsync.schemas import DAY_KEY
from demandsync.session import run_in_parallel, materialize
from demandsync.sources.tables import FLIGHT_DAY, BookingTables


def filter_dated_flights(flights: DataFrame) -> DataFrame:
    """Drop flights with a null `flight_date`, since they cannot be catered."""
    return flights.filter(F.col("flight_date").isNotNull())


def filter_service_date(flights: DataFrame, horizon: Horizon | None) -> DataFrame:
    """Return flights dated within the horizon, or all dated flights if no horizon is given."""
    return (
        flights.filter(in_horizon("flight_date", horizon))
        if horizon
        else filter_dated_flights(flights)
    )


def get_latest_bookings(bookings: DataFrame) -> DataFrame:
    """Return each flight's latest version: its highest `booking_id`, regardless of timestamps."""
    valid_bookings = bookings.filter(F.col("flight_id").isNotNull())
    return valid_bookings.groupBy("flight_id").agg(
        F.max("booking_id").alias("booking_id")
    )


def daily_versions(flights: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return each dated flight's highest `booking_id` and number of `versions` per `days_ahead`.

    Daily grain is sufficient for point-in-time queries and limits each flight to one row per
    calendar day, however often it was rebooked. `days_ahead` is null for bookings with a null
    `booked_at`.
    """
    daily_bookings = bookings.groupBy(
        "flight_id", F.col("booked_at").cast("date").alias("booked_on")
    ).agg(F.max("booking_id").alias("booking_id"), F.count("*").alias("versions"))
    joined = daily_bookings.join(filter_dated_flights(flights), "flight_id")
    return joined.withColumn("days_ahead", days_ahead("booked_on")).drop("booked_on")


def add_booking_meals(versions: DataFrame, booking_lines: DataFrame) -> DataFrame:
    """Add `line_count` and `meals` (the sum of positive quantities) for each `booking_id`."""
    totals = booking_lines.groupBy("booking_id").agg(
        F.count("*").alias("line_count"), sum_positive("quantity").alias("meals")
    )
    joined = versions.join(totals.hint("merge"), "booking_id", "left")
    return joined.fillna(0, ["line_count", "meals"])


def with_flight_days(tables: BookingTables) -> BookingTables:
    """Add `FLIGHT_DAY` to flights, bookings, lines and extra orders; null without a dated flight."""
    flights = tables.flights.withColumn(FLIGHT_DAY, F.col("flight_date"))
    flight_days = flights.select("flight_id", FLIGHT_DAY)
    bookings = materialize(
        join_many_to_one(tables.bookings, flight_days, ["flight_id"], "left")
    )
    booking_flight_days = bookings.select("booking_id", FLIGHT_DAY)
    return replace(
        tables,
        flights=flights,
        bookings=bookings.select(*tables.bookings.columns, FLIGHT_DAY),
        booking_lines=join_many_to_one(
            tables.booking_lines, booking_flight_days, ["booking_id"], "left"
        ),
        extra_orders=join_many_to_one(
            tables.extra_orders, flight_days, ["flight_id"], "left"
        ),
    )


def filter_to_flights(tables: BookingTables, flights: DataFrame) -> BookingTables:
    """Filter the tables to the rows needed to compute demand for the given flights.

    Tables that grow over time are prefiltered at the scan, so a run over a few days does not
    shuffle the full history. Only the latest versions remain in `bookings`.
    """
    flight_filter, departure_filter = run_in_parallel(
        flights.sparkSession,
        lambda: KeyFilter(flights.select("flight_id")),
        lambda: KeyFilter(flights.select("departure_id")),
    )
    latest_bookings = get_latest_bookings(flight_filter.prefilter(tables.bookings))
    matched_bookings = materialize(
        latest_bookings.join(flight_filter.keys, "flight_id")
    )
    return replace(
        tables,
        flights=flights,
        departures=departure_filter.prefilter(tables.departures),
        bookings=matched_bookings,
        booking_lines=KeyFilter(matched_bookings.select("booking_id")).prefilter(
            tables.booking_lines
        ),
        extra_orders=flight_filter.prefilter(tables.extra_orders),
    )


def filter_to_horizon(tables: BookingTables, horizon: Horizon | None) -> BookingTables:
    """Filter the tables to flights within the horizon, or return them unchanged if it is None."""
    if horizon is None:
        return tables
    return filter_to_flights(tables, filter_service_date(tables.flights, horizon))


def filter_catered_flights(tables: BookingTables) -> DataFrame:
    """Return dated flights that have a departure and a flight number enabled for catering."""
    return (
        filter_dated_flights(tables.flights)
        .join(tables.flight_numbers, "flight_nr_id", "left_semi")
        .join(tables.departures, "departure_id")
        .select(
            "customer_id",
            F.col("flight_date").alias("service_date"),
            "flight_id",
            "flight_no",
            "std",
            F.col("std").cast("date").alias("departure_date"),
        )
    )


def booked_flights(tables: BookingTables) -> DataFrame:
    """Return catered flights that have a booking, with their latest `booking_id`."""
    return filter_catered_flights(tables).join(
        get_latest_bookings(tables.bookings), "flight_id"
    )


def join_extras(
    flights: DataFrame, extra_orders: DataFrame, meal_types: DataFrame
) -> DataFrame:
    """Add `top_ups`, a map from each meal type to the flight's maximum extra order quantity.

    Attaching extra orders to the flight avoids an additional shuffle of the booking lines and
    prevents join fan-out. Each map has at most one entry per known meal type.
    """
    max_extras = (
        extra_orders.join(meal_types, "meal_type_id", "left_semi")
        .groupBy("flight_id", "meal_type_id")
        .agg(F.max(coalesce_zero("n_extra")).alias("n_extra"))
    )
    entries = F.collect_list(F.struct("meal_type_id", "n_extra"))
    extras_by_flight = max_extras.groupBy("flight_id").agg(
        F.map_from_entries(entries).alias("top_ups")
    )
    return flights.join(extras_by_flight, "flight_id", "left")


def join_booked_lines(
    booked_flights: DataFrame,
    tables: BookingTables,
    together: PartitionLayout | None = None,
    sift_lines: bool = False,
) -> DataFrame:
    """Return one row per line of each flight's `booking_id`, with meal type, `channel` and `n_extra`.

    `together` is a partition layout keyed on flight columns that all downstream steps group by.
    It is resolved here and used to repartition the lines once, before the meal type's string
    columns widen the rows. `sift_lines` filters out lines of other booking versions at the scan,
    which is worthwhile when there are many of them.
    """
    flights = join_extras(booked_flights, tables.extra_orders, tables.meal_types)
    if together or sift_lines:
        flights = materialize(flights)
    lines = tables.booking_lines
    if sift_lines:
        lines = prefilter_by_keys(lines, flights.select("booking_id"))
    lines = join_many_to_one(lines, flights, ["booking_id"])
    extra_quantity = coalesce_zero(F.try_element_at("top_ups", "meal_type_id"))
    lines = lines.withColumn("n_extra", extra_quantity).drop("top_ups")
    if together:
        partition_keys = flights.select("booking_id", *together.key)
        together.settle(
            tables.booking_lines,
            lambda probe_df: probe_df.join(partition_keys, "booking_id"),
        )
        lines = together.gather(lines)
    return lines.join(tables.meal_types, "meal_type_id").select("*", classify_channel())


def join_booking_star(
    tables: BookingTables, together: PartitionLayout | None = None
) -> DataFrame:
    """Return all lines of each catered flight's latest booking, dropping orphaned lines.

    The latest version is selected before its lines are joined, so a version with no lines cancels
    the flight's meals. For `together`, see `join_booked_lines`.
    """
    lines = join_booked_lines(
        booked_flights(tables), tables, together, sift_lines=bool(together)
    )
    return lines.select(
        *DAY_KEY,
        "flight_id",
        "booking_id",
        "flight_no",
        "departure_date",
        "meal_type_id",
        "meal_name",
        "delivery_code",
        "order_type",
        "channel",
        "quantity",
        "n_extra",
    )
