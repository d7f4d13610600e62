"""Incrementally update demand and order lines as bookings arrive.

These jobs store each flight's current booking version. Each micro-batch updates those versions and
recomputes only the affected days, using the same operators as the batch jobs.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandsync.config import LEAD_DAYS
from demandsync.functions.dates import days_ahead
from demandsync.operators.bookings import get_latest_bookings
from demandsync.operators.demand import sort_demand, compute_valid_demand
from demandsync.operators.increments import (
    filter_versions_with_new_lines,
    filter_to_days,
    filter_newer_versions,
    find_affected_days,
)
from demandsync.operators.skew import join_many_to_one
from demandsync.plans.stages import DesiredOrders
from demandsync.schemas import DAY_KEY, DEMAND_SCHEMA, ORDER_LINES_SCHEMA, TABLE_SCHEMAS
from demandsync.session import materialize
from demandsync.sinks.batches import BatchLog, CompactedLog, KeyedTable
from demandsync.sources.tables import BookingTables, read_table, scan_booking_tables
from demandsync.streaming.job import StreamJob


class BookingJob(StreamJob):
    """Base class for jobs that stream the bookings table."""

    @cached_property
    def current(self) -> KeyedTable:
        return self._table(
            "current_bookings", "flight_id bigint, booking_id bigint", ["flight_id"]
        )

    def arrivals(self) -> DataFrame:
        return self._stream("bookings")

    def _day_table(self, name: str, schema: str) -> KeyedTable:
        return self._table(name, schema, DAY_KEY, sort_by=["service_date"])

    def _advance(
        self, bookings: DataFrame, batch_id: int
    ) -> tuple[DataFrame, BookingTables]:
        """Upsert the batch's newer booking versions and return them with the updated tables."""
        latest_bookings = materialize(get_latest_bookings(bookings))
        new_versions = self.current.upsert(
            batch_id,
            filter_newer_versions(latest_bookings, self.current.read(before=batch_id)),
        )
        tables = scan_booking_tables(self.spark, self.source)
        return new_versions, replace(tables, bookings=self.current.read())


class MealDemand(BookingJob):
    """Maintain the demand table from bookings and lines that arrive separately and in any order."""

    name = "stream_meal_demand"

    @cached_property
    def lines(self) -> CompactedLog:
        return self._history(
            "booking_lines", TABLE_SCHEMAS["booking_lines"], ["booking_id"]
        )

    @cached_property
    def demand(self) -> KeyedTable:
        return self._day_table("demand", DEMAND_SCHEMA)

    def arrivals(self) -> DataFrame:
        bookings = self._stream("bookings").withColumn("is_line", F.lit(False))
        lines = self._stream("booking_lines").withColumn("is_line", F.lit(True))
        return bookings.unionByName(lines, allowMissingColumns=True)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_lines = self.lines.append(batch_id, batch.filter("is_line"))
        new_versions, tables = self._advance(batch.filter(~F.col("is_line")), batch_id)
        with_new_lines = filter_versions_with_new_lines(tables.bookings, new_lines)
        days = find_affected_days(
            tables.flights, materialize(with_new_lines.unionByName(new_versions))
        )
        tables = filter_to_days(replace(tables, booking_lines=self.lines.read()), days)
        self.demand.replace(
            batch_id, days, sort_demand(materialize(compute_valid_demand(tables)))
        )

    def result(self) -> DataFrame:
        return self.demand.read()


class CutoffOrders(BookingJob):
    """Build order lines from bookings made by the cutoff, and quarantine the rest with a reason."""

    name = "stream_cutoff_orders"

    @cached_property
    def set_aside(self) -> BatchLog:
        return self._log("set_aside", f"{TABLE_SCHEMAS['bookings']}, reason string")

    @cached_property
    def lines(self) -> KeyedTable:
        return self._day_table("order_lines", ORDER_LINES_SCHEMA)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        reason = (
            F.when(F.col("flight_date").isNull(), "no_dated_flight")
            .when(F.col("booked_at").isNull(), "no_time")
            .when(days_ahead() < LEAD_DAYS, "too_late")
        )
        flights = read_table(self.spark, self.source, "flights")
        joined = join_many_to_one(batch, flights, ["flight_id"], "left")
        classified = materialize(joined.select(*batch.columns, reason.alias("reason")))
        self.set_aside.append(batch_id, classified.filter(F.col("reason").isNotNull()))
        new_versions, tables = self._advance(
            classified.filter(F.col("reason").isNull()), batch_id
        )
        days = find_affected_days(tables.flights, new_versions)
        desired_orders = DesiredOrders(
            self.spark, self.source, compute_valid_demand(filter_to_days(tables, days))
        )
        self.lines.replace(batch_id, days, desired_orders.lines)

    def result(self) -> DataFrame:
        return self.lines.read()


def stream_meal_demand(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Update the demand table from separate streams of bookings and booking lines."""
    return MealDemand(spark, source, output).drain()


def stream_cutoff_orders(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Update order lines from bookings made by the cutoff, and quarantine the rest."""
    return CutoffOrders(spark, source, output).drain()
