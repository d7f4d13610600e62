"""Running counts over bookings and write calls, kept in Spark's state store.

Each job is one streaming aggregation. Rows are partially aggregated before the shuffle and state
is bounded per key, so hot keys such as a busy hour or a frequently rebooked flight cause no skew.
"""

from __future__ import annotations

from abc import abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandsync.config import CYCLE_MINUTES, LEAD_DAYS
from demandsync.functions.amounts import sum_where
from demandsync.functions.dates import days_ahead, floor_time
from demandsync.functions.status import is_rate_limited, is_rejected, is_success
from demandsync.operators.narrowing import KeyFilter
from demandsync.session import materialize
from demandsync.sinks.batches import KeyedTable
from demandsync.sources.tables import read_table
from demandsync.streaming.job import StreamJob


class AggregateJob(StreamJob):
    """A job that upserts the changed groups of a streaming aggregation into one table."""

    output_mode = "update"
    schema: str
    key: list[str]

    @cached_property
    def table(self) -> KeyedTable:
        return self._table("table", self.schema, self.key)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.changes.has(batch_id):
            # A replayed batch must still be fully consumed for the state store to commit.
            batch.write.format("noop").mode("append").save()
        self.table.upsert(batch_id, batch)


class PeriodReportJob(AggregateJob):
    """A job that rolls up partial aggregates into a stored per-period report.

    The first column of `key` is the period. Each batch recomputes only the affected periods.
    """

    report_schema: str

    @cached_property
    def report(self) -> KeyedTable:
        return self._table("report", self.report_schema, self.key[:1])

    @abstractmethod
    def finish(self, partial_aggregates: DataFrame) -> DataFrame:
        """Compute the report rows for a set of periods from all of their partial aggregates."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        super().apply(batch, batch_id)
        period_filter = KeyFilter(
            self.table.changes.read([batch_id]).select(self.report.key).distinct()
        )
        self.report.upsert(batch_id, self.finish(period_filter.keep(self.table.read())))

    def result(self) -> DataFrame:
        return self.report.read()


class CurrentBookings(AggregateJob):
    """Track the highest booking version and the version count for each flight."""

    name = "stream_current_bookings"
    schema = (
        "flight_id bigint, booking_id bigint, booked_at timestamp_ntz, versions bigint,"
        " first_booked_at timestamp_ntz"
    )
    key = ["flight_id"]

    def arrivals(self) -> DataFrame:
        bookings = self._stream("bookings").filter(F.col("flight_id").isNotNull())
        return bookings.groupBy(self.key).agg(
            F.max("booking_id").alias("booking_id"),
            F.max_by("booked_at", "booking_id").alias("booked_at"),
            F.count("*").alias("versions"),
            F.min("booked_at").alias("first_booked_at"),
        )

    def result(self) -> DataFrame:
        return self.table.read()


class BookingActivity(PeriodReportJob):
    """Count bookings per cycle. Storing counts per flight keeps the distinct flight count exact."""

    name = "stream_booking_activity"
    schema = "window_start timestamp_ntz, flight_id bigint, bookings bigint"
    key = ["window_start", "flight_id"]
    report_schema = (
        "window_start timestamp_ntz, booking_count bigint, flight_count bigint, in_horizon bigint,"
        " too_late bigint"
    )

    def arrivals(self) -> DataFrame:
        bookings = self._stream("bookings").filter(F.col("booked_at").isNotNull())
        window_start = floor_time(F.col("booked_at"), CYCLE_MINUTES).alias(
            "window_start"
        )
        return bookings.groupBy(window_start, "flight_id").agg(
            F.count("*").alias("bookings")
        )

    def finish(self, partial_aggregates: DataFrame) -> DataFrame:
        partial_aggregates = materialize(partial_aggregates)
        flight_filter = KeyFilter(partial_aggregates.select("flight_id"))
        flights = flight_filter.prefilter(
            read_table(self.spark, self.source, "flights")
        )
        days_to_flight = days_ahead("window_start")
        by_window = partial_aggregates.join(flights, "flight_id", "left").groupBy(
            "window_start"
        )
        return by_window.agg(
            F.sum("bookings").alias("booking_count"),
            F.count("flight_id").alias("flight_count"),
            sum_where(days_to_flight == LEAD_DAYS, "bookings").alias("in_horizon"),
            sum_where(days_to_flight < LEAD_DAYS, "bookings").alias("too_late"),
        )


class WriteHealth(PeriodReportJob):
    """Count write calls per hour, method and outcome.

    Response ids are deduplicated with one set per block of 1024 consecutive ids. A duplicate maps
    to the same set whenever it arrives, so summing the set sizes gives an exact distinct count.
    """

    name = "stream_write_health"
    schema = "hour_start timestamp_ntz, method string, outcome string, id_block bigint, calls int"
    key = ["hour_start", "method", "outcome", "id_block"]
    report_schema = (
        "hour_start timestamp_ntz, method string, calls bigint, succeeded bigint,"
        " rate_limited bigint, rejected bigint, failed bigint"
    )

    def arrivals(self) -> DataFrame:
        outcome = (
            F.when(is_success(), "succeeded")
            .when(is_rate_limited(), "rate_limited")
            .when(is_rejected(), "rejected")
            .otherwise("failed")
        )
        by_id_block = self._stream("responses").groupBy(
            floor_time(F.col("received_at"), 60).alias("hour_start"),
            "method",
            outcome.alias("outcome"),
            F.shiftright("response_id", 10).alias("id_block"),
        )
        return by_id_block.agg(
            F.array_size(F.collect_set("response_id")).alias("calls")
        )

    def finish(self, partial_aggregates: DataFrame) -> DataFrame:
        outcome_counts = (
            sum_where(F.col("outcome") == outcome, "calls").alias(outcome)
            for outcome in ("succeeded", "rate_limited", "rejected", "failed")
        )
        by_hour_and_method = partial_aggregates.groupBy("hour_start", "method")
        return by_hour_and_method.agg(F.sum("calls").alias("calls"), *outcome_counts)


def stream_current_bookings(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Track each flight's current booking while versions arrive out of order."""
    return CurrentBookings(spark, source, output).drain()


def stream_booking_activity(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count booking changes per cycle, including how many miss the order cutoff."""
    return BookingActivity(spark, source, output).drain()


def stream_write_health(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Monitor write calls per hour from a log with duplicate and late-arriving rows."""
    return WriteHealth(spark, source, output).drain()
