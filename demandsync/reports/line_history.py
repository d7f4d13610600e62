"""Order line quantity history per cycle, reconstructed from all booking versions.

Cycles are not replayed. Demand for a flight number on a given day can only change in a cycle where
one of its flights gets a new booking version, so those cycles are indexed as steps and demand is
computed per step. Every window and array here is bounded by one entry per calendar cycle.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandsync.config import CYCLE_MINUTES, LEAD_DAYS
from demandsync.functions.dates import floor_time
from demandsync.functions.text import coalesce_empty
from demandsync.operators.bookings import filter_catered_flights, join_booked_lines
from demandsync.operators.demand import (
    CHANNEL_GROUP,
    filter_valid_demand,
    line_precedence,
    dedup_and_validate_demand,
)
from demandsync.operators.groups import first_in_group
from demandsync.operators.lines import has_product, match_products
from demandsync.operators.skew import PartitionLayout, join_many_to_one
from demandsync.schemas import AMOUNT_TYPE, DAY_KEY
from demandsync.session import materialize
from demandsync.sources.tables import BookingTables

# `number` is the flight number as it appears on an order line, with null replaced by ''.
_TIMELINE_KEY = [*DAY_KEY, "number"]


def build_line_history(
    tables: BookingTables, catalog: DataFrame, lead_days: int = LEAD_DAYS
) -> DataFrame:
    """Return one row per order line and run of consecutive cycles with the same quantity."""
    flight_versions = filter_catered_flights(tables).join(
        _get_version_intervals(tables.bookings), "flight_id"
    )
    versions = materialize(flight_versions.drop("std")).withColumn(
        "number", coalesce_empty("flight_no")
    )
    # A step is a 1-based index into its timeline's `cycles` array.
    cycles = F.sort_array(F.collect_set("valid_from")).alias("cycles")
    timelines = materialize(versions.groupBy(_TIMELINE_KEY).agg(cycles))

    def get_step_index(cycle_column: str) -> Column:
        return F.array_position("cycles", F.col(cycle_column)).cast("int")

    stop_step = F.coalesce(get_step_index("valid_to"), F.array_size("cycles") + 1)
    intervals = join_many_to_one(versions, timelines, _TIMELINE_KEY)
    demand = _compute_demand_by_step(
        intervals.withColumns(
            {"start": get_step_index("valid_from"), "stop": stop_step}
        ),
        tables,
    )

    runs = match_products(_merge_consecutive_steps(demand), catalog).filter(
        has_product()
    )
    history = runs.join(timelines.hint("merge"), _TIMELINE_KEY).withColumns(
        {
            "valid_from": F.try_element_at("cycles", "start"),
            "valid_to": F.try_element_at("cycles", "stop"),
        }
    )
    ordering_day = F.date_sub("service_date", lead_days)
    ends_after_day_start = F.coalesce(
        F.col("valid_to") > ordering_day.cast("timestamp_ntz"), F.lit(True)
    )
    return history.select(
        *DAY_KEY,
        F.col("number").alias("flight_no"),
        "product_id",
        "valid_from",
        "valid_to",
        F.col("qty").cast(AMOUNT_TYPE),
        (
            (F.col("valid_from").cast("date") <= ordering_day) & ends_after_day_start
        ).alias("in_horizon"),
    )


def _get_version_intervals(bookings: DataFrame) -> DataFrame:
    """Return the [valid_from, valid_to) interval of each version that was current in any cycle."""
    next_cycle = floor_time(F.col("booked_at"), CYCLE_MINUTES) + timedelta(
        minutes=CYCLE_MINUTES
    )
    latest_per_cycle = (
        bookings.dropna(subset=["flight_id", "booked_at"])
        .groupBy("flight_id", next_cycle.alias("valid_from"))
        .agg(F.max("booking_id").alias("booking_id"))
    )
    flight_window = Window.partitionBy("flight_id").orderBy("valid_from")
    return (
        latest_per_cycle.withColumn("highest", F.max("booking_id").over(flight_window))
        .filter(F.col("booking_id") == F.col("highest"))
        .select(
            *latest_per_cycle.columns,
            F.lead("valid_from").over(flight_window).alias("valid_to"),
        )
    )


def _compute_demand_by_step(intervals: DataFrame, tables: BookingTables) -> DataFrame:
    """Compute valid demand per step from versions that are current over [start, stop).

    Flights that share a number are deduplicated per channel, and exploding each flight's lines to
    every step would be quadratic in the number of such flights. Instead, each interval is covered
    by O(log n) aligned blocks of steps, and only a block's top-ranked lines are exploded.
    """
    levels = F.sequence(
        F.lit(0), F.ceil(F.log2(F.col("stop") - F.col("start"))).cast("int")
    )
    version_columns = ["flight_id", "booking_id", "flight_no", "departure_date"]
    blocks = (
        intervals.withColumn("level", F.explode(levels))
        .withColumn("first", F.expr("shiftright(start - 1, level) + 1"))
        .withColumn("last", F.expr("shiftright(stop, level) - 1"))
        .filter(F.col("first") <= F.col("last"))
        .withColumn("block", F.explode(F.array_distinct(F.array("first", "last"))))
        .select(*_TIMELINE_KEY, *version_columns, "level", "block")
    )
    lines = join_booked_lines(blocks, tables, together=PartitionLayout(_TIMELINE_KEY))
    top_lines = first_in_group(
        lines, [*CHANNEL_GROUP, "number", "level", "block"], line_precedence()
    )
    steps = F.expr("sequence(shiftleft(block, level), shiftleft(block + 1, level) - 1)")
    validated_demand = dedup_and_validate_demand(
        top_lines.withColumn("step", F.explode(steps)), "number", "step"
    )
    return filter_valid_demand(validated_demand, "number", "step")


def _merge_consecutive_steps(demand: DataFrame) -> DataFrame:
    """Sum quantities across channels and merge consecutive steps with the same total."""
    line_key = [*_TIMELINE_KEY, "delivery_code"]
    totals = demand.groupBy(*line_key, "step").agg(F.sum("quantity").alias("qty"))
    # Gaps and islands: `step - rank` is constant across consecutive steps with the same quantity.
    rank = F.row_number().over(Window.partitionBy(*line_key, "qty").orderBy("step"))
    runs = totals.withColumn("run", F.col("step") - rank).groupBy(
        *line_key, "qty", "run"
    )
    return runs.agg(F.min("step").alias("start"), (F.max("step") + 1).alias("stop"))
