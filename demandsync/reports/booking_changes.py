"""Reports on booking changes over time and their impact on orders placed days in advance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandsync.config import LEAD_DAYS
from demandsync.functions.amounts import coalesce_zero, sum_where
from demandsync.functions.channels import classify_channel
from demandsync.functions.json_text import build_struct
from demandsync.functions.text import coalesce_empty
from demandsync.operators.bookings import (
    add_booking_meals,
    filter_catered_flights,
    daily_versions,
    filter_dated_flights,
    join_booked_lines,
)
from demandsync.operators.demand import filter_valid_demand, dedup_and_validate_demand
from demandsync.operators.groups import (
    add_running_aggregates,
    max_before,
    min_after,
    count_before,
)
from demandsync.operators.skew import join_many_to_one
from demandsync.schemas import DAY_KEY, FLIGHT_CODE_KEY
from demandsync.session import materialize
from demandsync.sources.tables import BookingTables


def build_booking_history(bookings: DataFrame, booking_lines: DataFrame) -> DataFrame:
    """Return one row per flight booking version, with its successor, totals and meal delta."""
    flight_bookings = bookings.filter(F.col("flight_id").isNotNull())
    versions = add_running_aggregates(
        materialize(add_booking_meals(flight_bookings, booking_lines)),
        ["flight_id"],
        ["booking_id"],
        earlier=count_before(),
        previous=max_before(F.struct("booking_id", "meals")),
        latest_time=max_before(F.col("booked_at")),
        following=min_after(F.struct("booking_id", "booked_at")),
    )
    out_of_order = F.coalesce(F.col("latest_time") > F.col("booked_at"), F.lit(False))
    return versions.select(
        "booking_id",
        "flight_id",
        (coalesce_zero("earlier") + 1).cast("int").alias("version_no"),
        "booked_at",
        F.col("following.booking_id").alias("replaced_by"),
        F.col("following.booked_at").alias("replaced_at"),
        F.col("following").isNull().alias("is_current"),
        out_of_order.alias("out_of_order"),
        "line_count",
        "meals",
        (F.col("meals") - F.col("previous.meals")).alias("meal_change"),
    )


def diff_booking_versions(bookings: DataFrame, booking_lines: DataFrame) -> DataFrame:
    """Return each booking version's additions, removals and changes per meal type and channel.

    Each line is emitted twice: as the new side of its own version and as the old side of the next.
    A single aggregation then compares the two sides, avoiding a self-join on the lines.
    """
    booking_id = F.col("booking_id")
    versions = add_running_aggregates(
        bookings.filter(F.col("flight_id").isNotNull()).select(
            "flight_id", "booking_id"
        ),
        ["flight_id"],
        ["booking_id"],
        previous=max_before(booking_id),
        following=min_after(booking_id),
    )
    diff_sides = F.array(
        build_struct(
            booking_id=booking_id, previous_booking_id=F.col("previous"), is_new=True
        ),
        build_struct(
            booking_id=F.col("following"), previous_booking_id=booking_id, is_new=False
        ),
    )
    old_qty = F.col("old_quantity")
    new_qty = F.col("new_quantity")
    change_type = (
        F.when(old_qty.isNull(), "added")
        .when(new_qty.isNull(), "removed")
        .otherwise("changed")
    )
    group_keys = [
        "booking_id",
        "meal_type_id",
        "channel",
        "flight_id",
        "previous_booking_id",
    ]
    return (
        join_many_to_one(booking_lines, versions, ["booking_id"])
        .filter(F.col("meal_type_id").isNotNull())
        .select(
            "flight_id",
            "meal_type_id",
            classify_channel(),
            "quantity",
            F.inline(diff_sides),
        )
        .dropna(subset=["booking_id", "previous_booking_id"])
        .groupBy(group_keys)
        .agg(
            F.sum(F.when(~F.col("is_new"), coalesce_zero("quantity"))).alias(
                "old_quantity"
            ),
            F.sum(F.when(F.col("is_new"), coalesce_zero("quantity"))).alias(
                "new_quantity"
            ),
        )
        .filter(~old_qty.eqNullSafe(new_qty))
        .select(*group_keys, change_type.alias("change"), old_qty, new_qty)
    )


def find_late_demand_changes(
    tables: BookingTables, lead_days: int = LEAD_DAYS
) -> DataFrame:
    """Find differences between final demand and demand as of `lead_days` before the flight.

    Only a flight number with a late booking version for that day can differ. Its flights go
    through the demand rules in one pass, covering both the last on-time and the final version.
    """
    on_time_booking_id = F.when(F.col("days_ahead") >= lead_days, F.col("booking_id"))
    versions = (
        daily_versions(tables.flights, tables.bookings)
        .groupBy("flight_id")
        .agg(
            F.max(on_time_booking_id).alias("cutoff"),
            F.max("booking_id").alias("final"),
        )
    )
    flights = materialize(filter_catered_flights(tables).join(versions, "flight_id"))
    flights = flights.withColumn("listed_as", coalesce_empty("flight_no"))
    late_flight_keys = (
        flights.filter(~F.equal_null("cutoff", "final"))
        .select(*DAY_KEY, "listed_as")
        .distinct()
    )
    flight_cols = [*DAY_KEY, "flight_id", "flight_no", "departure_date"]
    affected_flights = flights.join(
        late_flight_keys, [*DAY_KEY, "listed_as"], "left_semi"
    ).unpivot(flight_cols, ["cutoff", "final"], "side", "booking_id")
    demand = filter_valid_demand(
        dedup_and_validate_demand(join_booked_lines(affected_flights, tables), "side"),
        "side",
    )

    cutoff_qty = F.col("cutoff_quantity")
    final_qty = F.col("final_quantity")
    change_type = (
        F.when(cutoff_qty == 0, "added")
        .when(final_qty == 0, "removed")
        .when(final_qty > cutoff_qty, "raised")
        .otherwise("lowered")
    )
    totals = demand.groupBy(*FLIGHT_CODE_KEY).agg(
        sum_where(F.col("side") == "cutoff", "quantity").alias("cutoff_quantity"),
        sum_where(F.col("side") == "final", "quantity").alias("final_quantity"),
    )
    return totals.filter(cutoff_qty != final_qty).withColumn("change", change_type)


def compute_pickup_curve(
    flights: DataFrame,
    bookings: DataFrame,
    booking_lines: DataFrame,
    max_days_before: int = 30,
) -> DataFrame:
    """Compute known meals and their share of the final total per customer and day before departure.

    To avoid exploding flights into one row per day, each flight contributes only the deltas in
    its known meals. A customer's curve is the cumulative sum of those deltas.
    """
    # Versions not known before departure fall into one final bucket, after day 0.
    post_departure_day = -1
    clamped_days_before = F.least(
        F.greatest("days_ahead", F.lit(post_departure_day)), F.lit(max_days_before)
    )
    flight_window = Window.partitionBy("flight_id").orderBy(F.desc("days_before"))
    latest_per_day = (
        daily_versions(flights, bookings)
        .groupBy("customer_id", "flight_id", clamped_days_before.alias("days_before"))
        .agg(F.max("booking_id").alias("booking_id"))
    )
    daily_deltas = (
        add_booking_meals(latest_per_day, booking_lines)
        .withColumn("known", F.max_by("meals", "booking_id").over(flight_window))
        .withColumn("known_before", F.lag("known").over(flight_window))
        .groupBy("customer_id", "days_before")
        .agg(
            F.count_if(F.col("known_before").isNull()).alias("first_bookings"),
            F.sum(F.col("known") - coalesce_zero("known_before")).alias("step"),
        )
    )
    day_spine = (
        filter_dated_flights(flights)
        .groupBy("customer_id")
        .agg(F.count("*").alias("flight_count"))
        .withColumn(
            "days_before",
            F.explode(F.sequence(F.lit(post_departure_day), F.lit(max_days_before))),
        )
    )
    customer_window = Window.partitionBy("customer_id")
    cumulative_window = customer_window.orderBy(F.desc("days_before"))
    curve = day_spine.join(daily_deltas, ["customer_id", "days_before"], "left").select(
        "customer_id",
        "days_before",
        "flight_count",
        coalesce_zero(F.sum("first_bookings").over(cumulative_window)).alias(
            "booked_flights"
        ),
        coalesce_zero(F.sum("step").over(cumulative_window)).alias("known_meals"),
        coalesce_zero(F.sum("step").over(customer_window)).alias("final_meals"),
    )
    known_share = F.try_divide("known_meals", "final_meals")
    return curve.filter(F.col("days_before") > post_departure_day).withColumn(
        "known_share", known_share
    )
