"""Demand reports for kitchen production and menu planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandsync.config import DEFAULT_SETTINGS, OrderSettings
from demandsync.functions.channels import (
    CHANNEL_COLUMNS,
    classify_channel,
    quantity_by_channel,
)
from demandsync.functions.dates import floor_time, format_month
from demandsync.functions.text import coalesce_empty
from demandsync.operators.bookings import (
    booked_flights,
    filter_dated_flights,
    join_booked_lines,
)
from demandsync.operators.demand import (
    filter_valid_demand,
    meals_per_flight_day,
    dedup_and_validate_demand,
)
from demandsync.operators.lines import has_product, match_products
from demandsync.operators.skew import join_many_to_one
from demandsync.sources.tables import BookingTables

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A rank error of 1/1000 for quantiles, and a standard error of 0.8% for distinct counts.
_QUANTILE_ACCURACY = 1000
_SKETCH_BITS = 14


def build_production_plan(demand: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate product quantities by departure date and channel across all customers.

    Aggregating in stages gives exact flight and customer counts without a distinct aggregate.
    """
    group_key = ["departure_date", "delivery_code"]
    channel_sums = [F.sum(name).alias(name) for name in CHANNEL_COLUMNS]
    flight_totals = demand.groupBy(*group_key, "customer_id", "flight_no").agg(
        *quantity_by_channel()
    )
    customer_totals = flight_totals.groupBy(*group_key, "customer_id").agg(
        *channel_sums, F.count("*").alias("flights")
    )
    product_totals = customer_totals.groupBy(group_key).agg(
        *channel_sums,
        F.sum("flights").alias("flight_count"),
        F.count("*").alias("customer_count"),
    )
    return (
        match_products(product_totals, catalog)
        .filter(has_product())
        .select(
            "departure_date",
            "product_id",
            coalesce_empty("product_name").alias("product_name"),
            *CHANNEL_COLUMNS,
            sum(map(F.col, CHANNEL_COLUMNS)).alias("total"),
            "flight_count",
            "customer_count",
        )
    )


def build_loading_schedule(tables: BookingTables) -> DataFrame:
    """Aggregate valid demand into flight, customer and meal counts per departure hour."""
    lines = join_booked_lines(booked_flights(tables), tables)
    demand = filter_valid_demand(dedup_and_validate_demand(lines), "flight_id", "std")
    departure_hour = floor_time(F.col("std"), 60).alias("departure_hour")
    flight_totals = demand.groupBy(departure_hour, "customer_id", "flight_id").agg(
        F.sum("quantity").alias("meals")
    )
    return flight_totals.groupBy("departure_hour").agg(
        F.count("*").alias("flight_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.sum("meals").alias("meals"),
        F.max("meals").alias("largest_load"),
    )


def get_top_products(
    demand: DataFrame,
    catalog: DataFrame,
    top_n: int = 3,
    settings: OrderSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the top passenger products per flight number and month, with their share of meals.

    Each window partition has one row per product on the menu.
    """
    group_key = ["customer_id", "flight_no", "month"]
    meal_totals = (
        demand.filter(F.col("delivery_code") != settings.crew_code)
        .withColumn("month", format_month("service_date"))
        .groupBy(*group_key, "delivery_code")
        .agg(F.sum("quantity").alias("meals"))
    )
    group_window = Window.partitionBy(group_key)
    ranked = (
        match_products(meal_totals, catalog)
        .filter(has_product())
        .select(
            *group_key,
            F.row_number()
            .over(group_window.orderBy(F.desc("meals"), "product_id"))
            .alias("place"),
            "product_id",
            "meals",
            (F.col("meals") / F.sum("meals").over(group_window)).alias("share"),
        )
    )
    return ranked.filter(F.col("place") <= top_n)


def detect_demand_anomalies(
    demand: DataFrame,
    history_days: int = 8,
    min_history_days: int = 4,
    min_difference: int = 10,
    factor: float = 2.0,
) -> DataFrame:
    """Return days when a flight number's demand is far above or below its rolling median.

    Each window partition has one row per calendar day.
    """
    trailing_window = (
        Window.partitionBy("customer_id", "flight_no")
        .orderBy("service_date")
        .rowsBetween(-history_days, -1)
    )
    daily_totals = meals_per_flight_day(demand.filter(F.col("flight_no") != ""))
    daily_totals = daily_totals.withColumn(
        "history", F.sort_array(F.collect_list("meals").over(trailing_window))
    )

    history_size = F.array_size("history")
    meals = F.col("meals")
    median = F.col("usual_meals")
    lower, upper = (
        F.get("history", (rank / 2).cast("int"))
        for rank in (history_size - 1, history_size)
    )
    direction = F.when(meals > median * factor, "high").when(
        meals < median / factor, "low"
    )
    return (
        daily_totals.filter(history_size >= min_history_days)
        .withColumns({"history_days": history_size, "usual_meals": (lower + upper) / 2})
        .withColumn("direction", direction)
        .filter(
            F.col("direction").isNotNull() & (F.abs(meals - median) >= min_difference)
        )
        .drop("history")
    )


def _filter_booked_meal_lines(booking_lines: DataFrame) -> DataFrame:
    return booking_lines.filter(
        F.col("meal_type_id").isNotNull() & (F.col("quantity") > 0)
    )


def estimate_quantity_quantiles(booking_lines: DataFrame) -> DataFrame:
    """Estimate booked quantity quantiles per meal type and channel using mergeable sketches."""
    estimates = F.percentile_approx(
        "quantity", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    groups = _filter_booked_meal_lines(booking_lines).groupBy(
        "meal_type_id", classify_channel()
    )
    return groups.agg(
        F.count("*").alias("line_count"),
        F.max("quantity").alias("max_quantity"),
        *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )


def estimate_distinct_flights(
    flights: DataFrame, bookings: DataFrame, booking_lines: DataFrame
) -> DataFrame:
    """Estimate how many distinct flights ever booked each meal type, per month and for 'all'."""
    flight_months = filter_dated_flights(flights).select(
        "flight_id", format_month("flight_date").alias("month")
    )
    versions = join_many_to_one(bookings, flight_months, ["flight_id"])
    sketch = F.hll_sketch_agg("flight_id", _SKETCH_BITS)
    monthly_sketches = (
        _filter_booked_meal_lines(
            join_many_to_one(booking_lines, versions, ["booking_id"])
        )
        .groupBy("meal_type_id", "month")
        .agg(F.count("*").alias("lines"), sketch.alias("sketch"))
    )
    return (
        monthly_sketches.withColumn("month", F.explode(F.array("month", F.lit("all"))))
        .groupBy("meal_type_id", "month")
        .agg(
            F.sum("lines").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("flight_estimate"),
        )
    )
