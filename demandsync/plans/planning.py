"""Demand, booking and billing report jobs for the kitchen, planners and accounting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandsync.config import DEFAULT_SETTINGS, LEAD_DAYS, OrderSettings
from demandsync.operators.bookings import join_booking_star
from demandsync.plans.stages import (
    build_product_totals,
    read_catalog,
    read_demand,
    read_orders,
)
from demandsync.reports import billing, booking_changes, planning, source_quality
from demandsync.reports.line_history import build_line_history
from demandsync.schemas import ORDER_LINES_JSON_SCHEMA
from demandsync.sources.tables import read_table, read_tables, scan_booking_tables


def kitchen_production_plan(spark: SparkSession, source: str) -> DataFrame:
    """Compute the kitchen's daily production by product and channel, across all customers."""
    return planning.build_production_plan(
        read_demand(spark, source), read_catalog(spark, source)
    )


def loading_schedule(spark: SparkSession, source: str) -> DataFrame:
    """Report the flights and meals to load per hour, for scheduling trucks and loading crews."""
    return planning.build_loading_schedule(scan_booking_tables(spark, source))


def top_products_per_flight(
    spark: SparkSession,
    source: str,
    places: int = 3,
    settings: OrderSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rank the most ordered passenger meals per flight number and month, for menu planning."""
    demand = read_demand(spark, source)
    catalog = read_catalog(spark, source)
    return planning.get_top_products(demand, catalog, places, settings)


def flight_demand_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Flag flights whose demand deviates sharply from their recent baseline, before production."""
    return planning.detect_demand_anomalies(read_demand(spark, source))


def approx_quantity_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate booked quantity quantiles per meal type and channel, across all booking versions."""
    return planning.estimate_quantity_quantiles(
        read_table(spark, source, "booking_lines")
    )


def approx_distinct_flights(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the count of distinct flights ever booked per meal type, by month and overall."""
    tables = read_tables(spark, source, "flights", "bookings", "booking_lines")
    return planning.estimate_distinct_flights(*tables)


def meal_type_families(spark: SparkSession, source: str) -> DataFrame:
    """Group renamed and recoded meal types, so that their bookings can be reported together."""
    tables = scan_booking_tables(spark, source)
    return source_quality.meal_type_families(
        tables.meal_types, join_booking_star(tables)
    )


def booking_history(spark: SparkSession, source: str) -> DataFrame:
    """List each flight's booking versions with their successors, and flag the current version."""
    return booking_changes.build_booking_history(
        *read_tables(spark, source, "bookings", "booking_lines")
    )


def booking_version_changes(spark: SparkSession, source: str) -> DataFrame:
    """Derive a change feed of added, removed and changed meals from full booking snapshots."""
    return booking_changes.diff_booking_versions(
        *read_tables(spark, source, "bookings", "booking_lines")
    )


def order_line_history(
    spark: SparkSession, source: str, lead_days: int = LEAD_DAYS
) -> DataFrame:
    """Report each order line's requested quantity at every cycle, for resolving disputes."""
    return build_line_history(
        scan_booking_tables(spark, source), read_catalog(spark, source), lead_days
    )


def late_demand_changes(
    spark: SparkSession, source: str, lead_days: int = LEAD_DAYS
) -> DataFrame:
    """Find demand changes made after a flight left the horizon, which the daily cycle misses."""
    return booking_changes.find_late_demand_changes(
        scan_booking_tables(spark, source), lead_days
    )


def booking_pickup_curve(spark: SparkSession, source: str, days: int = 30) -> DataFrame:
    """Compute the share of final demand known each day before departure, to evaluate lead times."""
    tables = read_tables(spark, source, "flights", "bookings", "booking_lines")
    return booking_changes.compute_pickup_curve(*tables, days)


def order_value_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up desired meals and their list value by customer, month and product, with subtotals."""
    totals = build_product_totals(spark, source, read_demand(spark, source))
    return billing.build_order_value_rollup(totals, read_table(spark, source, "prices"))


def monthly_billing(
    spark: SparkSession, source: str, settings: OrderSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the amount due per customer and month for the caterer's active meal orders."""
    return billing.monthly_billing(
        read_orders(spark, source, ORDER_LINES_JSON_SCHEMA), settings
    )
