"""Audit jobs that report discrepancies in meal quantities, billing and requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandsync.config import DEFAULT_RULES, DEFAULT_SETTINGS, MatchRules, OrderSettings
from demandsync.operators.bookings import join_booking_star
from demandsync.plans.stages import (
    Reconciliation,
    DesiredOrders,
    link_all,
    read_catalog,
    read_demand,
    read_orders,
    reconcile_all,
)
from demandsync.reports import (
    billing,
    demand_losses,
    order_audits,
    source_quality,
    write_calls,
)
from demandsync.schemas import (
    ORDER_CALENDAR_JSON_SCHEMA,
    ORDER_HEADER_JSON_SCHEMA,
    ORDER_LINES_JSON_SCHEMA,
)
from demandsync.session import materialize
from demandsync.sources.pages import parse_pages, read_pages
from demandsync.sources.tables import read_table, read_tables, scan_booking_tables


def source_integrity(spark: SparkSession, source: str) -> DataFrame:
    """Count the null and dangling foreign keys that cause booking rows to be silently dropped."""
    return source_quality.check_references(scan_booking_tables(spark, source))


def catalog_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each meal type can be ordered and priced, along with its booked volume."""
    tables = scan_booking_tables(spark, source)
    return source_quality.catalog_coverage(
        tables.meal_types,
        join_booking_star(tables),
        read_catalog(spark, source),
        read_table(spark, source, "prices"),
    )


def dropped_channel_lines(spark: SparkSession, source: str) -> DataFrame:
    """Report the meals dropped by deduplicating lines on flight number, code and channel."""
    current_lines = join_booking_star(scan_booking_tables(spark, source))
    return demand_losses.find_dropped_channel_lines(current_lines)


def lost_extras(spark: SparkSession, source: str) -> DataFrame:
    """Report unapplied extra orders. Only one extra applies, and only to a line sold on board."""
    tables = scan_booking_tables(spark, source)
    return demand_losses.find_unapplied_extras(
        tables.extra_orders, join_booking_star(tables)
    )


def demand_waterfall(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile meal counts from the current bookings to the order, per customer and day."""
    current_lines = join_booking_star(scan_booking_tables(spark, source))
    return demand_losses.demand_waterfall(current_lines, read_catalog(spark, source))


def crew_meal_gaps(
    spark: SparkSession, source: str, settings: OrderSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find flights without the crew product, and days that will get no calendar resource."""
    return demand_losses.find_crew_meal_gaps(read_demand(spark, source), settings)


def unsent_new_lines(
    spark: SparkSession, source: str, settings: OrderSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the desired lines that are never sent because patches only include lines with an id."""
    reconciliation = reconcile_all(spark, source, settings=settings)
    return order_audits.unsent_new_lines(
        reconciliation.diff, reconciliation.actions, reconciliation.days
    )


def stale_order_lines(
    spark: SparkSession, source: str, settings: OrderSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the caterer's existing order lines that no longer match any booking."""
    reconciliation = reconcile_all(spark, source, settings=settings)
    return order_audits.find_stale_order_lines(
        reconciliation.orders, reconciliation.lookup, reconciliation.matched, settings
    )


def prefix_match_conflicts(
    spark: SparkSession, source: str, settings: OrderSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find desired lines matched to the wrong flight because one number is a prefix of the other."""
    reconciliation = reconcile_all(spark, source, settings=settings)
    return order_audits.prefix_match_conflicts(
        reconciliation.matched, reconciliation.lookup, settings, reconciliation.days
    )


def held_orders(
    spark: SparkSession,
    source: str,
    rules: MatchRules = DEFAULT_RULES,
    settings: OrderSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """List the days whose required request is withheld, with the number of meals affected."""
    return reconcile_all(spark, source, rules, settings).held


def unlinked_creates(
    spark: SparkSession,
    source: str,
    rules: MatchRules = DEFAULT_RULES,
    settings: OrderSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """List the new orders that lack the read-back or resource needed to link calendar items."""
    return link_all(spark, source, rules, settings).unlinked


def order_drift(
    spark: SparkSession,
    source: str,
    rules: MatchRules = DEFAULT_RULES,
    settings: OrderSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Measure each active order's meal surplus and shortfall relative to the bookings."""
    reconciliation = reconcile_all(spark, source, rules, settings)
    return order_audits.find_order_drift(reconciliation.lookup, reconciliation.matched)


def misdated_deliveries(
    spark: SparkSession, source: str, settings: OrderSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find meals delivered a day early or after their flight because an order has a single date."""
    demand = materialize(read_demand(spark, source))
    reconciliation = Reconciliation.of(DesiredOrders(spark, source, demand, settings))
    return order_audits.find_misdated_deliveries(
        demand, read_catalog(spark, source), reconciliation.lookup
    )


def duplicate_orders(spark: SparkSession, source: str) -> DataFrame:
    """Find refs with multiple orders: duplicate deliveries, or deleted orders masking active ones."""
    return order_audits.find_duplicate_orders(
        read_orders(spark, source, ORDER_HEADER_JSON_SCHEMA)
    )


def calendar_link_audit(
    spark: SparkSession, source: str, settings: OrderSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Validate the calendar items of active orders against their resources.

    Invalid links cause writes to be rejected.
    """
    orders = read_orders(spark, source, ORDER_CALENDAR_JSON_SCHEMA)
    return order_audits.find_calendar_link_problems(orders, settings)


def order_listing_chains(spark: SparkSession, source: str) -> DataFrame:
    """Check that each customer's stored order pages form a complete paginated listing."""
    return order_audits.audit_pagination(
        parse_pages(read_pages(spark, source, "order_pages"))
    )


def price_overrides(spark: SparkSession, source: str) -> DataFrame:
    """Report list price overrides on active orders, which patches silently carry forward."""
    orders = read_orders(spark, source, ORDER_LINES_JSON_SCHEMA)
    return billing.find_price_overrides(orders, read_table(spark, source, "prices"))


def unresolved_write_failures(spark: SparkSession, source: str) -> DataFrame:
    """List the orders to retry because their latest write failed, and when the failures began."""
    failures = write_calls.find_unresolved_failures(
        read_table(spark, source, "responses")
    )
    return failures.drop("last_response_id")


def repeated_creates(spark: SparkSession, source: str) -> DataFrame:
    """Detect possible duplicate creates before they appear in the order listing."""
    return write_calls.find_duplicate_creates(read_table(spark, source, "responses"))


def rate_limit_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Report runs of rate-limited writes, their wait time and whether retries were exhausted."""
    return write_calls.find_rate_limit_episodes(read_table(spark, source, "responses"))


def outbox_delivery_lag(spark: SparkSession, source: str) -> DataFrame:
    """Measure each request's lag from emission to acceptance, and find those never attempted."""
    tables = read_tables(spark, source, "outbox_log", "responses", "response_digests")
    return write_calls.compute_delivery_lag(*tables)
