"""Output table paths, relative to a job's output directory."""

from __future__ import annotations

from pyspark.sql import DataFrame

from demandsync.sinks.tables import write_table
from demandsync.sources.pages import find_unreadable

RESULTS = "results"

BOOKING_TABLES = "booking_tables"
PRODUCTS = "products"
EXISTING_ORDERS = "existing_orders"
EXISTING_LINES = "existing_lines"
RESPONSE_ERRORS = "response_errors"
PARSED_PAGES = "parsed_pages"

DEMAND = "demand"
KITCHEN_REPORT = "kitchen_report"
ORDER_LINES = "order_lines"
ORDER_HEADERS = "order_headers"
FLIGHT_TOTALS = "flight_totals"
SEASONAL_FACTORS = "seasonal_factors"
AUDIT_DEMAND = "audit/demand"
AUDIT_LINES = "audit/lines"

ORDER_OUTBOX = "outbox/orders"
LINK_OUTBOX = "outbox/links"
REMOVAL_OUTBOX = "outbox/removals"
ORDER_DOCUMENTS = "order_documents"

REJECTED_DEMAND = "quarantine/demand"
UNMATCHED_PRODUCTS = "quarantine/unmatched_products"
HELD_ORDERS = "quarantine/held_orders"
UNLINKED_CREATES = "quarantine/unlinked_creates"
UNREADABLE_PAGES = "quarantine/pages"


def get_daily_table_path(table: str) -> str:
    """Return the daily cycle's date-partitioned path for a table that other jobs write in full."""
    return f"{table}_by_date"


def quarantine_pages(
    output: str, table_name: str, parsed_pages: DataFrame
) -> DataFrame:
    """Write a page table's unreadable pages to quarantine, including their raw bodies."""
    return write_table(
        find_unreadable(table_name, parsed_pages),
        f"{output}/{UNREADABLE_PAGES}/{table_name}",
    )
