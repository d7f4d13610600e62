"""Jobs that reconcile desired orders with the caterer's and generate the requests to sync them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandsync.config import (
    DEFAULT_RULES,
    DEFAULT_SETTINGS,
    STRICT_RULES,
    MatchRules,
    OrderSettings,
)
from demandsync.operators.cancellations import find_removals, removal_requests
from demandsync.operators.documents import create_payload
from demandsync.operators.headers import flag_ref_collisions, build_order_headers
from demandsync.operators.reconcile import (
    decide_order_action,
    diff_lines,
    get_first_order_per_ref,
    join_lines_to_active_orders,
    lookup_existing_order,
    find_orders_to_create,
)
from demandsync.plans import outputs
from demandsync.plans.outputs import quarantine_pages
from demandsync.plans.stages import (
    Reconciliation,
    DesiredOrders,
    link_all,
    build_product_totals,
    read_demand,
    read_orders,
    read_product_pages,
    reconcile_all,
)
from demandsync.reports.write_calls import find_due_retries, find_unresolved_failures
from demandsync.schemas import (
    ORDER_KEY,
    ORDER_HEADER_JSON_SCHEMA,
    PAGE_POSITION_COLUMNS,
)
from demandsync.session import run_in_parallel, materialize, create_scratch_dir
from demandsync.sinks.documents import OrderDocuments
from demandsync.sinks.outbox import REQUEST_COLUMNS, Outbox
from demandsync.sinks.tables import write_table
from demandsync.sources.tables import read_table


def existing_order_lookup(
    spark: SparkSession,
    source: str,
    rules: MatchRules = DEFAULT_RULES,
    settings: OrderSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Match each desired order to the first listed existing order with exactly the same ref."""
    orders = read_orders(spark, source, ORDER_HEADER_JSON_SCHEMA)
    totals = build_product_totals(spark, source, read_demand(spark, source))
    headers = flag_ref_collisions(build_order_headers(totals, settings)).filter(
        ~F.col("ref_collision")
    )
    return lookup_existing_order(headers, orders, rules.prefer_active).select(
        *ORDER_KEY,
        "service_date",
        "state",
        "order_id",
        *PAGE_POSITION_COLUMNS,
        "delivery_date",
        "resource_id",
    )


def order_line_diff(
    spark: SparkSession,
    source: str,
    rules: MatchRules = DEFAULT_RULES,
    settings: OrderSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Match desired lines to existing lines, carry over IDs and prices, and flag changes."""
    reconciliation = reconcile_all(spark, source, rules, settings)
    return join_lines_to_active_orders(
        diff_lines(reconciliation.matched), reconciliation.lookup, reconciliation.days
    ).select(
        *ORDER_KEY,
        "pos",
        "order_id",
        "flight_no",
        "product_id",
        "line_text",
        "calendar_text",
        "qty",
        "line_pos",
        "line_id",
        "existing_qty",
        "unit_sales_price",
        "unit_cost_price",
        "discount_per",
        "resource_id",
        "is_new",
        "qty_changed",
        "needs_resource",
    )


def order_actions(
    spark: SparkSession,
    source: str,
    rules: MatchRules = DEFAULT_RULES,
    settings: OrderSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Report whether each order would be created, patched, blocked or left unchanged (dry run)."""
    reconciliation = reconcile_all(spark, source, rules, settings)
    return decide_order_action(
        reconciliation.lookup, diff_lines(reconciliation.matched)
    ).select(
        *ORDER_KEY,
        "service_date",
        "order_date",
        "action",
        "order_id",
        "new_lines",
        "changed_lines",
        "resource_lines",
    )


def create_payloads(
    spark: SparkSession,
    source: str,
    rules: MatchRules = DEFAULT_RULES,
    settings: OrderSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the JSON create payload for each order missing from the caterer's system."""
    reconciliation = reconcile_all(spark, source, rules, settings)
    creates = create_payload(
        find_orders_to_create(reconciliation.lookup),
        reconciliation.lines,
        settings,
        reconciliation.days,
    )
    return creates.select(*ORDER_KEY, "body")


def patch_payloads(
    spark: SparkSession,
    source: str,
    rules: MatchRules = DEFAULT_RULES,
    settings: OrderSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the JSON patch payload for each order whose lines have changed."""
    return reconcile_all(spark, source, rules, settings).patches.select(
        *ORDER_KEY, "order_id", "body"
    )


def sync_orders(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batch_id: int | None = None,
    rules: MatchRules = DEFAULT_RULES,
    settings: OrderSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Reconcile all service dates and publish a create or patch to the outbox per changed order.

    Unreadable pages are quarantined, and held orders are reported with a reason.
    """
    output = output or create_scratch_dir(spark)
    reconciliation = reconcile_all(spark, source, rules, settings)
    requests = reconciliation.requests
    held_orders = reconciliation.held
    outbox = Outbox(spark, f"{output}/{outputs.ORDER_OUTBOX}")
    current_requests, *_ = run_in_parallel(
        spark,
        lambda: outbox.publish(requests, batch_id),
        lambda: write_table(held_orders, f"{output}/{outputs.HELD_ORDERS}"),
        lambda: quarantine_pages(output, "order_pages", reconciliation.orders),
        lambda: quarantine_pages(
            output, "product_pages", read_product_pages(spark, source)
        ),
    )
    return current_requests.select(REQUEST_COLUMNS)


def sync_orders_strict(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batch_id: int | None = None,
    rules: MatchRules = STRICT_RULES,
    settings: OrderSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run `sync_orders` with all three `MatchRules` fixes, so no request repeats indefinitely."""
    return sync_orders(spark, source, output, batch_id, rules, settings)


def retry_requests(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batch_id: int | None = None,
    rules: MatchRules = DEFAULT_RULES,
    settings: OrderSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Requeue the current request in the outbox for each order whose last write failed.

    Reruns are idempotent until the order fails again or its request changes.
    """
    responses = read_table(spark, source, "responses")
    failures = materialize(find_unresolved_failures(responses))
    desired_orders = DesiredOrders(
        spark, source, settings=settings, refs=failures.select(ORDER_KEY)
    )
    requests = Reconciliation.of(desired_orders, rules).requests
    retries = materialize(find_due_retries(requests, failures, responses))
    outbox = Outbox(
        spark, f"{output or create_scratch_dir(spark)}/{outputs.ORDER_OUTBOX}"
    )
    outbox.retry(retries.withColumnRenamed("last_response_id", "retry_of"), batch_id)
    return retries.select(
        *REQUEST_COLUMNS,
        "failures",
        "first_failed_at",
        "last_failed_at",
        "last_method",
        "last_status",
        "may_duplicate",
    )


def order_cancellations(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batch_id: int | None = None,
    settings: OrderSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish requests to cancel the orders for cancelled days and to remove stale lines.

    These requests use a separate outbox queue so they can be approved before they are sent.
    """
    reconciliation = reconcile_all(spark, source, settings=settings)
    removals = materialize(
        find_removals(
            reconciliation.orders,
            reconciliation.headers,
            reconciliation.lines,
            settings,
        )
    )
    outbox = Outbox(
        spark, f"{output or create_scratch_dir(spark)}/{outputs.REMOVAL_OUTBOX}"
    )
    outbox.publish(removal_requests(removals), batch_id)
    return removals.drop("service_date")


def created_line_ids(
    spark: SparkSession,
    source: str,
    rules: MatchRules = DEFAULT_RULES,
    settings: OrderSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Backfill the desired lines with the IDs the caterer assigned on order creation."""
    return link_all(spark, source, rules, settings).lines.select(
        *ORDER_KEY,
        "pos",
        "order_id",
        "product_id",
        "line_text",
        "line_id",
        "resource_id",
    )


def link_created_orders(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batch_id: int | None = None,
    rules: MatchRules = DEFAULT_RULES,
    settings: OrderSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish a patch to the outbox that attaches calendar items to each newly created order.

    Creates without a readback or without a calendar resource are reported instead.
    """
    output = output or create_scratch_dir(spark)
    linking = link_all(spark, source, rules, settings)
    outbox = Outbox(spark, f"{output}/{outputs.LINK_OUTBOX}")
    current_requests, *_ = run_in_parallel(
        spark,
        lambda: outbox.publish(linking.requests, batch_id),
        lambda: write_table(linking.unlinked, f"{output}/{outputs.UNLINKED_CREATES}"),
        lambda: quarantine_pages(output, "readback_pages", linking.readbacks),
    )
    return current_requests.select(REQUEST_COLUMNS)


def order_document_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: MatchRules = DEFAULT_RULES,
    settings: OrderSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert this run's requests into the table that holds each order's latest document.

    The first run initializes the table with the active orders found by a ref lookup.
    """
    reconciliation = reconcile_all(spark, source, rules, settings)
    table = OrderDocuments(
        spark, f"{output or create_scratch_dir(spark)}/{outputs.ORDER_DOCUMENTS}"
    )
    active_orders = get_first_order_per_ref(
        reconciliation.orders, rules.prefer_active
    ).filter(~F.col("deleted"))
    _, requests = run_in_parallel(
        spark, lambda: table.start(active_orders), lambda: reconciliation.requests
    )
    table.merge(requests)
    return table.read()
