"""Find order cancellations and line removals that one-way reconciliation does not detect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandsync.config import DEFAULT_SETTINGS, OrderSettings
from demandsync.functions.json_text import build_struct, to_compact_json
from demandsync.operators.headers import is_meal_order
from demandsync.operators.reconcile import (
    get_first_order_per_ref,
    is_new_line,
    match_existing_lines,
)
from demandsync.schemas import DAY_KEY, ORDER_KEY
from demandsync.sources.pages import stored_quantity

CANCEL_ORDER = "cancel_order"
REMOVE_LINES = "remove_lines"


def find_removals(
    orders: DataFrame,
    headers: DataFrame,
    lines: DataFrame,
    settings: OrderSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one row per active meal order that has no matching header or has obsolete lines.

    `headers` must come from `lookup_existing_order`. Removal is conservative: a line is kept if it
    has no id or matches a desired line by either prefix or full flight number. Refs shared by
    multiple service dates are skipped.
    """
    lookup = headers.filter(~F.col("ref_collision"))
    prefix_matches, exact_matches = (
        match_existing_lines(lines, lookup, terminator).filter(~is_new_line())
        for terminator in ("", settings.flight_separator)
    )
    # Each group holds line positions from one stored order, so its size is bounded by one page.
    matches = prefix_matches.union(exact_matches).groupBy(DAY_KEY)
    desired_orders = headers.join(
        matches.agg(F.collect_set("match.line_pos").alias("taken")), DAY_KEY, "left"
    )
    active_orders = (
        get_first_order_per_ref(orders.filter(is_meal_order(settings)))
        .filter(~F.col("deleted"))
        .join(headers.filter("ref_collision").select(ORDER_KEY), ORDER_KEY, "left_anti")
        .join(
            desired_orders.select(*ORDER_KEY, "service_date", "taken"),
            ORDER_KEY,
            "left",
        )
    )
    is_cancelled = F.col("service_date").isNull()
    matched_positions = F.coalesce("taken", F.array())
    lines_to_remove = F.filter(
        F.coalesce("lines", F.array()),
        lambda line, i: is_cancelled
        | line["id"].isNotNull() & ~F.array_contains(matched_positions, i + 1),
    )
    return (
        active_orders.withColumn("lines", lines_to_remove)
        .filter(is_cancelled | (F.array_size("lines") > 0))
        .select(
            *ORDER_KEY,
            "service_date",
            "order_id",
            F.when(is_cancelled, CANCEL_ORDER).otherwise(REMOVE_LINES).alias("action"),
            F.array_sort(F.array_distinct(F.array_compact("lines.id"))).alias(
                "line_ids"
            ),
            F.array_size("lines").cast("bigint").alias("line_count"),
            stored_quantity().alias("removed_qty"),
        )
    )


def removal_requests(removals: DataFrame) -> DataFrame:
    """Convert removals to outbox rows. `method` is the action; the sender picks the HTTP call."""
    return removals.withColumns(
        {
            "method": F.col("action"),
            "line_count": F.col("line_count").cast("int"),
            "body": to_compact_json(build_struct(line_ids=F.col("line_ids"))),
        }
    )
