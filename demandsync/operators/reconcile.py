"""Reconcile desired orders with the caterer's existing orders and decide the action for each.

The comparison is one-way: it checks that every desired line exists with the right quantity.
Extra existing lines, and existing prices that differ from the list price, are not changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandsync.functions.amounts import coalesce_zero, parse_amount
from demandsync.functions.text import fold_case
from demandsync.operators.groups import first_in_group
from demandsync.operators.lines import join_order_columns
from demandsync.operators.skew import (
    PartitionLayout,
    gather,
    estimate_key_skew,
    get_hot_key_threshold,
)
from demandsync.schemas import DAY_KEY, ORDER_KEY, PAGE_POSITION_COLUMNS
from demandsync.sources.pages import explode_with_position

CREATE = "create"
PATCH = "patch"
NOOP = "noop"
BLOCKED = "blocked"
_HELD_ORDER_COLUMNS = [*DAY_KEY, "ref", "line_count", "total_qty"]


def get_first_order_per_ref(
    orders: DataFrame, prefer_active: bool = False
) -> DataFrame:
    """Return the first listed order per non-empty ref, optionally preferring active orders."""
    orders_with_ref = orders.filter(F.col("ref") != "")
    return first_in_group(
        orders_with_ref,
        ORDER_KEY,
        ["deleted", *PAGE_POSITION_COLUMNS] if prefer_active else PAGE_POSITION_COLUMNS,
    )


def repartition_orders_by_ref(orders: DataFrame) -> DataFrame:
    """Filter to orders with a ref and repartition by it, sizing partitions by nested line count.

    A few megabytes of stored orders decompress to more than a task can sort in memory. If a ref is
    a hot key, the repartition is skipped so orders can be deduplicated map-side. `orders` is read
    twice.
    """
    orders_with_ref = orders.filter(F.col("ref") != "")
    ref_sizes = orders_with_ref.groupBy(ORDER_KEY).agg(
        F.sum(F.col("line_count") + 1).alias("size")
    )
    max_size, total_size = ref_sizes.agg(
        coalesce_zero(F.max("size")), coalesce_zero(F.sum("size"))
    ).first()
    return (
        gather(orders_with_ref, ORDER_KEY, total_size)
        if max_size < get_hot_key_threshold(orders)
        else orders_with_ref
    )


def get_latest_orders(orders: DataFrame) -> DataFrame:
    """Return the most recently fetched snapshot of each order."""
    return first_in_group(
        orders,
        ["customer_id", "order_id"],
        [F.desc(name) for name in PAGE_POSITION_COLUMNS],
    )


def live_orders(orders: DataFrame) -> DataFrame:
    """Return the latest snapshot of each order, excluding deleted orders."""
    return get_latest_orders(orders).filter(~F.col("deleted"))


def lookup_existing_order(
    headers: DataFrame, orders: DataFrame, prefer_active: bool = False
) -> DataFrame:
    """Left join each header to the existing order with its ref, and add that order's `state`.

    `state` is 'none', 'deleted' or 'live'. The existing order's `lines` are kept as a nested column.
    """
    existing_orders = orders.select(
        *ORDER_KEY,
        *PAGE_POSITION_COLUMNS,
        "order_id",
        "deleted",
        "delivery_date",
        "resource_id",
        "lines",
    )
    first_orders = get_first_order_per_ref(existing_orders, prefer_active).hint("merge")
    state = (
        F.when(F.col("deleted"), "deleted")
        .when(~F.col("deleted"), "live")
        .otherwise("none")
    )
    return (
        headers.join(first_orders, ORDER_KEY, "left")
        .withColumn("state", state)
        .drop("deleted")
    )


def filter_active_lookups(lookup: DataFrame) -> DataFrame:
    """Return the desired orders that match an active (non-deleted) existing order."""
    return lookup.filter(F.col("state") == "live")


def join_lines_to_active_orders(
    lines: DataFrame, lookup: DataFrame, day_layout: PartitionLayout | None = None
) -> DataFrame:
    """Return the desired lines that have an active order, with its `ref` and `order_id`."""
    return join_order_columns(
        lines, filter_active_lookups(lookup), "ref", "order_id", days=day_layout
    )


def match_existing_lines(
    lines: DataFrame,
    lookup: DataFrame,
    terminator: str = "",
    day_layout: PartitionLayout | None = None,
) -> DataFrame:
    """Add `match` to each desired line: the first matching line of the active existing order.

    An existing line matches if it has the same product and its text starts with the flight
    number followed by `terminator`, ignoring case.

    Comparing every pair of lines would be quadratic in the size of an order. Instead, each existing
    text is truncated to the few distinct lengths of the order's flight number prefixes, which turns
    the prefix match into key equality. Desired and existing lines are then unioned and sorted by
    those keys within each day's partition; joining on the keys would shuffle both sides again.
    `lines` is read twice, plus once more for skew detection unless `day_layout` is given.
    """
    day_layout = day_layout or estimate_key_skew(lines, DAY_KEY)
    prefix = fold_case(F.concat("flight_no", F.lit(terminator)))
    prefix_lengths = (
        lines.select(*DAY_KEY, F.length(prefix).alias("length"))
        .distinct()
        .groupBy(DAY_KEY)
        .agg(F.collect_list("length").alias("lengths"))
    )
    active_orders = day_layout.gather(filter_active_lookups(lookup)).join(
        prefix_lengths.hint("shuffle_hash"), DAY_KEY
    )
    candidate = F.struct(
        "line_pos", "line.*", F.col("resource_id").alias("order_resource_id")
    )
    candidates = (
        explode_with_position(active_orders, "lines", "line_pos", "line")
        .withColumn("text", fold_case("line.line_text"))
        .withColumn("length", F.explode("lengths"))
        .filter(
            (F.length("text") >= F.col("length")) & F.col("line.product_id").isNotNull()
        )
        .withColumn("text_start", F.left("text", "length"))
        .select(*DAY_KEY, "line.product_id", "text_start", candidate.alias("offer"))
    )
    desired_lines = day_layout.gather(lines).withColumn("text_start", prefix)
    candidates_first_window = (
        Window.partitionBy(*DAY_KEY, "product_id", "text_start")
        .orderBy(F.col("offer.line_pos").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # `candidates` is already partitioned by day, but Spark loses that partitioning if it is empty.
    return (
        desired_lines.unionByName(
            day_layout.gather(candidates), allowMissingColumns=True
        )
        .withColumn("match", F.first("offer").over(candidates_first_window))
        .filter(F.col("offer").isNull())
        .drop("text_start", "offer")
    )


def is_new_line() -> Column:
    """Return a condition for lines with no `match`. A matched line may still have a null id."""
    return F.col("match.line_pos").isNull()


def find_new_lines(matched: DataFrame) -> DataFrame:
    """Return the desired lines that are missing from their existing order."""
    return matched.filter(is_new_line()).drop("match")


def carry_forward_pricing(matched: DataFrame) -> DataFrame:
    """Copy the id, discount and parseable prices from each line's match to preserve staff edits."""
    match = F.col("match")
    prices = {
        name: F.coalesce(parse_amount(match[name]), name)
        for name in ("unit_sales_price", "unit_cost_price")
    }
    return matched.withColumns(
        {
            "line_pos": match["line_pos"],
            "line_id": match["id"],
            "existing_qty": parse_amount(match["qty"]),
            "discount_per": match["discount_per"],
            **prices,
        }
    )


def assign_calendar_resource(lines: DataFrame, order_resource_id: Column) -> DataFrame:
    """Set `resource_id` to the order's calendar resource on the lines that require one."""
    return lines.withColumn(
        "resource_id", F.when(F.col("requires_calendar_event"), order_resource_id)
    )


def diff_lines(matched: DataFrame) -> DataFrame:
    """Return the lines as a patch would send them, with change flags."""
    lines = assign_calendar_resource(
        carry_forward_pricing(matched), F.col("match.order_resource_id")
    )
    is_missing_resource = (
        F.col("requires_calendar_event") & F.col("resource_id").isNull()
    )
    return lines.withColumns(
        {
            "is_new": is_new_line(),
            "qty_changed": F.coalesce(
                F.col("existing_qty") != F.col("qty"), F.lit(False)
            ),
            "needs_resource": is_missing_resource & ~is_new_line(),
        }
    ).drop("match", "requires_calendar_event")


def decide_order_action(lookup: DataFrame, diff: DataFrame) -> DataFrame:
    """Add each desired order's `action` and the line change counts that determine it.

    A changed order is blocked if its existing delivery date cannot be parsed, since a patch must
    resend that date.
    """
    change_flags = {
        "new_lines": "is_new",
        "changed_lines": "qty_changed",
        "resource_lines": "needs_resource",
    }
    counts = diff.groupBy(DAY_KEY).agg(
        *(F.count_if(flag).alias(name) for name, flag in change_flags.items())
    )
    is_active = F.col("state") == "live"
    # Without an active order every line is flagged as new, so keep counts for active orders only.
    active_counts = {
        name: coalesce_zero(F.when(is_active, F.col(name))) for name in change_flags
    }
    action = (
        F.when(~is_active, CREATE)
        .when(F.greatest(*change_flags) == 0, NOOP)
        .when(F.col("delivery_date").isNull(), BLOCKED)
        .otherwise(PATCH)
    )
    with_counts = (
        lookup.drop("lines").join(counts, DAY_KEY, "left").withColumns(active_counts)
    )
    return with_counts.withColumns(
        {"action": action, "order_id": F.when(is_active, F.col("order_id"))}
    )


def find_orders_to_create(lookup: DataFrame) -> DataFrame:
    """Return the desired orders with no active existing order. This needs no line-level diff."""
    missing_orders = lookup.filter(F.col("state") != "live")
    return missing_orders.select(
        *DAY_KEY, "ref", "order_date", "line_count", "needs_calendar_event"
    )


def find_ref_collisions(headers: DataFrame) -> DataFrame:
    """Return the subset of `held_orders` whose ref collides with a later day's."""
    return headers.filter("ref_collision").select(
        *_HELD_ORDER_COLUMNS, F.lit("ref_collision").alias("reason")
    )


def held_orders(headers: DataFrame, actions: DataFrame) -> DataFrame:
    """Return the days whose required request is withheld, with the `reason` and meals affected."""
    blocked = actions.filter(F.col("action") == BLOCKED).select(
        *_HELD_ORDER_COLUMNS, F.lit("bad_delivery_date").alias("reason"), "order_id"
    )
    return blocked.unionByName(find_ref_collisions(headers), allowMissingColumns=True)
