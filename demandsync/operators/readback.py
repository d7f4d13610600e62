"""Second phase of order creation: backfill caterer-assigned ids from the read-back order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandsync.functions.dates import seconds_between
from demandsync.operators.groups import (
    RunningAggregate,
    add_running_aggregates,
    min_after,
)
from demandsync.operators.lines import join_order_columns
from demandsync.operators.reconcile import (
    assign_calendar_resource,
    get_first_order_per_ref,
)
from demandsync.schemas import DAY_KEY, ORDER_KEY, PAGE_POSITION_COLUMNS
from demandsync.sources.pages import explode_with_position


def lookup_created_order(creates: DataFrame, readback_orders: DataFrame) -> DataFrame:
    """Left join each create to the first read-back order with its ref, including deleted orders."""
    existing_orders = readback_orders.select(
        *ORDER_KEY, *PAGE_POSITION_COLUMNS, "order_id", "resource_id", "lines"
    )
    return creates.join(
        get_first_order_per_ref(existing_orders).hint("merge"), ORDER_KEY, "left"
    ).drop(*PAGE_POSITION_COLUMNS)


def backfill_line_ids(lines: DataFrame, created_orders: DataFrame) -> DataFrame:
    """Return the lines of creates that were read back, with `line_id` and `resource_id` added.

    Each line gets the id of the last read-back line with the same product and identical text.
    """
    matched_orders = created_orders.filter(F.col("order_id").isNotNull())
    line_ids = (
        explode_with_position(matched_orders, "lines", "line_pos", "line")
        .groupBy(*DAY_KEY, "line.product_id", "line.line_text")
        .agg(F.max_by("line.id", "line_pos").alias("line_id"))
    )
    order_lines = join_order_columns(
        lines, matched_orders, "ref", "order_id", "resource_id"
    )
    lines_with_ids = order_lines.join(
        line_ids, [*DAY_KEY, "product_id", "line_text"], "left"
    )
    return assign_calendar_resource(lines_with_ids, F.col("resource_id"))


def find_unlinked_creates(created_orders: DataFrame) -> DataFrame:
    """Return the creates whose lines cannot be linked to calendar items yet, with a `reason`."""
    reason = F.when(F.col("order_id").isNull(), "no_readback").otherwise("no_resource")
    return created_orders.filter(F.col("resource_id").isNull()).select(
        *DAY_KEY, "ref", "order_id", "needs_calendar_event", reason.alias("reason")
    )


def match_creates_to_readbacks(
    creates: DataFrame, readbacks: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Match each create response by ref to the first listed order fetched up to `max_delay` later.

    To avoid a pairwise range join, time is bucketed into periods of length `max_delay`. A
    response's search interval is then the rest of its own period plus the next period up to the
    same offset. With both periods in one window partition sorted by offset, the match is the lesser
    of two running minimums: same-period read-backs after the response, and next-period read-backs
    before it. Both inputs are read twice.
    """
    period_seconds = max_delay // timedelta(seconds=1)
    next_period_role = 0
    response_role = 1
    same_period_role = 2

    def add_period_and_offset(df: DataFrame, timestamp_col: str) -> DataFrame:
        epoch_seconds = seconds_between(
            F.lit("1970-01-01").cast("timestamp_ntz"), F.col(timestamp_col)
        )
        offset = F.pmod(epoch_seconds, F.lit(period_seconds))
        shift = F.when(F.col("role") == next_period_role, period_seconds).otherwise(0)
        return df.withColumns(
            {"period": epoch_seconds - offset - shift, "offset": offset}
        )

    candidates = readbacks.select(
        *ORDER_KEY,
        F.struct(*PAGE_POSITION_COLUMNS, "order_id", "resource_id", "fetched_at").alias(
            "offer"
        ),
        F.explode(F.lit([next_period_role, same_period_role])).alias("role"),
    )
    responses = creates.select(
        "response_id", *ORDER_KEY, "received_at", F.lit(response_role).alias("role")
    )
    timeline = add_period_and_offset(candidates, "offer.fetched_at").unionByName(
        add_period_and_offset(responses, "received_at"), allowMissingColumns=True
    )
    with_running_mins = add_running_aggregates(
        timeline,
        [*ORDER_KEY, "period"],
        ["offset", "role", "response_id", "offer"],
        own=min_after(F.when(F.col("role") == same_period_role, F.col("offer"))),
        next=RunningAggregate(
            F.when(F.col("role") == next_period_role, F.col("offer")), F.min, F.least
        ),
    )
    first_match = F.least("own", "next")
    state = (
        F.when(first_match.isNull(), "missing")
        .when(first_match["resource_id"].isNull(), "no_resource")
        .otherwise("linkable")
    )
    return with_running_mins.filter(F.col("role") == response_role).select(
        "response_id",
        *ORDER_KEY,
        "received_at",
        first_match["order_id"].alias("order_id"),
        F.floor(seconds_between(F.col("received_at"), first_match["fetched_at"])).alias(
            "delay_seconds"
        ),
        state.alias("state"),
    )
