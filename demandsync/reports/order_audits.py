"""Audits for problems in the caterer's orders that reconciliation causes or does not detect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandsync.config import DEFAULT_SETTINGS, OrderSettings
from demandsync.functions.amounts import coalesce_zero, sum_where
from demandsync.functions.json_text import build_struct
from demandsync.functions.text import fold_case
from demandsync.operators.graphs import compute_distances_from_start
from demandsync.operators.groups import first_in_group, flag_rows
from demandsync.operators.headers import is_meal_order
from demandsync.operators.lines import has_product, join_order_columns, match_products
from demandsync.operators.reconcile import (
    BLOCKED,
    PATCH,
    get_first_order_per_ref,
    is_new_line,
    get_latest_orders,
    join_lines_to_active_orders,
    filter_active_lookups,
    live_orders,
    match_existing_lines,
)
from demandsync.operators.skew import PartitionLayout
from demandsync.schemas import (
    AMOUNT_SUM_TYPE,
    DAY_KEY,
    ORDER_KEY,
    PAGE_POSITION_COLUMNS,
)
from demandsync.session import materialize
from demandsync.sources.pages import (
    calendar_items,
    parse_calendar_resources,
    scan_order_lines,
    explode_with_position,
)


def unsent_new_lines(
    diff: DataFrame, actions: DataFrame, day_layout: PartitionLayout | None = None
) -> DataFrame:
    """Return lines of changed orders that are omitted from the patch because they have no id."""
    changed_orders = actions.filter(F.col("action").isin(PATCH, BLOCKED))
    unsent_lines = diff.filter(F.col("line_id").isNull())
    return join_order_columns(
        unsent_lines, changed_orders, "ref", "order_id", days=day_layout
    ).select(
        *ORDER_KEY,
        "pos",
        "order_id",
        "flight_no",
        "product_id",
        "qty",
        (F.col("qty") * F.col("unit_sales_price"))
        .try_cast(AMOUNT_SUM_TYPE)
        .alias("value"),
        F.when(F.col("is_new"), "new").otherwise("no_id").alias("reason"),
    )


def find_stale_order_lines(
    orders: DataFrame,
    lookup: DataFrame,
    matched: DataFrame,
    settings: OrderSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return lines of stored meal orders that match no desired line."""
    stored_orders = get_first_order_per_ref(
        orders.filter(is_meal_order(settings))
    ).filter(~F.col("deleted"))
    stored_orders = stored_orders.join(
        lookup.select(*ORDER_KEY, "service_date"), ORDER_KEY, "left"
    )
    lines = scan_order_lines(stored_orders, *DAY_KEY, "ref", "line_pos", "order_id")
    matched_keys = matched.filter(~is_new_line()).select(*DAY_KEY, "match.line_pos")
    reason = F.when(F.isnull("service_date"), "no_order_wanted").otherwise(
        "line_not_wanted"
    )
    return lines.join(matched_keys, matched_keys.columns, "left_anti").select(
        *ORDER_KEY,
        "line_pos",
        "order_id",
        "line_id",
        "product_id",
        "line_text",
        "qty",
        reason.alias("reason"),
    )


def prefix_match_conflicts(
    matched: DataFrame,
    lookup: DataFrame,
    settings: OrderSettings = DEFAULT_SETTINGS,
    day_layout: PartitionLayout | None = None,
) -> DataFrame:
    """Return prefix-matched lines whose match would change under exact flight number matching.

    A prefix match on the full flight number is also the first exact match, so only the few
    remaining lines are matched again.
    """
    # Each matching line has a different prefix of the stored line's text, so windows stay small.
    match_count = F.count("*").over(Window.partitionBy(*DAY_KEY, "match.line_pos"))
    prefix_matches = matched.filter(~is_new_line()).select(
        *DAY_KEY,
        "pos",
        "flight_no",
        "product_id",
        F.col("match.line_pos").alias("taken_line_pos"),
        F.col("match.line_text").alias("taken_text"),
        match_count.alias("takers"),
    )
    delimited_flight_no = fold_case(
        F.concat("flight_no", F.lit(settings.flight_separator))
    )
    conflicts = materialize(
        prefix_matches.filter(~fold_case("taken_text").startswith(delimited_flight_no))
    )
    strict_matches = match_existing_lines(
        conflicts, lookup, settings.flight_separator, day_layout
    )
    return join_lines_to_active_orders(strict_matches, lookup, day_layout).select(
        *ORDER_KEY,
        "pos",
        "flight_no",
        "product_id",
        "taken_line_pos",
        "taken_text",
        F.col("match.line_pos").alias("strict_line_pos"),
        "takers",
    )


def find_order_drift(lookup: DataFrame, matched: DataFrame) -> DataFrame:
    """Return active orders with any line that differs from the desired state or is unparseable.

    Differences are computed per line, so an excess of one meal never offsets a shortfall of
    another. A stale line counts entirely as excess and a missing line entirely as shortfall. A line
    with an unparseable quantity is counted, but contributes to neither total.
    """
    active_orders = filter_active_lookups(lookup)
    stored_lines = scan_order_lines(active_orders, *DAY_KEY, "line_pos").select(
        *DAY_KEY, "line_pos", "qty"
    )
    desired_lines = matched.select(
        *DAY_KEY, "match.line_pos", F.col("qty").alias("wanted")
    )
    # Lines missing from an order are grouped under a null `line_pos`.
    lines = (
        stored_lines.unionByName(desired_lines, allowMissingColumns=True)
        .groupBy(*DAY_KEY, "line_pos")
        .agg(
            F.max("qty").alias("held"),
            coalesce_zero(F.sum("wanted")).alias("wanted"),
            F.count("wanted").alias("takers"),
        )
    )
    is_missing = F.col("line_pos").isNull()
    qty_diff = F.when(is_missing, 0).otherwise(F.col("held")) - F.col("wanted")
    drift = lines.groupBy(DAY_KEY).agg(
        coalesce_zero(F.sum("held")).cast(AMOUNT_SUM_TYPE).alias("held_meals"),
        sum_where(qty_diff > 0, qty_diff).cast(AMOUNT_SUM_TYPE).alias("excess_meals"),
        sum_where(qty_diff < 0, -qty_diff).cast(AMOUNT_SUM_TYPE).alias("short_meals"),
        sum_where(is_missing, "takers").alias("missing_lines"),
        F.count_if(F.col("takers") == 0).alias("stale_lines"),
        F.count_if(qty_diff.isNull()).alias("unreadable_lines"),
    )
    orders = active_orders.select(
        *DAY_KEY, "ref", "order_id", F.col("total_qty").alias("wanted_meals")
    )
    has_drift = F.greatest("excess_meals", "short_meals", "unreadable_lines") > 0
    return orders.join(drift.filter(has_drift), DAY_KEY)


def find_misdated_deliveries(
    demand: DataFrame, catalog: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Return orders with any meals that depart on a day other than the delivery date.

    Active orders use their stored delivery date. All others use `order_date`, the date in the ref.
    """
    stored_date = F.when(F.col("state") == "live", F.col("delivery_date"))
    orders = lookup.select(
        *DAY_KEY,
        "ref",
        "order_date",
        F.coalesce(stored_date, "order_date").alias("delivery_date"),
    )
    matched_demand = match_products(demand, catalog).filter(has_product())
    departures = matched_demand.groupBy(*DAY_KEY, "departure_date").agg(
        F.sum("quantity").alias("quantity")
    )
    days_to_departure = F.datediff("departure_date", "delivery_date")
    return (
        departures.join(orders, DAY_KEY)
        .groupBy(orders.columns)
        .agg(
            F.sum("quantity").alias("meals"),
            sum_where(days_to_departure > 0, "quantity").alias("early_meals"),
            sum_where(days_to_departure < 0, "quantity").alias("late_meals"),
        )
        .filter((F.col("early_meals") > 0) | (F.col("late_meals") > 0))
    )


def find_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Return refs with multiple orders, flagging where a deleted order shadows an active one."""
    headers = materialize(
        orders.select(*ORDER_KEY, *PAGE_POSITION_COLUMNS, "order_id", "deleted")
    )
    first_orders = get_first_order_per_ref(headers).select(
        *ORDER_KEY, F.col("deleted").alias("finds_deleted")
    )
    duplicate_refs = (
        get_latest_orders(headers)
        .filter(F.col("ref") != "")
        .groupBy(*ORDER_KEY)
        .agg(
            F.sort_array(F.collect_list("order_id")).alias("order_ids"),
            F.count_if(~F.col("deleted")).alias("live_orders"),
        )
        .filter(F.array_size("order_ids") > 1)
    )
    is_shadowed = F.col("finds_deleted") & (F.col("live_orders") > 0)
    return duplicate_refs.join(first_orders, ORDER_KEY).select(
        *duplicate_refs.columns, is_shadowed.alias("live_hidden")
    )


def _has_invalid_time_range(item: Column) -> Column:
    return F.coalesce(item["ends_at"] < item["starts_at"], F.lit(True))


def _get_item_resource(item: Column) -> Column:
    matching_resources = F.filter(
        "resources", lambda resource: resource["resource_id"] == item["resource_id"]
    )
    return F.get(matching_resources, 0)


def _has_unknown_resource(item: Column) -> Column:
    return _get_item_resource(item).isNull()


def _is_outside_resource_window(item: Column) -> Column:
    resource = _get_item_resource(item)
    is_outside = (item["starts_at"] < resource["starts_at"]) | (
        item["ends_at"] > resource["ends_at"]
    )
    return ~_has_invalid_time_range(item) & is_outside


def find_calendar_link_problems(
    orders: DataFrame, settings: OrderSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per active order line and type of calendar item problem."""
    active_orders = live_orders(orders).withColumn(
        "resources", parse_calendar_resources()
    )
    lines = explode_with_position(
        active_orders, "lines", "line_pos", "line"
    ).withColumns(
        {"product_id": F.col("line.product_id"), "items": calendar_items(F.col("line"))}
    )
    item_checks = {
        "unknown_resource": _has_unknown_resource,
        "bad_time": _has_invalid_time_range,
        "outside_resource": _is_outside_resource_window,
    }
    item_problems = F.array(
        *(
            build_struct(
                problem=problem, item_count=F.array_size(F.filter("items", check))
            )
            for problem, check in item_checks.items()
        )
    )
    is_crew_line = F.col("product_id").cast("string") == settings.crew_code
    problems = F.when(
        is_crew_line & (F.array_size("items") == 0),
        F.array(build_struct(problem="crew_unlinked", item_count=0)),
    ).otherwise(F.filter(item_problems, lambda result: result["item_count"] > 0))
    return lines.select("*", F.inline(problems)).select(
        "customer_id",
        "order_id",
        "line_pos",
        "problem",
        "ref",
        "product_id",
        F.col("item_count").cast("bigint"),
    )


def audit_pagination(parsed_pages: DataFrame) -> DataFrame:
    """Follow `next` links from each customer's first fetched page; report coverage and outcome."""
    pages = materialize(
        parsed_pages.select(
            "customer_id",
            "page_no",
            F.col("url").alias("node"),
            F.nullif("next", F.lit("")).alias("link"),
            F.array_size("results").alias("orders"),
        )
    )
    start_nodes = pages.groupBy("customer_id").agg(
        F.min_by("node", "page_no").alias("node")
    )
    node_key = ["customer_id", "node"]
    valid_pages = first_in_group(
        pages.filter(F.col("orders").isNotNull()), node_key, ["page_no"]
    )
    nodes = materialize(flag_rows(valid_pages, "is_start", start_nodes, node_key))
    visited = compute_distances_from_start(nodes, "customer_id")

    is_visited = F.col("distance").isNotNull()
    chains = (
        nodes.join(visited, node_key, "left")
        .groupBy("customer_id")
        .agg(
            F.max_by("link", "distance").alias("last_link"),
            F.count_if(is_visited).alias("pages_reached"),
            F.sum(F.when(is_visited, F.col("orders"))).alias("orders_reached"),
            F.count_if(~is_visited).alias("pages_unreached"),
        )
    )
    count_columns = ["pages_reached", "orders_reached", "pages_unreached"]
    stop_url = F.when(F.col("pages_reached") > 0, F.col("last_link")).otherwise(
        F.col("node")
    )
    stop_nodes = (
        start_nodes.join(chains, "customer_id", "left")
        .fillna(0, count_columns)
        .withColumn("node", stop_url)
    )
    stop_reason = (
        F.when(F.col("node").isNull(), "complete")
        .when(F.col("seen"), "loop")
        .otherwise("gap")
    )
    return flag_rows(stop_nodes, "seen", visited, node_key).select(
        "customer_id",
        stop_reason.alias("ending"),
        F.col("node").alias("stop_url"),
        *count_columns,
    )
