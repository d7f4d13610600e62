"""Build the JSON requests that create an order, patch it, or link its calendar items.

The order system accepts each order as one document, so a request body is a single value. All
earlier work is distributed: lines are summed, priced and serialized within their partitions, and
only the final concatenation of an order's lines runs in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandsync.config import DEFAULT_SETTINGS, OrderSettings
from demandsync.functions.amounts import format_amount, coalesce_zero
from demandsync.functions.dates import format_calendar_time
from demandsync.functions.json_text import build_struct, to_compact_json
from demandsync.functions.text import render_template, coalesce_empty
from demandsync.operators.headers import build_flight_list
from demandsync.operators.lines import join_order_columns
from demandsync.operators.skew import PartitionLayout
from demandsync.schemas import AMOUNT_TYPE, DAY_KEY, ORDER_KEY


def filter_patchable_lines(
    lines: DataFrame, include_new_lines: bool = False
) -> DataFrame:
    """Return the lines to patch: those with a `line_id`, or all if `include_new_lines` is set."""
    return lines if include_new_lines else lines.filter(F.col("line_id").isNotNull())


def _line_payload_fields() -> dict[str, Column]:
    amount_cols = ("qty", "unit_sales_price", "unit_cost_price")
    return {
        "product_id": F.col("product_id"),
        "line_text": F.col("line_text"),
        **{name: format_amount(F.col(name)) for name in amount_cols},
        "discount_per": F.col("discount_per"),
    }


def _without_discount(lines: DataFrame) -> DataFrame:
    return lines.withColumn("discount_per", F.lit(None).cast(AMOUNT_TYPE))


def _order_payload_fields(
    title: str, day: Column, settings: OrderSettings
) -> dict[str, object]:
    return {
        "lead_customer_id": F.col("customer_id"),
        "ref": F.col("ref"),
        "title": render_template(title, date=day),
        "date": day.cast("string"),
        "delivery_date": day.cast("string"),
        "language": settings.language,
    }


def _period_fields(day: Column, hours: tuple[str, str]) -> dict[str, Column]:
    start, end = (format_calendar_time(day, time) for time in hours)
    return {"start_datetime": start, "end_datetime": end}


def calendar_resource(
    day: Column, settings: OrderSettings, **leading_fields: object
) -> Column:
    """Build the resource struct for the order's slot in the caterer's calendar."""
    return build_struct(
        **leading_fields,
        **_period_fields(day, settings.resource_hours),
        calendar_id=settings.calendar_id,
        calendar_resource_id=settings.calendar_resource_id,
        calendar_category_id=settings.calendar_category_id,
    )


def calendar_item(day: Column, resource_id: Column, settings: OrderSettings) -> Column:
    """Build the item struct for a line within the order's calendar resource."""
    return build_struct(
        title=F.col("calendar_text"),
        **_period_fields(day, settings.item_hours),
        calendar_event_resource_id=resource_id,
        hide=False,
    )


def _build_requests(
    method: str,
    orders: DataFrame,
    order_payload: Column,
    lines: DataFrame,
    line_payload: Column,
) -> DataFrame:
    """Build one request per order, filling the payload's empty `lines` array in `pos` order."""
    serialized = lines.withColumn(
        "line", F.struct("pos", to_compact_json(line_payload).alias("text"))
    )
    lines_by_order = serialized.groupBy(*DAY_KEY).agg(
        F.array_join(F.sort_array(F.collect_list("line"))["text"], ",").alias(
            "line_texts"
        ),
        F.count("*").cast("int").alias("lines_sent"),
    )
    # Quotes inside JSON strings are escaped, so only the actual `lines` key can match.
    lines_json = F.concat(F.lit('"lines":['), coalesce_empty("line_texts"), F.lit("]"))
    body = F.replace(to_compact_json(order_payload), F.lit('"lines":[]'), lines_json)
    return orders.join(lines_by_order.hint("merge"), DAY_KEY, "left").select(
        *ORDER_KEY,
        "service_date",
        F.lit(method).alias("method"),
        "order_id",
        coalesce_zero("lines_sent").alias("line_count"),
        body.alias("body"),
    )


def create_payload(
    orders: DataFrame,
    lines: DataFrame,
    settings: OrderSettings = DEFAULT_SETTINGS,
    days: PartitionLayout | None = None,
) -> DataFrame:
    """Build one POST request per order, using list prices.

    Calendar items are omitted because the resource does not have an id yet.
    """
    day = F.col("order_date")
    resource = calendar_resource(
        day,
        settings,
        title=render_template(settings.create_resource_title, date=day),
        guests=settings.create_guests,
    )
    resources = F.when(F.col("needs_calendar_event"), F.array(resource)).otherwise(
        F.array()
    )
    return _build_requests(
        "POST",
        orders.withColumn("order_id", F.lit(None).cast("bigint")),
        build_struct(
            **_order_payload_fields(settings.create_title, day, settings),
            lines=F.array(),
            calendar_event_resources=resources,
        ),
        _without_discount(join_order_columns(lines, orders, days=days)),
        build_struct(
            pos=F.col("pos"),
            **_line_payload_fields(),
            calendar_event_resource_items=F.array(),
        ),
    )


def patch_payload(
    orders: DataFrame,
    lines: DataFrame,
    settings: OrderSettings = DEFAULT_SETTINGS,
    include_new_lines: bool = False,
    days: PartitionLayout | None = None,
) -> DataFrame:
    """Build one PATCH request per order for its `delivery_date`, with a calendar item per line.

    The resource lists all the order's flights, even those whose lines are omitted. Orders
    without a calendar resource use resource id 0.
    """
    day = F.col("delivery_date")
    resource_id = F.col("sent_resource_id")
    orders = orders.withColumn("sent_resource_id", coalesce_zero("resource_id"))
    patch_lines = filter_patchable_lines(lines, include_new_lines)
    resource = calendar_resource(
        day,
        settings,
        id=resource_id,
        title=render_template(
            settings.patch_resource_title, date=day, flights=F.col("flights")
        ),
        guests=settings.patch_guests,
    )
    items = F.array(calendar_item(day, resource_id, settings))
    return _build_requests(
        "PATCH",
        orders.join(build_flight_list(lines).hint("merge"), DAY_KEY),
        build_struct(
            **_order_payload_fields(settings.patch_title, day, settings),
            currency_code=settings.currency_code,
            lines=F.array(),
            calendar_event_resources=F.array(resource),
        ),
        join_order_columns(patch_lines, orders, day, resource_id, days=days),
        # The order system's update endpoint spells this key with an 'e' ("calender").
        build_struct(
            id=F.col("line_id"),
            **_line_payload_fields(),
            calender_event_resource_items=items,
        ),
    )


def link_payload(
    created_orders: DataFrame,
    lines: DataFrame,
    settings: OrderSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build PATCH requests that attach calendar items to new orders that have a resource.

    Only ids come from the read-back; the date, prices and quantities match the create request.
    """
    linkable = created_orders.filter(F.col("resource_id").isNotNull())
    orders = linkable.withColumn("delivery_date", F.col("order_date"))
    return patch_payload(orders, _without_discount(lines), settings)
