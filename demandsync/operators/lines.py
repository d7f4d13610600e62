"""Build order lines from demand: sum per flight and code, match the catalog, price and label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandsync.config import DEFAULT_SETTINGS, OrderSettings
from demandsync.functions.amounts import coalesce_zero, zero_amount
from demandsync.functions.channels import channel_rank
from demandsync.functions.text import render_template, coalesce_empty
from demandsync.operators.demand import DEMAND_SORT_ORDER
from demandsync.operators.groups import first_in_group, add_row_number
from demandsync.operators.skew import PartitionLayout, gather, get_hot_key_threshold
from demandsync.schemas import (
    AMOUNT_TYPE,
    DAY_KEY,
    FLIGHT_CODE_KEY,
    PAGE_POSITION_COLUMNS,
)

LINE_FIELDS = [
    "flight_no",
    "product_id",
    "qty",
    "line_text",
    "calendar_text",
    "unit_sales_price",
    "unit_cost_price",
    "requires_calendar_event",
]


def sum_flight_product(demand: DataFrame) -> DataFrame:
    """Sum across channels per flight number and code. Each total keeps its first row's sort key."""
    first_row = F.min(F.struct("departure_date", channel_rank(), "meal_name"))
    totals = demand.groupBy(*FLIGHT_CODE_KEY).agg(
        first_row.alias("first_row"), F.sum("quantity").alias("quantity")
    )
    return totals.select(*FLIGHT_CODE_KEY, "first_row.*", "quantity")


def dedup_products(products: DataFrame) -> DataFrame:
    """Deduplicate the catalog by `product_id`, keeping the first entry."""
    return first_in_group(products, ["product_id"], PAGE_POSITION_COLUMNS)


def match_products(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Look up `product_id` and `product_name` by `delivery_code`; both are null if unmatched.

    Codes are compared as strings, so neither '0100' nor '100 ' matches product 100.
    """
    code = F.col("product_id").cast("string").alias("delivery_code")
    return df.join(
        catalog.select(code, "product_id", "product_name"), "delivery_code", "left"
    )


def has_product() -> Column:
    """Check whether `match_products` found a product for the row."""
    return F.col("product_id").isNotNull()


def filter_unmatched_products(totals: DataFrame) -> DataFrame:
    """Return the totals that cannot be ordered because `match_products` found no match."""
    return totals.filter(~has_product()).select(
        *FLIGHT_CODE_KEY, "departure_date", "quantity"
    )


def lookup_prices(df: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the product's `list_price`, defaulting to 0 if it has none."""
    list_prices = prices.select(
        "product_id", F.col("unit_sales_price").alias("list_price")
    )
    priced = df.join(list_prices, "product_id", "left")
    return priced.withColumn("list_price", F.coalesce("list_price", zero_amount()))


def number_lines(matched: DataFrame, days: PartitionLayout | None = None) -> DataFrame:
    """Add `pos`, the line's position within its order. `matched` is read twice."""
    return add_row_number(matched, "pos", DAY_KEY, DEMAND_SORT_ORDER, days)


def join_order_columns(
    lines: DataFrame,
    orders: DataFrame,
    *columns: Column | str,
    days: PartitionLayout | None = None,
) -> DataFrame:
    """Inner join numbered lines to `orders`, adding the given order columns.

    `orders` has one row per day, so `line_count` identifies hot keys exactly. If any exist, the
    join is salted: lines are bucketed by position and each order is replicated per bucket to
    spread the work across tasks. Otherwise, lines already partitioned by `days` are not reshuffled.
    """
    threshold = get_hot_key_threshold(orders)
    max_lines, total_lines = orders.agg(
        coalesce_zero(F.max("line_count")), coalesce_zero(F.sum("line_count"))
    ).first()
    if max_lines < threshold:
        partitioned = (
            days.gather(lines) if days else gather(lines, DAY_KEY, total_lines)
        )
        return partitioned.join(
            orders.select(*DAY_KEY, *columns).hint("shuffle_hash"), DAY_KEY
        )
    salts = F.sequence(F.lit(0), F.expr(f"line_count div {threshold}"))
    salted_orders = orders.select(*DAY_KEY, *columns, F.explode(salts).alias("stretch"))
    salted_lines = lines.withColumn("stretch", F.expr(f"pos div {threshold}"))
    return salted_lines.join(salted_orders, [*DAY_KEY, "stretch"]).drop("stretch")


def add_line_labels(
    matched: DataFrame, settings: OrderSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add `line_text` and `calendar_text`, using the catalog product name, not the meal name."""

    def build_label(template: str) -> Column:
        text = render_template(
            template,
            product_name=coalesce_empty("product_name"),
            quantity=F.col("quantity"),
        )
        return F.concat("flight_no", F.lit(settings.flight_separator), text)

    return matched.withColumns(
        {
            "line_text": build_label(settings.line_label),
            "calendar_text": build_label(settings.calendar_label),
        }
    )


def build_order_lines(
    totals: DataFrame,
    prices: DataFrame,
    settings: OrderSettings = DEFAULT_SETTINGS,
    days: PartitionLayout | None = None,
) -> DataFrame:
    """Build one numbered, priced and labelled line per matched total. `totals` is read twice."""
    priced = lookup_prices(number_lines(totals.filter(has_product()), days), prices)
    line_exprs = {
        "qty": F.col("quantity").cast(AMOUNT_TYPE),
        "unit_sales_price": F.col("list_price"),
        "unit_cost_price": zero_amount(),
        "requires_calendar_event": F.col("delivery_code") == settings.crew_code,
    }
    return (
        add_line_labels(priced, settings)
        .withColumns(line_exprs)
        .select(*DAY_KEY, "pos", *LINE_FIELDS)
    )
