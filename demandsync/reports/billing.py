"""Billing reports: charges on the caterer's active orders and the list value of desired lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandsync.config import DEFAULT_SETTINGS, OrderSettings
from demandsync.functions.amounts import coalesce_zero, parse_amount, sum_where
from demandsync.functions.dates import format_month
from demandsync.operators.headers import is_meal_order
from demandsync.operators.lines import has_product, lookup_prices
from demandsync.operators.reconcile import live_orders
from demandsync.schemas import AMOUNT_SUM_TYPE
from demandsync.sources.pages import scan_order_lines


def _sum_money(amount: Column) -> Column:
    return coalesce_zero(F.sum(amount)).try_cast("decimal(28,2)")


def find_price_overrides(orders: DataFrame, prices: DataFrame) -> DataFrame:
    """Summarize active lines whose price differs from the list price, by customer and product."""
    lines = scan_order_lines(live_orders(orders), "customer_id").filter(has_product())
    price = F.col("unit_sales_price")
    override_price = F.when(price != F.col("list_price"), price)
    price_gap = F.round(F.col("qty") * (override_price - F.col("list_price")), 2)
    return (
        lookup_prices(lines, prices)
        .groupBy("customer_id", "product_id", "list_price")
        .agg(
            F.count("*").alias("line_count"),
            F.count(override_price).alias("overridden_lines"),
            F.min(override_price).alias("min_price"),
            F.max(override_price).alias("max_price"),
            _sum_money(price_gap).alias("price_gap"),
        )
        .filter(F.col("overridden_lines") > 0)
    )


def monthly_billing(
    orders: DataFrame, settings: OrderSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sum active meal order amounts by customer and delivery month, rounding each line first."""
    billable_orders = live_orders(orders).filter(is_meal_order(settings))
    lines = billable_orders.select(
        "customer_id",
        F.coalesce(format_month("delivery_date"), F.lit("unknown")).alias("month"),
        F.posexplode_outer("lines").alias("index", "line"),
    )
    qty, price, cost_price = (
        parse_amount(F.col("line")[field])
        for field in ("qty", "unit_sales_price", "unit_cost_price")
    )
    amounts = lines.withColumns(
        {"gross": F.round(qty * price, 2), "cost": F.round(qty * cost_price, 2)}
    )
    gross = F.col("gross")
    # Gross times the percentage is the discount in cents. Dividing first would cause double rounding.
    discount = coalesce_zero(F.round(gross * F.col("line.discount_per")) / 100)
    return amounts.groupBy("customer_id", "month").agg(
        F.count_if(coalesce_zero("index") == 0).alias("order_count"),
        F.count("index").alias("line_count"),
        (F.count("index") - F.count(gross)).alias("unpriced_lines"),
        _sum_money(gross).alias("gross"),
        _sum_money(discount).alias("discount"),
        _sum_money(gross - discount).alias("net"),
        _sum_money(F.when(gross.isNotNull(), F.col("cost"))).alias("cost"),
    )


def build_order_value_rollup(totals: DataFrame, prices: DataFrame) -> DataFrame:
    """Roll up desired lines, meals and list value by customer, month and product, with subtotals.

    Lines are pre-aggregated so that neither the price lookup nor the rollup fans out raw lines.
    """
    rollup_cols = ["customer_id", "month", "product_id"]
    product_totals = (
        totals.filter(has_product())
        .withColumn("month", format_month("service_date"))
        .groupBy(rollup_cols)
        .agg(F.count("*").alias("lines"), F.sum("quantity").alias("quantity"))
    )
    level = (
        F.when(F.grouping("customer_id") == 1, "all")
        .when(F.grouping("month") == 1, "customer")
        .when(F.grouping("product_id") == 1, "month")
        .otherwise("product")
    )
    rollup = (
        lookup_prices(product_totals, prices)
        .rollup(rollup_cols)
        .agg(
            level.alias("level"),
            F.sum("lines").alias("line_count"),
            F.sum("quantity").alias("meals"),
            F.sum(F.col("quantity") * F.col("list_price"))
            .cast(AMOUNT_SUM_TYPE)
            .alias("list_value"),
            sum_where(F.col("list_price") == 0, "quantity").alias("free_meals"),
        )
    )
    return rollup.select(
        "level", *rollup_cols, "line_count", "meals", "list_value", "free_meals"
    )
