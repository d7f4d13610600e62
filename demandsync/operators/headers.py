"""Build each day's order header, with its ref and a summary of its lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandsync.config import DEFAULT_SETTINGS, OrderSettings
from demandsync.functions.amounts import sum_where
from demandsync.operators.lines import has_product
from demandsync.schemas import DAY_KEY, ORDER_KEY


def order_ref(
    order_date: Column | str, settings: OrderSettings = DEFAULT_SETTINGS
) -> Column:
    """Build the order ref for a date."""
    return F.concat(F.lit(settings.ref_prefix), F.date_format(order_date, "yyyyMMdd"))


def is_meal_order(settings: OrderSettings = DEFAULT_SETTINGS) -> Column:
    """Check whether `ref` exactly matches the format produced by `order_ref`."""
    suffix = F.substr("ref", F.lit(len(settings.ref_prefix) + 1))
    return F.col("ref").startswith(settings.ref_prefix) & suffix.rlike(r"\A[0-9]{8}\z")


def build_order_headers(
    totals: DataFrame, settings: OrderSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build one header per day with at least one line. `totals` must come from `match_products`.

    The ref uses the day's earliest departure date, even if nothing on that flight is in the
    catalog.
    """
    is_crew_line = has_product() & (F.col("delivery_code") == settings.crew_code)
    headers = totals.groupBy(DAY_KEY).agg(
        F.min("departure_date").alias("order_date"),
        order_ref(F.min("departure_date"), settings).alias("ref"),
        F.count_if(has_product()).alias("line_count"),
        sum_where(has_product(), "quantity").alias("total_qty"),
        F.bool_or(is_crew_line).alias("needs_calendar_event"),
    )
    return headers.filter(F.col("line_count") > 0)


def build_flight_list(lines: DataFrame, position_col: str = "pos") -> DataFrame:
    """Build each day's `flights`: comma-separated flight numbers, sorted by lowest `position_col`.

    Lines are aggregated by flight number first, so only one entry per flight is collected.
    """
    flights = lines.groupBy(*DAY_KEY, "flight_no").agg(
        F.min(position_col).alias("first")
    )
    sorted_flights = F.sort_array(F.collect_list(F.struct("first", "flight_no")))[
        "flight_no"
    ]
    return flights.groupBy(DAY_KEY).agg(
        F.array_join(sorted_flights, ", ").alias("flights")
    )


def flag_ref_collisions(headers: DataFrame) -> DataFrame:
    """Add `ref_collision`, true if a later service date has the same ref and takes precedence.

    Each window partition holds at most one row per calendar day.
    """
    latest_date = F.max("service_date").over(Window.partitionBy(*ORDER_KEY))
    return headers.withColumn("ref_collision", F.col("service_date") < latest_date)


def distinct_refs(headers: DataFrame) -> list[str]:
    """Collect the distinct order refs to the driver. There is at most one per calendar day."""
    return [ref for (ref,) in headers.select("ref").distinct().collect()]
