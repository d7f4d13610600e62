"""Compute meal demand from the latest booking lines: deduplicate, add extra orders and validate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandsync.functions.channels import SOLA, channel_rank
from demandsync.functions.text import is_blank
from demandsync.operators.bookings import join_booking_star
from demandsync.operators.groups import first_in_group, add_row_number
from demandsync.operators.skew import PartitionLayout
from demandsync.schemas import DAY_KEY, FLIGHT_CODE_KEY
from demandsync.sources.tables import BookingTables

CHANNEL_GROUP = [*FLIGHT_CODE_KEY, "channel"]
DEMAND_FIELDS = [
    "departure_date",
    "flight_no",
    "channel",
    "meal_name",
    "quantity",
    "delivery_code",
]

# Sort order for demand within a day. Order lines use the same ordering.
DEMAND_SORT_ORDER = [
    "departure_date",
    "flight_no",
    "channel_rank",
    "meal_name",
    "delivery_code",
    "quantity",
]


def line_precedence() -> list[Column]:
    """Return the ascending sort key used to deduplicate lines within a `CHANNEL_GROUP`.

    Prefer the lowest order type, then the lowest flight and meal type, then the highest quantity.
    """
    id_cols = [F.col(name) for name in ("order_type", "flight_id", "meal_type_id")]
    return [*id_cols, F.isnull("quantity"), -F.col("quantity").cast("bigint")]


def dedup_channel_rows(lines: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep one line per day, flight number, code and channel. The rest are dropped, not summed."""
    deduped = first_in_group(lines, [*CHANNEL_GROUP, *extra_keys], line_precedence())
    return deduped.withColumnRenamed("quantity", "booked_quantity")


def sum_channel_demand(deduped: DataFrame) -> DataFrame:
    """Add `quantity`: the booked quantity, plus `n_extra` for meals sold on board."""
    extra_qty = F.when(F.col("channel") == SOLA, F.col("n_extra")).otherwise(0)
    return deduped.withColumn(
        "quantity", F.col("booked_quantity").cast("bigint") + extra_qty
    )


def project_demand(df: DataFrame) -> DataFrame:
    """Replace null strings with ''. Earlier steps treat null as a distinct value."""
    return df.fillna("", ["flight_no", "meal_name", "delivery_code"])


def validate_demand(deduped: DataFrame) -> DataFrame:
    """Add `quantity` and `reject_reason` (null for valid rows) to deduplicated lines."""
    reason = (
        F.when(F.col("departure_date").isNull(), "null_date")
        .when(F.col("quantity").isNull(), "null_quantity")
        .when(is_blank("delivery_code"), "blank_code")
        .when(F.col("quantity") <= 0, "not_positive")
    )
    return sum_channel_demand(deduped).withColumn("reject_reason", reason)


def dedup_and_validate_demand(lines: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate and validate booking lines, returning both valid and rejected demand."""
    return project_demand(validate_demand(dedup_channel_rows(lines, *extra_keys)))


def filter_valid_demand(validated: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the demand rows that passed validation."""
    valid = validated.filter(F.col("reject_reason").isNull())
    return valid.select(*DAY_KEY, *DEMAND_FIELDS, *extra_columns)


def filter_rejected_demand(validated: DataFrame) -> DataFrame:
    """Return rejected rows that request meals. Other rejected rows represent no lost demand."""
    has_demand = (F.col("booked_quantity") > 0) | (F.col("n_extra") > 0)
    return validated.filter(F.col("reject_reason").isNotNull() & has_demand).select(
        "flight_id",
        "meal_type_id",
        "channel",
        *DAY_KEY,
        "departure_date",
        "flight_no",
        "meal_name",
        "delivery_code",
        "quantity",
        "reject_reason",
    )


def compute_valid_demand(
    tables: BookingTables, days: PartitionLayout | None = None
) -> DataFrame:
    """Compute meal quantities per flight and channel. The result is unordered.

    `days` partitions the lines by day first, so aggregations within a day need no further shuffle.
    """
    return filter_valid_demand(
        dedup_and_validate_demand(join_booking_star(tables, days))
    )


def sort_demand(demand: DataFrame) -> DataFrame:
    """Add `seq`, the row number within each day. `demand` is read twice."""
    numbered = add_row_number(
        demand.select("*", channel_rank()), "seq", DAY_KEY, DEMAND_SORT_ORDER
    )
    return numbered.select(*DAY_KEY, "seq", *DEMAND_FIELDS)


def meals_per_flight_day(demand: DataFrame) -> DataFrame:
    """Return total `meals` per flight number and service date, across all codes and channels."""
    grouped = demand.groupBy("customer_id", "flight_no", "service_date")
    return grouped.agg(F.sum("quantity").alias("meals"))


def kitchen_report(demand: DataFrame) -> DataFrame:
    """List each day's demand by flight, followed by a total row. `demand` is read three times."""
    sort_cols = [
        "flight_no",
        *(name for name in DEMAND_SORT_ORDER if name != "flight_no"),
    ]
    meals = add_row_number(
        demand.select("*", channel_rank()), "line_no", DAY_KEY, sort_cols
    ).select(
        *DAY_KEY,
        "line_no",
        F.lit("meal").alias("row_kind"),
        "flight_no",
        "meal_name",
        "quantity",
    )
    totals = demand.groupBy(*DAY_KEY).agg(
        (F.count("*") + 1).cast("int").alias("line_no"),
        F.lit("total").alias("row_kind"),
        F.sum("quantity").alias("quantity"),
    )
    return meals.unionByName(totals, allowMissingColumns=True)
