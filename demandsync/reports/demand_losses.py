"""Audits of meals that are dropped between booking and ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandsync.config import DEFAULT_SETTINGS, OrderSettings
from demandsync.functions.amounts import coalesce_zero, sum_positive, sum_where
from demandsync.functions.channels import CREW, SOLA
from demandsync.operators.demand import (
    CHANNEL_GROUP,
    filter_valid_demand,
    line_precedence,
    dedup_and_validate_demand,
    validate_demand,
)
from demandsync.operators.lines import has_product, match_products
from demandsync.operators.skew import join_many_to_one
from demandsync.schemas import DAY_KEY, FLIGHT_CODE_KEY
from demandsync.session import materialize


def _deduplicate_with_group_totals(current_lines: DataFrame) -> DataFrame:
    """Deduplicate to one line per channel group, with totals over all lines in the group."""
    line_struct = F.struct(
        "flight_id",
        "meal_type_id",
        "departure_date",
        F.col("quantity").alias("booked_quantity"),
        "n_extra",
    )
    groups = current_lines.groupBy(CHANNEL_GROUP).agg(
        F.min_by(line_struct, F.struct(*line_precedence())).alias("kept"),
        F.count("*").alias("group_lines"),
        coalesce_zero(F.sum("quantity")).alias("group_quantity"),
        sum_positive("quantity").alias("group_meals"),
    )
    return groups.select("*", "kept.*")


def find_dropped_channel_lines(current_lines: DataFrame) -> DataFrame:
    """Return channel groups with duplicates, showing the retained line and the meals dropped."""
    duplicate_groups = _deduplicate_with_group_totals(current_lines).filter(
        F.col("group_lines") > 1
    )
    return duplicate_groups.select(
        F.col("flight_id").alias("kept_flight_id"),
        F.col("meal_type_id").alias("kept_meal_type_id"),
        "channel",
        *FLIGHT_CODE_KEY,
        F.col("booked_quantity").alias("kept_quantity"),
        (F.col("group_lines") - 1).alias("dropped_lines"),
        (F.col("group_meals") - F.greatest("booked_quantity", F.lit(0))).alias(
            "dropped_meals"
        ),
    )


def find_unapplied_extras(
    extra_orders: DataFrame, current_lines: DataFrame
) -> DataFrame:
    """Return extras that were requested but not applied per flight and meal type, with a reason."""
    join_keys = ["flight_id", "meal_type_id"]
    is_sola = F.col("channel") == SOLA
    has_extras = F.col("n_extra") > 0
    requested_extras = (
        extra_orders.dropna(subset=join_keys)
        .filter(has_extras)
        .groupBy(join_keys)
        .agg(F.sum("n_extra").alias("requested"))
    )

    # Only sold-on-board (SOLA) lines can receive extras, or supersede such a line in deduplication.
    lines = materialize(current_lines.filter(is_sola | has_extras))
    sola_flags = (
        lines.filter(has_extras)
        .groupBy(join_keys)
        .agg(F.bool_or(is_sola).alias("has_sola_line"))
    )
    sola_demand = dedup_and_validate_demand(lines.filter(is_sola))
    applied_extras = filter_valid_demand(
        sola_demand.filter(has_extras), *join_keys, "n_extra"
    ).select(*join_keys, F.col("n_extra").cast("bigint").alias("applied"))

    reason = (
        F.when(F.col("has_sola_line").isNull(), "no_line")
        .when(~F.col("has_sola_line"), "no_sola_line")
        .when(F.col("applied") == 0, "line_not_used")
        .otherwise("several_top_ups")
    )
    unapplied_qty = F.col("requested") - F.col("applied")
    return (
        requested_extras.join(sola_flags, join_keys, "left")
        .join(applied_extras, join_keys, "left")
        .fillna({"applied": 0})
        .filter(unapplied_qty > 0)
        .select(
            *join_keys,
            "requested",
            "applied",
            unapplied_qty.alias("lost"),
            reason.alias("reason"),
        )
    )


def demand_waterfall(current_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the daily waterfall: booked - dropped + extras - rejected - unmatched = ordered."""
    is_valid = F.col("reject_reason").isNull()
    has_quantity = F.col("booked_quantity").isNotNull()
    retained_qty = sum_where(has_quantity, "booked_quantity")
    return (
        match_products(
            validate_demand(_deduplicate_with_group_totals(current_lines)), catalog
        )
        .groupBy(*DAY_KEY)
        .agg(
            F.sum("group_quantity").alias("booked"),
            (F.sum("group_quantity") - retained_qty).alias("dropped"),
            sum_where(has_quantity & (F.col("channel") == SOLA), "n_extra").alias(
                "extras"
            ),
            sum_where(~is_valid, "quantity").alias("rejected"),
            sum_where(is_valid & ~has_product(), "quantity").alias("unmatched"),
            sum_where(is_valid & has_product(), "quantity").alias("ordered"),
        )
    )


def find_crew_meal_gaps(
    demand: DataFrame, settings: OrderSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find flights missing the crew product, and flag whether it is missing for the whole day."""
    is_crew_channel = F.col("channel") == CREW
    flights = materialize(
        demand.groupBy(*DAY_KEY, "flight_no").agg(
            sum_where(~is_crew_channel, "quantity").alias("passenger_meals"),
            sum_where(is_crew_channel, "quantity").alias("other_crew_meals"),
            F.bool_or(F.col("delivery_code") == settings.crew_code).alias(
                "has_crew_meal"
            ),
        )
    )
    crew_meal_days = flights.filter("has_crew_meal").select(
        *DAY_KEY, F.lit(False).alias("whole_day")
    )
    gaps = flights.filter(~F.col("has_crew_meal")).drop("has_crew_meal")
    return join_many_to_one(gaps, crew_meal_days.distinct(), DAY_KEY, "left").fillna(
        {"whole_day": True}
    )
