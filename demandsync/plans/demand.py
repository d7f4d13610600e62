"""Jobs that transform bookings into meal demand, the kitchen report and order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandsync.config import DEFAULT_HORIZON, DEFAULT_SETTINGS, Horizon, OrderSettings
from demandsync.functions.dates import in_horizon
from demandsync.operators import demand as demand_steps
from demandsync.operators import lines as line_steps
from demandsync.operators.bookings import join_booking_star
from demandsync.operators.headers import build_flight_list
from demandsync.operators.skew import PartitionLayout
from demandsync.plans import outputs
from demandsync.plans.stages import DesiredOrders, build_product_totals, read_demand
from demandsync.schemas import DAY_KEY
from demandsync.session import run_in_parallel, materialize, create_scratch_dir
from demandsync.sinks.tables import (
    overwrite_date_partitions,
    write_partitioned_by_date,
    write_json_audit,
    write_table,
)
from demandsync.sources.tables import scan_booking_tables


def current_booking_lines(spark: SparkSession, source: str) -> DataFrame:
    """List every line of each flight's current booking, before deduplication and validation."""
    return join_booking_star(scan_booking_tables(spark, source))


def meal_demand(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write demand per flight, meal and channel for all service dates.

    Invalid rows are quarantined with a reason instead of failing the job.
    """
    output = output or create_scratch_dir(spark)
    validated_demand = materialize(
        demand_steps.dedup_and_validate_demand(current_booking_lines(spark, source))
    )
    rejected_df = demand_steps.filter_rejected_demand(validated_demand)
    valid_df = demand_steps.filter_valid_demand(validated_demand)
    demand, _ = run_in_parallel(
        spark,
        lambda: write_partitioned_by_date(
            demand_steps.sort_demand(valid_df), f"{output}/{outputs.DEMAND}"
        ),
        lambda: write_table(rejected_df, f"{output}/{outputs.REJECTED_DEMAND}"),
    )
    return demand


def meal_demand_horizon(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    horizon: Horizon = DEFAULT_HORIZON,
) -> DataFrame:
    """Overwrite only the horizon's service date partitions in the demand table."""
    demand = demand_steps.sort_demand(materialize(read_demand(spark, source, horizon)))
    path = f"{output or create_scratch_dir(spark)}/{outputs.DEMAND}"
    return overwrite_date_partitions(demand, path, horizon.dates).filter(
        in_horizon("service_date", horizon)
    )


def demand_rejects(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Quarantine the demand rows that fail validation and are excluded from the kitchen report."""
    validated_demand = demand_steps.dedup_and_validate_demand(
        current_booking_lines(spark, source)
    )
    path = f"{output or create_scratch_dir(spark)}/{outputs.REJECTED_DEMAND}"
    return write_table(demand_steps.filter_rejected_demand(validated_demand), path)


def kitchen_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the kitchen report: meals grouped by flight, with a total per customer and day."""
    report = demand_steps.kitchen_report(materialize(read_demand(spark, source)))
    return write_partitioned_by_date(
        report, f"{output or create_scratch_dir(spark)}/{outputs.KITCHEN_REPORT}"
    )


def order_lines(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: OrderSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write priced, labelled and numbered order lines, and quarantine demand without a product."""
    output = output or create_scratch_dir(spark)
    desired = DesiredOrders(spark, source, settings=settings)
    unmatched_df = line_steps.filter_unmatched_products(desired.totals)
    lines, _ = run_in_parallel(
        spark,
        lambda: write_table(desired.lines, f"{output}/{outputs.ORDER_LINES}"),
        lambda: write_table(unmatched_df, f"{output}/{outputs.UNMATCHED_PRODUCTS}"),
    )
    return lines


def unmatched_products(spark: SparkSession, source: str) -> DataFrame:
    """List the demand that cannot be ordered because its code matches no catalog product."""
    return line_steps.filter_unmatched_products(
        build_product_totals(spark, source, read_demand(spark, source))
    )


def order_headers(
    spark: SparkSession, source: str, settings: OrderSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build each day's order header with its ref and flight list, and flag ref collisions."""
    desired = DesiredOrders(spark, source, settings=settings)
    # Lines are numbered by departure date first, so flights can be sorted without line numbers.
    flights = build_flight_list(
        desired.totals.filter(line_steps.has_product()), "departure_date"
    )
    *leading_columns, ref_collision = desired.headers.columns
    return desired.headers.join(flights, DAY_KEY).select(
        *leading_columns, "flights", ref_collision
    )


def audit_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export all demand rows and order lines as JSON, and return control totals from the files."""
    output = output or create_scratch_dir(spark)
    demand = materialize(read_demand(spark, source, days=PartitionLayout(DAY_KEY)))

    def export(
        kind: str, df: DataFrame, subdir: str, quantity_col: str, text_col: str
    ) -> DataFrame:
        exported_df = write_json_audit(df, f"{output}/{subdir}")
        return exported_df.groupBy(F.lit(kind).alias("kind"), "service_date").agg(
            F.count("*").alias("row_count"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum(quantity_col).cast("bigint").alias("total_quantity"),
            F.sum(F.length(text_col)).alias("text_chars"),
        )

    def export_demand() -> DataFrame:
        sorted_demand = demand_steps.sort_demand(demand)
        return export(
            "demand", sorted_demand, outputs.AUDIT_DEMAND, "quantity", "meal_name"
        )

    def export_lines() -> DataFrame:
        lines = DesiredOrders(spark, source, demand).lines
        return export("lines", lines, outputs.AUDIT_LINES, "qty", "line_text")

    demand_totals, line_totals = run_in_parallel(spark, export_demand, export_lines)
    return demand_totals.unionByName(line_totals)
