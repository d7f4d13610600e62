"""Incrementally maintain a table of meal totals per flight number and code as bookings arrive."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandsync.config import DEFAULT_AS_OF
from demandsync.operators.demand import compute_valid_demand
from demandsync.operators.increments import filter_to_days, find_affected_days
from demandsync.operators.narrowing import KeyFilter
from demandsync.operators.skew import PartitionLayout
from demandsync.plans import outputs
from demandsync.schemas import DAY_KEY, FLIGHT_CODE_KEY
from demandsync.session import materialize, create_scratch_dir
from demandsync.sinks.batches import KeyedTable
from demandsync.sources.tables import BookingTables, scan_booking_tables

_SCHEMA = (
    "customer_id bigint, service_date date, flight_no string, delivery_code string,"
    " quantity bigint"
)


def get_flight_totals_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the keyed table that stores the flight totals."""
    path = f"{output}/{outputs.FLIGHT_TOTALS}"
    return KeyedTable(spark, path, _SCHEMA, FLIGHT_CODE_KEY, sort_by=["service_date"])


def _compute_totals(tables: BookingTables) -> DataFrame:
    demand = compute_valid_demand(tables, days=PartitionLayout(DAY_KEY))
    return demand.groupBy(FLIGHT_CODE_KEY).agg(F.sum("quantity").alias("quantity"))


def _diff_totals(old_totals: DataFrame, new_totals: DataFrame) -> DataFrame:
    old_qty = F.col("old_quantity")
    new_qty = F.col("new_quantity")
    change_type = (
        F.when(old_qty.isNull(), "inserted")
        .when(new_qty.isNull(), "deleted")
        .when(old_qty != new_qty, "updated")
        .otherwise("unchanged")
    )
    joined = old_totals.withColumnRenamed("quantity", "old_quantity").join(
        new_totals.withColumnRenamed("quantity", "new_quantity"),
        FLIGHT_CODE_KEY,
        "full",
    )
    return joined.withColumn("change", change_type)


def merge_increment(
    totals_table: KeyedTable, tables: BookingTables, increment: DataFrame
) -> None:
    """Recompute the days affected by the increment and merge the changed totals as one batch.

    `tables` must contain all bookings, including those in the increment.
    """
    affected_days = find_affected_days(
        tables.flights, materialize(increment.select("flight_id").distinct())
    )
    new_totals = _compute_totals(filter_to_days(tables, affected_days))
    old_totals = KeyFilter(affected_days).keep(totals_table.read())
    changes = _diff_totals(old_totals, new_totals).filter(
        F.col("change") != "unchanged"
    )
    merge_cols = {
        "quantity": F.col("new_quantity"),
        "removed": F.col("change") == "deleted",
    }
    totals_table.merge(
        totals_table.changes.next_batch_id(), changes.withColumns(merge_cols)
    )


def demand_incremental_merge(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    since: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Merge bookings made on or after `since` into the stored totals and return the diff.

    If the table does not exist, it is first initialized from the earlier bookings. Bookings with
    a null `booked_at` are included in every increment.
    """
    tables = scan_booking_tables(spark, source)
    totals_table = get_flight_totals_table(spark, output or create_scratch_dir(spark))
    is_historical = F.col("booked_at") < F.lit(since).cast("timestamp_ntz")
    if not totals_table.exists():
        totals_table.upsert(
            0,
            _compute_totals(
                replace(tables, bookings=tables.bookings.filter(is_historical))
            ),
        )

    old_totals = totals_table.read()
    merge_increment(
        totals_table,
        tables,
        tables.bookings.filter(~is_historical | F.isnull("booked_at")),
    )
    return _diff_totals(old_totals, totals_table.read())
