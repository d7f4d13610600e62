from __future__ import annotations

import gzip
import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from demandsync import Horizon, OrderSettings
from demandsync.plans import demand, totals
from demandsync.sources.tables import scan_booking_tables
from tests.support import add_file, assert_same_rows, collect_sorted, write_source
from tests.worked_example import BOOKED_AT, DAY, NEXT_DAY, REF, TABLES


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("example"), TABLES)


def test_meal_demand_partitions_by_date_and_quarantines_invalid_rows(
    spark, source, tmp_path
):
    demand.meal_demand(spark, source, str(tmp_path))

    partition_df = spark.read.parquet(f"{tmp_path}/demand/service_date={DAY}").drop(
        "customer_id"
    )
    assert collect_sorted(partition_df, *partition_df.columns) == [
        (1, DAY, "XX 10", "Sola", "Sandwich", 7, "100"),
        (2, DAY, "XX 10", "Sola", "Soup", 1, "999"),
        (3, DAY, "XX 10", "Prepaid", "Sandwich", 3, "100"),
        (4, DAY, "XX 10", "Ekstra", "Sandwich", 4, "100"),
        (5, DAY, "XX 10", "Crew", "Crew meal", 6, "207058"),
        (6, NEXT_DAY, "XX 1", "Sola", "Sandwich", 2, "100"),
        (7, NEXT_DAY, "XX 1", "Prepaid", "Fruit", 1, "110"),
    ]
    rejected_df = spark.read.parquet(f"{tmp_path}/quarantine/demand")
    assert collect_sorted(rejected_df, "meal_name", "channel", "reject_reason") == [
        ("Sandwich", "Crew", "not_positive"),
        ("Water", "Sola", "blank_code"),
    ]


def test_order_lines_are_aggregated_priced_and_numbered_consecutively(
    spark, source, tmp_path
):
    lines_df = demand.order_lines(spark, source, str(tmp_path)).filter(
        f"service_date = '{DAY}'"
    )

    columns = ("pos", "line_text", "qty", "unit_sales_price", "requires_calendar_event")
    assert collect_sorted(lines_df, *columns) == [
        (1, "XX 10 - Sandwich (flogmatur)", Decimal(14), Decimal(44), False),
        (2, "XX 10 - Crew meal (flogmatur)", Decimal(6), Decimal(43), True),
        (3, "XX 1 - Sandwich (flogmatur)", Decimal(2), Decimal(44), False),
        (4, "XX 1 - Fruit (flogmatur)", Decimal(1), Decimal(0), False),
    ]
    unmatched_df = spark.read.parquet(f"{tmp_path}/quarantine/unmatched_products")
    assert collect_sorted(unmatched_df, "flight_no", "delivery_code", "quantity") == [
        ("XX 10", "999", 1)
    ]


def test_settings_override_line_text_and_crew_product(spark, source):
    settings = OrderSettings(
        crew_code="110", flight_separator=": ", line_label="{product_name}"
    )
    lines_df = demand.order_lines(spark, source, settings=settings)
    assert collect_sorted(lines_df.filter("requires_calendar_event"), "line_text") == [
        ("XX 1: Fruit",)
    ]


def test_header_lists_flights_in_line_order(spark, source):
    assert collect_sorted(
        demand.order_headers(spark, source), "ref", "total_qty", "flights"
    ) == [
        (REF, 23, "XX 10, XX 1"),
        ("MealOrder_20241025", 9, "XX 50"),
    ]


def test_kitchen_report_sorts_by_flight_number_and_ends_with_total(
    spark, source, tmp_path
):
    demand.kitchen_report(spark, source, str(tmp_path))

    partition_df = spark.read.parquet(f"{tmp_path}/kitchen_report/service_date={DAY}")
    rows = collect_sorted(partition_df, "line_no", "row_kind", "flight_no", "quantity")
    assert rows[:3] == [
        (1, "meal", "XX 1", 2),
        (2, "meal", "XX 1", 1),
        (3, "meal", "XX 10", 7),
    ]
    assert rows[-1] == (8, "total", None, 24)


def test_horizon_refresh_clears_only_cancelled_date_partition(spark, source, tmp_path):
    output = str(tmp_path / "out")
    demand.meal_demand(spark, source, output)
    cancellations = [
        (100 + flight_id, flight_id, BOOKED_AT) for flight_id in range(1, 6)
    ]
    cancelled_source = write_source(
        tmp_path, {**TABLES, "bookings": TABLES["bookings"] + cancellations}
    )

    assert demand.meal_demand_horizon(spark, cancelled_source, output).isEmpty()
    stored_df = spark.read.parquet(f"{output}/demand")
    assert collect_sorted(stored_df, "service_date", "quantity") == [(NEXT_DAY, 9)]

    assert demand.meal_demand_horizon(spark, source, output).count() == 7
    assert spark.read.parquet(f"{output}/demand").count() == 8


def test_multi_day_run_equals_union_of_single_day_runs(spark, odd_source):
    first_day_df, second_day_df = (
        demand.meal_demand_horizon(
            spark, odd_source, horizon=Horizon(date(2024, 10, day))
        )
        for day in (20, 21)
    )
    multi_day_df = demand.meal_demand_horizon(
        spark, odd_source, horizon=Horizon(DAY, lead_days=0, days=2)
    )
    assert not second_day_df.isEmpty()
    assert_same_rows(multi_day_df, first_day_df.union(second_day_df))


def test_horizon_rejects_zero_days():
    with pytest.raises(ValueError, match="at least one day"):
        Horizon(days=0)


def test_audit_export_overwrites_only_exported_date_partitions(spark, source, tmp_path):
    output = tmp_path / "out"
    demand.audit_export(spark, source, str(output))
    single_flight_source = write_source(
        tmp_path, {**TABLES, "flights": TABLES["flights"][1:2]}
    )
    control_totals_df = demand.audit_export(spark, single_flight_source, str(output))

    assert collect_sorted(
        control_totals_df, "kind", "service_date", "total_quantity"
    ) == [
        ("demand", DAY, 3),
        ("demand", NEXT_DAY, 9),
        ("lines", DAY, 3),
        ("lines", NEXT_DAY, 9),
    ]
    (export_file,) = (output / "audit" / "lines" / f"date={NEXT_DAY}").glob("*.json.gz")
    assert json.loads(gzip.decompress(export_file.read_bytes())) == {
        "customer_id": 7,
        "service_date": "2024-10-25",
        "pos": 1,
        "flight_no": "XX 50",
        "product_id": 100,
        "qty": 9,
        "line_text": "XX 50 - Sandwich (flogmatur)",
        "calendar_text": "XX 50 - Product - Sandwich, Quantity - 9",
        "unit_sales_price": 44,
        "unit_cost_price": 0,
        "requires_calendar_event": False,
    }


def test_incremental_merge_writes_only_changed_rows_and_is_idempotent(spark, tmp_path):
    late_booked_at = datetime(2024, 10, 22)
    source = write_source(tmp_path, TABLES)
    add_file(source, "bookings", [(21, 2, late_booked_at), (9, 1, late_booked_at)])
    add_file(source, "booking_lines", [(21, 1, 1, 4), (21, 2, 5, 3), (9, 1, 1, 77)])
    output = str(tmp_path / "out")
    changes_df = totals.demand_incremental_merge(spark, source, output).filter(
        "change <> 'unchanged'"
    )
    assert collect_sorted(
        changes_df, "delivery_code", "old_quantity", "new_quantity", "change"
    ) == [
        ("100", 2, 4, "updated"),
        ("110", 1, None, "deleted"),
        ("207058", None, 3, "inserted"),
    ]

    totals_table = totals.get_flight_totals_table(spark, output)
    tables = scan_booking_tables(spark, source)
    totals.merge_increment(
        totals_table, tables, tables.bookings.filter(f"booked_at = '{late_booked_at}'")
    )
    assert [totals_table.changes.read([batch_id]).count() for batch_id in (1, 2)] == [
        3,
        0,
    ]
