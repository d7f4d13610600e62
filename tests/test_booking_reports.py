"""Test booking and demand reports against hand-calculated results for the worked example."""

from __future__ import annotations

from datetime import datetime

import pytest

from demandsync.plans import audits, planning
from tests.support import collect_sorted, write_source
from tests.worked_example import CUSTOMER, DAY, NEXT_DAY, TABLES

CREW_PRODUCT_ID = 207058
LATE_BOOKED_AT = datetime(2024, 10, 22, 9)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("day"), TABLES)


@pytest.fixture(scope="module")
def rebooked(spark, tmp_path_factory):
    """Write a source with booking versions after the order cutoff: two for flight 2, one for flight 5."""
    bookings = [
        (21, 2, LATE_BOOKED_AT),
        (22, 2, LATE_BOOKED_AT.replace(hour=8)),
        (51, 5, LATE_BOOKED_AT),
    ]
    lines = [(21, 1, 1, 2), (21, 5, 3, 1), (22, 1, 1, 7), (22, 2, 5, 3), (51, 1, 1, 4)]
    extra_rows = {"bookings": bookings, "booking_lines": lines}
    tables = TABLES | {
        name: [*TABLES[name], *rows] for name, rows in extra_rows.items()
    }
    return write_source(tmp_path_factory.mktemp("rebooked"), tables)


def test_booking_history(spark, rebooked):
    history_df = planning.booking_history(spark, rebooked).filter("flight_id IN (2, 3)")
    version_columns = (
        "booking_id",
        "version_no",
        "replaced_by",
        "is_current",
        "out_of_order",
    )
    assert collect_sorted(
        history_df, *version_columns, "line_count", "meals", "meal_change"
    ) == [
        (20, 1, 21, False, False, 3, 3, None),
        (21, 2, 22, False, False, 2, 3, 0),
        (22, 3, None, True, True, 2, 10, 7),
        (30, 1, 31, False, False, 1, 9, None),
        (31, 2, None, True, False, 0, 0, -9),
    ]


def test_booking_version_changes(spark, rebooked):
    changes_df = planning.booking_version_changes(spark, rebooked).filter(
        "flight_id IN (2, 3)"
    )
    assert collect_sorted(
        changes_df, "booking_id", "channel", "change", "old_quantity", "new_quantity"
    ) == [
        (21, "Crew", "removed", 0, None),
        (22, "Crew", "added", None, 3),
        (22, "Prepaid", "removed", 1, None),
        (22, "Sola", "changed", 2, 7),
        (31, "Sola", "removed", 9, None),
    ]


def test_late_demand_changes(spark, rebooked):
    changes_df = planning.late_demand_changes(spark, rebooked)
    columns = (
        "flight_no",
        "delivery_code",
        "cutoff_quantity",
        "final_quantity",
        "change",
    )
    assert collect_sorted(changes_df, *columns) == [
        ("XX 1", "100", 2, 7, "raised"),
        ("XX 1", "110", 1, 0, "removed"),
        ("XX 1", "207058", 0, 3, "added"),
        ("XX 50", "100", 9, 4, "lowered"),
    ]


def test_order_line_history(spark, tmp_path):
    def make_timestamp(day: int, minute: int = 0) -> datetime:
        return datetime(2024, 10, day, 0, minute)

    # (booking ID, flight ID, booking time, sandwich quantity)
    # Flights 1 and 2 share a flight number; the lower flight ID takes precedence.
    versions = [
        (1, 2, make_timestamp(10), 9),
        (2, 1, make_timestamp(11, 1), 4),  # Superseded before the next sync cycle
        (3, 1, make_timestamp(11, 14), 5),
        (5, 1, make_timestamp(12), 5),  # Quantity unchanged
        (
            4,
            1,
            make_timestamp(13),
            7,
        ),  # A lower booking ID does not supersede the current version
        (6, 1, make_timestamp(19), None),
        (7, 2, datetime(2024, 10, 20, 23, 59), None),
        (8, 2, make_timestamp(22), 9),
        (9, 2, None, 1),
    ]
    tables = TABLES | {
        "flights": [(flight_id, 1, 1, DAY, CUSTOMER) for flight_id in (1, 2)],
        "bookings": [version[:3] for version in versions],
        "booking_lines": [
            (version[0], 1, 3, version[3]) for version in versions if version[3]
        ],
    }
    history_df = planning.order_line_history(spark, write_source(tmp_path, tables))
    assert collect_sorted(
        history_df, "valid_from", "valid_to", "qty", "in_horizon"
    ) == [
        (make_timestamp(10, 15), make_timestamp(11, 15), 9, False),
        (make_timestamp(11, 15), make_timestamp(19, 15), 5, False),
        (make_timestamp(19, 15), make_timestamp(21), 9, True),
        (make_timestamp(22, 15), None, 9, False),
    ]


def test_catalog_coverage(spark, source):
    coverage_df = audits.catalog_coverage(spark, source)
    columns = ("meal_type_id", "status", "product_name", "list_price", "booked_meals")
    assert collect_sorted(coverage_df, *columns) == [
        (1, "ok", "Sandwich", 44, 5 + 3 + 4 + 8 + 2 + 9),
        (2, "ok", "Crew meal", 43, 6),
        (3, "blank_code", None, None, 2),
        (4, "no_product", None, None, 1),
        (5, "no_price", "Fruit", None, 1),
    ]


def test_crew_meal_gaps(spark, tmp_path):
    crew_sandwich_override = {
        "booking_lines": [*TABLES["booking_lines"], (50, 1, 5, 2)]
    }
    gaps_df = audits.crew_meal_gaps(
        spark, write_source(tmp_path, TABLES | crew_sandwich_override)
    )
    assert collect_sorted(gaps_df, *gaps_df.columns) == [
        (CUSTOMER, DAY, "XX 1", 3, 0, False),
        (CUSTOMER, NEXT_DAY, "XX 50", 9, 2, True),
    ]


def test_dropped_channel_lines(spark, source):
    dropped_df = audits.dropped_channel_lines(spark, source)
    expected = (1, 1, "Ekstra", CUSTOMER, DAY, "XX 10", "100", 4, 1, 8)
    assert collect_sorted(dropped_df, *dropped_df.columns) == [expected]


def test_kitchen_production_plan(spark, source):
    plan_df = planning.kitchen_production_plan(spark, source)
    assert collect_sorted(plan_df, *plan_df.columns) == [
        (DAY, 100, "Sandwich", 7, 3, 0, 4, 14, 1, 1),
        (DAY, CREW_PRODUCT_ID, "Crew meal", 0, 0, 6, 0, 6, 1, 1),
        (NEXT_DAY, 100, "Sandwich", 2 + 9, 0, 0, 0, 11, 2, 1),
        (NEXT_DAY, 110, "Fruit", 0, 1, 0, 0, 1, 1, 1),
    ]


def test_loading_schedule(spark, tmp_path):
    same_hour_departures = [
        *TABLES["departures"][:4],
        (5, "XX 50", datetime(2024, 10, 25, 0, 59)),
    ]
    source = write_source(tmp_path, TABLES | {"departures": same_hour_departures})
    schedule_df = planning.loading_schedule(spark, source)
    assert collect_sorted(schedule_df, *schedule_df.columns) == [
        (datetime(2024, 10, 24, 8), 1, 1, 14 + 6 + 1, 21),
        (datetime(2024, 10, 25, 0), 2, 1, 3 + 9, 9),
    ]


def test_meal_type_families(spark, tmp_path):
    # Meal type 6 matches the soup by name and the fruit by code. Blank codes never match.
    extra_meal_types = [(6, " SOUP ", "110"), (7, "Juice", " ")]
    source = write_source(
        tmp_path, TABLES | {"meal_types": TABLES["meal_types"] + extra_meal_types}
    )
    families_df = planning.meal_type_families(spark, source)
    assert collect_sorted(families_df, *families_df.columns) == [
        (1, 1, 1, 31),
        (2, 2, 1, 6),
        (3, 3, 1, 2),
        (4, 4, 3, 2),
        (5, 4, 3, 2),
        (6, 4, 3, 2),
        (7, 7, 1, 0),
    ]


def test_order_value_rollup(spark, source):
    rollup_df = planning.order_value_rollup(spark, source)
    expected_totals = (5, 32, 25 * 44 + 6 * 43, 1)
    assert collect_sorted(rollup_df, *rollup_df.columns) == [
        ("all", None, None, None, *expected_totals),
        ("customer", CUSTOMER, None, None, *expected_totals),
        ("month", CUSTOMER, "2024-10", None, *expected_totals),
        ("product", CUSTOMER, "2024-10", 100, 3, 25, 25 * 44, 0),
        ("product", CUSTOMER, "2024-10", 110, 1, 1, 0, 1),
        ("product", CUSTOMER, "2024-10", CREW_PRODUCT_ID, 1, 6, 6 * 43, 0),
    ]


def test_top_products_per_flight(spark, source):
    top_products_df = planning.top_products_per_flight(spark, source)
    assert collect_sorted(
        top_products_df, "flight_no", "place", "product_id", "meals", "share"
    ) == [
        ("XX 1", 1, 100, 2, 2 / 3),
        ("XX 1", 2, 110, 1, 1 / 3),
        ("XX 10", 1, 100, 14, 1.0),
        ("XX 50", 1, 100, 9, 1.0),
    ]
