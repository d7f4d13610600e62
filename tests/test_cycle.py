from __future__ import annotations

import json
from datetime import date, datetime

from demandsync import Horizon, MatchRules
from demandsync.plans.cycle import daily_sync_cycle
from demandsync.plans.orders import sync_orders
from demandsync.sinks.outbox import REQUEST_COLUMNS, Outbox
from tests.support import add_file, assert_same_rows, collect_sorted, page, write_source
from tests.worked_example import (
    BOOKED_AT,
    CUSTOMER,
    DAY,
    NEXT_DAY,
    REF,
    STORED_LINES,
    TABLES,
    stored_line,
    make_stored_order,
)


def test_order_lifecycle(spark, tmp_path):
    source = write_source(tmp_path / "in", TABLES)
    output = str(tmp_path / "out")
    order_outbox, link_outbox = (
        Outbox(spark, f"{output}/outbox/{queue}") for queue in ("orders", "links")
    )
    created_order_page = page(make_stored_order(*map(stored_line, STORED_LINES)))

    def run_cycle() -> list[tuple]:
        summary_df = daily_sync_cycle(
            spark, source, output, rules=MatchRules(whole_flight_no=True)
        )
        return collect_sorted(summary_df, "meals", "outcome", "requests")

    assert run_cycle() == [(24, "create", 1)]
    assert run_cycle() == [(24, "create", 1)]
    add_file(
        source,
        "readback_pages",
        [(1, CUSTOMER, datetime(2024, 10, 20), created_order_page)],
    )
    assert run_cycle() == [(24, "create", 2)]
    add_file(source, "order_pages", [(1, CUSTOMER, "u", created_order_page)])
    assert run_cycle() == [(24, "noop", 0)]
    add_file(source, "bookings", [(21, 2, BOOKED_AT)])
    add_file(source, "booking_lines", [(21, 1, 1, 8)])
    assert run_cycle() == [(29, "patch", 1)]

    columns = ("batch", "method", "removed")
    assert collect_sorted(order_outbox.history(), *columns) == [
        (0, "POST", False),
        (3, None, True),
        (4, "PATCH", False),
    ]
    assert collect_sorted(link_outbox.history(), *columns) == [
        (2, "PATCH", False),
        (3, None, True),
    ]
    lines = json.loads(order_outbox.standing().first().body)["lines"]
    assert {line["id"]: line["qty"] for line in lines} == {
        11: "14.00",
        12: "6.00",
        13: "8.00",
    }


def test_cycle_preserves_output_for_other_dates(spark, tmp_path):
    # Customer 8's flight has no bookings. Customer 9's flight has only an unknown product code.
    tables = {
        **TABLES,
        "flights": [*TABLES["flights"], (6, 1, 1, DAY, 8), (7, 1, 1, DAY, 9)],
        "bookings": [*TABLES["bookings"], (70, 7, BOOKED_AT)],
        "booking_lines": [*TABLES["booking_lines"], (70, 4, 1, 3)],
        "readback_pages": [(1, CUSTOMER, datetime(2024, 10, 20), None)],
    }
    source = write_source(tmp_path / "in", tables)
    output = str(tmp_path / "out")

    first_outcomes = collect_sorted(
        daily_sync_cycle(spark, source, output), "customer_id", "outcome"
    )
    daily_sync_cycle(spark, source, output, Horizon(NEXT_DAY, lead_days=0))

    assert first_outcomes == [(CUSTOMER, "create"), (8, "no_demand"), (9, "no_lines")]
    active_requests_df = Outbox(spark, f"{output}/outbox/orders").standing()
    assert collect_sorted(active_requests_df, "service_date") == [(DAY,), (NEXT_DAY,)]
    assert spark.read.json(f"{output}/audit/demand").count() == 9
    assert spark.read.json(f"{output}/audit/lines").count() == 5
    assert spark.read.parquet(f"{output}/kitchen_report").count() == 12
    assert spark.read.parquet(f"{output}/quarantine/demand_by_date").count() == 2
    assert (
        spark.read.parquet(f"{output}/quarantine/unmatched_products_by_date").count()
        == 2
    )
    assert spark.read.parquet(f"{output}/quarantine/pages/*").count() == 1


def test_subsequent_cycle_parses_only_new_pages(spark, tmp_path):
    # A synthetic error page and an order page that does not yet contain this date's order.
    pages = [
        (5, CUSTOMER, "u", "<html>"),
        (6, CUSTOMER, "u", page(make_stored_order(ref="other"))),
    ]
    source = write_source(tmp_path / "in", TABLES | {"order_pages": pages})
    output = tmp_path / "out"
    assert collect_sorted(daily_sync_cycle(spark, source, str(output)), "outcome") == [
        ("create",)
    ]

    escaped_page = page(make_stored_order()).replace("MealOrder", r"\u004dealOrder")
    add_file(
        source,
        "order_pages",
        [(1, CUSTOMER, "u", escaped_page), (7, CUSTOMER, "u", page())],
    )
    assert collect_sorted(daily_sync_cycle(spark, source, str(output)), "outcome") == [
        ("patch",)
    ]

    parsed_df = spark.read.parquet(f"{output}/parsed_pages/order_pages")
    assert collect_sorted(parsed_df, "batch", "page_no") == [
        (0, 5),
        (0, 6),
        (1, 1),
        (1, 7),
    ]
    quarantined_df = spark.read.parquet(f"{output}/quarantine/pages/order_pages")
    assert collect_sorted(quarantined_df, "page_no", "reason", "body") == [
        (5, "not_json", "<html>")
    ]
    active_requests_df = (
        Outbox(spark, f"{output}/outbox/orders").standing().select(REQUEST_COLUMNS)
    )
    assert_same_rows(
        active_requests_df, sync_orders(spark, source).filter(f"ref = '{REF}'")
    )


def test_ref_collision_keeps_later_date_without_duplicate_requests(spark, tmp_path):
    # Flight 6 is dated NEXT_DAY but departs on DAY, so both dates get the same order ref.
    tables = {
        **TABLES,
        "flights": [*TABLES["flights"], (6, 1, 3, NEXT_DAY, CUSTOMER)],
        "bookings": [*TABLES["bookings"], (60, 6, BOOKED_AT)],
        "booking_lines": [*TABLES["booking_lines"], (60, 1, 1, 1)],
        "readback_pages": [
            (1, CUSTOMER, datetime(2024, 10, 20), page(make_stored_order()))
        ],
    }
    source = write_source(tmp_path / "in", tables)
    output = str(tmp_path / "out")

    def run_cycle(service_date: date) -> list[tuple]:
        summary_df = daily_sync_cycle(
            spark, source, output, Horizon(service_date, lead_days=0)
        )
        return collect_sorted(summary_df, "service_date", "outcome", "ref", "requests")

    def read_quarantined_orders() -> list[tuple]:
        quarantined_df = spark.read.parquet(f"{output}/quarantine/held_orders_by_date")
        return collect_sorted(quarantined_df, "service_date", "reason", "total_qty")

    assert run_cycle(DAY) == [(DAY, "create", REF, 2)]
    assert run_cycle(NEXT_DAY) == [(NEXT_DAY, "create", REF, 2)]
    assert read_quarantined_orders() == [(DAY, "ref_collision", 23)]
    assert run_cycle(DAY) == [(DAY, "create", REF, 2)]
    assert read_quarantined_orders() == [(DAY, "ref_collision", 23)]
    for queue in ("orders", "links"):
        outbox = Outbox(spark, f"{output}/outbox/{queue}")
        assert collect_sorted(outbox.history(), "batch", "service_date") == [
            (0, DAY),
            (1, NEXT_DAY),
        ]
        assert collect_sorted(outbox.standing(), "service_date") == [(NEXT_DAY,)]
