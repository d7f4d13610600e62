"""End-to-end tests of a full day's order payload and of re-syncing after the caterer stores orders."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal
from itertools import count

from demandsync.config import STRICT_RULES
from demandsync.plans import audits, orders
from demandsync.schemas import TABLE_SCHEMAS
from tests.support import add_file, page, query, write_source
from tests.worked_example import BOOKED_AT, CUSTOMER, DAY

CREW_PRODUCT_ID = 207058
# A ten-product price list, and one day's quantities per flight and product in line order.
PRICES = {
    207056: 44,
    207057: 48,
    207058: 43,
    207059: 50,
    207060: 40,
    207061: 60,
    207062: 75,
    207063: 75,
    207064: 65,
    207065: 75,
}
FULL_DAY_QUANTITIES = {
    "XX 0414": {207056: 8, CREW_PRODUCT_ID: 6},
    "XX 0415": {207056: 5},
    "XX 0450": {207057: 4, 207056: 10, 207059: 3, CREW_PRODUCT_ID: 6},
    "XX 0453": {207057: 3, 207056: 5, CREW_PRODUCT_ID: 6},
    "XX 0456": {207056: 10, 207057: 2, CREW_PRODUCT_ID: 6},
    "XX 0458": {207056: 6, 207061: 1, CREW_PRODUCT_ID: 6},
    "XX 0459": {207057: 3, 207056: 8, 207060: 1, 207061: 1, CREW_PRODUCT_ID: 6},
    "XX 0470": {207057: 1, 207056: 13, 207060: 8, 207059: 13, CREW_PRODUCT_ID: 6},
    "XX 0471": {207057: 2, 207056: 7, 207060: 2, CREW_PRODUCT_ID: 6},
    "XX 0498": {207056: 5, 207062: 15, 207065: 1, CREW_PRODUCT_ID: 6},
    "XX 0499": {
        207060: 39,
        207056: 29,
        207064: 17,
        207062: 20,
        207063: 16,
        207065: 8,
        CREW_PRODUCT_ID: 6,
    },
}


def test_create_payload_for_full_day(spark, tmp_path):
    flights = dict(enumerate(FULL_DAY_QUANTITIES))
    lines = [
        (flight_id, *line)
        for flight_id, flight_no in flights.items()
        for line in FULL_DAY_QUANTITIES[flight_no].items()
    ]
    tables = {
        "flights": [(flight_id, 1, flight_id, DAY, CUSTOMER) for flight_id in flights],
        "flight_numbers": [(1,)],
        "departures": [
            (*flight, datetime(2024, 10, 24, 9)) for flight in flights.items()
        ],
        "bookings": [(flight_id, flight_id, BOOKED_AT) for flight_id in flights],
        "booking_lines": [
            (
                flight_id,
                meal_type_id,
                5 if product_id == CREW_PRODUCT_ID else 1,
                quantity,
            )
            for meal_type_id, (flight_id, product_id, quantity) in enumerate(lines)
        ],
        "meal_types": [
            (meal_type_id, f"Meal {meal_type_id:02}", str(line[1]))
            for meal_type_id, line in enumerate(lines)
        ],
        "prices": [
            (product_id, Decimal(price)) for product_id, price in PRICES.items()
        ],
        "product_pages": [
            (1, page(*({"id": product_id, "name": "Meal"} for product_id in PRICES)))
        ],
    }
    (request,) = orders.sync_orders(spark, write_source(tmp_path, tables)).collect()

    payload_lines = json.loads(request.body)["lines"]
    assert [
        (line["pos"], line["line_text"], line["product_id"], line["qty"])
        for line in payload_lines
    ] == [
        (pos, f"{flights[flight_id]} - Meal (flogmatur)", product_id, f"{quantity}.00")
        for pos, (flight_id, product_id, quantity) in enumerate(lines, 1)
    ]
    assert (
        len(payload_lines),
        sum(Decimal(line["qty"]) for line in payload_lines),
    ) == (41, 326)
    assert (
        sum(
            Decimal(line["qty"]) * Decimal(line["unit_sales_price"])
            for line in payload_lines
        )
        == 16489
    )


def test_strict_sync_is_noop_after_created_orders_are_stored(
    spark, small_source, tmp_path
):
    tables = {
        name: [
            tuple(row.values())
            for row in query(small_source, f"FROM {name}").to_pylist()
        ]
        for name in TABLE_SCHEMAS
        if name != "order_pages"
    }
    source = write_source(tmp_path, tables)
    id_counter, pages = count(), []
    for request in orders.create_payloads(spark, source).collect():
        order = json.loads(request.body)
        for entity in (order, *order["lines"], *order["calendar_event_resources"]):
            entity["id"] = next(id_counter)
        order["lines"].reverse()
        pages.append((order["id"], request.customer_id, "u", page(order)))
    add_file(source, "order_pages", pages)

    assert len(pages) > 50
    assert orders.sync_orders_strict(spark, source).isEmpty()
    assert audits.order_drift(spark, source, STRICT_RULES).isEmpty()
