"""Manually verified test data for one day of bookings, and builders for the caterer's stored orders."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from tests.support import page

CUSTOMER = 7
DAY = date(2024, 10, 24)
NEXT_DAY = date(2024, 10, 25)
REF = "MealOrder_20241024"
BOOKED_AT = datetime(2024, 10, 1)

TABLES = {
    "flights": [
        (1, 1, 1, DAY, CUSTOMER),
        (2, 1, 2, DAY, CUSTOMER),  # departs after midnight
        (3, 1, 3, DAY, CUSTOMER),  # cancelled by a booking version with no lines
        (4, 9, 4, DAY, CUSTOMER),  # flight number is not enabled for catering
        (5, 1, 5, NEXT_DAY, CUSTOMER),
    ],
    "flight_numbers": [(1,)],
    "departures": [
        (1, "XX 10", datetime(2024, 10, 24, 8)),
        (2, "XX 1", datetime(2024, 10, 25, 0, 30)),
        (3, "XX 30", datetime(2024, 10, 24, 9)),
        (4, "XX 40", datetime(2024, 10, 24, 10)),
        (5, "XX 50", datetime(2024, 10, 25, 8)),
    ],
    "bookings": [
        (booking_id, booking_id // 10, BOOKED_AT)
        for booking_id in (10, 11, 20, 30, 31, 40, 50)
    ],
    "booking_lines": [
        (10, 1, 1, 99),  # superseded by version 11
        (11, 1, 1, 5),
        (11, 1, 3, 3),
        (11, 1, 2, 4),
        (11, 1, 4, 8),  # order type 2 takes precedence in the same channel
        (11, 1, 5, 0),
        (11, 2, 5, 6),
        (11, 3, 1, 2),
        (11, 4, 1, 1),
        (20, 1, 1, 2),
        (20, 5, 3, 1),
        (20, 2, 5, 0),
        (30, 1, 1, 9),
        (40, 1, 1, 9),
        (50, 1, 1, 9),
    ],
    "meal_types": [
        (1, "Sandwich", "100"),
        (2, "Crew meal", "207058"),
        (3, "Water", " "),
        (4, "Soup", "999"),
        (5, "Fruit", "110"),
    ],
    "extra_orders": [(1, 1, 2), (1, 2, 1)],
    "prices": [(100, Decimal(44)), (207058, Decimal(43))],
    "product_pages": [
        (1, page({"id": 100, "name": "Sandwich"}, {"id": 207058, "name": "Crew meal"})),
        (2, page({"id": 110, "name": "Fruit"}, {"id": 100, "name": "Listed again"})),
    ],
}

# Order lines for DAY, keyed by caterer-assigned line ID: (product, text, quantity, price).
STORED_LINES = {
    11: (100, "XX 10 - Sandwich (flogmatur)", "14.00", "44.00"),
    12: (207058, "XX 10 - Crew meal (flogmatur)", "6.00", "43.00"),
    13: (100, "XX 1 - Sandwich (flogmatur)", "2.00", "44.00"),
    14: (110, "XX 1 - Fruit (flogmatur)", "1.00", "0.00"),
}


def stored_line(line_id: int, /, **changes: object) -> dict:
    fields = ("product_id", "line_text", "qty", "unit_sales_price")
    line = dict(zip(fields, STORED_LINES[line_id], strict=True))
    return {
        "id": line_id,
        **line,
        "unit_cost_price": "0.00",
        "discount_per": None,
        **changes,
    }


def make_stored_order(*lines: dict, **changes: object) -> dict:
    return {
        "id": 900,
        "ref": REF,
        "delivery_date": str(DAY),
        "lines": lines,
        "calendar_event_resources": [{"id": 70}],
        **changes,
    }
