"""Generate small random tables in which nearly every row is an edge case.

All data is synthetic, including the malformed pages and error bodies. Values are drawn from
short lists so that ties, duplicates and key collisions are common.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from decimal import Decimal
from random import Random

from tests.support import Rows, page

CUSTOMERS = [1, 2, -3]
DATES = [
    date(2024, 9, 8),
    *(date(2024, 10, day) for day in range(22, 28)),
    date(2025, 1, 2),
]
FLIGHT_NUMBERS = [
    None,
    "",
    "XX 1",
    "XX 1",
    "XX 10",
    "xx 1",
    "XX 1 ",
    "ØX 2",
    'X"\\',
    "😀",
    "ｘ",
]
MEAL_NAMES = [
    None,
    "",
    "Soup",
    " soup ",
    "SOUP\t",
    "Æbleskive",
    "æbleskive",
    "Tray",
    "Bun",
    "Pie",
]
CODES = ["100", "100", "101", "110", "207058", "207058", "-5", "0100", "100 ", "999"]
BLANK_CODES = [None, "", "\t", "\N{NO-BREAK SPACE}", "\N{EM SPACE} \N{NEXT LINE}"]
PRODUCTS = {
    100: "Sandwich",
    101: 'Say "lines":[] \\ ø\n',
    110: None,
    207058: " Crew ",
    -5: "😀",
}
PRICES = [
    (100, Decimal("44.005")),
    (207058, Decimal(43)),
    (101, Decimal(0)),
    (5, Decimal(1)),
]
AMOUNTS = [
    None,
    "",
    "1",
    "2.00",
    " 3.0 ",
    "+4.00005",
    "-1.005",
    "5.",
    ".5",
    "8,00",
    "1e1",
    "n/a",
]
AMOUNTS += ["2\n", "\t2", "123456789012345"]
DELIVERY_DATES = [
    "2024-10-24",
    "2024-10-25T23:30:00+09:00",
    "2024-09-08",
    "2024-10-26T",
]
BAD_DELIVERY_DATES = [
    None,
    "",
    "2024-02-30",
    "2024-10-24 ",
    "2024-10-24\n",
    "2024-1-5",
    "soon",
]
TIMES = [f"2024-09-08T{hour:02}:30:00Z" for hour in (0, 7, 8, 20, 21)]
BAD_TIMES = [
    None,
    "morning",
    "2024-09-08T24:00:00Z",
    "2024-09-08T08:00:00",
    "2024-09-31T08:00:00Z",
]
BAD_PAGES = [
    None,
    "",
    " \t\r\n",
    "<html>busy</html>",
    "null",
    '[{"results":[]}]',
    "{'results':[]}",
    '{"results":[{"id":100,"name":"cut"},{"id":',
    '{"results":[{"id":999}]} trailing',
    '{"results":[{"id":999}]}{"results":[]}',
    '{"results":[{"id":999}]}}',
    "{}",
    '{"results":null}',
    '{"results":{"id":999}}',
    '{"results":"[]"}',
    '{"Results":[]}',
]
ERROR_BODIES = [
    None,
    "",
    "<html>busy</html>",
    '{"detail":"slow down"}',
    '{"errors":"none"}',
    '{"errors":{"lines":[]}}',
    '{"errors":{"lines":[{},{}]}}',
    '{"errors":{"lines":{"0":{"a":[{"b":["c"]}]}}}}',
    '{"errors":{"lines":[{},{"a":[{"b":["c","c",""]},{"d":[]}],"e":[{"f":["ø \\"g\\""]}]}]}}',
    '{"errors":{"lines":[{"a":[]},{},{},{"a":[{},{"b":["beyond the lines sent"]}]}],"x":1}}',
    '{"errors":{"lines":[{"a":[{"b":["c"]}]},{"qty":["too flat"]}]}}',
    '{"errors":{"lines":[{"a":[{"b":["c",5]}]}]}}',
    '{"errors":{"lines":[{"a":[{"b":["c",null]}]}]}}',
    '{"errors":{"lines":[{"a":[{"b":["c",{"d":"e"}]}]}]}}',
    '{"errors":{"lines":[{"a":[{"b":["c"],"d":null}]}]}}',
    '{"errors":{"lines":[{"a":[{"b":["c"]},null]}]}}',
    '{"errors":{"lines":[{"a":[{"b":["c"]}],"d":null}]}}',
    '{"errors":{"lines":[null,{"a":[{"b":["c"]}]}]}}',
    '{"errors":{"lines":[{"a":[{"b":["c"]}]}]}} trailing',
    '{"errors":{"lines":[{"a":[{"b":["c"]}]},',
]
REQUEST_BODIES = [
    None,
    '{"lines":null}',
    '{"lines":[{"product_id":100,"line_text":"one"},{"product_id":101,"line_text":"tw',
    '{"lines":[{"product_id":100,"line_text":"one"},{"product_id":101}]}',
    '{"ref":5,"lines":[{},{"line_text":"two","product_id":110}]}',
]
CALL_START_TIME = datetime(2024, 9, 7, 23, 50)


def generate_edge_case_tables(seed: int) -> dict[str, Rows]:
    rng = Random(seed)
    tables = {
        **_generate_booking_tables(rng),
        **_generate_page_tables(rng),
        "responses": _generate_responses(rng),
    }
    return tables | _generate_sender_tables(rng, tables["responses"])


def _pick_with_outliers(rng: Random, default: object, *outliers: object) -> object:
    return rng.choice(outliers) if rng.random() < 0.08 else default


def _generate_booking_tables(rng: Random) -> dict[str, Rows]:
    flights, departures, bookings = [], [], []
    booking_ids = rng.sample(range(-50, 2000), 700)
    for flight_id in range(-5, 145):
        day = rng.choice(DATES)
        midnight = datetime.combine(day, time())
        std = midnight + timedelta(hours=_pick_with_outliers(rng, 8, -1, 24))
        departures.append(
            (flight_id, rng.choice(FLIGHT_NUMBERS), _pick_with_outliers(rng, std, None))
        )
        foreign_keys = _pick_with_outliers(rng, 1, None, 2, 9), _pick_with_outliers(
            rng, flight_id, None, 0, 999
        )
        flights.append(
            (
                flight_id,
                *foreign_keys,
                _pick_with_outliers(rng, day, None),
                rng.choice(CUSTOMERS),
            )
        )
        for _ in range(rng.randrange(5)):
            lead_time = timedelta(
                rng.choice([-1, 0, 3, 3, 4, 9, 30, 31, 60]), 0, rng.randrange(2)
            )
            booked_at = _pick_with_outliers(rng, midnight - lead_time, None)
            bookings.append(
                (
                    booking_ids.pop(),
                    _pick_with_outliers(rng, flight_id, None, 999),
                    booked_at,
                )
            )

    codes = CODES + BLANK_CODES
    meal_types = [
        (meal_type_id, rng.choice(MEAL_NAMES), code)
        for meal_type_id, code in enumerate(codes)
    ]

    def pick_meal_type_id() -> object:
        return _pick_with_outliers(
            rng, rng.randrange(rng.choice([7, len(codes)])), None, 99
        )

    def pick_quantity() -> object:
        return _pick_with_outliers(
            rng, rng.choice([-2, 0, 1, 1, 2, 3, 40]), None, 2**31 - 1, -(2**31)
        )

    def pick_foreign_key(parent_id: int) -> object:
        return _pick_with_outliers(rng, parent_id, None, 9999)

    lines = [
        (
            pick_foreign_key(booking_id),
            pick_meal_type_id(),
            rng.choice([1, 1, 3, 5, 2, 4, None]),
            pick_quantity(),
        )
        for booking_id, _, _ in bookings
        for _ in range(rng.randrange(9))
    ]
    extra_orders = [
        (pick_foreign_key(rng.randrange(80)), pick_meal_type_id(), pick_quantity())
        for _ in range(400)
    ]
    return {
        "flights": flights,
        "flight_numbers": [(1,), (2,), (3,)],
        "departures": departures,
        "bookings": bookings,
        "booking_lines": lines + rng.sample(lines, 60),
        "meal_types": meal_types,
        "extra_orders": extra_orders + rng.sample(extra_orders, 20),
    }


def _generate_json_object(rng: Random, **fields: object) -> dict:
    """Build a JSON object, randomly omitting some of its null fields."""
    return {
        key: value
        for key, value in fields.items()
        if value is not None or rng.random() < 0.5
    }


def _generate_ref(rng: Random) -> str | None:
    ref = f"MealOrder_{rng.choice(DATES):%Y%m%d}"
    return _pick_with_outliers(
        rng, ref, None, "", ref.lower(), f"{ref} ", f"{ref}\n", "MealOrder_19990101"
    )


def _generate_period(rng: Random) -> dict:
    start, end = (
        _pick_with_outliers(rng, rng.choice(TIMES), *BAD_TIMES) for _ in range(2)
    )
    return {
        "title": rng.choice([None, "Slot"]),
        "start_datetime": start,
        "end_datetime": end,
    }


def _generate_calendar_items(rng: Random) -> list | None:
    items = [
        _generate_json_object(
            rng,
            **_generate_period(rng),
            calendar_event_resource_id=rng.choice([None, 7, 7, 8, 9]),
            hide=rng.choice([None, True, False]),
        )
        for _ in range(rng.randrange(3))
    ]
    return rng.choice([None, items])


def _line(rng: Random) -> dict:
    product_id = rng.choice(list(PRODUCTS))
    text = (
        f"{rng.choice(FLIGHT_NUMBERS) or ''} - {PRODUCTS[product_id] or ''} (flogmatur)"
    )
    return _generate_json_object(
        rng,
        id=_pick_with_outliers(rng, rng.randrange(10**12), None),
        product_id=_pick_with_outliers(rng, product_id, None),
        line_text=_pick_with_outliers(
            rng, rng.choice([text, text, text.lower()]), None, "", "X"
        ),
        qty=rng.choice(AMOUNTS),
        unit_sales_price=rng.choice([*AMOUNTS, "44.005", "0"]),
        unit_cost_price=rng.choice(AMOUNTS),
        discount_per=rng.choice([None, 0, 10, 12.5, 33.3333]),
        calendar_event_resource_items=_generate_calendar_items(rng),
        calender_event_resource_items=_generate_calendar_items(rng),
    )


def _generate_order(rng: Random) -> dict:
    resources = [
        _generate_json_object(
            rng,
            id=rng.choice([7, 8]),
            guests=rng.choice([None, 5]),
            **_generate_period(rng),
        )
        for _ in range(rng.randrange(4))
    ]
    return _generate_json_object(
        rng,
        id=rng.randrange(30),
        ref=_generate_ref(rng),
        deleted=rng.choice([None, False, False, True]),
        delivery_date=rng.choice(DELIVERY_DATES * 6 + BAD_DELIVERY_DATES),
        lines=_pick_with_outliers(
            rng, [_line(rng) for _ in range(rng.randrange(25))], None
        ),
        calendar_event_resources=_pick_with_outliers(rng, resources, None),
        unknown={"lines": [1]},
    )


def _generate_call_time(rng: Random) -> datetime:
    return CALL_START_TIME + timedelta(
        minutes=5 * rng.randrange(12), microseconds=rng.randrange(2)
    )


def _generate_page_tables(rng: Random) -> dict[str, Rows]:
    def generate_order_page(next_url: str | None = None) -> str:
        return page(
            *(_generate_order(rng) for _ in range(rng.randrange(5))), next_url=next_url
        )

    def add_page_numbers(rows: list[tuple]) -> Rows:
        return [(page_no, *row) for page_no, row in enumerate(rows, -3)]

    products = [
        _generate_json_object(rng, id=product_id, name=name)
        for product_id, name in PRODUCTS.items()
    ]
    product_bodies = [
        page(*products),
        f" {page({'id': 100, 'name': 'Listed again'})}\n",
        page(),
    ]
    order_pages = [
        (
            customer_id,
            f"u{i}",
            generate_order_page(
                _pick_with_outliers(rng, f"u{i + 1}", None, "", "u0", f"u{i}")
            ),
        )
        for customer_id in CUSTOMERS
        for i in [*range(11), 2, 5]
    ]
    for body in BAD_PAGES:
        order_pages.append(
            (rng.choice([*CUSTOMERS, 4]), rng.choice(["u3", "u11"]), body)
        )
    readback_bodies = [generate_order_page() for _ in range(40)] + BAD_PAGES
    return {
        "prices": PRICES,
        "product_pages": add_page_numbers(
            [(body,) for body in BAD_PAGES + product_bodies]
        ),
        "order_pages": add_page_numbers(order_pages),
        "readback_pages": add_page_numbers(
            [
                (rng.choice(CUSTOMERS), _generate_call_time(rng), body)
                for body in readback_bodies
            ]
        ),
    }


def _generate_responses(rng: Random) -> Rows:
    responses = [
        (
            response_id,
            rng.choice(CUSTOMERS),
            _generate_ref(rng) or "",
            rng.choice(["POST", "POST", "PATCH", "post"]),
            _generate_call_time(rng),
            rng.choice(
                [200, 201, 299, 199, 300, 400, 400, 429, 429, 429, 499, 500, None]
            ),
            rng.choice(
                [
                    None,
                    "",
                    "2",
                    " 7 ",
                    "\t7",
                    "1.5",
                    "-1",
                    "0",
                    "999999999",
                    "1234567890",
                ]
            ),
            rng.choice(REQUEST_BODIES),
            rng.choice(ERROR_BODIES),
        )
        for response_id in rng.sample(range(-3000, 3000), 400)
    ]
    return responses + rng.choices(responses, k=60)


def _generate_sender_tables(rng: Random, responses: Rows) -> dict[str, Rows]:
    digests = [None, "a", "a", "a", "b"]
    logged_requests = enumerate(rng.choices(responses, k=300))
    response_ids = rng.sample(sorted({row[0] for row in responses} | {9999}), 360)
    return {
        "outbox_log": [
            (request_id, *row[1:4], _generate_call_time(rng), rng.choice(digests))
            for request_id, row in logged_requests
        ],
        "response_digests": [
            (response_id, rng.choice(digests)) for response_id in response_ids
        ],
    }
