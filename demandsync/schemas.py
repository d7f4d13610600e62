"""Explicit schemas for the input tables, their JSON payloads and the main outputs."""

# One order is placed per customer and service date, and is looked up by customer and ref.
DAY_KEY = ["customer_id", "service_date"]
ORDER_KEY = ["customer_id", "ref"]
# Refs increase with the date, so sorting by this key clusters the rows that one cycle reads.
REF_FIRST_KEY = ["ref", "customer_id"]
FLIGHT_CODE_KEY = [*DAY_KEY, "flight_no", "delivery_code"]

# Position of a product or order in a stored listing. Unique, and ascending in list order.
PAGE_POSITION_COLUMNS = ["page_no", "item_pos"]

AMOUNT_TYPE = "decimal(18,4)"
AMOUNT_SUM_TYPE = "decimal(28,4)"

BOOKING_SCHEMAS = {
    "flights": (
        "flight_id bigint, flight_nr_id bigint, departure_id bigint, flight_date date,"
        " customer_id bigint"
    ),
    "flight_numbers": "flight_nr_id bigint",
    "departures": "departure_id bigint, flight_no string, std timestamp_ntz",
    "bookings": "booking_id bigint, flight_id bigint, booked_at timestamp_ntz",
    "booking_lines": "booking_id bigint, meal_type_id bigint, order_type int, quantity int",
    "meal_types": "meal_type_id bigint, meal_name string, delivery_code string",
    "extra_orders": "flight_id bigint, meal_type_id bigint, n_extra int",
}

ORDER_SYSTEM_SCHEMAS = {
    "prices": f"product_id bigint, unit_sales_price {AMOUNT_TYPE}",
    "product_pages": "page_no bigint, body string",
    "order_pages": "page_no bigint, customer_id bigint, url string, body string",
    "readback_pages": "page_no bigint, customer_id bigint, fetched_at timestamp_ntz, body string",
    "responses": (
        "response_id bigint, customer_id bigint, ref string, method string,"
        " received_at timestamp_ntz, status int, retry_after string, request_body string,"
        " body string"
    ),
}

SENDER_SCHEMAS = {
    "outbox_log": (
        "request_id bigint, customer_id bigint, ref string, method string,"
        " emitted_at timestamp_ntz, body_digest string"
    ),
    "response_digests": "response_id bigint, body_digest string",
}

TABLE_SCHEMAS = BOOKING_SCHEMAS | ORDER_SYSTEM_SCHEMAS | SENDER_SCHEMAS

PRODUCT_JSON_SCHEMA = "id bigint, name string"
LINE_JSON_SCHEMA = (
    "id bigint, product_id bigint, line_text string, qty string, unit_sales_price string,"
    f" unit_cost_price string, discount_per {AMOUNT_TYPE}"
)

_ITEM_JSON_SCHEMA = (
    "title string, start_datetime string, end_datetime string,"
    " calendar_event_resource_id bigint, hide boolean"
)
_RESOURCE_JSON_SCHEMA = (
    "id bigint, title string, guests int, start_datetime string, end_datetime string"
)


def _build_order_json_schema(
    line_schema: str, resource_schema: str = "id bigint"
) -> str:
    return (
        "id bigint, ref string, deleted boolean, delivery_date string,"
        f" lines array<struct<{line_schema}>>, calendar_event_resources array<struct<{resource_schema}>>"
    )


# Three projections of a stored order. The parser skips fields that are not in the schema.
ORDER_HEADER_JSON_SCHEMA = _build_order_json_schema("id bigint")
ORDER_LINES_JSON_SCHEMA = _build_order_json_schema(LINE_JSON_SCHEMA)
# The order system uses two spellings of the key for a line's calendar items.
ORDER_CALENDAR_JSON_SCHEMA = _build_order_json_schema(
    f"product_id bigint, calendar_event_resource_items array<struct<{_ITEM_JSON_SCHEMA}>>,"
    f" calender_event_resource_items array<struct<{_ITEM_JSON_SCHEMA}>>",
    _RESOURCE_JSON_SCHEMA,
)

DEMAND_SCHEMA = (
    "customer_id bigint, service_date date, seq int, departure_date date, flight_no string,"
    " channel string, meal_name string, quantity bigint, delivery_code string"
)
ORDER_LINES_SCHEMA = (
    "customer_id bigint, service_date date, pos int, flight_no string, product_id bigint,"
    f" qty {AMOUNT_TYPE}, line_text string, calendar_text string, unit_sales_price {AMOUNT_TYPE},"
    f" unit_cost_price {AMOUNT_TYPE}, requires_calendar_event boolean"
)
ORDER_HEADERS_SCHEMA = (
    "customer_id bigint, service_date date, order_date date, ref string, line_count bigint,"
    " total_qty bigint, needs_calendar_event boolean"
)
HELD_ORDERS_SCHEMA = (
    "customer_id bigint, service_date date, ref string, line_count bigint, total_qty bigint,"
    " reason string, order_id bigint"
)
REQUESTS_SCHEMA = (
    "customer_id bigint, ref string, service_date date, method string, order_id bigint,"
    " line_count int, body string"
)
UNREADABLE_PAGES_SCHEMA = (
    "source string, page_no bigint, customer_id bigint, reason string, body_length int,"
    " body string"
)
