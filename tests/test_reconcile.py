"""Test reconciliation of the worked example's demand against one stored-order variant per customer."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from demandsync import MatchRules
from demandsync.plans import orders
from tests.support import to_multiset, collect_sorted, page, write_source
from tests.worked_example import BOOKED_AT, DAY, NEXT_DAY, REF, TABLES
from tests.worked_example import stored_line as line
from tests.worked_example import make_stored_order as order

CASES = {
    "same": [order(line(11), line(12))],
    "absent": [order(line(11), line(12), ref=REF.lower())],
    "deleted": [order(line(11), line(12), deleted=True)],
    "hidden": [order(deleted=True), order(line(11), line(12))],
    "plain number": [order(line(11, qty="14"), line(12))],
    "unreadable quantity": [order(line(11, qty="n/a"), line(12))],
    "other price": [order(line(11, unit_sales_price="50.00"), line(12))],
    "lower case": [order(line(12), line(11, line_text="xx 10 - reworded"))],
    "unwanted line": [order(line(11), line(12), line(14))],
    "edited": [
        order(
            line(11, qty="13", unit_sales_price="1050.005", discount_per=10), line(12)
        )
    ],
    "unreadable price": [
        order(line(11, qty="13.00", unit_sales_price="n/a"), line(12))
    ],
    "unreadable date": [order(line(11, qty="13.00"), line(12), delivery_date="x")],
    "missing line": [order(line(12), delivery_date="2024-10-26T00:00:00")],
    "no lines": [order()],
    "no resource": [order(line(11), line(12), calendar_event_resources=None)],
    "shorter number": [order(line(11), line(12), line(13), line(14))],
    "collision": [],
}
CUSTOMERS = {case: customer_id for customer_id, case in enumerate(CASES)}
EXPECTED_ACTIONS = {
    "create": {"absent", "deleted", "hidden", "collision"},
    "patch": {
        "edited",
        "unreadable price",
        "missing line",
        "no lines",
        "no resource",
        "shorter number",
    },
    "blocked": {"unreadable date"},
}


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    first_flight_meals = [(1, 1, 14), (2, 5, 6)]
    flights = [(case, 1, DAY, first_flight_meals) for case in CASES]
    flights += [("shorter number", 2, DAY, [(1, 1, 2), (5, 3, 1)])]
    flights += [("collision", 3, NEXT_DAY, [(1, 1, 5)])]
    readbacks = {
        "absent": order(
            line(11, id=1), line(12, line_text="changed"), line(11, id=2, qty="1")
        ),
        "deleted": order(line(11), line(12), calendar_event_resources=[]),
    }
    tables = {
        **TABLES,
        "flights": [
            (flight_id, 1, departure_id, day, CUSTOMERS[case])
            for flight_id, (case, departure_id, day, _) in enumerate(flights)
        ],
        "bookings": [
            (flight_id, flight_id, BOOKED_AT) for flight_id in range(len(flights))
        ],
        "booking_lines": [
            (flight_id, *meal)
            for flight_id, (*_, meals) in enumerate(flights)
            for meal in meals
        ],
        "extra_orders": [],
        # The last page is intentionally malformed.
        "order_pages": [
            (customer_id, customer_id, "u", page(*CASES[case]))
            for case, customer_id in CUSTOMERS.items()
        ]
        + [(99, 0, "u", "<html>")],
        "readback_pages": [
            (
                CUSTOMERS[case],
                CUSTOMERS[case],
                datetime(2024, 10, 20),
                page(created_order),
            )
            for case, created_order in readbacks.items()
        ],
    }
    return write_source(tmp_path_factory.mktemp("cases"), tables)


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return str(tmp_path_factory.mktemp("output"))


def collect_bodies_by_case(requests_df) -> dict[str, str]:
    return {list(CASES)[row.customer_id]: row.body for row in requests_df.collect()}


@pytest.fixture(scope="module")
def sent(spark, source, output):
    return collect_bodies_by_case(orders.sync_orders(spark, source, output))


def extract_line_fields(body: str, *fields: str) -> list[tuple]:
    return [
        tuple(order_line[field] for field in fields)
        for order_line in json.loads(body)["lines"]
    ]


def test_assigns_expected_action_to_each_case(spark, source):
    cases_by_action = {}
    for row in orders.order_actions(spark, source).collect():
        cases_by_action.setdefault(row.action, set()).add(list(CASES)[row.customer_id])
    assert cases_by_action == {
        **EXPECTED_ACTIONS,
        "noop": set(CASES).difference(*EXPECTED_ACTIONS.values()),
    }


def test_only_creates_and_patches_are_sent(sent):
    assert set(sent) == EXPECTED_ACTIONS["create"] | EXPECTED_ACTIONS["patch"]


def test_create_payload(sent):
    assert sent["absent"] == (
        '{"lead_customer_id":1,"ref":"MealOrder_20241024","title":"Meal Order for 2024-10-24",'
        '"date":"2024-10-24","delivery_date":"2024-10-24","language":"fo","lines":['
        '{"pos":1,"product_id":100,"line_text":"XX 10 - Sandwich (flogmatur)","qty":"14.00",'
        '"unit_sales_price":"44.00","unit_cost_price":"0.00","discount_per":null,'
        '"calendar_event_resource_items":[]},'
        '{"pos":2,"product_id":207058,"line_text":"XX 10 - Crew meal (flogmatur)","qty":"6.00",'
        '"unit_sales_price":"43.00","unit_cost_price":"0.00","discount_per":null,'
        '"calendar_event_resource_items":[]}],'
        '"calendar_event_resources":[{"title":"Flight Meals for 2024-10-24","guests":5,'
        '"start_datetime":"2024-10-24T07:00:00Z","end_datetime":"2024-10-24T21:00:00Z",'
        '"calendar_id":5,"calendar_resource_id":55,"calendar_category_id":21}]}'
    )


def test_patch_payload_keeps_stored_date_and_omits_new_line(sent):
    assert sent["missing line"] == (
        '{"lead_customer_id":12,"ref":"MealOrder_20241024","title":"Flight Meals for 2024-10-26",'
        '"date":"2024-10-26","delivery_date":"2024-10-26","language":"fo","currency_code":"DKK",'
        '"lines":[{"id":12,"product_id":207058,"line_text":"XX 10 - Crew meal (flogmatur)",'
        '"qty":"6.00","unit_sales_price":"43.00","unit_cost_price":"0.00","discount_per":null,'
        '"calender_event_resource_items":[{"title":"XX 10 - Product - Crew meal, Quantity - 6",'
        '"start_datetime":"2024-10-26T08:00:00Z","end_datetime":"2024-10-26T20:00:00Z",'
        '"calendar_event_resource_id":70,"hide":false}]}],'
        '"calendar_event_resources":[{"id":70,'
        '"title":"Flight Meals for 2024-10-26 - Flights: XX 10","guests":1,'
        '"start_datetime":"2024-10-26T07:00:00Z","end_datetime":"2024-10-26T21:00:00Z",'
        '"calendar_id":5,"calendar_resource_id":55,"calendar_category_id":21}]}'
    )


def test_patch_preserves_stored_prices_and_discounts(sent):
    fields = ("qty", "unit_sales_price", "discount_per")
    assert extract_line_fields(sent["edited"], *fields)[0] == ("14.00", "1050.01", 10)
    assert '"discount_per":10.0000,' in sent["edited"]
    assert extract_line_fields(sent["unreadable price"], *fields)[0] == (
        "14.00",
        "44.00",
        None,
    )


def test_patch_allows_no_lines_and_defaults_resource_id_to_zero(sent):
    assert extract_line_fields(sent["no lines"], "id") == []
    assert json.loads(sent["no resource"])["calendar_event_resources"][0]["id"] == 0


def test_flight_number_prefix_matches_line_of_longer_number(sent):
    assert extract_line_fields(sent["shorter number"], "id") == [
        (11,),
        (12,),
        (11,),
        (14,),
    ]


def test_ref_collision_keeps_later_date_and_omits_resource_without_crew_meals(sent):
    assert extract_line_fields(sent["collision"], "line_text") == [
        ("XX 30 - Sandwich (flogmatur)",)
    ]
    assert json.loads(sent["collision"])["calendar_event_resources"] == []


def test_held_orders_and_malformed_pages_are_quarantined(spark, sent, output):
    held_orders_df = spark.read.parquet(f"{output}/quarantine/held_orders")
    assert collect_sorted(held_orders_df, "customer_id", "service_date", "reason") == [
        (CUSTOMERS["unreadable date"], DAY, "bad_delivery_date"),
        (CUSTOMERS["collision"], DAY, "ref_collision"),
    ]
    malformed_pages_df = spark.read.parquet(f"{output}/quarantine/pages/*")
    assert collect_sorted(malformed_pages_df, "page_no", "reason", "body") == [
        (99, "not_json", "<html>")
    ]


@pytest.mark.parametrize(
    ("rule", "settled"),
    [("prefer_active", "hidden"), ("whole_flight_no", "shorter number")],
)
def test_match_rule_resolves_only_its_target_case(spark, source, sent, rule, settled):
    actual = collect_bodies_by_case(
        orders.sync_orders(spark, source, rules=MatchRules(**{rule: True}))
    )
    assert actual == {case: body for case, body in sent.items() if case != settled}


def test_patch_includes_new_lines_when_enabled(spark, source):
    patches = collect_bodies_by_case(
        orders.patch_payloads(spark, source, MatchRules(include_new_lines=True))
    )
    assert set(patches) == EXPECTED_ACTIONS["patch"]
    assert extract_line_fields(patches["missing line"], "id", "qty") == [
        (None, "14.00"),
        (12, "6.00"),
    ]


def test_linking_uses_only_ids_from_readback(spark, source, tmp_path):
    link_payloads = collect_bodies_by_case(
        orders.link_created_orders(spark, source, str(tmp_path))
    )

    assert list(link_payloads) == ["absent"]
    assert extract_line_fields(link_payloads["absent"], "id", "qty") == [(2, "14.00")]
    unlinked_df = spark.read.parquet(f"{tmp_path}/quarantine/unlinked_creates")
    assert collect_sorted(unlinked_df, "customer_id", "reason") == [
        (CUSTOMERS["deleted"], "no_resource"),
        (CUSTOMERS["hidden"], "no_readback"),
        (CUSTOMERS["collision"], "no_readback"),
    ]


def test_order_document_upsert_is_idempotent(spark, source, tmp_path):
    first_run = to_multiset(orders.order_document_upsert(spark, source, str(tmp_path)))
    second_run = to_multiset(orders.order_document_upsert(spark, source, str(tmp_path)))
    assert {row[2] for row in first_run} == {"inserted", "replaced", "kept"}
    assert second_run == first_run
