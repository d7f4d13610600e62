"""Test audits of stored orders and write calls against hand-computed results.

Each case is a customer whose demand is the worked example's four lines, 23 meals in total.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from demandsync.operators.reconcile import find_new_lines, join_lines_to_active_orders
from demandsync.plans import audits, orders
from demandsync.plans.stages import reconcile_all
from demandsync.sinks.outbox import Outbox
from tests.support import add_file, collect_sorted, page, write_source
from tests.worked_example import BOOKED_AT, DAY, REF, TABLES
from tests.worked_example import stored_line as line
from tests.worked_example import make_stored_order as order

IN_STEP, OFFSETTING, STALE, UNREADABLE, SHORT_NUMBER, INCOMPLETE, UNKNOWN = range(7)
OLD_REF = "MealOrder_20241001"
ORDERS = {
    IN_STEP: [order(line(13), line(11), line(12), line(14))],
    OFFSETTING: [order(line(13), line(11, qty="19"), line(12, qty="1"), line(14))],
    STALE: [
        order(
            line(13), line(11, qty="11"), line(12), line(14), line(14, id=15, qty="3")
        ),
        order(line(11), line(12, id=None, qty="-1"), id=901, ref=OLD_REF),
    ],
    UNREADABLE: [order(line(13), line(11, qty="n/a"), line(12), line(14))],
    # `XX 1` prefix-matches the first line, which belongs to `XX 10`.
    SHORT_NUMBER: [order(line(11), line(12), line(13), line(14))],
    INCOMPLETE: [
        order(line(13), line(11, id=None, unit_sales_price="40.005"), line(14))
    ],
    UNKNOWN: [],
}
SENT_AT = datetime(2024, 10, 20, 8)


def make_tables() -> dict:
    flights = [
        (customer_id, departure_id) for customer_id in ORDERS for departure_id in (1, 2)
    ]
    lines_by_departure = {1: [(1, 1, 14), (2, 5, 6)], 2: [(1, 1, 2), (5, 3, 1)]}
    return TABLES | {
        "flights": [
            (i, 1, departure_id, DAY, customer_id)
            for i, (customer_id, departure_id) in enumerate(flights)
        ],
        "bookings": [(i, i, BOOKED_AT) for i in range(len(flights))],
        "booking_lines": [
            (i, *row)
            for i, (_, departure_id) in enumerate(flights)
            for row in lines_by_departure[departure_id]
        ],
        "extra_orders": [],
        "order_pages": [
            (customer_id, customer_id, "u", page(*stored_orders))
            for customer_id, stored_orders in ORDERS.items()
        ],
    }


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("orders"), make_tables())


def make_response(
    response_id: int, customer_id: int, method: str, status: int | None
) -> tuple:
    received_at = SENT_AT + timedelta(seconds=response_id)
    return (
        response_id,
        customer_id,
        REF,
        method,
        received_at,
        status,
        None,
        None,
        None,
    )


def test_order_drift_reports_excess_and_shortfall_separately(spark, source):
    drift_df = audits.order_drift(spark, source)
    meal_columns = ("wanted_meals", "held_meals", "excess_meals", "short_meals")
    line_columns = ("missing_lines", "stale_lines", "unreadable_lines")
    assert collect_sorted(drift_df, "customer_id", *meal_columns, *line_columns) == [
        (OFFSETTING, 23, 23, 5, 5, 0, 0, 0),
        (STALE, 23, 23, 3, 3, 0, 1, 0),
        (UNREADABLE, 23, 9, 0, 0, 0, 0, 1),
        (SHORT_NUMBER, 23, 23, 2, 2, 0, 1, 0),
        (INCOMPLETE, 23, 17, 0, 6, 1, 0, 0),
    ]


def test_stale_order_lines(spark, source):
    stale_df = audits.stale_order_lines(spark, source)
    assert collect_sorted(
        stale_df, "customer_id", "ref", "line_pos", "line_id", "qty", "reason"
    ) == [
        (STALE, OLD_REF, 1, 11, 14, "no_order_wanted"),
        (STALE, OLD_REF, 2, None, -1, "no_order_wanted"),
        (STALE, REF, 5, 15, 3, "line_not_wanted"),
        (SHORT_NUMBER, REF, 3, 13, 2, "line_not_wanted"),
    ]


def test_cancellations_skip_prefix_conflicts_and_are_idempotent(
    spark, source, tmp_path
):
    for _ in range(2):
        removals_df = orders.order_cancellations(spark, source, str(tmp_path))
    assert collect_sorted(removals_df, *removals_df.columns) == [
        (STALE, OLD_REF, 901, "cancel_order", [11], 2, 13),
        (STALE, REF, 900, "remove_lines", [15], 1, 3),
    ]
    history_df = Outbox(spark, f"{tmp_path}/outbox/removals").history()
    assert collect_sorted(history_df, "batch", "method", "body") == [
        (0, "cancel_order", '{"line_ids":[11]}'),
        (0, "remove_lines", '{"line_ids":[15]}'),
    ]


def test_prefix_match_conflicts(spark, source):
    conflicts_df = audits.prefix_match_conflicts(spark, source)
    expected = (
        SHORT_NUMBER,
        REF,
        3,
        "XX 1",
        100,
        1,
        "XX 10 - Sandwich (flogmatur)",
        3,
        2,
    )
    assert collect_sorted(conflicts_df, *conflicts_df.columns) == [expected]


def test_unsent_new_lines(spark, source):
    unsent_df = audits.unsent_new_lines(spark, source)
    assert collect_sorted(
        unsent_df, "customer_id", "pos", "qty", "value", "reason"
    ) == [
        (INCOMPLETE, 1, 14, Decimal("560.07"), "no_id"),
        (INCOMPLETE, 2, 6, 6 * 43, "new"),
    ]


def test_matched_line_without_id_is_not_new(spark, source):
    reconciliation = reconcile_all(spark, source)
    new_lines_df = join_lines_to_active_orders(
        find_new_lines(reconciliation.matched), reconciliation.lookup
    )
    assert collect_sorted(new_lines_df, "customer_id", "pos") == [(INCOMPLETE, 2)]


def test_price_overrides(spark, source):
    overrides_df = audits.price_overrides(spark, source)
    price = Decimal("40.005")
    expected = (INCOMPLETE, 100, 44, 2, 1, price, price, Decimal("-55.93"))
    assert collect_sorted(overrides_df, *overrides_df.columns) == [expected]


def test_duplicate_orders(spark, tmp_path):
    pages = [
        (1, 1, "u", page(order(id=3, deleted=True), order(id=2))),
        (
            2,
            2,
            "u",
            page(order(id=5), order(id=4), order(id=6, ref=""), order(id=7, ref="")),
        ),
        (3, 3, "u", page(order(id=8), order(id=8))),
    ]
    duplicates_df = audits.duplicate_orders(
        spark, write_source(tmp_path, {"order_pages": pages})
    )
    expected = [(1, REF, [2, 3], 1, True), (2, REF, [4, 5], 2, False)]
    assert collect_sorted(duplicates_df, *duplicates_df.columns) == expected


def test_duplicate_creates(spark, tmp_path):
    calls = [(1, "POST", 201), (1, "POST", None), (1, "POST", 503), (1, "POST", 400)]
    calls += [(2, "POST", 429), (2, "PATCH", 200), (2, "POST", 201)]
    responses = [
        make_response(response_id, *call) for response_id, call in enumerate(calls)
    ] * 2
    duplicates_df = audits.repeated_creates(
        spark, write_source(tmp_path, {"responses": responses})
    )
    expected = (1, REF, 1, 2, SENT_AT, SENT_AT + timedelta(seconds=2))
    assert collect_sorted(duplicates_df, *duplicates_df.columns) == [expected]


def test_failed_write_is_retried_once_per_failure(spark, tmp_path):
    calls = [
        (IN_STEP, "PATCH", 400),  # Already in sync, so no retry is needed
        (STALE, "PATCH", 500),
        (STALE, "PATCH", 200),  # Resolves the previous failure
        (OFFSETTING, "POST", 201),
        (OFFSETTING, "PATCH", 400),
        (UNKNOWN, "POST", None),
        (UNKNOWN, "POST", 429),
    ]
    responses = [
        make_response(response_id, *call) for response_id, call in enumerate(calls)
    ] * 2
    source = write_source(tmp_path / "in", make_tables() | {"responses": responses})
    output = str(tmp_path / "out")
    orders.sync_orders(spark, source, output)

    retries_df = orders.retry_requests(spark, source, output)
    assert collect_sorted(
        retries_df, "customer_id", "method", "failures", "last_status", "may_duplicate"
    ) == [
        (OFFSETTING, "PATCH", 1, 400, False),
        (UNKNOWN, "POST", 2, 429, True),
    ]
    add_file(source, "responses", [make_response(9, UNKNOWN, "POST", 500)])
    orders.retry_requests(spark, source, output)
    retry_history_df = (
        Outbox(spark, f"{output}/outbox/orders").history().filter("batch > 0")
    )
    expected = [(1, OFFSETTING, 4), (1, UNKNOWN, 6), (2, UNKNOWN, 9)]
    assert (
        collect_sorted(retry_history_df, "batch", "customer_id", "retry_of") == expected
    )


def test_response_matches_latest_request_with_same_body_digest(spark, tmp_path):
    request_events = [(0.5, "a"), (5, "a"), (6, "b"), (7, None)]
    response_events = [
        (0, 200, "a"),
        (1, 500, "a"),
        (3, 200, "a"),
        (5, 429, "a"),
        (8, 200, None),
    ]
    tables = {
        "outbox_log": [
            (request_id, 1, REF, "POST", SENT_AT + timedelta(seconds=offset), digest)
            for request_id, (offset, digest) in enumerate(request_events)
        ],
        "responses": [
            make_response(offset, 1, "POST", status)
            for offset, status, _ in response_events
        ]
        * 2,
        "response_digests": [(offset, digest) for offset, _, digest in response_events],
    }
    lag_df = audits.outbox_delivery_lag(spark, write_source(tmp_path, tables))
    assert collect_sorted(
        lag_df, "request_id", "attempts", "lag_seconds", "state", "superseded"
    ) == [
        (0, 2, 2, "accepted", True),
        (1, 1, None, "failed", True),
        (2, 0, None, "never_attempted", True),
        (3, 0, None, "never_attempted", False),
    ]
