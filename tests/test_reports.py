"""Test reports on small inputs against hand-computed results."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from demandsync.plans import audits, planning
from demandsync.reports.planning import detect_demand_anomalies
from tests.support import to_multiset, create_df, collect_sorted, page, write_source
from tests.worked_example import (
    CUSTOMER,
    DAY,
    NEXT_DAY,
    REF,
    TABLES,
    stored_line,
    make_stored_order,
)


def make_response(response_id: int, status: int | None, **columns: str) -> tuple:
    optional_values = (
        columns.get(name) for name in ("retry_after", "request_body", "body")
    )
    return (
        response_id,
        CUSTOMER,
        REF,
        "PATCH",
        datetime(2024, 10, 20),
        status,
        *optional_values,
    )


def test_demand_waterfall_accounts_for_every_meal(spark, tmp_path):
    waterfall_df = audits.demand_waterfall(spark, write_source(tmp_path, TABLES))
    step_columns = ("booked", "dropped", "extras", "rejected", "unmatched", "ordered")
    assert collect_sorted(waterfall_df, "service_date", *step_columns) == [
        (DAY, 32, 8, 2, 2, 1, 23),
        (NEXT_DAY, 9, 0, 0, 0, 0, 9),
    ]


def test_reports_each_reason_for_unapplied_extras(spark, tmp_path):
    extras = [
        (1, 1, 2),
        (1, 1, 5),
        (1, 1, -4),
        (1, 2, 1),
        (1, 3, 3),
        (3, 1, 4),
        (2, 1, 6),
    ]
    unapplied_df = audits.lost_extras(
        spark, write_source(tmp_path, {**TABLES, "extra_orders": extras})
    )
    assert collect_sorted(
        unapplied_df, "flight_id", "meal_type_id", "applied", "lost", "reason"
    ) == [
        (1, 1, 5, 2, "several_top_ups"),
        (1, 2, 0, 1, "no_sola_line"),
        (1, 3, 0, 3, "line_not_used"),
        (3, 1, 0, 4, "no_line"),
    ]


def test_reports_early_delivery_for_flight_after_midnight(spark, tmp_path):
    misdated_df = audits.misdated_deliveries(spark, write_source(tmp_path, TABLES))
    assert collect_sorted(misdated_df, "ref", "meals", "early_meals", "late_meals") == [
        (REF, 23, 3, 0)
    ]


def test_billing_rounds_each_line_once(spark, tmp_path):
    order = make_stored_order(
        stored_line(
            11,
            qty="3",
            unit_sales_price="0.335",
            discount_per=50,
            unit_cost_price="0.1",
        ),
        stored_line(11, qty="-1", unit_sales_price="0.005"),
        # The discount is 0.00499999, which would end up as 0.01 if first rounded to six decimals.
        stored_line(11, qty="1", unit_sales_price="0.01", discount_per=49.9999),
        stored_line(11, qty="9", unit_sales_price="on request", unit_cost_price="7"),
    )
    pages = [(1, CUSTOMER, "u", page(order, make_stored_order(id=901)))]
    billing_df = planning.monthly_billing(
        spark, write_source(tmp_path, {"order_pages": pages})
    )
    expected_amounts = map(Decimal, ("1.01", "0.51", "0.50", "0.30"))
    assert list(to_multiset(billing_df)) == [
        (CUSTOMER, "2024-10", 2, 4, 1, *expected_amounts)
    ]


def test_pickup_curve_orders_bookings_by_id_not_timestamp(spark, tmp_path):
    tables = {
        "flights": [(1, 1, 1, DAY, CUSTOMER), (2, 1, 1, DAY, CUSTOMER)],
        "bookings": [
            (1, 1, datetime(2024, 10, 23)),
            (2, 1, datetime(2024, 10, 21, 23, 59)),
            (3, 1, datetime(2024, 10, 24, 23)),
            (4, 1, None),
        ],
        "booking_lines": [(1, 1, 1, 99), (2, 1, 1, 5), (3, 1, 1, 12), (4, 1, 1, 10)],
    }
    curve_df = planning.booking_pickup_curve(
        spark, write_source(tmp_path, tables), days=4
    )
    assert collect_sorted(
        curve_df, "days_before", "flight_count", "booked_flights", "known_share"
    ) == [
        (0, 2, 1, 1.2),
        (1, 2, 1, 0.5),
        (2, 2, 1, 0.5),
        (3, 2, 1, 0.5),
        (4, 2, 0, 0.0),
    ]


def test_anomaly_requires_minimum_history_ratio_and_difference(spark):
    history_by_flight = {
        "high": [10, 11, 12, 500, 24],
        "low": [20, 20, 20, 20, 9],
        "exactly double": [20, 20, 20, 20, 40],
        "small difference": [4, 4, 4, 4, 13],
        "short history": [10, 10, 10, 90],
        "": [10, 10, 10, 10, 90],
    }
    rows = [
        (CUSTOMER, flight_no, DAY + timedelta(weeks=week), meals)
        for flight_no, history in history_by_flight.items()
        for week, meals in enumerate(history)
    ]
    schema = "customer_id bigint, flight_no string, service_date date, quantity bigint"
    anomalies_df = detect_demand_anomalies(create_df(spark, schema, rows))
    assert collect_sorted(anomalies_df, "flight_no", "usual_meals", "direction") == [
        ("high", 11.5, "high"),
        ("low", 20.0, "low"),
    ]


def test_rate_limit_episode_ends_on_timeout_and_ignores_duplicates(spark, tmp_path):
    responses = [
        make_response(1, 429, retry_after=" 12 "),
        make_response(2, 429, retry_after="1.5"),
    ]
    responses += [
        responses[0],
        make_response(3, 200),
        *(make_response(response_id, 429) for response_id in range(4, 10)),
    ]
    source = write_source(
        tmp_path,
        {"responses": [*responses, make_response(10, None), make_response(11, 429)]},
    )

    columns = (
        "first_response_id",
        "attempts",
        "wait_seconds",
        "exhausted",
        "recovered",
    )
    assert collect_sorted(audits.rate_limit_episodes(spark, source), *columns) == [
        (1, 2, 13, False, True),
        (4, 6, 6, True, False),
        (11, 1, 1, False, False),
    ]
    unresolved_df = audits.unresolved_write_failures(spark, source)
    assert collect_sorted(
        unresolved_df, "failures", "last_status", "ever_succeeded"
    ) == [(8, 429, True)]


def test_classifies_pagination_as_complete_loop_or_gap(spark, tmp_path):
    def make_page(next_url: str | None) -> str:
        return page(make_stored_order(), next_url=next_url)

    listings = {
        1: [
            ("a", make_page("b")),
            ("b", None),
            ("b", make_page("")),
            ("z", make_page(None)),
        ],
        2: [
            ("a", make_page("b")),
            ("b", make_page("c")),
            ("c", make_page("b")),
            ("c", make_page(None)),
        ],
        3: [("a", make_page("b")), ("c", make_page(None))],
        4: [("a", "<html>"), ("b", make_page(None))],
    }
    pages = [
        (customer_id, *fetch)
        for customer_id, fetches in listings.items()
        for fetch in fetches
    ]
    source = write_source(
        tmp_path,
        {"order_pages": [(page_no, *row) for page_no, row in enumerate(pages)]},
    )
    chains_df = audits.order_listing_chains(spark, source)
    assert collect_sorted(chains_df, *chains_df.columns) == [
        (1, "complete", None, 2, 2, 1),
        (2, "loop", "b", 3, 3, 0),
        (3, "gap", "b", 1, 1, 1),
        (4, "gap", "a", 0, 0, 1),
    ]
