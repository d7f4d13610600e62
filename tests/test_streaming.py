"""Streaming results must match batch results regardless of arrival order, batch boundaries or restarts."""

from __future__ import annotations

import time
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from demandsync import Horizon, MatchRules
from demandsync.streaming.bookings import CutoffOrders
from demandsync.streaming.monitors import BookingActivity
from demandsync.streaming.orders import Reconcile, SyncCycle
from demandsync.streaming.pages import OrderSnapshot
from tests.support import (
    add_file,
    collect_sorted,
    page,
    write_source,
)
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

STREAMED_TABLES = {
    "stream_reconcile": ["bookings"],
    "stream_sync_cycle": SyncCycle.streamed,
    "stream_cutoff_orders": ["bookings"],
    "stream_meal_demand": ["bookings", "booking_lines"],
    "stream_current_bookings": ["bookings"],
    "stream_booking_activity": ["bookings"],
    "stream_order_snapshot": ["order_pages"],
    "stream_write_health": ["responses"],
    "stream_create_readbacks": ["responses", "readback_pages"],
}


def run_and_fail_before_commit(job) -> None:
    """Apply the next micro-batch, then fail before Spark commits it so that it is replayed on restart."""
    original_apply = job.apply

    def apply_and_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise RuntimeError("stopped on purpose")

    job.apply = apply_and_fail
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        job.drain()


def test_requests_are_emitted_once_and_track_ref_across_service_dates(spark, tmp_path):
    # Flight 6 has service date NEXT_DAY but departs on DAY, so the NEXT_DAY order can take DAY's ref.
    tables = {
        **TABLES,
        "flights": [*TABLES["flights"], (6, 1, 3, NEXT_DAY, CUSTOMER)],
        "bookings": [(11, 1, BOOKED_AT), (50, 5, BOOKED_AT)],
        "booking_lines": [*TABLES["booking_lines"], (51, 1, 1, 9), (60, 1, 1, 1)],
    }
    source = write_source(tmp_path / "in", tables)
    job = Reconcile(spark, source, str(tmp_path / "out"))
    job.drain()
    for bookings in ([(10, 1), (51, 5)], [(60, 6)], [(61, 6)]):
        add_file(source, "bookings", [(*booking, BOOKED_AT) for booking in bookings])
        job.drain()

    next_ref = "MealOrder_20241025"
    assert collect_sorted(
        job.outbox.history(), "batch", "ref", "service_date", "removed"
    ) == [
        (0, REF, DAY, False),
        (0, next_ref, NEXT_DAY, False),
        (2, REF, NEXT_DAY, False),
        (2, next_ref, None, True),
        (3, REF, DAY, False),
        (3, next_ref, NEXT_DAY, False),
    ]


def test_date_entering_horizon_triggers_order_without_new_booking(spark, tmp_path):
    source = write_source(tmp_path / "in", TABLES)
    today = date(2024, 10, 20)

    def make_job() -> Reconcile:
        return Reconcile(
            spark, source, str(tmp_path / "out"), horizon=lambda: Horizon(today)
        )

    run_and_fail_before_commit(make_job())
    today = date(2024, 10, 21)
    query = make_job().start("1 second")
    deadline = time.monotonic() + 300
    try:
        while not any(progress.batchId == 1 for progress in query.recentProgress):
            assert not query.awaitTermination(1) and time.monotonic() < deadline
    finally:
        query.stop()
    assert collect_sorted(make_job().outbox.history(), "batch", "service_date") == [
        (0, DAY),
        (1, NEXT_DAY),
    ]


def test_orders_are_backfilled_for_dates_missed_during_downtime(spark, tmp_path):
    source = write_source(tmp_path / "in", TABLES)

    def drain_as_of(today: date) -> list[tuple]:
        job = SyncCycle(
            spark, source, str(tmp_path / "out"), horizon=lambda: Horizon(today)
        )
        return collect_sorted(job.drain(), "service_date", "kind")

    assert drain_as_of(date(2024, 10, 19)) == []
    assert drain_as_of(date(2024, 10, 21)) == [(DAY, "create"), (NEXT_DAY, "create")]
    add_file(
        source, "readback_pages", [(1, CUSTOMER, BOOKED_AT, page(make_stored_order()))]
    )
    assert drain_as_of(date(2024, 10, 22)) == [
        (DAY, "create"),
        (DAY, "link"),
        (NEXT_DAY, "create"),
    ]


def test_sync_cycle_processes_each_input_without_new_booking(spark, tmp_path):
    source = write_source(tmp_path / "in", TABLES | {"flights": TABLES["flights"][:4]})
    job = SyncCycle(
        spark, source, str(tmp_path / "out"), rules=MatchRules(whole_flight_no=True)
    )
    created_page = page(make_stored_order(*map(stored_line, STORED_LINES)))

    def ingest(table: str, *rows: tuple) -> list[str]:
        add_file(source, table, rows)
        return [kind for (kind,) in collect_sorted(job.drain(), "kind")]

    assert ingest("readback_pages", (1, CUSTOMER, BOOKED_AT, created_page)) == [
        "create",
        "link",
    ]
    assert (
        ingest("order_pages", (5, CUSTOMER, "u", created_page), (6, CUSTOMER, "u", ""))
        == []
    )
    assert ingest("extra_orders", (2, 1, 3)) == ["patch"]
    assert ingest("booking_lines", (20, 1, 3, 4)) == ["patch"]
    edited_page = page(make_stored_order(delivery_date="soon"))
    assert ingest("order_pages", (4, CUSTOMER, "u", edited_page)) == ["blocked"]

    expected_history = [(0, "POST"), (1, None), (2, "PATCH"), (3, "PATCH"), (4, None)]
    assert collect_sorted(job.outbox.history(), "batch", "method") == expected_history
    assert collect_sorted(job.link_outbox.history(), "batch", "removed") == [
        (0, False),
        (1, True),
    ]
    assert collect_sorted(job.held.read(), "ref", "reason") == [
        (REF, "bad_delivery_date")
    ]
    assert collect_sorted(job.quarantine.read(), "source", "page_no") == [
        ("order_pages", 6)
    ]


def test_late_bookings_are_quarantined_once_with_reason(spark, tmp_path):
    cutoff = BOOKED_AT.replace(day=21)
    source = write_source(tmp_path / "in", TABLES)
    add_file(source, "bookings", [(90, 1, cutoff), (91, 1, None), (92, 99, BOOKED_AT)])

    def make_job() -> CutoffOrders:
        return CutoffOrders(spark, source, str(tmp_path / "out"))

    run_and_fail_before_commit(make_job())
    assert make_job().drain().count() == 5
    assert collect_sorted(make_job().set_aside.read(), "booking_id", "reason") == [
        (90, "too_late"),
        (91, "no_time"),
        (92, "no_dated_flight"),
    ]


def test_very_late_booking_rewrites_only_its_report_window(spark, tmp_path):
    later_booked_at = BOOKED_AT.replace(year=2026)
    source = write_source(
        tmp_path / "in", {"bookings": [(1, 1, BOOKED_AT), (2, 1, later_booked_at)]}
    )
    job = BookingActivity(spark, source, str(tmp_path / "out"))
    job.drain()
    add_file(source, "bookings", [(3, 1, BOOKED_AT), (4, 2, BOOKED_AT)])
    assert all("/report/" in file for file in job.drain().inputFiles())
    columns = ("batch", "window_start", "booking_count", "flight_count")
    assert collect_sorted(job.report.changes.read(), *columns) == [
        (0, BOOKED_AT, 1, 1),
        (0, later_booked_at, 1, 1),
        (1, BOOKED_AT, 3, 2),
    ]


def test_stale_version_does_not_restore_deleted_order(spark, tmp_path):
    deletion = (5, CUSTOMER, "u", page(make_stored_order(deleted=True)))
    source = write_source(tmp_path / "in", {"order_pages": [deletion]})
    job = OrderSnapshot(spark, source, str(tmp_path / "out"), files_per_batch=1)
    query = job.start("100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()

    add_file(
        source,
        "order_pages",
        [(4, CUSTOMER, "u", page(make_stored_order(), make_stored_order(id=1)))],
    )
    add_file(source, "order_pages", [(6, CUSTOMER, "u", "")])
    assert collect_sorted(job.drain(), "order_id") == [(1,)]
    assert job.orders.changes.batch_ids() == [0, 1, 2]
    assert collect_sorted(job.quarantine.read(), "page_no", "reason") == [(6, "empty")]


def test_resume_fails_when_tables_exist_without_checkpoint(
    spark, empty_source, tmp_path
):
    (tmp_path / OrderSnapshot.name / "orders").mkdir(parents=True)
    with pytest.raises(RuntimeError, match="no checkpoint"):
        OrderSnapshot(spark, empty_source, str(tmp_path)).drain()
