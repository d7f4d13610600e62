"""Registry of jobs by name, for the CLI and for schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from demandsync.plans import (
    audits,
    cycle,
    demand,
    forecasts,
    ingest,
    orders,
    planning,
    totals,
)
from demandsync.streaming import bookings, monitors, pages
from demandsync.streaming import orders as loops
from demandsync.streaming.job import StreamJob

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        cycle.daily_sync_cycle,
        ingest.booking_tables_load,
        ingest.booking_database_extract,
        ingest.catalog_products,
        ingest.existing_orders,
        ingest.existing_lines,
        ingest.existing_calendar_entries,
        ingest.unreadable_pages,
        ingest.response_errors,
        demand.current_booking_lines,
        demand.meal_demand,
        demand.meal_demand_horizon,
        demand.demand_rejects,
        demand.kitchen_report,
        demand.order_lines,
        demand.unmatched_products,
        demand.order_headers,
        demand.audit_export,
        totals.demand_incremental_merge,
        orders.existing_order_lookup,
        orders.order_line_diff,
        orders.order_actions,
        orders.create_payloads,
        orders.patch_payloads,
        orders.sync_orders,
        orders.sync_orders_strict,
        orders.retry_requests,
        orders.order_cancellations,
        orders.created_line_ids,
        orders.link_created_orders,
        orders.order_document_upsert,
        bookings.stream_meal_demand,
        bookings.stream_cutoff_orders,
        loops.stream_reconcile,
        loops.stream_sync_cycle,
        pages.stream_order_snapshot,
        pages.stream_create_readbacks,
        monitors.stream_current_bookings,
        monitors.stream_booking_activity,
        monitors.stream_write_health,
        audits.source_integrity,
        audits.catalog_coverage,
        audits.dropped_channel_lines,
        audits.lost_extras,
        audits.demand_waterfall,
        audits.crew_meal_gaps,
        audits.unsent_new_lines,
        audits.stale_order_lines,
        audits.prefix_match_conflicts,
        audits.held_orders,
        audits.unlinked_creates,
        audits.order_drift,
        audits.misdated_deliveries,
        audits.duplicate_orders,
        audits.calendar_link_audit,
        audits.order_listing_chains,
        audits.price_overrides,
        audits.unresolved_write_failures,
        audits.repeated_creates,
        audits.rate_limit_episodes,
        audits.outbox_delivery_lag,
        planning.kitchen_production_plan,
        planning.loading_schedule,
        planning.top_products_per_flight,
        planning.flight_demand_anomalies,
        planning.approx_quantity_quantiles,
        planning.approx_distinct_flights,
        planning.meal_type_families,
        planning.booking_history,
        planning.booking_version_changes,
        planning.order_line_history,
        planning.late_demand_changes,
        planning.booking_pickup_curve,
        planning.order_value_rollup,
        planning.monthly_billing,
        forecasts.forecast_final_meals,
        forecasts.late_change_risk,
        forecasts.forecast_daily_demand,
        forecasts.demand_seasonal_factors,
        forecasts.flight_mix_segments,
        forecasts.meal_bundles,
    )
}

# Jobs that can also run as long-running streaming queries.
STREAMS: dict[str, type[StreamJob]] = {
    stream.name: stream
    for stream in (
        bookings.MealDemand,
        bookings.CutoffOrders,
        loops.Reconcile,
        loops.SyncCycle,
        pages.OrderSnapshot,
        pages.CreateReadbacks,
        monitors.CurrentBookings,
        monitors.BookingActivity,
        monitors.WriteHealth,
    )
}
