"""Daily sync cycle: read the booking tables, write the kitchen report and publish to the outbox."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandsync.config import (
    DEFAULT_HORIZON,
    DEFAULT_RULES,
    DEFAULT_SETTINGS,
    Horizon,
    MatchRules,
    OrderSettings,
)
from demandsync.functions.dates import in_horizon
from demandsync.operators.bookings import join_booking_star, filter_to_horizon
from demandsync.operators.demand import (
    filter_rejected_demand,
    filter_valid_demand,
    kitchen_report,
    dedup_and_validate_demand,
    sort_demand,
)
from demandsync.operators.headers import distinct_refs, flag_ref_collisions
from demandsync.operators.lines import filter_unmatched_products
from demandsync.operators.reconcile import CREATE, PATCH, find_ref_collisions
from demandsync.plans import outputs
from demandsync.plans.outputs import quarantine_pages
from demandsync.plans.stages import (
    ReadbackLinking,
    Reconciliation,
    DesiredOrders,
    read_product_pages,
)
from demandsync.schemas import DAY_KEY
from demandsync.session import run_in_parallel, materialize, create_scratch_dir
from demandsync.sinks.outbox import Outbox
from demandsync.sinks.pages import ParsedPages
from demandsync.sinks.tables import overwrite_date_partitions, write_json_audit
from demandsync.sources.tables import read_table, scan_booking_tables


def daily_sync_cycle(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    horizon: Horizon = DEFAULT_HORIZON,
    rules: MatchRules = DEFAULT_RULES,
    settings: OrderSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run one full cycle for the horizon's flights, and return a summary per customer and day.

    The cycle writes the kitchen report, the audit files, all quarantined records, and the create,
    patch and link requests. It is idempotent: only the horizon's date partitions are overwritten,
    and requests already active in the outbox are not emitted again. A day whose ref collides with
    a later day's, in this cycle or any other, sends no requests and is reported as held.
    """
    cycle = _Cycle(spark, source, output or create_scratch_dir(spark), horizon)
    tables, order_pages, readback_pages = run_in_parallel(
        spark,
        lambda: filter_to_horizon(scan_booking_tables(spark, source, horizon), horizon),
        lambda: cycle.read_new_pages("order_pages"),
        lambda: cycle.read_new_pages("readback_pages"),
    )
    validated_demand = materialize(dedup_and_validate_demand(join_booking_star(tables)))
    desired = DesiredOrders(
        spark, source, filter_valid_demand(validated_demand), settings
    )
    _, refs = run_in_parallel(
        spark,
        lambda: cycle.report_demand(validated_demand),
        lambda: distinct_refs(desired.headers),
    )
    existing_orders = order_pages.orders(refs)
    reconciliation, collisions = run_in_parallel(
        spark,
        lambda: Reconciliation(
            desired.headers, desired.lines, existing_orders, settings, rules
        ),
        lambda: cycle.claim_refs(desired.headers, refs),
    )
    _, linking, _ = run_in_parallel(
        spark,
        lambda: cycle.send_orders(reconciliation, collisions),
        lambda: cycle.send_links(
            reconciliation, readback_pages.orders(refs), collisions
        ),
        lambda: cycle.report_lines(desired),
    )
    return _build_summary(tables.flights, desired.demand, reconciliation, linking)


class _RefCollisions(NamedTuple):
    """Headers and service dates of the days whose ref collides with a later day's."""

    headers: DataFrame
    dates: set[date]


@dataclass(frozen=True)
class _Cycle:
    """The steps of one cycle. Each writes only the horizon's date partitions of its tables."""

    spark: SparkSession
    source: str
    output: str
    horizon: Horizon

    def report_demand(self, validated_demand: DataFrame) -> None:
        """Write the outputs that depend only on bookings, starting with the kitchen report."""
        demand = filter_valid_demand(validated_demand)
        self._write(kitchen_report(demand), outputs.KITCHEN_REPORT)
        self._audit(sort_demand(demand), outputs.AUDIT_DEMAND)
        self._write(
            filter_rejected_demand(validated_demand),
            outputs.get_daily_table_path(outputs.REJECTED_DEMAND),
        )

    def report_lines(self, desired: DesiredOrders) -> None:
        """Write the order lines and unmatched products, and quarantine malformed product pages."""
        self._audit(desired.lines, outputs.AUDIT_LINES)
        self._write(
            filter_unmatched_products(desired.totals),
            outputs.get_daily_table_path(outputs.UNMATCHED_PRODUCTS),
        )
        quarantine_pages(
            self.output, "product_pages", read_product_pages(self.spark, self.source)
        )

    def read_new_pages(self, table: str) -> ParsedPages:
        """Incrementally parse pages not seen by earlier cycles, and quarantine malformed ones."""
        parsed = ParsedPages(
            self.spark, f"{self.output}/{outputs.PARSED_PAGES}/{table}"
        )
        parsed.catch_up(read_table(self.spark, self.source, table))
        quarantine_pages(self.output, table, parsed.log.read())
        return parsed

    def claim_refs(self, headers: DataFrame, refs: list[str]) -> _RefCollisions:
        """Record the horizon's refs, and return all days that collide with a later day on one.

        Days outside the horizon claim a ref through the headers recorded by their own cycle, or
        through an active outbox request.
        """
        recorded_headers = self._write(
            headers.drop("ref_collision"),
            outputs.get_daily_table_path(outputs.ORDER_HEADERS),
        )
        outbox_refs = (
            self._outbox(outputs.ORDER_OUTBOX).standing().select(*DAY_KEY, "ref")
        )
        ref_claims = (
            outbox_refs.filter(~in_horizon("service_date", self.horizon))
            .unionByName(recorded_headers, allowMissingColumns=True)
            .filter(F.col("ref").isin(refs))
            .groupBy(*DAY_KEY, "ref")
            .agg(*(F.max(name).alias(name) for name in ("line_count", "total_qty")))
        )
        colliding_headers = materialize(
            flag_ref_collisions(ref_claims).filter("ref_collision")
        )
        date_rows = colliding_headers.select("service_date").distinct().collect()
        return _RefCollisions(colliding_headers, {day for (day,) in date_rows})

    def send_orders(
        self, reconciliation: Reconciliation, collisions: _RefCollisions
    ) -> None:
        """Publish the create and patch requests, and report the held orders."""
        requests = reconciliation.requests
        blocked = reconciliation.held.join(collisions.headers, DAY_KEY, "left_anti")
        held_orders = blocked.unionByName(
            find_ref_collisions(collisions.headers), allowMissingColumns=True
        )
        run_in_parallel(
            self.spark,
            lambda: self._publish(requests, outputs.ORDER_OUTBOX, collisions),
            lambda: self._report_held(held_orders, collisions),
        )

    def send_links(
        self,
        reconciliation: Reconciliation,
        readbacks: DataFrame,
        collisions: _RefCollisions,
    ) -> ReadbackLinking:
        """Publish link requests for the creates that were read back, and report unlinked creates."""
        linking = ReadbackLinking(reconciliation, readbacks)
        run_in_parallel(
            self.spark,
            lambda: self._publish(linking.requests, outputs.LINK_OUTBOX, collisions),
            lambda: self._write(
                linking.unlinked, outputs.get_daily_table_path(outputs.UNLINKED_CREATES)
            ),
        )
        return linking

    def _publish(
        self, requests: DataFrame, queue: str, collisions: _RefCollisions
    ) -> None:
        """Publish `requests` to the outbox, excluding days with a ref collision.

        Active requests for those days are replaced or withdrawn, whichever cycle emitted them.
        """
        out_of_horizon_dates = collisions.dates.difference(self.horizon.dates)

        def filter_in_scope(active_requests: DataFrame) -> DataFrame:
            horizon_requests = active_requests.filter(
                in_horizon("service_date", self.horizon)
            )
            out_of_horizon_requests = active_requests.filter(
                F.col("service_date").isin(out_of_horizon_dates)
            )
            return horizon_requests.unionByName(
                out_of_horizon_requests.join(
                    collisions.headers, [*DAY_KEY, "ref"], "left_semi"
                )
            )

        if collisions.dates:
            requests = requests.join(collisions.headers, DAY_KEY, "left_anti")
        self._outbox(queue).publish(requests, covered=filter_in_scope)

    def _report_held(self, held_orders: DataFrame, collisions: _RefCollisions) -> None:
        """Write the held orders, upserting out-of-horizon collisions into their date partitions."""
        table = outputs.get_daily_table_path(outputs.HELD_ORDERS)
        stored = self._write(
            held_orders.filter(in_horizon("service_date", self.horizon)), table
        )
        if out_of_horizon_dates := collisions.dates.difference(self.horizon.dates):
            merged = stored.join(held_orders, DAY_KEY, "left_anti").unionByName(
                held_orders
            )
            out_of_horizon_orders = materialize(
                merged.filter(F.col("service_date").isin(out_of_horizon_dates))
            )
            overwrite_date_partitions(out_of_horizon_orders, f"{self.output}/{table}")

    def _outbox(self, queue: str) -> Outbox:
        return Outbox(self.spark, f"{self.output}/{queue}")

    def _write(self, df: DataFrame, table: str) -> DataFrame:
        return overwrite_date_partitions(
            df, f"{self.output}/{table}", self.horizon.dates
        )

    def _audit(self, df: DataFrame, table: str) -> None:
        write_json_audit(df, f"{self.output}/{table}", self.horizon.dates)


def _build_summary(
    flights: DataFrame,
    demand: DataFrame,
    reconciliation: Reconciliation,
    linking: ReadbackLinking,
) -> DataFrame:
    customer_days = (
        flights.select("customer_id", "flight_date").toDF(*DAY_KEY).distinct()
    )
    demand_totals = demand.groupBy(DAY_KEY).agg(
        F.count("*").alias("demand_rows"), F.sum("quantity").alias("meals")
    )
    changed_days = reconciliation.actions.filter(
        F.col("action").isin(CREATE, PATCH)
    ).select(DAY_KEY)
    linked_days = linking.created.filter(F.col("resource_id").isNotNull()).select(
        DAY_KEY
    )
    request_counts = (
        changed_days.union(linked_days)
        .groupBy(DAY_KEY)
        .agg(F.count("*").cast("int").alias("requests"))
    )
    outcome = (
        F.when(F.col("demand_rows") == 0, "no_demand")
        .when(F.col("line_count") == 0, "no_lines")
        .otherwise(F.coalesce("action", F.lit("ref_collision")))
    )
    count_columns = ["demand_rows", "meals", "line_count"]
    return (
        customer_days.join(demand_totals, DAY_KEY, "left")
        .join(
            reconciliation.headers.select(*DAY_KEY, "ref", "line_count"),
            DAY_KEY,
            "left",
        )
        .join(
            reconciliation.actions.select(*DAY_KEY, "action", "order_id"),
            DAY_KEY,
            "left",
        )
        .join(request_counts, DAY_KEY, "left")
        .fillna(0, [*count_columns, "requests"])
        .select(
            *DAY_KEY,
            *count_columns,
            outcome.alias("outcome"),
            "ref",
            "order_id",
            "requests",
        )
    )
