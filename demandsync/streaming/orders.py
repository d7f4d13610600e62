"""Long-running streaming jobs that keep the outbox in sync with incoming data.

Each micro-batch stores the desired orders for the affected days. It reconciles only the previous
and current refs of those days, plus the refs listed in its pages.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, replace
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandsync.config import (
    DEFAULT_RULES,
    DEFAULT_SETTINGS,
    Horizon,
    MatchRules,
    OrderSettings,
)
from demandsync.functions.dates import in_horizon
from demandsync.functions.json_text import build_struct
from demandsync.operators.bookings import filter_service_date
from demandsync.operators.demand import compute_valid_demand
from demandsync.operators.headers import (
    distinct_refs,
    flag_ref_collisions,
    is_meal_order,
    build_order_headers,
)
from demandsync.operators.increments import (
    filter_versions_with_new_lines,
    filter_to_days,
    find_affected_days,
)
from demandsync.operators.narrowing import KeyFilter
from demandsync.operators.reconcile import BLOCKED, CREATE, PATCH
from demandsync.operators.skew import PartitionLayout
from demandsync.plans.stages import (
    ReadbackLinking,
    Reconciliation,
    DesiredOrders,
    read_product_pages,
)
from demandsync.schemas import (
    DAY_KEY,
    HELD_ORDERS_SCHEMA,
    ORDER_KEY,
    ORDER_HEADERS_SCHEMA,
    ORDER_LINES_SCHEMA,
    TABLE_SCHEMAS,
)
from demandsync.session import run_in_parallel, materialize
from demandsync.sinks.batches import CompactedLog, KeyedTable
from demandsync.sinks.outbox import REQUEST_COLUMNS, Outbox
from demandsync.sinks.pages import ParsedPages
from demandsync.sources.pages import find_unreadable
from demandsync.sources.tables import BookingTables, read_table, stream_tables
from demandsync.streaming.bookings import BookingJob
from demandsync.streaming.pages import PageJob


class Reconcile(BookingJob):
    """Streams bookings so that, after each batch, the outbox matches a full reconciliation.

    Orders cover only service dates within `horizon`, or all dates if it is None. If `horizon` is
    callable, the job runs a batch on every trigger, even without input, and re-evaluates it. Orders
    are then generated for dates that entered the horizon, including any missed during downtime.
    """

    name = "stream_reconcile"

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str | None = None,
        files_per_batch: int | None = None,
        horizon: Horizon | Callable[[], Horizon] | None = None,
        rules: MatchRules = DEFAULT_RULES,
        settings: OrderSettings = DEFAULT_SETTINGS,
    ) -> None:
        super().__init__(spark, source, output, files_per_batch)
        self.horizon = horizon
        self.rules = rules
        self.settings = settings
        self.horizons = self._log("horizons", "as_of date, lead_days int, days int")
        self.headers = self._day_table("order_headers", ORDER_HEADERS_SCHEMA)
        self.lines = self._day_table("order_lines", ORDER_LINES_SCHEMA)
        self.order_pages = self._parsed_pages("order_pages")
        self.outbox = Outbox(spark, f"{self.folder}/outbox")

    def arrivals(self) -> DataFrame:
        return self._with_ticks(super().arrivals())

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        (updated_bookings, tables), _ = run_in_parallel(
            self.spark,
            lambda: self._advance(batch, batch_id),
            lambda: self.order_pages.catch_up(
                read_table(self.spark, self.source, "order_pages")
            ),
        )
        refs = self._store_wanted_orders(tables, updated_bookings, batch_id)
        if refs.isEmpty():
            return
        ref_filter = KeyFilter(refs)
        self.outbox.publish(
            self._reconcile(ref_filter).requests, batch_id, covered=ref_filter.keep
        )

    def result(self) -> DataFrame:
        return self.outbox.standing().select(REQUEST_COLUMNS)

    def _parsed_pages(self, name: str) -> ParsedPages:
        return ParsedPages(self.spark, f"{self.folder}/{name}", self.snapshot_every)

    def _with_ticks(self, stream: DataFrame) -> DataFrame:
        """Add a heartbeat row for a rolling horizon, as file streams only trigger on new files."""
        if not callable(self.horizon):
            return stream
        rate_reader = self.spark.readStream.format("rate-micro-batch")
        heartbeats = rate_reader.load(rowsPerBatch=1, numPartitions=1)
        return stream.unionByName(heartbeats.select(), allowMissingColumns=True)

    def _horizons(self, batch_id: int) -> tuple[Horizon | None, Horizon | None]:
        """Return the previous batch's horizon and the current one, extended to cover any gap.

        Each batch's horizon is logged, so that a replay on the next day still uses the same one.
        """
        if self.horizon is None:
            return None, None
        requested = self.horizon() if callable(self.horizon) else self.horizon
        entry = self.spark.range(1).select(
            F.inline(F.array(build_struct(**asdict(requested))))
        )
        self.horizons.append(batch_id, entry)
        logged = self.horizons.read(
            self.horizons.batch_ids(after=batch_id - 2)
        ).orderBy("batch")
        *previous, horizon = (Horizon(*row) for row in logged.drop("batch").collect())
        return (
            (previous[0], horizon.following(previous[0]))
            if previous
            else (None, horizon)
        )

    def _store_wanted_orders(
        self, tables: BookingTables, changes: DataFrame, batch_id: int
    ) -> DataFrame:
        """Recompute desired orders for horizon days that are new or have a flight in `changes`.

        Returns the previous and current refs of those days.
        """
        previous, horizon = self._horizons(batch_id)
        flights = filter_service_date(tables.flights, horizon)
        if horizon:
            new_in_horizon = (
                flights.filter(~in_horizon("flight_date", previous))
                if previous
                else flights
            )
            changes = changes.unionByName(new_in_horizon, allowMissingColumns=True)
        affected_days = find_affected_days(flights, changes)
        if affected_days.isEmpty():
            return self.headers.changes.read([]).select(ORDER_KEY)

        demand = compute_valid_demand(
            filter_to_days(tables, affected_days), days=PartitionLayout(DAY_KEY)
        )
        desired = DesiredOrders(self.spark, self.source, demand, self.settings)
        headers = build_order_headers(desired.totals, self.settings)
        current_headers, _, previous_headers = run_in_parallel(
            self.spark,
            lambda: self.headers.replace(batch_id, affected_days, headers),
            lambda: self.lines.replace(batch_id, affected_days, desired.lines),
            lambda: KeyFilter(affected_days).keep(self.headers.read(before=batch_id)),
        )
        return materialize(
            current_headers.unionByName(previous_headers).select(ORDER_KEY).distinct()
        )

    def _reconcile(self, ref_filter: KeyFilter) -> Reconciliation:
        """Reconcile the given refs. An unchanged day can claim a ref released by another day."""
        headers = ref_filter.keep(self.headers.read())
        lines, orders = run_in_parallel(
            self.spark,
            lambda: KeyFilter(headers.select(DAY_KEY)).prefilter(self.lines.read()),
            lambda: _prefilter_orders_by_refs(ref_filter, self.order_pages),
        )
        flagged_headers = flag_ref_collisions(headers)
        return Reconciliation(flagged_headers, lines, orders, self.settings, self.rules)


def _prefilter_orders_by_refs(ref_filter: KeyFilter, pages: ParsedPages) -> DataFrame:
    return ref_filter.prefilter(pages.orders(distinct_refs(ref_filter.keys)))


class SyncCycle(Reconcile, PageJob):
    """Streams bookings, booking lines, extra orders, stored orders and read-backs, in any order.

    Besides `outbox`, it maintains `link_outbox`, the `held` days and a `quarantine` of unreadable
    pages. Once a day leaves the horizon, pages can still resolve its pending request, but never
    create a new one.
    """

    name = "stream_sync_cycle"
    streamed = (
        "bookings",
        "booking_lines",
        "extra_orders",
        "order_pages",
        "readback_pages",
    )

    @cached_property
    def booking_lines(self) -> CompactedLog:
        return self._history(
            "booking_lines", TABLE_SCHEMAS["booking_lines"], ["booking_id"]
        )

    @cached_property
    def extra_orders(self) -> CompactedLog:
        return self._history(
            "extra_orders", TABLE_SCHEMAS["extra_orders"], ["flight_id"]
        )

    @cached_property
    def readback_pages(self) -> ParsedPages:
        return self._parsed_pages("readback_pages")

    @cached_property
    def link_outbox(self) -> Outbox:
        return Outbox(self.spark, f"{self.folder}/link_outbox")

    @cached_property
    def held(self) -> KeyedTable:
        return self._table(
            "held_orders", HELD_ORDERS_SCHEMA, ORDER_KEY, sort_by=["service_date"]
        )

    def arrivals(self) -> DataFrame:
        streams = stream_tables(
            self.spark, self.source, self.streamed, self.files_per_batch
        )
        return self._with_ticks(_union_by_name(*streams))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # The batch is scanned once per table. Caching it would pack whole pages into buffers of
        # 10,000 rows each, which cannot be split or spilled.
        tables, changed_flights, page_refs = self._store_arrivals(batch, batch_id)
        recomputed_refs = self._store_wanted_orders(tables, changed_flights, batch_id)
        refs = materialize(
            recomputed_refs.union(self._still_open(page_refs, batch_id)).distinct()
        )
        if refs.isEmpty():
            return

        ref_filter = KeyFilter(refs)
        reconciliation = self._reconcile(ref_filter)

        def publish_orders() -> None:
            self.outbox.publish(
                reconciliation.requests, batch_id, covered=ref_filter.keep
            )
            self.held.replace(
                batch_id,
                ref_filter.keep(self.held.read(before=batch_id)),
                reconciliation.held,
            )

        def publish_links() -> None:
            linking = ReadbackLinking(
                reconciliation,
                _prefilter_orders_by_refs(ref_filter, self.readback_pages),
            )
            self.link_outbox.publish(
                linking.requests, batch_id, covered=ref_filter.keep
            )

        run_in_parallel(self.spark, publish_orders, publish_links)

    def result(self) -> DataFrame:
        order_kind = F.when(F.col("method") == "POST", CREATE).otherwise(PATCH)
        held_kind = F.when(
            F.col("reason") == "ref_collision", F.col("reason")
        ).otherwise(BLOCKED)
        return _union_by_name(
            self.outbox.standing().withColumn("kind", order_kind),
            self.link_outbox.standing().withColumn("kind", F.lit("link")),
            self.held.read().withColumn("kind", held_kind),
        ).select(*DAY_KEY, "kind", "ref", "method", "order_id", "body")

    def _store_arrivals(
        self, batch: DataFrame, batch_id: int
    ) -> tuple[BookingTables, DataFrame, DataFrame]:
        """Store the batch and return the updated tables, changed flights and refs in its pages."""
        bookings, lines, extras, order_pages, readback_pages = (
            batch.filter(F.col("table") == name) for name in self.streamed
        )
        (updated_bookings, tables), new_lines, new_extras, orders, readbacks = (
            run_in_parallel(
                self.spark,
                lambda: self._advance(bookings, batch_id),
                lambda: self.booking_lines.append(batch_id, lines),
                lambda: self.extra_orders.append(batch_id, extras),
                lambda: self.order_pages.add(batch_id, order_pages),
                lambda: self.readback_pages.add(batch_id, readback_pages),
            )
        )
        pages = {"order_pages": orders, "readback_pages": readbacks}
        if batch_id == 0:
            pages["product_pages"] = read_product_pages(self.spark, self.source)
        self.quarantine.append(
            batch_id, _union_by_name(*map(find_unreadable, pages, pages.values()))
        )

        tables = replace(
            tables,
            booking_lines=self.booking_lines.read(),
            extra_orders=self.extra_orders.read(),
        )
        changes = _union_by_name(
            updated_bookings,
            filter_versions_with_new_lines(tables.bookings, new_lines),
            new_extras,
        )
        meal_orders = orders.union(readbacks).filter(is_meal_order(self.settings))
        return (
            tables,
            materialize(changes.select("flight_id")),
            meal_orders.select(ORDER_KEY),
        )

    def _still_open(self, refs: DataFrame, batch_id: int) -> DataFrame:
        """Filter `refs` to those with a desired order in the horizon or a pending request."""
        _, horizon = self._horizons(batch_id)
        if horizon is None:
            return refs
        desired = self.headers.read().filter(in_horizon("service_date", horizon))
        return refs.join(
            _union_by_name(desired, self.outbox.standing(before=batch_id)),
            ORDER_KEY,
            "left_semi",
        )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def stream_reconcile(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    horizon: Horizon | None = None,
    rules: MatchRules = DEFAULT_RULES,
    settings: OrderSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Keep orders in sync with incoming bookings, emitting a request only when it has changed.

    The CLI and `Reconcile(...).start()` run continuously, triggering a batch every 15 minutes.
    This function stops once all available input has been processed.
    """
    return Reconcile(
        spark, source, output, horizon=horizon, rules=rules, settings=settings
    ).drain()


def stream_sync_cycle(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    horizon: Horizon | None = None,
    rules: MatchRules = DEFAULT_RULES,
    settings: OrderSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the full sync cycle: create, patch and link orders whenever any input changes.

    A late-arriving line, an extra order or an edit by the caterer's staff takes effect without a
    new booking. The CLI and `SyncCycle(...).start()` run continuously, triggering a batch every
    15 minutes. This function stops once all available input has been processed.
    """
    return SyncCycle(
        spark, source, output, horizon=horizon, rules=rules, settings=settings
    ).drain()
