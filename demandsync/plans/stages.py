"""Pipeline stages composed from operators and shared across jobs.

Stages are built lazily, and those with multiple consumers are materialized.
A job therefore computes only the stages it needs, and computes each only once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandsync.config import (
    DEFAULT_RULES,
    DEFAULT_SETTINGS,
    Horizon,
    MatchRules,
    OrderSettings,
)
from demandsync.operators import documents, readback, reconcile
from demandsync.operators.bookings import filter_to_horizon
from demandsync.operators.demand import compute_valid_demand
from demandsync.operators.headers import flag_ref_collisions, build_order_headers
from demandsync.operators.lines import (
    build_order_lines,
    dedup_products,
    match_products,
    sum_flight_product,
)
from demandsync.operators.narrowing import KeyFilter
from demandsync.operators.skew import PartitionLayout
from demandsync.schemas import (
    DAY_KEY,
    ORDER_KEY,
    ORDER_LINES_JSON_SCHEMA,
    PRODUCT_JSON_SCHEMA,
)
from demandsync.session import run_in_parallel, materialize, create_scratch_dir
from demandsync.sinks.tables import write_bucketed_table, write_table
from demandsync.sources.pages import (
    parse_pages,
    read_pages,
    scan_order_documents,
    scan_product_pages,
)
from demandsync.sources.tables import read_table, scan_booking_tables


def read_demand(
    spark: SparkSession,
    source: str,
    horizon: Horizon | None = None,
    days: PartitionLayout | None = None,
) -> DataFrame:
    """Return the valid demand within the horizon, or for all service dates if none is given."""
    tables = filter_to_horizon(scan_booking_tables(spark, source, horizon), horizon)
    return compute_valid_demand(tables, days)


def read_product_pages(spark: SparkSession, source: str) -> DataFrame:
    """Read and parse the product catalog pages."""
    return parse_pages(read_table(spark, source, "product_pages"), PRODUCT_JSON_SCHEMA)


def read_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Read the catalog, deduplicated to one row per product."""
    return dedup_products(scan_product_pages(read_product_pages(spark, source)))


def read_orders(spark: SparkSession, source: str, order_schema: str) -> DataFrame:
    """Read all existing orders, including duplicates, parsing only the fields in `order_schema`."""
    return scan_order_documents(
        parse_pages(read_pages(spark, source, "order_pages"), order_schema)
    )


def stage_table(rows: DataFrame, layout: PartitionLayout | None = None) -> DataFrame:
    """Stage a wide DataFrame as a Parquet table so that its consumers benefit from column pruning.

    The table lasts as long as the application, so use this for one-off batch runs, not streams.
    If `layout` is given, the table is bucketed to preserve that partitioning on read.
    """
    path = f"{create_scratch_dir(rows.sparkSession)}/rows"
    if layout:
        return write_bucketed_table(rows, path, layout.key, layout.tasks)
    return write_table(rows, path)


def stage_order_pages(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Parse a full page table once and stage its orders and unreadable pages for all consumers."""
    parsed_pages = parse_pages(
        read_pages(spark, source, table_name), ORDER_LINES_JSON_SCHEMA
    )
    return stage_table(scan_order_documents(parsed_pages, keep_empty_pages=True))


def build_product_totals(
    spark: SparkSession, source: str, demand: DataFrame
) -> DataFrame:
    """Aggregate demand by flight number and code, and join the matching catalog product, if any."""
    return match_products(sum_flight_product(demand), read_catalog(spark, source))


class DesiredOrders:
    """The desired orders derived from `demand`, which defaults to that of all service dates.

    If `refs` is given, only days matching one of its customer and ref pairs are included, even
    those that lose a ref collision.

    `days` is the partition layout of the default demand and its downstream stages. It is None if
    `demand` is passed explicitly or if any day is a hot key.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        demand: DataFrame | None = None,
        settings: OrderSettings = DEFAULT_SETTINGS,
        refs: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.source = source
        day_layout = PartitionLayout(DAY_KEY)
        self.demand = (
            read_demand(spark, source, days=day_layout) if demand is None else demand
        )
        self.days = day_layout if day_layout.tasks else None
        self.settings = settings
        self.refs = refs

    @cached_property
    def totals(self) -> DataFrame:
        """Demand per flight number and code, including rows with no matching product."""
        materialize_fn = (
            partial(stage_table, layout=self.days) if self.days else materialize
        )
        totals = materialize_fn(
            build_product_totals(self.spark, self.source, self.demand)
        )
        if self.refs is None:
            return totals
        matched_headers = build_order_headers(totals, self.settings).join(
            self.refs, ORDER_KEY, "left_semi"
        )
        return materialize_fn(
            KeyFilter(materialize(matched_headers.select(DAY_KEY))).keep(totals)
        )

    @cached_property
    def lines(self) -> DataFrame:
        """The desired order lines."""
        prices = read_table(self.spark, self.source, "prices")
        return build_order_lines(self.totals, prices, self.settings, self.days)

    @cached_property
    def headers(self) -> DataFrame:
        """One order header per day with lines, including days that lose a ref collision."""
        return flag_ref_collisions(build_order_headers(self.totals, self.settings))


class Reconciliation:
    """Compares desired orders with the caterer's existing orders and builds the sync requests.

    `headers` holds every desired order joined to its existing order, and `lookup` excludes those
    that lose a ref collision. `orders` holds all existing orders, including duplicates. `days`,
    if set, is the partition layout of `lines` and of the DataFrames that `keep_wide` materializes.
    """

    def __init__(
        self,
        headers: DataFrame,
        lines: DataFrame,
        orders: DataFrame,
        settings: OrderSettings = DEFAULT_SETTINGS,
        rules: MatchRules = DEFAULT_RULES,
        materialize_wide: Callable[[DataFrame], DataFrame] = materialize,
        days: PartitionLayout | None = None,
    ) -> None:
        self.lines = lines
        self.orders = orders
        self.settings = settings
        self.rules = rules
        self.keep_wide = materialize_wide
        self.days = days
        existing_orders = (
            reconcile.repartition_orders_by_ref(orders) if days else orders
        )
        self.headers = materialize_wide(
            reconcile.lookup_existing_order(
                headers, existing_orders, rules.prefer_active
            )
        )
        self.lookup = self.headers.filter(~F.col("ref_collision"))

    @classmethod
    def of(
        cls, desired: DesiredOrders, rules: MatchRules = DEFAULT_RULES
    ) -> Reconciliation:
        """Reconcile the desired orders against the order pages in the same source directory."""
        lines, orders = run_in_parallel(
            desired.spark,
            lambda: desired.lines,
            lambda: stage_order_pages(desired.spark, desired.source, "order_pages"),
        )
        materialize_wide = partial(stage_table, layout=desired.days)
        return cls(
            desired.headers,
            lines,
            orders,
            desired.settings,
            rules,
            materialize_wide,
            desired.days,
        )

    @cached_property
    def matched(self) -> DataFrame:
        """All desired lines, each with its `match` if its order is active."""
        terminator = (
            self.settings.flight_separator if self.rules.whole_flight_no else ""
        )
        return reconcile.match_existing_lines(
            self.lines, self.lookup, terminator, self.days
        )

    @cached_property
    def diff(self) -> DataFrame:
        """All desired lines, with change flags and the values carried over from existing lines."""
        return self.keep_wide(reconcile.diff_lines(self.matched))

    @cached_property
    def actions(self) -> DataFrame:
        """The action to take for each order in `lookup`."""
        materialize_fn = self.keep_wide if self.days else materialize
        return materialize_fn(reconcile.decide_order_action(self.lookup, self.diff))

    @cached_property
    def patches(self) -> DataFrame:
        """The PATCH requests."""
        orders = self.actions.filter(F.col("action") == reconcile.PATCH)
        include_new_lines = self.rules.include_new_lines
        return documents.patch_payload(
            orders, self.diff, self.settings, include_new_lines, self.days
        )

    @cached_property
    def requests(self) -> DataFrame:
        """The POST and PATCH requests. Creates reuse `diff`, where all their lines are new."""
        orders = reconcile.find_orders_to_create(self.lookup)
        lines = self.diff.filter("is_new")
        creates = documents.create_payload(orders, lines, self.settings, self.days)
        return creates.unionByName(self.patches)

    @cached_property
    def held(self) -> DataFrame:
        """The held orders: days that need a request but for which none is generated."""
        return reconcile.held_orders(self.headers, self.actions)


class ReadbackLinking:
    """Joins a reconciliation's creates to the orders read back after creation.

    `lines` holds their lines with the assigned IDs, and `unlinked` holds the creates that cannot
    be linked yet.
    """

    def __init__(self, reconciliation: Reconciliation, readbacks: DataFrame) -> None:
        self.readbacks = readbacks
        self.settings = reconciliation.settings
        creates = reconcile.find_orders_to_create(reconciliation.lookup)
        self.created = materialize(readback.lookup_created_order(creates, readbacks))
        self.lines = readback.backfill_line_ids(reconciliation.lines, self.created)
        self.unlinked = readback.find_unlinked_creates(self.created)

    @cached_property
    def requests(self) -> DataFrame:
        """The PATCH requests that attach calendar items."""
        return documents.link_payload(
            self.created, materialize(self.lines), self.settings
        )


def reconcile_all(
    spark: SparkSession,
    source: str,
    rules: MatchRules = DEFAULT_RULES,
    settings: OrderSettings = DEFAULT_SETTINGS,
) -> Reconciliation:
    """Reconcile the orders for all service dates."""
    return Reconciliation.of(DesiredOrders(spark, source, settings=settings), rules)


def link_all(
    spark: SparkSession,
    source: str,
    rules: MatchRules = DEFAULT_RULES,
    settings: OrderSettings = DEFAULT_SETTINGS,
) -> ReadbackLinking:
    """Link created orders to their readbacks for all service dates."""
    reconciliation, readbacks = run_in_parallel(
        spark,
        lambda: reconcile_all(spark, source, rules, settings),
        lambda: stage_order_pages(spark, source, "readback_pages"),
    )
    return ReadbackLinking(reconciliation, readbacks)
