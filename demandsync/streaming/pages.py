"""Streaming jobs over pages fetched from the caterer: live orders and read-backs of creates."""

from __future__ import annotations

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandsync.config import CYCLE_MINUTES
from demandsync.functions.status import is_success
from demandsync.operators.narrowing import KeyFilter
from demandsync.operators.readback import match_creates_to_readbacks
from demandsync.operators.reconcile import get_latest_orders
from demandsync.schemas import (
    AMOUNT_SUM_TYPE,
    REF_FIRST_KEY,
    ORDER_KEY,
    ORDER_HEADER_JSON_SCHEMA,
    ORDER_LINES_JSON_SCHEMA,
    UNREADABLE_PAGES_SCHEMA,
)
from demandsync.session import run_in_parallel, materialize
from demandsync.sinks.batches import BatchLog, CompactedLog, KeyedTable
from demandsync.sources.pages import (
    find_unreadable,
    parse_pages,
    scan_order_documents,
    repartition_pages,
    stored_quantity,
)
from demandsync.sources.responses import deduplicate_responses
from demandsync.streaming.job import StreamJob

_CREATE_RESPONSE_SCHEMA = (
    "response_id bigint, customer_id bigint, ref string, received_at timestamp_ntz"
)


class PageJob(StreamJob):
    """A job that reads stored pages and quarantines unreadable ones instead of failing."""

    @cached_property
    def quarantine(self) -> BatchLog:
        return self._log("unreadable_pages", UNREADABLE_PAGES_SCHEMA)


class OrderSnapshot(PageJob):
    """Maintains the latest fetched version of each order.

    Deleted orders are kept as tombstones so that an older version cannot restore them.
    """

    name = "stream_order_snapshot"

    @cached_property
    def orders(self) -> KeyedTable:
        schema = (
            "customer_id bigint, order_id bigint, page_no bigint, ref string, delivery_date date,"
            f" line_count int, total_qty {AMOUNT_SUM_TYPE}, item_pos int, deleted boolean"
        )
        return self._table("orders", schema, ["customer_id", "order_id"])

    def arrivals(self) -> DataFrame:
        return self._stream("order_pages")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        parsed = materialize(
            parse_pages(repartition_pages(batch), ORDER_LINES_JSON_SCHEMA)
        )
        self.quarantine.append(batch_id, find_unreadable("order_pages", parsed))
        versions = scan_order_documents(parsed).withColumn(
            "total_qty", stored_quantity()
        )
        incoming = materialize(get_latest_orders(versions.select(self.orders.columns)))
        existing = KeyFilter(incoming.select(self.orders.key)).keep(
            self.orders.read(before=batch_id)
        )
        self.orders.upsert(batch_id, get_latest_orders(existing.unionByName(incoming)))

    def result(self) -> DataFrame:
        return self.orders.read().filter(~F.col("deleted")).drop("item_pos", "deleted")


class CreateReadbacks(PageJob):
    """Matches each successful create to its read-back, regardless of arrival order.

    Both sides are logged. Each batch rematches the creates of every ref with new data, so a
    create marked 'missing' is corrected when its read-back arrives.
    """

    name = "stream_create_readbacks"

    @cached_property
    def creates(self) -> CompactedLog:
        return self._history("creates", _CREATE_RESPONSE_SCHEMA, REF_FIRST_KEY)

    @cached_property
    def readbacks(self) -> CompactedLog:
        schema = (
            "customer_id bigint, ref string, page_no bigint, item_pos int,"
            " fetched_at timestamp_ntz, order_id bigint, resource_id bigint"
        )
        return self._history("readbacks", schema, REF_FIRST_KEY)

    @cached_property
    def pairs(self) -> KeyedTable:
        schema = f"{_CREATE_RESPONSE_SCHEMA}, order_id bigint, delay_seconds bigint, state string"
        return self._table("pairs", schema, ["response_id"])

    def arrivals(self) -> DataFrame:
        responses = self._stream("responses").filter(
            (F.col("method") == "POST") & is_success()
        )
        creates = responses.select(self.creates.columns)
        return creates.unionByName(
            self._stream("readback_pages"), allowMissingColumns=True
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_page = F.col("page_no").isNotNull()
        pages = batch.filter(is_page).select(
            "page_no", "customer_id", "fetched_at", "body"
        )
        parsed = materialize(parse_pages(pages, ORDER_HEADER_JSON_SCHEMA))
        new_creates, new_readbacks, _ = run_in_parallel(
            self.spark,
            lambda: self.creates.append(batch_id, batch.filter(~is_page)),
            lambda: self.readbacks.append(batch_id, scan_order_documents(parsed)),
            lambda: self.quarantine.append(
                batch_id, find_unreadable("readback_pages", parsed)
            ),
        )
        affected_refs = new_creates.select(ORDER_KEY).union(
            new_readbacks.select(ORDER_KEY)
        )
        ref_filter = KeyFilter(materialize(affected_refs.distinct()))
        pairs = match_creates_to_readbacks(
            deduplicate_responses(ref_filter.keep(self.creates.read())),
            ref_filter.keep(self.readbacks.read()),
            timedelta(minutes=CYCLE_MINUTES),
        )
        self.pairs.upsert(batch_id, pairs)

    def result(self) -> DataFrame:
        return self.pairs.read()


def stream_order_snapshot(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Maintain a local snapshot of the caterer's live orders from a stream of fetched pages."""
    return OrderSnapshot(spark, source, output).drain()


def stream_create_readbacks(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Match successful creates to read-backs to find those with no read-back within one cycle."""
    return CreateReadbacks(spark, source, output).drain()
