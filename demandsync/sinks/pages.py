"""Persist the orders parsed from stored pages, so each page is parsed only once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandsync.operators.narrowing import KeyFilter
from demandsync.schemas import REF_FIRST_KEY, LINE_JSON_SCHEMA, ORDER_LINES_JSON_SCHEMA
from demandsync.session import materialize
from demandsync.sinks.batches import SNAPSHOT_INTERVAL_BATCHES, CompactedLog
from demandsync.sources.pages import (
    parse_pages,
    scan_order_documents,
    repartition_pages,
)

_SCHEMA = (
    "page_no bigint, customer_id bigint, item_pos int, ref string, order_id bigint,"
    f" deleted boolean, delivery_date date, resource_id bigint, lines array<struct<{LINE_JSON_SCHEMA}>>,"
    " reason string, body string"
)


class ParsedPages:
    """One row per order on the pages processed so far, sorted by ref.

    A page without orders gets a placeholder row, with `reason` and raw `body` if it is unreadable.
    Pages are identified by `page_no` and assumed to be immutable.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        snapshot_every: int = SNAPSHOT_INTERVAL_BATCHES,
    ) -> None:
        self.log = CompactedLog(spark, path, _SCHEMA, REF_FIRST_KEY, snapshot_every)

    def add(self, batch_id: int, pages: DataFrame) -> DataFrame:
        """Parse new pages, append them to the log and return their rows."""
        parsed = parse_pages(repartition_pages(pages), ORDER_LINES_JSON_SCHEMA)
        return self.log.append(
            batch_id, scan_order_documents(parsed, keep_empty_pages=True)
        )

    def catch_up(self, pages: DataFrame) -> None:
        """Add any `pages` missing from the log, including late arrivals.

        Only the `page_no` column is scanned to find them.
        """
        batch_id = self.log.batches.next_batch_id()
        if batch_id > 0:
            new_keys = materialize(
                pages.select("page_no").join(self.log.read(), "page_no", "anti")
            )
            if new_keys.isEmpty():
                return
            pages = KeyFilter(new_keys).keep(pages)
        self.add(batch_id, pages)

    def orders(self, refs: list[str]) -> DataFrame:
        """Return all stored copies of the orders in `refs`, pushing the filter down to the scan."""
        return self.log.read().filter(F.col("ref").isin(refs))
