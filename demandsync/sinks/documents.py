"""Keyed table that stores the latest known document for each order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandsync.schemas import ORDER_KEY
from demandsync.sinks.batches import KeyedTable
from demandsync.sinks.outbox import request_digest

_SCHEMA = (
    "customer_id bigint, ref string, origin string, order_id bigint, line_count int,"
    " sent_body string, digest string"
)


class OrderDocuments:
    """One row per customer and ref. `origin` records whether a request inserted or replaced it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, _SCHEMA, ORDER_KEY)

    def start(self, orders: DataFrame) -> None:
        """Initialize the table from stored orders. No-op if the table already exists."""
        if not self._table.exists():
            null_string = F.lit(None).cast("string")
            defaults = {
                "origin": F.lit("kept"),
                "sent_body": null_string,
                "digest": null_string,
            }
            self._table.upsert(0, orders.withColumns(defaults))

    def merge(self, requests: DataFrame) -> None:
        """Upsert requests in a single batch: POSTs insert documents and PATCHes replace them.

        Documents whose digest matches the stored digest are skipped.
        """
        origin = F.when(F.col("method") == "POST", "inserted").otherwise("replaced")
        updates = requests.withColumns(
            {"origin": origin, "sent_body": F.col("body"), "digest": request_digest()}
        )
        stored = (
            self._table.read()
            .select(*ORDER_KEY, F.col("digest").alias("stored_digest"))
            .dropna()
        )
        if not stored.isEmpty():
            # Using the digest as a join key would compute every body twice.
            updates = updates.join(stored, ORDER_KEY, "left").filter(
                ~F.equal_null("digest", "stored_digest")
            )
        self._table.upsert(self._table.changes.next_batch_id(), updates)

    def read(self) -> DataFrame:
        """Return the stored documents without the digest column."""
        return self._table.read().drop("digest")
