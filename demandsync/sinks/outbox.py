"""Outbox of requests for a sender to deliver to the caterer's order system."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandsync.schemas import ORDER_KEY, REQUESTS_SCHEMA
from demandsync.sinks.batches import KeyedTable

# Columns required to send a request.
REQUEST_COLUMNS = [*ORDER_KEY, "method", "order_id", "body"]


def request_digest() -> Column:
    """Return the SHA-256 digest of a request's method, order id and body."""
    return F.sha2(F.concat_ws(" ", "method", "order_id", "body"), 256)


class Outbox:
    """A log of requests and withdrawals, with at most one active request per order."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{REQUESTS_SCHEMA}, digest string, retry_of bigint"
        self._table = KeyedTable(
            spark, path, schema, ORDER_KEY, sort_by=["service_date"]
        )

    def publish(
        self,
        requests: DataFrame,
        batch_id: int | None = None,
        covered: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Write new or changed requests and any withdrawals as one batch.

        `covered` filters the active requests to those this run re-evaluated, and must retain every
        active request whose ref appears in `requests`. Covered requests that are no longer needed
        are withdrawn, and those active after the write are returned. `batch_id` defaults to the
        next available id. Publishing is idempotent: repeating it under any id adds no requests.
        """
        self._write(
            batch_id, lambda: _diff_requests(covered(self.standing()), requests)
        )
        return covered(self.standing())

    def retry(self, requests: DataFrame, batch_id: int | None = None) -> None:
        """Republish `requests` as one batch, even if identical requests are already active.

        `retry_of` identifies the failed response being retried. Each failure is retried once,
        and no requests are withdrawn.
        """
        retries = requests.withColumns(
            {"digest": request_digest(), "removed": F.lit(False)}
        )
        retry_key = [*ORDER_KEY, "digest", "retry_of"]
        self._write(
            batch_id, lambda: retries.join(self.standing(), retry_key, "left_anti")
        )

    def _write(
        self, batch_id: int | None, build_changes: Callable[[], DataFrame]
    ) -> None:
        change_log = self._table.changes
        last_id = change_log.last_batch_id()
        if batch_id is None:
            batch_id = last_id + 1
        if batch_id > last_id:
            self._table.merge(batch_id, build_changes())
        elif not change_log.has(batch_id):
            raise ValueError(f"batch {batch_id} would come before batch {last_id}")

    def standing(self, before: float = math.inf) -> DataFrame:
        """Return active (not replaced or withdrawn) requests, now or prior to batch `before`."""
        return self._table.read(before)

    def history(self) -> DataFrame:
        """Return all requests and withdrawals (`removed` tombstones), each with its `batch`."""
        return self._table.changes.read()


def _diff_requests(active: DataFrame, desired: DataFrame) -> DataFrame:
    """Diff desired against active requests by digest, to avoid reading the stored bodies."""
    active_digests = active.select(*ORDER_KEY, F.col("digest").alias("standing_digest"))
    joined = desired.withColumn("digest", request_digest()).join(
        active_digests, ORDER_KEY, "full"
    )
    # For an empty outbox the null check is constant-folded, so no body is built just to compare it.
    is_changed = F.col("standing_digest").isNull() | ~F.equal_null(
        "digest", "standing_digest"
    )
    metadata_columns = {
        "retry_of": F.lit(None).cast("bigint"),
        "removed": F.col("method").isNull(),
    }
    return joined.filter(is_changed).withColumns(metadata_columns)
