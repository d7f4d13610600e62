"""Parquet tables written in numbered batches, for jobs that must be safe to restart.

Each batch is a `batch=<id>` directory. It is committed once Spark writes its `_SUCCESS` marker and
is immutable from then on. Readers therefore never see a partial batch, and replaying a batch after
a restart is idempotent. Each table must have only one writer at a time.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandsync import filesystem
from demandsync.sinks.tables import PARQUET_CODEC

_log = logging.getLogger(__name__)

NO_BATCH = -1
# One snapshot per day, assuming a batch every 15 minutes.
SNAPSHOT_INTERVAL_BATCHES = 96
_BATCH_DIR_PREFIX = "batch="
_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class BatchLog:
    """An append-only table."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(f"{schema}, batch bigint")
        self.columns = self.schema.names[:-1]

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{_BATCH_DIR_PREFIX}{batch_id}"

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return filesystem.exists(self.spark, f"{self._folder(batch_id)}/_SUCCESS")

    def _started(self, after: int, before: float) -> list[int]:
        names = filesystem.list_directory(self.spark, self.path)
        ids = (
            int(name.removeprefix(_BATCH_DIR_PREFIX))
            for name in names
            if name.startswith(_BATCH_DIR_PREFIX)
        )
        return sorted(batch_id for batch_id in ids if after < batch_id < before)

    def batch_ids(self, after: int = NO_BATCH, before: float = math.inf) -> list[int]:
        """Return committed batch ids strictly between `after` and `before`, in ascending order."""
        return list(filter(self.has, self._started(after, before)))

    def last_batch_id(self, before: float = math.inf) -> int:
        """Return the latest committed batch id below `before`, or `NO_BATCH` if there is none."""
        return next(
            filter(self.has, reversed(self._started(NO_BATCH, before))), NO_BATCH
        )

    def next_batch_id(self) -> int:
        """Return the id following the latest committed batch."""
        return self.last_batch_id() + 1

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write the batch unless it is already committed, and return the stored rows."""
        batch_dir = self._folder(batch_id)
        if self.has(batch_id):
            _log.info("kept %s, which was complete already", batch_dir)
        else:
            writer = df.select(self.columns).write.option(_SUCCESS_MARKER_CONF, "true")
            writer.mode("overwrite").parquet(batch_dir, compression=PARQUET_CODEC)
            _log.info("wrote %s", batch_dir)
        return self.read([batch_id])

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (default: all committed), including the `batch` column."""
        ids = self.batch_ids() if batch_ids is None else batch_ids
        if not ids:
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self.spark.range(1).select(*null_columns).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, ids))


class CompactedLog:
    """An append-only table read from one sorted snapshot plus a bounded number of later batches.

    Every `snapshot_every` batches, all rows are compacted into a snapshot sorted by `sort_by`, so
    range scans on those columns read few files. Rows are never dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        sort_by: Sequence[str],
        snapshot_every: int = SNAPSHOT_INTERVAL_BATCHES,
    ) -> None:
        self.sort_by = list(sort_by)
        self.snapshot_every = snapshot_every
        self.batches = BatchLog(spark, path, schema)
        self.snapshots = BatchLog(spark, f"{path}_snapshots", schema)
        self.columns = self.batches.columns

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write the batch unless it is already committed, and return the stored rows."""
        stored_rows = self.batches.append(
            batch_id, df.sortWithinPartitions(self.sort_by)
        )
        if (
            len(self.batches.batch_ids(after=self.snapshots.last_batch_id()))
            >= self.snapshot_every
        ):
            self.snapshots.append(batch_id, self.read().orderBy(self.sort_by))
        return stored_rows.select(self.columns)

    def read(self) -> DataFrame:
        """Read all rows from the latest snapshot and any later batches."""
        snapshot_id = self.snapshots.last_batch_id()
        df = self.batches.read(self.batches.batch_ids(after=snapshot_id))
        if snapshot_id != NO_BATCH:
            df = df.unionByName(self.snapshots.read([snapshot_id]))
        return df.select(self.columns)


class KeyedTable:
    """A merge-on-read table in which each key's rows come from the latest batch with that key.

    A batch contains only changed keys, so its cost is independent of the table size. A full
    snapshot is written every `snapshot_every` batches to bound the cost of reads.
    Snapshots are sorted by `sort_by` and the key, so range scans on those columns read few files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        sort_by: Sequence[str] = (),
        snapshot_every: int = SNAPSHOT_INTERVAL_BATCHES,
    ) -> None:
        self.key = list(key)
        self.order = list(dict.fromkeys([*sort_by, *key]))
        self.snapshot_every = snapshot_every
        self.changes = BatchLog(spark, f"{path}/changes", f"{schema}, removed boolean")
        self.snapshots = BatchLog(spark, f"{path}/snapshots", schema)
        self.columns = self.snapshots.columns

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self.changes.last_batch_id() != NO_BATCH

    def merge(self, batch_id: int, changes: DataFrame) -> DataFrame:
        """Write upserts and tombstones (flagged by `removed`), and return the stored changes."""
        stored_changes = self.changes.append(batch_id, changes)
        if (
            len(self.changes.batch_ids(after=self.snapshots.last_batch_id()))
            >= self.snapshot_every
        ):
            self.snapshots.append(
                batch_id, self.read(before=batch_id + 1).orderBy(self.order)
            )
        return stored_changes

    def upsert(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Insert or replace the rows for each key in `df`, and return the stored rows."""
        return self._present(
            self.merge(batch_id, df.withColumn("removed", F.lit(False)))
        )

    def replace(self, batch_id: int, keys: DataFrame, df: DataFrame) -> DataFrame:
        """Like `upsert`, but also delete any of `keys` that have no row in `df`."""
        tombstones = keys.select(*self.key, F.lit(True).alias("removed"))
        upserts = df.select(*self.columns, F.lit(False).alias("removed"))
        changes = upserts.unionByName(tombstones, allowMissingColumns=True)
        return self._present(self.merge(batch_id, changes))

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the current table state, or the state just prior to batch `before`."""
        snapshot_id = self.snapshots.last_batch_id(before)
        change_batch_ids = self.changes.batch_ids(snapshot_id, before)
        if snapshot_id != NO_BATCH:
            base = self.snapshots.read([snapshot_id]).select(self.columns)
        else:
            base = self._present(self.changes.read(change_batch_ids[:1]))
            change_batch_ids = change_batch_ids[1:]
        if not change_batch_ids:
            return base

        # Compare keys as structs to make the joins null-safe.
        key = F.struct(*self.key)
        recent_changes = self.changes.read(change_batch_ids)
        latest_batches = recent_changes.groupBy(key.alias("changed_key")).agg(
            F.max("batch").alias("newest")
        )
        keys_match = key == F.col("changed_key")
        latest_changes = recent_changes.join(
            latest_batches,
            keys_match & (F.col("batch") == F.col("newest")),
            "left_semi",
        )
        return base.join(latest_batches, keys_match, "left_anti").unionByName(
            self._present(latest_changes)
        )

    def _present(self, changes: DataFrame) -> DataFrame:
        return changes.filter(~F.col("removed")).select(self.columns)
