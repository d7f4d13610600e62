"""Query lifecycle and output directory layout shared by all streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from demandsync import filesystem
from demandsync.config import CYCLE_MINUTES
from demandsync.session import create_scratch_dir
from demandsync.sinks.batches import (
    SNAPSHOT_INTERVAL_BATCHES,
    BatchLog,
    CompactedLog,
    KeyedTable,
)
from demandsync.sources.tables import stream_table

CYCLE_INTERVAL = f"{CYCLE_MINUTES} minutes"


class StreamJob(ABC):
    """Base class for jobs that apply micro-batches to tables under `<output>/<name>`.

    Spark may replay a batch after a restart. To be idempotent, `apply` must read its tables as
    they were before that batch, and write to them under the batch's id.
    """

    name: str
    output_mode = "append"
    snapshot_every = SNAPSHOT_INTERVAL_BATCHES

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str | None = None,
        files_per_batch: int | None = None,
    ) -> None:
        self.spark = spark
        self.source = source
        self.folder = f"{output or create_scratch_dir(spark)}/{self.name}"
        self.files_per_batch = files_per_batch

    @abstractmethod
    def arrivals(self) -> DataFrame:
        """Return the streaming DataFrame to process."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch from `arrivals` to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last applied batch."""

    def start(self, interval: str | None = CYCLE_INTERVAL) -> StreamingQuery:
        """Start or resume the query. Without an interval, process the available input and stop."""
        contents = filesystem.list_directory(self.spark, self.folder)
        if contents and "checkpoint" not in contents:
            # Batch ids would restart at 0, and the tables would treat new batches as replays.
            raise RuntimeError(
                f"{self.folder} has tables but no checkpoint; use a new folder"
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.arrivals()
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self.apply)
            .start()
        )

    def drain(self) -> DataFrame:
        """Process all input that has arrived since the last run, and return the result."""
        self.start(interval=None).awaitTermination()
        return self.result()

    def _stream(self, table_name: str) -> DataFrame:
        return stream_table(self.spark, self.source, table_name, self.files_per_batch)

    def _log(self, name: str, schema: str) -> BatchLog:
        return BatchLog(self.spark, f"{self.folder}/{name}", schema)

    def _history(self, name: str, schema: str, sort_by: Sequence[str]) -> CompactedLog:
        path = f"{self.folder}/{name}"
        return CompactedLog(self.spark, path, schema, sort_by, self.snapshot_every)

    def _table(
        self, name: str, schema: str, key: Sequence[str], sort_by: Sequence[str] = ()
    ) -> KeyedTable:
        path = f"{self.folder}/{name}"
        return KeyedTable(self.spark, path, schema, key, sort_by, self.snapshot_every)
