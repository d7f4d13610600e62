"""Spark session setup and the shared directory for intermediate job results."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from demandsync import filesystem

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One cycle generates several hundred classes. Cache them to avoid recompiling every cycle.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A long-running stream creates checkpoints in every batch; clean up unreferenced ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams accept arbitrarily late data, so their state must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a Spark session tuned for these jobs. The tuning does not affect their results."""
    merged_settings = {**_SESSION_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName("demandsync")
        .config(map=merged_settings)
        .getOrCreate()
    )
    if (
        _is_local(spark)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a local session may leave that unset. It gets a new folder, removed when the program ends.
    """
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if shared_dir is None:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="demandsync-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a subdirectory of the shared directory that is deleted when the application exits."""
    scratch_dir = f"{get_shared_dir(spark)}/demandsync-{uuid.uuid4().hex}"
    filesystem.create_temp_dir(spark, scratch_dir)
    return scratch_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and store it in a reliable checkpoint that survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so stragglers do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
