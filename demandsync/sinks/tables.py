"""Write tables in full or by date partition. Each writer reads back and returns the table."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from demandsync import filesystem

_log = logging.getLogger(__name__)

# Zstandard compresses line text and JSON bodies much better than Snappy.
PARQUET_CODEC = "zstd"


def _read_back(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    _log.info("wrote %s", path)
    reader = df.sparkSession.read.format(file_format).schema(df.schema)
    return reader.load(path).select(df.columns)


def _build_date_partitioned_writer(
    df: DataFrame, date_col: str, overwrite_mode: str
) -> DataFrameWriter:
    """Build a rebalanced writer: small partitions get one file, skewed ones span many tasks."""
    writer = df.hint("rebalance", date_col).write.partitionBy(date_col)
    return writer.mode("overwrite").option("partitionOverwriteMode", overwrite_mode)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table."""
    df.write.mode("overwrite").parquet(path, compression=PARQUET_CODEC)
    return _read_back(df, path)


def write_bucketed_table(
    df: DataFrame, path: str, key: Sequence[str], num_buckets: int
) -> DataFrame:
    """Write a new Parquet table bucketed by `key`, for shuffle-free joins and aggregations.

    Spark reads bucketing metadata only from the catalog, so the table is registered there until
    it has been loaded. It is an external table, so dropping it preserves the data files.
    """
    spark = df.sparkSession
    table_name = f"demandsync_{uuid.uuid4().hex}"
    # The catalog would resolve a relative path against the warehouse directory.
    path = filesystem.qualify_path(spark, path)
    # A union loses the partitioning of table-qualified keys, so read them from renamed copies.
    key_aliases = {f"bucket_{name}": name for name in key}
    aliased = df.withColumns(
        {alias: F.col(name) for alias, name in key_aliases.items()}
    )
    writer = aliased.repartition(num_buckets, *key).write.bucketBy(
        num_buckets, *key_aliases
    )
    try:
        writer.saveAsTable(table_name, "parquet", path=path, compression=PARQUET_CODEC)
        _log.info("wrote %s", path)
        return (
            spark.table(table_name)
            .drop(*key)
            .withColumnsRenamed(key_aliases)
            .select(df.columns)
        )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_partitioned_by_date(
    df: DataFrame, path: str, date_col: str = "service_date"
) -> DataFrame:
    """Overwrite an entire date-partitioned Parquet table."""
    _build_date_partitioned_writer(df, date_col, "static").parquet(path)
    return _read_back(df, path)


def overwrite_date_partitions(
    df: DataFrame, path: str, dates: Iterable[date] = ()
) -> DataFrame:
    """Overwrite only the service date partitions that appear in `df` or `dates`.

    A partition in `dates` that no longer has any rows, such as a cancelled day, is truncated.
    """
    return _overwrite_partitions(df, path, dates, "service_date", "parquet")


def write_json_audit(df: DataFrame, path: str, dates: Iterable[date] = ()) -> DataFrame:
    """Like `overwrite_date_partitions`, but write one JSON object per row, including null fields.

    The files are gzipped because every object repeats all column names.
    Spark omits the partition column from data files, so partition by a copy of `service_date`.
    """
    audit = df.withColumn("date", F.col("service_date"))
    options = {"ignoreNullFields": "false", "compression": "gzip"}
    return _overwrite_partitions(audit, path, dates, "date", "json", **options).drop(
        "date"
    )


def _overwrite_partitions(
    df: DataFrame,
    path: str,
    dates: Iterable[date],
    date_col: str,
    file_format: str,
    **options: str,
) -> DataFrame:
    partition_dirs = set(filesystem.list_directory(df.sparkSession, path))
    dates_to_truncate = {day for day in dates if f"{date_col}={day}" in partition_dirs}
    if dates_to_truncate:
        dates_with_rows = (
            df.select(date_col)
            .filter(F.col(date_col).isin(dates_to_truncate))
            .distinct()
        )
        dates_to_truncate -= {day for (day,) in dates_with_rows.collect()}
    _build_date_partitioned_writer(df, date_col, "dynamic").save(
        path, file_format, **options
    )
    for day in dates_to_truncate:
        df.drop(date_col).limit(0).write.save(
            f"{path}/{date_col}={day}", file_format, "overwrite"
        )
    return _read_back(df, path, file_format)
