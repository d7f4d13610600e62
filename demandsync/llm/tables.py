"""Shared DataFrame helpers for the corpus operators: staging, joins, sampling, prefix sums."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandsync.operators.skew import join_many_to_one
from demandsync.session import create_scratch_dir

BROADCAST_BYTES = 16 * 1024 * 1024
_BYTES_PER_ROW = 32
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * 1024 * 1024
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# By default Parquet first checks row group size after 100 rows, too late for multi-megabyte rows.
_WIDE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
    "parquet.enable.dictionary": "false",
}


def materialize_table(
    df: DataFrame, path: str | None = None, wide: bool = False
) -> DataFrame:
    """Write `df` to a new Parquet table and read it back, so the data survives executor loss.

    Without a `path`, the table is kept in the shared scratch directory until the application ends.
    Set `wide` for tables with multi-megabyte rows.
    """
    spark = df.sparkSession
    path = path or f"{create_scratch_dir(spark)}/rows"
    with _shuffle_file_cleanup(spark):
        df.write.options(**(_WIDE_ROW_PARQUET_OPTIONS if wide else {})).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_file_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete a write's shuffle files when it finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at `ARROW_BATCH_BYTES`, unless a limit is already set.

    Each running task holds several off-heap copies of its batch, and text batches grow to 64 MB
    by default. The setting is not restored afterwards because results are evaluated lazily.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of `df`."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table that has one row, or a small bounded number of rows, per key.

    Supports inner joins and all left join types. `lookup` is materialized and sized eagerly, and
    broadcast if it fits in `BROADCAST_BYTES`. Otherwise both sides are shuffled by the join key,
    with the rows of hot keys distributed evenly to avoid skew.
    """
    lookup = materialize_table(lookup)
    size_bytes = lookup.count() * _BYTES_PER_ROW
    if 0 < size_bytes <= BROADCAST_BYTES:
        size_bytes += lookup.agg(
            F.sum(F.octet_length(F.to_json(F.struct("*"))))
        ).first()[0]
    if size_bytes <= BROADCAST_BYTES:
        return df.join(F.broadcast(lookup), key, how)
    return join_many_to_one(df, lookup, [key], how)


def sample_by_hash(
    df: DataFrame, hash_col: Column, limit: int, n_rows: int
) -> pa.Table:
    """Return a deterministic training sample: the first `limit` rows by the 64-bit `hash_col`.

    With a plain sort and limit, every task would send `limit` rows. Instead, filter to the low end
    of the hash range first and widen the range if it has too few rows. `n_rows` is an upper bound
    on the row count.
    """
    fraction = 4 * limit / max(n_rows, 1)
    while True:
        candidates = (
            df.filter(hash_col < int(fraction * 2**64) - 2**63) if fraction < 1 else df
        )
        sample = candidates.orderBy(hash_col).limit(limit).toArrow()
        if len(sample) == limit or fraction >= 1:
            return sample
        fraction *= 16


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to binary so tasks can process it without decoding."""
    return F.col(column).cast("binary").alias(column)


def document_id() -> Column:
    """Cast `doc_id` from any integer type to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_hash() -> Column:
    """Hash `text`. With `doc_id`, this identifies a document even if ids are null or duplicated."""
    return F.xxhash64("text").alias("text_hash")


def wrap(df: DataFrame, *columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct and add `columns`, avoiding name collisions."""
    return df.select(F.struct("*").alias("row"), *columns)


def restore_columns(
    df: DataFrame, added: Mapping[str, Column] | None = None
) -> DataFrame:
    """Unpack the `row` struct. `added` columns replace those of the same name or are appended."""
    remaining = dict(added or {})
    restored_cols = [
        remaining.pop(name.lower(), F.col("row")[name]).alias(name)
        for name in df.schema["row"].dataType.names
    ]
    return df.select(
        *restored_cols, *(value.alias(name) for name, value in remaining.items())
    )


def add_prefix_sum(
    df: DataFrame,
    name: str,
    weight: Column,
    group_cols: Sequence[str],
    order_hash: Column,
    ties: Sequence[Column | str] = (),
) -> DataFrame:
    """Add the exclusive prefix sum of `weight` within each group, in hash order.

    Each group is bucketed into ranges of the 64-bit `order_hash`, a few per shuffle partition.
    Buckets are summed independently and only their totals are combined, so no task processes a
    whole large group. The result does not depend on the number of buckets. `df` is read twice.
    """
    bucket_bits = (2 * get_shuffle_partitions(df)).bit_length()
    # A struct join key makes the join null-safe on the group columns.
    bucket = F.struct(
        *group_cols, F.shiftright(order_hash, 64 - bucket_bits).alias("_range")
    )
    bucketed = df.withColumn("_cell", bucket)

    def sum_before(
        value: Column, partition: Sequence[Column], order: Sequence[Column]
    ) -> Column:
        window = Window.partitionBy(*partition).orderBy(*order)
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    bucket_totals = bucketed.groupBy("_cell").agg(F.sum(weight).alias("_total"))
    group_key = [F.col("_cell").withField("_range", F.lit(0))]
    bucket_offsets = bucket_totals.select(
        "_cell",
        sum_before(F.col("_total"), group_key, [F.col("_cell._range")]).alias("_carry"),
    )
    local_sum = sum_before(weight, [F.col("_cell")], [order_hash, *ties])
    joined = bucketed.withColumn(name, local_sum).join(
        bucket_offsets.hint("merge"), "_cell"
    )
    return joined.withColumn(name, F.col(name) + F.col("_carry")).drop(
        "_cell", "_carry"
    )
