"""Read input tables from a directory with one `<table>.parquet` file or subdirectory per table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandsync.config import Horizon
from demandsync.functions.dates import in_horizon
from demandsync.schemas import BOOKING_SCHEMAS, TABLE_SCHEMAS

# Partition column for tables landed by flight date.
FLIGHT_DAY = "flight_day"

# Spark's default reader batch of 4,096 rows takes hundreds of megabytes for full order pages.
_PAGE_TABLES = ("order_pages", "readback_pages")
_PAGE_READER_BATCH_SIZE = 64


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


@dataclass(frozen=True)
class BookingTables:
    """The seven tables of the booking database."""

    flights: DataFrame
    flight_numbers: DataFrame
    departures: DataFrame
    bookings: DataFrame
    booking_lines: DataFrame
    meal_types: DataFrame
    extra_orders: DataFrame


def get_table_path(source: str, table_name: str) -> str:
    """Return the path of a table in the source directory."""
    return f"{source}/{table_name}.parquet"


def read_table(
    spark: SparkSession, source: str, table_name: str, horizon: Horizon | None = None
) -> DataFrame:
    """Read a table with its declared schema.

    If the table is partitioned by `FLIGHT_DAY`, partitions outside `horizon` are pruned.
    """
    df = spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        get_table_path(source, table_name)
    )
    if horizon and FLIGHT_DAY in df.columns:
        df = df.filter(in_horizon(FLIGHT_DAY, horizon))
    return df.drop(FLIGHT_DAY)


def read_tables(spark: SparkSession, source: str, *table_names: str) -> list[DataFrame]:
    """Read multiple tables and return them in the given order."""
    return [read_table(spark, source, name) for name in table_names]


def scan_booking_tables(
    spark: SparkSession, source: str, horizon: Horizon | None = None
) -> BookingTables:
    """Read the seven booking tables, pruning partitions outside `horizon` where possible."""
    return BookingTables(
        *(read_table(spark, source, name, horizon) for name in BOOKING_SCHEMAS)
    )


def _create_page_reader_session(spark: SparkSession) -> SparkSession:
    """Clone the session with a smaller Parquet batch size, which cannot be set per reader."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    session.conf.set(
        "spark.sql.parquet.columnarReaderBatchSize", _PAGE_READER_BATCH_SIZE
    )
    return session


def stream_table(
    spark: SparkSession,
    source: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a file stream, including late-arriving files."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a single-file path, but accepts a glob that matches it.
    return reader.parquet(
        get_table_path(source, f"{{{table_name}}}"), recursiveFileLookup=True
    )


def stream_tables(
    spark: SparkSession,
    source: str,
    table_names: Sequence[str],
    files_per_batch: int | None = None,
) -> list[DataFrame]:
    """Return streams to union, tagged with a `table` column. Page tables use small reader batches.

    A union runs in the session of its first stream, so a page table should not come first.
    """
    page_session = _create_page_reader_session(spark)

    def read_stream(name: str) -> DataFrame:
        df = stream_table(
            page_session if name in _PAGE_TABLES else spark,
            source,
            name,
            files_per_batch,
        )
        return df.withColumn("table", F.lit(name))

    return list(map(read_stream, table_names))


def check_schema(spark: SparkSession, source: str, table_name: str) -> None:
    """Raise `SchemaMismatchError` if a declared column is missing or has a different type.

    Such columns would otherwise be read as nulls or fail partway through the job.
    """
    path = get_table_path(source, table_name)
    actual_types = {
        column.lower(): dtype for column, dtype in spark.read.parquet(path).dtypes
    }
    errors = []
    for field in StructType.fromDDL(TABLE_SCHEMAS[table_name]):
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} ({expected_type}) is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, expected {expected_type}"
            )
    if errors:
        raise SchemaMismatchError(f"table {table_name} at {path}: {'; '.join(errors)}")
