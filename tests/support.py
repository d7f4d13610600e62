"""Test helpers for building source directories and JSON pages and for comparing results."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from demandsync.jobs import JOBS
from demandsync.schemas import TABLE_SCHEMAS
from demandsync.statements import render_statement, list_statement_names

Rows = Sequence[tuple]

# Maps each job with an exact result to the name of its reference SQL statement.
STATEMENTS_BY_JOB = {name: name for name in JOBS if name in list_statement_names()} | {
    "stream_reconcile": "sync_orders",
    "stream_sync_cycle": "standing_requests",
    "stream_cutoff_orders": "on_time_order_lines",
    "stream_meal_demand": "meal_demand",
    "stream_current_bookings": "current_bookings",
    "stream_booking_activity": "booking_activity",
    "stream_order_snapshot": "live_order_totals",
    "stream_write_health": "write_health",
    "stream_create_readbacks": "create_readbacks",
}


def create_arrow_table(schema: str, rows: Rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def add_file(source: Path | str, table_name: str, rows: Rows) -> None:
    """Append rows to a source table as a new Parquet part file."""
    table_dir = Path(source) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    pq.write_table(
        create_arrow_table(TABLE_SCHEMAS[table_name], rows),
        table_dir / f"part-{part_index}.parquet",
    )


def write_source(source: Path, tables: Mapping[str, Rows]) -> str:
    """Write all source tables and return the directory path. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        add_file(source, table_name, tables.get(table_name, []))
    return str(source)


def page(*results: object, next_url: str | None = None) -> str:
    return json.dumps({"results": results, "next": next_url})


def to_multiset(table: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset of tuples."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return Counter(
        tuple(
            tuple(value) if isinstance(value, list) else value for value in row.values()
        )
        for row in arrow_table.to_pylist()
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by those columns with nulls first."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def query(source: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in a source directory."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(source) / f"{table_name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(source: str, statement_name: str) -> pa.Table:
    """Run one of the library's reference SQL statements and return its result."""
    return query(source, render_statement(statement_name))


def get_documented_columns(job: str) -> list[str]:
    """Return the columns listed for a job in docs/results.md."""
    markdown = (Path(__file__).parents[1] / "docs" / "results.md").read_text(
        encoding="utf-8"
    )
    _, columns, *_ = markdown.split(f"### {job}\n\n")[1].split("\n\n")
    return re.findall(r"\w+", columns)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    assert actual.schema.names == expected.schema.names
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    assert (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    ) == ([], [])


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
