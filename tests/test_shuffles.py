"""Tests for the data that jobs shuffle and materialize."""

from __future__ import annotations

import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandsync.jobs import JOBS
from demandsync.models.bundles import frequent_bundles
from demandsync.operators import bookings, narrowing, reconcile, skew
from demandsync.plans.stages import stage_table
from demandsync.schemas import ORDER_KEY
from demandsync.sinks.pages import ParsedPages
from demandsync.sources.tables import stream_tables
from tests.support import collect_sorted, session_settings, write_source
from tests.worked_example import TABLES

# Columns that identify a line within a service date.
LINE_KEYS = {"delivery_code", "product_id", "line_pos"}


@pytest.fixture
def computed(spark, monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame that is checkpointed or written during the test."""
    captured_dfs = []

    def spy_on(action: Callable) -> Callable:
        return lambda df: captured_dfs.append(df) or action(df)

    df_class = type(spark.range(0))
    monkeypatch.setattr(df_class, "checkpoint", spy_on(df_class.checkpoint))
    monkeypatch.setattr(df_class, "write", property(spy_on(df_class.write.fget)))
    return captured_dfs


@pytest.fixture
def keys_within_days(spark, tmp_path, computed, capsys) -> Callable[[str], set[str]]:
    """Return a function that runs a job and collects the columns of shuffle keys containing service_date."""

    def run(job: str) -> set[str]:
        result_df = JOBS[job](spark, write_source(tmp_path, TABLES))
        for df in [*computed, result_df]:
            df.explain()
        keys = re.findall(
            r"Exchange hashpartitioning(.*service_date.*)", capsys.readouterr().out
        )
        assert keys
        return set(re.findall(r"(\w+)#", " ".join(keys)))

    return run


def test_line_history_shuffles_by_timeline_key(keys_within_days):
    assert not keys_within_days("order_line_history") & {*LINE_KEYS, "start", "stop"}


def test_skewed_timeline_shuffles_by_delivery_code(spark, keys_within_days):
    with session_settings(spark, {skew.HOT_KEY_ROWS_CONF: "2"}):
        assert "delivery_code" in keys_within_days("order_line_history")


def test_gather_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "_ROWS_PER_TASK", 1000)
    df = spark.range(400_000)
    assert (
        320
        <= skew.estimate_key_skew(df, ["id"]).gather(df).rdd.getNumPartitions()
        <= 480
    )


def test_sync_cycle_does_not_cache_raw_pages(spark, tmp_path, monkeypatch, capsys):
    original_add = ParsedPages.add

    def explain_and_add(
        store: ParsedPages, batch_id: int, pages: DataFrame
    ) -> DataFrame:
        pages.explain()
        return original_add(store, batch_id, pages)

    monkeypatch.setattr(ParsedPages, "add", explain_and_add)
    JOBS["stream_sync_cycle"](spark, write_source(tmp_path, {}))
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") == 2
    assert "InMemoryRelation" not in plans


def test_page_streams_use_small_parquet_reader_batches(spark, empty_source):
    with session_settings(spark, {skew.HOT_KEY_ROWS_CONF: "7"}):
        streams = stream_tables(spark, empty_source, ["bookings", "order_pages"])
    bookings_conf, pages_conf = (stream.sparkSession.conf for stream in streams)
    batch_size_key = "spark.sql.parquet.columnarReaderBatchSize"
    assert (bookings_conf.get(batch_size_key), pages_conf.get(batch_size_key)) == (
        "4096",
        "64",
    )
    assert pages_conf.get(skew.HOT_KEY_ROWS_CONF) == "7"


def test_audit_export_does_not_shuffle_by_date_and_channel(keys_within_days):
    assert "channel" not in keys_within_days("audit_export")


@pytest.mark.parametrize(
    "job",
    [
        "stream_reconcile",
        "order_document_upsert",
        "sync_orders_strict",
        "sync_orders",
        "order_line_diff",
        "patch_payloads",
        "unsent_new_lines",
        "held_orders",
        "prefix_match_conflicts",
    ],
)
def test_lines_are_aggregated_and_matched_within_date_partitions(keys_within_days, job):
    assert not keys_within_days(job) & LINE_KEYS


def test_retries_reconcile_only_failed_orders(spark, odd_source, computed):
    JOBS["retry_requests"](spark, odd_source)
    (reconciled_df,) = [df for df in computed if "action" in df.columns]
    failed_keys = collect_sorted(
        JOBS["unresolved_write_failures"](spark, odd_source), *ORDER_KEY
    )
    assert set() < set(collect_sorted(reconciled_df, *ORDER_KEY)) <= set(failed_keys)


def test_bundle_mining_merges_loads_differing_only_in_infrequent_codes(spark, computed):
    demand_df = spark.range(500).selectExpr(
        "1 AS customer_id",
        "DATE '2024-10-24' AS service_date",
        "string(id) AS flight_no",
        "explode(array('a', 'b', 'c', 'rare ' || id)) AS delivery_code",
    )
    bundles = collect_sorted(frequent_bundles(demand_df), "codes", "load_count")
    assert bundles == [("a+b", 500), ("a+b+c", 500), ("a+c", 500), ("b+c", 500)]
    assert [df.count() for df in computed if "later" in df.columns] == [1, 0]


def test_staged_tables_use_zstd_compression(spark):
    files = stage_table(spark.range(10)).inputFiles()
    assert {name.split(".")[-2] for name in files} == {"zstd"}


def test_flight_totals_do_not_shuffle_by_date_and_channel(keys_within_days):
    assert "channel" not in keys_within_days("demand_incremental_merge")


@pytest.fixture
def shuffled_columns(
    spark, tmp_path, computed, capsys
) -> Callable[[str], list[set[str]]]:
    """Return a function that runs a job and collects the input columns of each shuffle."""

    def run(job: str) -> list[set[str]]:
        result_df = JOBS[job](spark, write_source(tmp_path, TABLES))
        for df in [*computed, result_df]:
            df.explain("formatted")
        exchange_inputs = re.findall(
            r"\) Exchange\nInput (.*)", capsys.readouterr().out
        )
        assert exchange_inputs
        return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]

    return run


@pytest.mark.parametrize(
    "job",
    [
        "sync_orders_strict",
        "sync_orders",
        "order_line_diff",
        "patch_payloads",
        "unsent_new_lines",
        "held_orders",
    ],
)
def test_order_lines_are_not_shuffled_after_aggregation(shuffled_columns, job):
    line_columns = {"service_date", "product_id"}
    assert [
        columns for columns in shuffled_columns(job) if line_columns <= columns
    ] == []


def test_stage_table_preserves_partitioning_and_leaves_catalog_unchanged(spark):
    df = spark.range(100).selectExpr("id", "nullif(id % 7, 0) AS key")
    tables_before = spark.catalog.listTables()
    counts_df = stage_table(df, skew.PartitionLayout(["key"], 3)).groupBy("key").count()
    assert spark.catalog.listTables() == tables_before
    assert counts_df.rdd.getNumPartitions() == 3
    assert collect_sorted(counts_df, "key", "count") == [
        (None, 15),
        (1, 15),
        *((k, 14) for k in range(2, 7)),
    ]


def test_superseded_booking_lines_are_filtered_before_shuffle(
    spark, tmp_path, monkeypatch
):
    join_input_counts = []

    def count_and_join(many_df: DataFrame, *args: object) -> DataFrame:
        join_input_counts.append(many_df.count())
        return skew.join_many_to_one(many_df, *args)

    monkeypatch.setattr(bookings, "join_many_to_one", count_and_join)
    _, flight_id, booked_at = TABLES["bookings"][0]
    old_ids = range(-1000, 0)
    tables = TABLES | {
        "bookings": [
            *TABLES["bookings"],
            *((old_id, flight_id, booked_at) for old_id in old_ids),
        ],
        "booking_lines": [
            *TABLES["booking_lines"],
            *((old_id, 1, 1, 1) for old_id in old_ids),
        ],
    }
    JOBS["sync_orders"](spark, write_source(tmp_path, tables))
    (line_count,) = join_input_counts
    assert 0 < line_count <= len(TABLES["booking_lines"])


@pytest.mark.parametrize(
    ("limit", "most_others"), [(2**20, 1500), (4800, 25_000), (0, 30_000)]
)
def test_prefilter_has_no_false_negatives_at_any_filter_size(
    spark, monkeypatch, limit, most_others
):
    monkeypatch.setattr(narrowing, "_BROADCAST_BYTES", limit)
    df = spark.range(40_000).selectExpr("xxhash64(id) AS key", "id % 4 = 0 AS wanted")
    filtered_df = narrowing.prefilter_by_keys(df, df.filter("wanted").select("key"))
    true_positives, false_positives = filtered_df.agg(
        F.count_if("wanted"), F.count_if(~F.col("wanted"))
    ).first()
    assert true_positives == 10_000
    assert false_positives <= most_others


def test_join_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "_ROWS_PER_TASK", 1000)
    joined_df = skew.join_many_to_one(spark.range(400_000), spark.range(10), ["id"])
    assert 320 <= joined_df.rdd.getNumPartitions() <= 480


def test_stored_orders_are_sorted_only_after_shuffle(spark, tmp_path, computed, capsys):
    JOBS["patch_payloads"](spark, write_source(tmp_path, TABLES))
    (lookup_df,) = [df for df in computed if {"state", "lines"} <= set(df.columns)]
    lookup_df.explain()
    assert "Exchange" in capsys.readouterr().out.rpartition("WindowGroupLimit")[2]


def test_stored_order_partitions_scale_with_line_count_unless_ref_is_skewed(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "_ROWS_PER_TASK", 1000)
    orders_df = spark.range(0, 400, 1, 2).selectExpr(
        "1 AS customer_id", "string(id) AS ref", "999 AS line_count"
    )
    assert reconcile.repartition_orders_by_ref(orders_df).rdd.getNumPartitions() == 400
    skewed_df = orders_df.withColumn("ref", F.lit("same"))
    assert reconcile.repartition_orders_by_ref(skewed_df).rdd.getNumPartitions() == 2


def test_order_changes_are_counted_without_extra_shuffle(spark, shuffled_columns):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffles = shuffled_columns("held_orders")
    assert sum("state" in columns for columns in shuffles) == 1
    assert not any("new_lines" in columns for columns in shuffles)


def test_second_match_shuffles_only_conflicting_lines(shuffled_columns):
    date_shuffles = [
        cols
        for cols in shuffled_columns("prefix_match_conflicts")
        if "service_date" in cols
    ]
    assert sum("lines" in cols for cols in date_shuffles) == 1
    assert all("taken_text" in cols for cols in date_shuffles if "product_id" in cols)
