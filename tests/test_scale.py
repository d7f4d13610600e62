"""Test that query plans for large inputs have the expected structure and preserve results."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from demandsync import Horizon
from demandsync.jobs import JOBS
from demandsync.operators.lines import join_order_columns
from demandsync.operators.skew import HOT_KEY_ROWS_CONF
from demandsync.plans.stages import read_demand
from demandsync.schemas import DAY_KEY
from tests.support import session_settings, write_source
from tests.worked_example import TABLES


def get_query_plan(df, capsys, mode: str = "simple") -> str:
    df.explain(mode)
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "job",
    [
        "existing_order_lookup",
        "order_line_diff",
        "patch_payloads",
        "created_line_ids",
        "demand_waterfall",
        "booking_pickup_curve",
        "calendar_link_audit",
        "source_integrity",
    ],
)
def test_plans_use_equi_joins_and_no_python_udfs(spark, small_source, capsys, job):
    plan = get_query_plan(JOBS[job](spark, small_source), capsys)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )


def test_line_deduplication_applies_partial_window_limit_before_shuffle(
    spark, small_source, capsys
):
    plan = get_query_plan(read_demand(spark, small_source), capsys)
    assert re.search(
        r"hashpartitioning\(customer_id.*\n.*WindowGroupLimit .*Partial", plan
    )


def test_null_key_skew_does_not_duplicate_table_scans(spark, tmp_path, capsys):
    lines = [*TABLES["booking_lines"], *[(None, 1, 1, 1)] * 100]
    source = write_source(tmp_path, TABLES | {"booking_lines": lines})
    with session_settings(spark, {HOT_KEY_ROWS_CONF: "50"}):
        plan = get_query_plan(read_demand(spark, source), capsys, "formatted")
    for table in ("flights", "departures", "bookings", "booking_lines", "extra_orders"):
        assert plan.count(f"/{table}.parquet") == 1


def test_order_join_spreads_skewed_day_across_partitions(spark, as_on_a_cluster):
    lines_df = spark.range(6000).selectExpr(
        "if(id < 4000, 0, id div 10) AS customer_id",
        "DATE '2024-10-24' AS service_date",
        "if(id < 4000, id, id % 10) + 1 AS pos",
    )
    orders_df = lines_df.groupBy(DAY_KEY).agg(F.count("*").alias("line_count"))
    with session_settings(spark, {HOT_KEY_ROWS_CONF: "100"}):
        joined_df = join_order_columns(lines_df, orders_df, "line_count")
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 6000
    assert max(partition_sizes) < 1500


def test_horizon_filters_are_pushed_down_to_flight_and_line_scans(
    spark, medium_source, capsys
):
    plan = get_query_plan(
        read_demand(spark, medium_source, Horizon()), capsys, "formatted"
    )
    pushed_filters = " ".join(re.findall("PushedFilters: .*", plan))
    assert "GreaterThanOrEqual(flight_date,2024-10-24)" in pushed_filters
    assert "LessThanOrEqual(booking_id," in pushed_filters


def test_unused_tables_and_columns_are_pruned(spark, small_source, capsys):
    plan = get_query_plan(
        JOBS["catalog_coverage"](spark, small_source), capsys, "formatted"
    )
    assert not re.search("ReadSchema: .*(n_extra|booked_at|flight_no|order_type)", plan)


@pytest.mark.parametrize("job", ["monthly_billing"])
def test_page_json_is_parsed_in_single_plan_node(spark, small_source, capsys, job):
    plan_nodes = get_query_plan(JOBS[job](spark, small_source), capsys).splitlines()
    assert sum("from_json" in node for node in plan_nodes) == 1
