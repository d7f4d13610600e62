from __future__ import annotations

import inspect
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from demandsync import Horizon, MatchRules, OrderSettings, cli
from demandsync.jobs import JOBS
from demandsync.session import create_scratch_dir, get_shared_dir
from tests.support import (
    STATEMENTS_BY_JOB,
    assert_same_rows,
    collect_sorted,
    page,
    run_reference_sql,
    session_settings,
    write_source,
)
from tests.worked_example import CUSTOMER, NEXT_DAY, TABLES, make_stored_order


def parse_job_arguments(command: str) -> dict:
    return cli.job_arguments(
        cli.parse_arguments(f"{command} --source in --output out".split())
    )


def test_sync_cycle_horizon_defaults_to_today_and_accepts_overrides():
    assert parse_job_arguments("daily_sync_cycle")["horizon"] == Horizon(date.today())
    job_args = parse_job_arguments(
        "daily_sync_cycle --as-of 2024-01-31 --lead-days 2 --days 3"
    )
    assert job_args["horizon"].dates == [date(2024, 2, day) for day in (2, 3, 4)]


def test_stream_reconcile_horizon_is_unbounded_unless_rolling():
    assert parse_job_arguments("stream_reconcile")["horizon"] is None
    assert parse_job_arguments("stream_reconcile --rolling")["horizon"]() == Horizon(
        date.today()
    )


def test_flags_toggle_individual_match_rules():
    assert parse_job_arguments("sync_orders --prefer-active")["rules"] == MatchRules(
        prefer_active=True
    )
    relaxed_rules = parse_job_arguments("sync_orders_strict --no-prefer-active")[
        "rules"
    ]
    assert relaxed_rules == MatchRules(whole_flight_no=True, include_new_lines=True)


def test_loads_settings_file_and_rejects_unknown_keys(tmp_path, capsys):
    settings_file = tmp_path / "settings.json"
    settings_file.write_text('{"language": "da"}')
    assert parse_job_arguments(f"sync_orders --settings {settings_file}")[
        "settings"
    ] == OrderSettings(language="da")
    settings_file.write_text('{"tongue": "da"}')
    with pytest.raises(SystemExit):
        parse_job_arguments(f"sync_orders --settings {settings_file}")
    assert "tongue" in capsys.readouterr().err


def test_dry_run_batch_and_streaming_jobs_apply_same_settings(spark, tmp_path):
    settings = OrderSettings(ref_prefix="Galley_")
    order_page = (1, CUSTOMER, "u", page(make_stored_order(ref="Galley_20241024")))
    source = write_source(tmp_path, TABLES | {"order_pages": [order_page]})
    actions_df, batch_df, streamed_df = (
        JOBS[job](spark, source, settings=settings)
        for job in ("order_actions", "sync_orders", "stream_reconcile")
    )
    refs = ["Galley_20241024", "Galley_20241025"]
    assert collect_sorted(actions_df, "ref", "action") == list(
        zip(refs, ["patch", "create"], strict=True)
    )
    assert collect_sorted(batch_df, "ref", "method") == list(
        zip(refs, ["PATCH", "POST"], strict=True)
    )
    assert_same_rows(streamed_df, batch_df)


def test_cli_exposes_all_job_parameters():
    for name, job in JOBS.items():
        parameters = set(inspect.signature(job).parameters) - {"spark"}
        if "source" in parameters:
            assert set(parse_job_arguments(name)) == parameters


def test_readme_lists_all_jobs():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_cli_runs_batch_streaming_and_report_jobs(spark, tmp_path):
    source = write_source(tmp_path / "in", TABLES)
    output = tmp_path / "out"

    def run_cli(command: str):
        argv = [*command.split(), "--source", source, "--output", str(output)]
        return cli.run(spark, cli.parse_arguments(argv))

    assert collect_sorted(
        run_cli("meal_demand_horizon --as-of 2024-10-21"), "service_date"
    ) == [(NEXT_DAY,)]
    assert run_cli("stream_current_bookings --drain").count() == 5
    run_cli("source_integrity")
    assert spark.read.parquet(f"{output}/results/source_integrity").count() == 7


@pytest.mark.parametrize(
    "command", ["stream_write_health --drain", "demand_incremental_merge"]
)
def test_results_are_written_without_truncation(spark, small_source, tmp_path, command):
    job, *flags = command.split()
    argv = [job, *flags, "--source", small_source, "--output", str(tmp_path)]
    cli.run(spark, cli.parse_arguments(argv))
    expected = run_reference_sql(small_source, STATEMENTS_BY_JOB[job])
    assert len(expected) > 20
    assert_same_rows(spark.read.parquet(f"{tmp_path}/results/{job}"), expected)


def test_scratch_dir_is_created_under_checkpoint_dir(spark, tmp_path):
    with (
        session_settings(
            spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
        ),
        session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}),
    ):
        assert Path(create_scratch_dir(spark)).parent == tmp_path


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
