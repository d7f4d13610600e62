"""Command-line interface. Each job's options are derived from its function signature."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from demandsync.config import LEAD_DAYS, Horizon, MatchRules, OrderSettings
from demandsync.jobs import JOBS, STREAMS
from demandsync.plans import outputs
from demandsync.session import build_session
from demandsync.sinks.tables import write_table
from demandsync.sources.database import Database
from demandsync.streaming.job import CYCLE_INTERVAL


def _json_file_loader(config_cls: type) -> Callable[[str], Any]:
    def load(path: str) -> Any:
        try:
            return config_cls(**json.loads(Path(path).read_text(encoding="utf-8")))
        except (OSError, TypeError, ValueError) as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return load


# Job parameters that map to a single CLI option: name -> (type converter, help text).
_OPTIONS: dict[str, tuple[Callable[[str], Any], str]] = {
    "source": (str, "folder that holds <table>.parquet for each input table"),
    "database": (
        _json_file_loader(Database),
        "JSON file with url, options and connections",
    ),
    "settings": (
        _json_file_loader(OrderSettings),
        "JSON file with the order settings to change",
    ),
    "batch_id": (int, "outbox batch to write; by default the next one"),
    "since": (date.fromisoformat, "first booking date of the increment"),
    "start": (
        date.fromisoformat,
        "first date to predict; earlier dates are learned from",
    ),
    "lead_days": (int, "days between ordering and the flight"),
    "days": (int, "number of days to cover"),
    "places": (int, "number of products to list"),
    "profiles": (int, "number of segments"),
}


def _to_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    converter, help_text = _OPTIONS[name]
    if default is inspect.Parameter.empty:
        parser.add_argument(
            _to_flag(name), type=converter, required=True, help=help_text
        )
    else:
        hint = f" (default: {default})" if isinstance(default, int | date) else ""
        parser.add_argument(
            _to_flag(name), type=converter, default=default, help=help_text + hint
        )


def _add_horizon_options(
    parser: argparse.ArgumentParser, default: Horizon | None
) -> None:
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today() if default else None,
        help=f"the day of ordering; by default {'today' if default else 'all dates are covered'}",
    )
    _add_option(parser, "lead_days", LEAD_DAYS)
    _add_option(parser, "days", 1)


def _add_rule_options(parser: argparse.ArgumentParser, default: MatchRules) -> None:
    group = parser.add_argument_group("matching", inspect.getdoc(MatchRules))
    for rule, enabled in asdict(default).items():
        group.add_argument(
            _to_flag(rule), action=argparse.BooleanOptionalAction, default=enabled
        )


def _add_job_options(parser: argparse.ArgumentParser, job_name: str) -> None:
    parser.add_argument(
        "--output", required=True, help="folder for the tables that are written"
    )
    parameters = inspect.signature(JOBS[job_name]).parameters
    for name, parameter in parameters.items():
        if name in _OPTIONS:
            _add_option(parser, name, parameter.default)
        elif name == "horizon":
            _add_horizon_options(parser, parameter.default)
        elif name == "rules":
            _add_rule_options(parser, parameter.default)
        elif parameter.default is False:
            parser.add_argument(_to_flag(name), action="store_true")
    if job_name in STREAMS:
        parser.add_argument(
            "--every", default=CYCLE_INTERVAL, help="time between batches"
        )
        parser.add_argument(
            "--drain", action="store_true", help="stop once the input is used up"
        )
        parser.add_argument(
            "--files-per-batch", type=int, help="most files to take in one batch"
        )
        if "horizon" in parameters:
            parser.add_argument(
                "--rolling", action="store_true", help="order as of each new day"
            )


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the command line into the selected `job` and its options."""
    parser = argparse.ArgumentParser(
        prog="demandsync", description="Run one of these jobs."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0],
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_job_options(job_parser, name)
    return parser.parse_args(argv)


def job_arguments(args: argparse.Namespace) -> dict[str, Any]:
    """Convert parsed CLI options to keyword arguments for the job function."""
    kwargs = vars(args).copy()
    if kwargs.get("rolling"):
        kwargs["horizon"] = lambda: Horizon(date.today(), args.lead_days, args.days)
    elif "as_of" in kwargs:
        kwargs["horizon"] = args.as_of and Horizon(
            args.as_of, args.lead_days, args.days
        )
    if "prefer_active" in kwargs:
        kwargs["rules"] = MatchRules(
            **{f.name: kwargs[f.name] for f in fields(MatchRules)}
        )
    parameters = inspect.signature(JOBS[args.job]).parameters
    return {name: kwargs[name] for name in parameters if name in kwargs}


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the job until it terminates, then write its full result to a table named after it."""
    job_kwargs = job_arguments(args)
    if args.job in STREAMS:
        stream = STREAMS[args.job](
            spark, files_per_batch=args.files_per_batch, **job_kwargs
        )
        stream.start(None if args.drain else args.every).awaitTermination()
        result_df = stream.result()
    else:
        result_df = JOBS[args.job](spark, **job_kwargs)
    return write_table(result_df, f"{args.output}/{outputs.RESULTS}/{args.job}")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line, and show the first rows of its stored result."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("demandsync").setLevel(logging.INFO)
    run(build_session(), args).show(truncate=40)
