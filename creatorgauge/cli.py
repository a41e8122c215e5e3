"""Command-line interface: one subcommand per job, with the job's keyword arguments as its options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from creatorgauge.functions.tiers import TierScheme
from creatorgauge.jobs import JOBS
from creatorgauge.metrics.members import with_clean_handles
from creatorgauge.metrics.raw_scores import POPULARITY_BY_ZERO_VIEW_RULE
from creatorgauge.operators.scaling import Scale
from creatorgauge.periods import parse_period
from creatorgauge.session import build_session
from creatorgauge.sources.database import Database
from creatorgauge.sources.folders import DailyFolders, PeriodFolders, WeeklyFolders
from creatorgauge.sources.layouts import assemble_tables
from creatorgauge.sources.quarantine import Quarantine, naming_unreadable_files
from creatorgauge.sources.tables import Tables


def _parse_key_value_pairs(text: str) -> dict[str, str]:
    return dict(item.split("=", 1) for item in text.split(","))


def _parse_tier_scheme(text: str) -> TierScheme:
    return TierScheme(*map(int, text.split(",")))


def _parse_scale(text: str) -> Scale:
    return Scale(**json.loads(text))


# argparse settings for job options whose type cannot be inferred from their default.
OPTIONS = {
    "run_date": {
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "help": "default: today in UTC",
    },
    "output": {"metavar": "PATH", "help": "where the job keeps its table or files"},
    "revise": {
        "action": "store_true",
        "help": "score a stored run anew and supersede its rows",
    },
    "earlier": {"metavar": "PATH"},
    "later": {"metavar": "PATH"},
    "campaigns": {"metavar": "PATH"},
    "snapshots": {"metavar": "PATH"},
    "inboxes": {
        "metavar": "PATH",
        "help": "folder with one <table>.parquet folder per table, where files arrive",
    },
    "periods": {
        "type": parse_period,
        "nargs": "+",
        "metavar": "PERIOD",
        "help": "such as 2025-W01 2024-12-26",
    },
    "skip_unreadable": {
        "action": "store_true",
        "help": "report unreadable files and go on without them",
    },
    "store": {"metavar": "PATH", "help": "the output of take_in_snapshots"},
    "repair": {
        "action": "store_true",
        "help": "have the next intake read the short and surplus files again",
    },
    "report": {
        "metavar": "PATH",
        "help": "where a job reported the files that it left out",
    },
    "milestones": {"type": int, "nargs": "+", "metavar": "LIKES"},
    "feeds": {"nargs": "+", "metavar": "FEED"},
    "feed_paths": {"type": _parse_key_value_pairs, "metavar": "FEED=PATH,..."},
    "offsets": {
        "type": int,
        "nargs": 2,
        "metavar": "DAYS",
        "help": "days before the run date",
    },
    "percentiles": {"type": int, "nargs": "+"},
    "tiers": {
        "type": _parse_tier_scheme,
        "metavar": "NANO,MICRO,MID,MACRO",
        "help": "where the tiers end",
    },
    "zero_views": {"choices": list(POPULARITY_BY_ZERO_VIEW_RULE)},
    "scale": {
        "type": _parse_scale,
        "metavar": "JSON",
        "help": 'such as {"low": 0, "logged": ["activity_score"]}',
    },
}


def _add_input_options(parser: argparse.ArgumentParser) -> None:
    inputs = parser.add_argument_group("inputs")
    inputs.add_argument(
        "--data", metavar="PATH", help="folder with one <table>.parquet per table"
    )
    inputs.add_argument(
        "--weekly-folders",
        type=_parse_key_value_pairs,
        default={},
        metavar="FEED=PATH,...",
    )
    inputs.add_argument("--daily-folders", metavar="PATH")
    inputs.add_argument(
        "--snapshot-store", metavar="PATH", help="the output of take_in_snapshots"
    )
    inputs.add_argument(
        "--snapshot-ending",
        default=".parquet",
        help="read only such files in the folders",
    )
    inputs.add_argument(
        "--database-tables",
        type=_parse_key_value_pairs,
        default={},
        metavar="TABLE=NAME,...",
    )
    inputs.add_argument(
        "--quarantine",
        metavar="PATH",
        help="report unreadable files there and go on without them",
    )
    inputs.add_argument(
        "--clean-handles", metavar="HOST", help="also match members who typed a link"
    )


def _add_job_parser(
    subparsers: argparse._SubParsersAction, name: str, job: Callable[..., DataFrame]
) -> None:
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parameters = inspect.signature(job).parameters
    for option, parameter in parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY and option != "database":
            inferred_kwargs = {
                "type": type(parameter.default),
                "help": f"default: {parameter.default}",
            }
            default = (
                datetime.now(UTC).date() if option == "run_date" else parameter.default
            )
            # Without an output path, a job would write its result to scratch storage and lose it on exit.
            required = default is parameter.empty or option == "output"
            flag = "--" + option.replace("_", "-")
            parser.add_argument(
                flag,
                default=default,
                required=required,
                **OPTIONS.get(option, inferred_kwargs),
            )
    if "folder" in parameters:
        parser.add_argument(
            "--data",
            dest="folder",
            metavar="PATH",
            required=True,
            help="where files arrive",
        )
    if "source" in parameters:
        _add_input_options(parser)
    needs_database = (
        "database" in parameters and parameters["database"].default is not None
    )
    parser.add_argument("--database-url", metavar="JDBC_URL", required=needs_database)
    parser.add_argument(
        "--database-properties",
        type=Path,
        metavar="FILE",
        help="JSON, such as the login",
    )
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result as Parquet instead of showing it",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="creatorgauge", description="Run a creator-scoring job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        _add_job_parser(subparsers, name, job)
    return parser


def _create_database(spark: SparkSession, args: argparse.Namespace) -> Database | None:
    if not args.database_url:
        return None
    properties = (
        json.loads(args.database_properties.read_text())
        if args.database_properties
        else {}
    )
    return Database(spark, args.database_url, properties)


def _create_source_tables(spark: SparkSession, args: argparse.Namespace) -> Tables:
    suffix = args.snapshot_ending
    tables = assemble_tables(
        spark,
        folder=args.data,
        weekly=[
            WeeklyFolders(spark, root, suffix, feed)
            for feed, root in args.weekly_folders.items()
        ],
        daily=args.daily_folders and DailyFolders(spark, args.daily_folders, suffix),
        store=args.snapshot_store and PeriodFolders(spark, args.snapshot_store),
        database=args.database,
        database_tables=args.database_tables,
        quarantine=args.quarantine and Quarantine(spark, args.quarantine),
    )
    if args.clean_handles:
        return tables.replacing(
            members=with_clean_handles(tables["members"], args.clean_handles)
        )
    return tables


@naming_unreadable_files()
def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("creatorgauge").setLevel(logging.INFO)

    spark, job = build_session(), JOBS[args.job]
    _, *parameters = inspect.signature(job).parameters
    args.database = _create_database(spark, args)
    if "source" in parameters:
        args.source = _create_source_tables(spark, args)
    result_df = job(spark, **{name: getattr(args, name) for name in parameters})
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)
