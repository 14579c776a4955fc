"""Command-line interface with one subcommand per job and options derived from its parameters.

Exit codes: 0 on success, 1 if the job failed, 2 for a usage error, and 3 if the job ran but data
quality checks failed.
"""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from martworks.defaults import RUN_AT
from martworks.jobs import AREAS, JOBS, VIOLATION_JOBS, Job
from martworks.operators.checks import Check, ChecksFailedError, parse_check
from martworks.plans.landing import order_lake
from martworks.session import cached, get_session
from martworks.sources.database import SyncError
from martworks.storage import MissingTableError, Warehouse
from martworks.streaming import Pace

JOB_FAILED, CHECKS_FAILED = 1, 3

# For each job that runs data quality checks, a predicate matching result rows that signal failure.
FAILURE_PREDICATES = {
    "contract_report": "NOT passed",
    "build_and_sync": "status <> 'ok'",
    "warehouse_build": "failed_checks > 0",
    "warehouse_run_ungated": "failed_checks > 0",
    **{job.__name__: "true" for job in VIOLATION_JOBS},
}


def _time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _time_or_latest(text: str) -> datetime | None:
    return None if text == "latest" else _time(text)


def _checks_file(path: str) -> list[Check]:
    try:
        check_specs = json.loads(Path(path).read_text("utf-8"))
        return [parse_check(spec) for spec in check_specs]
    except (OSError, KeyError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(
            f"cannot read checks from {path}: {error}"
        ) from error


# `add_argument` kwargs, keyed by the job parameter's type annotation.
_OPTION_TYPES = {
    int: {"type": int, "metavar": "N"},
    str: {},
    str | None: {},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat, "metavar": "DATE"},
    datetime: {"type": _time, "metavar": "TIME"},
    datetime | None: {"type": _time_or_latest, "metavar": "TIME|latest"},
    Sequence[str]: {"nargs": "*", "metavar": "NAME"},
    Sequence[str] | None: {"nargs": "*", "metavar": "NAME"},
    Sequence[Check]: {"type": _checks_file, "metavar": "JSON_FILE"},
}


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    subparser.add_argument(
        "--sources", default=".", help="the folder of the raw tables"
    )
    for name, parameter in inspect.signature(job).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if parameter.annotation is Pace:
            subparser.add_argument(
                "--every", help="keep running at this interval, like '1 minute'"
            )
            subparser.add_argument("--files-per-batch", type=int, metavar="N")
        elif default is RUN_AT:
            now = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
            subparser.add_argument(
                flag, default=now, help="default: now", **_OPTION_TYPES[datetime]
            )
        elif parameter.annotation in _OPTION_TYPES:
            help_text = "default: %(default)s" if default else None
            option_kwargs = _OPTION_TYPES[parameter.annotation]
            subparser.add_argument(
                flag, default=default, help=help_text, **option_kwargs
            )


def _parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--spark-log-level", default="ERROR", choices=["ERROR", "WARN", "INFO"]
    )
    output_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    output_parser.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )
    output_parser.add_argument(
        "--show", type=int, default=60, metavar="N", help="else print N rows"
    )

    parser = argparse.ArgumentParser(
        prog="martworks", epilog="'martworks list' names the jobs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    subparsers.add_parser("list", help="name and describe every job")
    sql_parser = subparsers.add_parser(
        "sql", parents=[output_parser], help="query what a warehouse publishes"
    )
    sql_parser.add_argument("query")
    superseded_parser = subparsers.add_parser(
        "superseded", parents=[session_parser], help="list unused table paths"
    )
    for subparser in (sql_parser, superseded_parser):
        subparser.add_argument("--warehouse-dir", required=True)
    for name, job in JOBS.items():
        _add_job_options(
            subparsers.add_parser(
                name, parents=[output_parser], description=job.__doc__
            ),
            job,
        )
    return parser


def _list_jobs() -> None:
    for area, jobs in AREAS.items():
        print(f"\n{area}")
        for job in jobs:
            print(f"  {job.__name__}\n      {job.__doc__.splitlines()[0]}")


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> int:
    job = JOBS[args.command]
    parameters = inspect.signature(job).parameters
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in parameters
    }
    if "pace" in parameters:
        job_kwargs["pace"] = Pace(args.every, args.files_per_batch)
    result = job(spark, **job_kwargs)
    if args.command not in FAILURE_PREDICATES:
        _output_result(result, args)
        return 0
    with cached(result):
        _output_result(result, args)
        return (
            0
            if result.filter(FAILURE_PREDICATES[args.command]).isEmpty()
            else CHECKS_FAILED
        )


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    if args.command in JOBS:
        return _run_job(spark, args)
    warehouse = Warehouse(spark, args.warehouse_dir)
    if args.command == "superseded":
        for path in (
            warehouse.superseded_paths() + order_lake(warehouse).superseded_paths()
        ):
            print(path)
    elif warehouse.attach():
        _output_result(spark.sql(args.query), args)
    else:
        raise MissingTableError(
            f"Nothing is published in {warehouse.root}; build it first"
        )
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        _list_jobs()
        return 0

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("martworks").setLevel(logging.INFO)
    spark = get_session(settings={"spark.log.level": args.spark_log_level})
    try:
        return _run(spark, args)
    except ChecksFailedError as error:
        print(f"martworks: checks failed: {error}", file=sys.stderr)
        return CHECKS_FAILED
    except (AnalysisException, MissingTableError, SyncError, ValueError) as error:
        print(f"martworks: {error}", file=sys.stderr)
        return JOB_FAILED
