"""Command-line interface for listing and running jobs."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from threshmill.plans import (
    activity,
    backfills,
    chat,
    crawl_dataset,
    datasets,
    duplicates,
    intake,
    releases,
    reports,
    scoring,
    sensitive,
    text,
    vectors,
    web,
)
from threshmill.session import build_session
from threshmill.sources.outputs import Outputs

JobRegistry = dict[str, Callable[..., DataFrame]]

_JOB_MODULES = (
    intake,
    web,
    text,
    scoring,
    duplicates,
    sensitive,
    datasets,
    crawl_dataset,
    releases,
    chat,
    vectors,
    reports,
    activity,
    backfills,
)


def discover_jobs() -> JobRegistry:
    """Return the public functions of the `threshmill.plans` modules, keyed by job name."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None, offered: JobRegistry | None = None) -> None:
    """Parse `argv` (default: the process arguments) and run the requested command.

    `offered` is the registry of available jobs and defaults to the result of `discover_jobs`.
    """
    offered = offered or discover_jobs()
    parser = _build_parser(offered)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in offered.items():
            print(f"{name:28} {inspect.getdoc(job).splitlines()[0].replace('``', '')}")
        return

    job, options = offered[args.job], dict(args.set)
    valid_options = list(inspect.signature(job).parameters)[2:]
    if unknown := sorted(set(options) - set(valid_options)):
        parser.error(
            f"{args.job} has no option {unknown[0]}; it takes {valid_options or 'none'}"
        )
    if "out_dir" in valid_options:
        options.setdefault("out_dir", args.out)
    spark = build_session(args.master)
    result_df = job(spark, args.data, **options)
    if args.out:
        result_df = Outputs(spark, args.out).table("result").overwrite(result_df)
    result_df.show(args.show, truncate=60)


def _build_parser(offered: JobRegistry) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="threshmill", description="Curate text corpora on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", choices=offered, metavar="JOB")
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument("--out", help="folder for the job's tables and its result")
    run_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets one"
    )
    run_parser.add_argument("--show", type=int, default=20, help="result rows to print")
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_option,
        metavar="NAME=VALUE",
        help="an option of the job; the value is JSON or plain text",
    )
    return parser


def _option(assignment: str) -> tuple[str, object]:
    name, value = assignment.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
