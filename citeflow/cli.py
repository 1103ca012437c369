"""Command-line interface for listing jobs and running them on a data directory."""

import argparse
import ast
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from typing import Any

from citeflow import catalog
from citeflow.policy import DEFAULT_POLICY
from citeflow.session import build_session
from citeflow.sources.damage import CorruptInputError

_POLICY_FLAGS = ("first_year", "as_of", "min_reading", "max_reading")


def _parse_date(text: str) -> date:
    return date.today() if text == "today" else date.fromisoformat(text)


def _parse_option(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, ast.literal_eval(value)
    except SyntaxError as error:
        raise ValueError(text) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="citeflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")

    run = subparsers.add_parser("run", help="run a job and show or save its result")
    run.add_argument("job")
    run.add_argument("data_dir", help="a folder of Parquet tables or of raw files")
    run.add_argument("--output-dir", help="where the job keeps its tables between runs")
    run.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    run.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print otherwise"
    )
    run.add_argument("--master", help="the Spark master, unless spark-submit sets it")
    run.add_argument("--first-year", type=int, help="the first year with valid tickets")
    run.add_argument(
        "--as-of", type=_parse_date, help="the reporting date: yyyy-mm-dd or 'today'"
    )
    run.add_argument(
        "--min-reading", type=int, help="the lowest plausible radar reading"
    )
    run.add_argument(
        "--max-reading", type=int, help="the highest plausible radar reading"
    )
    run.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the job, such as k=20",
    )
    return parser


def _get_job_options(args: argparse.Namespace) -> dict[str, Any]:
    provided_args = {
        name: value for name, value in vars(args).items() if value is not None
    }
    options = dict(args.set)
    if policy_overrides := {
        name: provided_args[name] for name in _POLICY_FLAGS if name in provided_args
    }:
        options["policy"] = replace(DEFAULT_POLICY, **policy_overrides)
    if args.output_dir:
        options["output_dir"] = args.output_dir
    return options


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    jobs = catalog.discover_jobs()
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:<30}{catalog.get_job_summary(job)}")
        return

    if args.job not in jobs:
        parser.error(f"no job is called {args.job}; see 'citeflow list'")
    job = jobs[args.job]
    try:
        options = _get_job_options(args)
    except ValueError as error:
        parser.error(str(error))
    if unknown_options := sorted(set(options) - set(catalog.options(job))):
        parser.error(f"{args.job} does not take {', '.join(unknown_options)}")

    try:
        result = job(build_session(args.master), args.data_dir, **options)
    except CorruptInputError as error:
        parser.exit(
            1,
            f"citeflow: damaged input: {error}\nRun list_file_damage for all faults.\n",
        )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)
