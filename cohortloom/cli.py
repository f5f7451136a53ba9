"""Command-line interface with one subcommand per job, generated from the job's signature."""

import argparse
import inspect
import types
import typing
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import SparkSession

from cohortloom.jobs import Job, discover_jobs
from cohortloom.plans.intake.staging import stage_dictionary, stage_extract
from cohortloom.plans.release.history import record_visit_history, visits_as_of
from cohortloom.plans.release.verification import check_release, check_release_files
from cohortloom.sources.releases import recover_releases

# Commands that operate on directories other than the study's data directory.
_TOOL_COMMANDS = (
    stage_extract,
    stage_dictionary,
    check_release,
    check_release_files,
    recover_releases,
    record_visit_history,
    visits_as_of,
)
_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


class _Pairs(argparse.Action):
    """Collects ``OLD=NEW`` arguments into a dict."""

    def __call__(self, parser, namespace, values, option_string=None):
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes OLD=NEW pairs")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))


def _argument_settings(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if origin is types.UnionType:
        return _argument_settings(type_args[0])
    if origin is Sequence:
        return {**_argument_settings(type_args[0]), "nargs": "*"}
    if origin is Mapping:
        return {"action": _Pairs, "nargs": "*", "metavar": "OLD=NEW"}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": _PARSERS[annotation]}


def _add_command(subparsers: Any, name: str, job: Job) -> None:
    description = inspect.getdoc(job).replace("``", "")
    summary = description.splitlines()[0].replace("%", "%%")
    command = subparsers.add_parser(name, help=summary, description=description)
    command.set_defaults(job=job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        settings = _argument_settings(parameter.annotation)
        if parameter.default is parameter.empty:
            command.add_argument(parameter.name, **settings)
        else:
            flag = "--" + parameter.name.replace("_", "-")
            command.add_argument(flag, default=parameter.default, **settings)
    command.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    command.add_argument(
        "--expect-empty",
        action="store_true",
        help="exit with status 1 if the result has rows",
    )


def build_parser(jobs: Sequence[Job] = ()) -> argparse.ArgumentParser:
    """Build the argument parser for ``jobs``, defaulting to the cohort study jobs."""
    parser = argparse.ArgumentParser(prog="cohortloom", description="Run a data job.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs or (*_TOOL_COMMANDS, *discover_jobs().values()):
        _add_command(subparsers, job.__name__, job)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Sequence[Job] = ()) -> int:
    """Run one job, save its result or show its first rows, and return the exit status."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, save_path, expect_empty = (
        options.pop(name) for name in ("job", "save", "expect_empty")
    )
    spark = SparkSession.builder.appName(f"cohortloom {job.__name__}").getOrCreate()
    result = job(spark, **options)
    if save_path:
        result.write.parquet(save_path)
        result = spark.read.parquet(save_path)
    else:
        result.show(truncate=40)
    return int(expect_empty and not result.isEmpty())
