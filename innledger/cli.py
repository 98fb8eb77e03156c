"""Command-line interface: ``innledger <job> <data_dir> [options]``. Options are derived from job signatures."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from innledger.functions.dates import Period
from innledger.plans import (
    amendments,
    billing,
    ingestion,
    insights,
    integrity,
    loading,
    operations,
    reports,
    scheduling,
    staffing,
    streams,
)
from innledger.session import build_session

_WRITE_JOB_MODULES = (loading, operations, ingestion, amendments)
_JOB_MODULES = (
    *_WRITE_JOB_MODULES,
    integrity,
    scheduling,
    billing,
    staffing,
    reports,
    streams,
    insights,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public job functions defined in ``modules``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    args = vars(_build_parser(modules).parse_args(argv))
    job_name, master, output_path, num_rows = (
        args.pop(name) for name in ("job", "master", "save", "show")
    )
    result_df = discover_jobs(modules)[job_name](build_session(master), **args)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=False)


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="innledger", description="Run a job over a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir",
            help="a folder of <table>.parquet, a job's output folder, or several with commas",
        )
        subparser.add_argument(
            "--master", help="a Spark master URL; leave it out under spark-submit"
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result as Parquet to this new path",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="print this many rows instead",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    param_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    if param_type is bool:
        parser.add_argument(flag, action="store_true")
        return
    converter, metavar = {
        Period: (Period.parse, "FIRST..LAST"),
        date: (date.fromisoformat, "YYYY-MM-DD"),
        datetime: (datetime.fromisoformat, "YYYY-MM-DDTHH:MM"),
    }.get(param_type, (param_type, None))
    required = parameter.default is inspect.Parameter.empty
    parser.add_argument(
        flag,
        type=converter,
        metavar=metavar,
        required=required,
        default=argparse.SUPPRESS,
    )
