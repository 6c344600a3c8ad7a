"""Command-line interface: ``python -m closebell <job> <data folder> [options]``.

Each job's options are generated from its function signature, and its help text from the docstring.
"""

import argparse
import inspect
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from closebell.plans import (
    catch_up,
    csv_tables,
    daily,
    datasets,
    feed_checks,
    file_imports,
    indicators,
    ingest,
    monitoring,
    refresh,
    serving,
    tracking,
    trading,
    training,
    versioning,
)
from closebell.session import build_session
from closebell.streaming import fetches, forecasts
from closebell.streaming import indicators as live_indicators

MODULES = (
    daily,
    catch_up,
    ingest,
    refresh,
    feed_checks,
    indicators,
    datasets,
    training,
    serving,
    monitoring,
    trading,
    file_imports,
    csv_tables,
    tracking,
    versioning,
    live_indicators,
    fetches,
    forecasts,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs and reports by name: the public ``(spark, data_dir, ...) -> DataFrame`` functions."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_job_function(function)
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="closebell", description="Daily market data on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="job")
    for name, job in jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder with the landed tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argparse_options(parameter)
            )
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result as Parquet to this new folder",
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="or else print this many rows",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    num_rows = options.pop("show")
    result = job(build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    elif num_rows:
        result.show(num_rows, truncate=60)


def _is_job_function(function: Callable) -> bool:
    signature = inspect.signature(function)
    takes_data_dir = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return (
        takes_data_dir
        and signature.return_annotation is DataFrame
        and not function.__name__.startswith("_")
    )


def _argparse_options(parameter: inspect.Parameter) -> dict:
    """Return ``add_argument`` options for a ``T`` or ``tuple[T, ...]`` parameter, either of which may be optional."""
    annotation = parameter.annotation
    if isinstance(annotation, types.UnionType):
        annotation, _ = typing.get_args(annotation)
    value_type, *is_repeated = typing.get_args(annotation) or [annotation]
    options = {"default": parameter.default, "help": "default: %(default)s"}
    if value_type is bool:
        return options | {"action": argparse.BooleanOptionalAction}
    parse = (
        value_type.fromisoformat
        if value_type in (date, datetime)
        else getattr(value_type, "parse", value_type)
    )
    return options | {"type": parse, "nargs": "+" if is_repeated else None}
