"""Command-line interface. Jobs are commands, queries are subcommands of `query`, and parameters become options."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamesift.functions.times import to_utc
from gamesift.operators.filters import Selection
from gamesift.plans.index import discover_jobs, discover_queries
from gamesift.plans.steps import Report, StepsFailed
from gamesift.session import build_session
from gamesift.sources.exports import FORMAT_OPTIONS, write_export
from gamesift.sources.inputs import Inputs
from gamesift.sources.warehouse import Warehouse
from gamesift.streaming.runner import Pace

PARSERS: dict[type, Callable[[str], Any]] = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: lambda text: to_utc(datetime.fromisoformat(text)),
}
# Parameters of these types are expanded into one option per field.
SETTINGS_CLASSES = (Selection, Pace)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and print its report as JSON, or run a query. Return the exit code."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    options = build_parser().parse_args(argv)
    spark = build_session(options.master)
    if options.command == "query":
        result_df = options.function(
            spark, options.data, **build_command_kwargs(options)
        )
        if options.output:
            write_export(result_df, options.output, options.format)
        else:
            result_df.show()
        return 0

    inputs = Inputs(spark, options.data)
    warehouse = Warehouse(spark, options.warehouse)
    try:
        report = options.function(inputs, warehouse, **build_command_kwargs(options))
        exit_code = 0
    except StepsFailed as error:
        report, exit_code = error.report, 1
    _print_report(report)
    return exit_code


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gamesift")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    query_parser = subparsers.add_parser(
        "query", help="Show or export the result of a ready-made query."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="query")
    for query in discover_queries().values():
        command = _add_command(query_subparsers.add_parser, query)
        command.add_argument(
            "--output",
            help="a new folder to write all rows to; without it the first rows are shown",
        )
        command.add_argument("--format", choices=FORMAT_OPTIONS, default="parquet")
    for job in discover_jobs().values():
        command = _add_command(subparsers.add_parser, job)
        command.add_argument(
            "--warehouse",
            required=True,
            help="the folder in which the jobs keep their tables",
        )
    return parser


def build_command_kwargs(options: argparse.Namespace) -> dict[str, Any]:
    """Build the keyword arguments for the selected job or query. Omitted options fall back to its defaults."""
    provided, kwargs = vars(options), {}
    for parameter in _get_command_parameters(options.function):
        if parameter.annotation in SETTINGS_CLASSES:
            fields = (field.name for field in dataclasses.fields(parameter.annotation))
            kwargs[parameter.name] = parameter.annotation(
                **{name: provided[name] for name in fields if name in provided}
            )
        elif parameter.name in provided:
            kwargs[parameter.name] = provided[parameter.name]
    return kwargs


def _print_report(report: Report) -> None:
    """Print the report's metrics as JSON, then its DataFrames as JSON Lines, one partition at a time."""
    dataframes = {
        name: value for name, value in report.items() if isinstance(value, DataFrame)
    }
    print(
        json.dumps(
            {name: value for name, value in report.items() if name not in dataframes},
            indent=2,
        )
    )
    for df in dataframes.values():
        for (line,) in df.select(F.to_json(F.struct("*"))).toLocalIterator():
            print(line)


def _get_command_parameters(function: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(function).parameters.values())[2:]


def _add_command(
    add_parser: Callable[..., argparse.ArgumentParser], function: Callable
) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    command = add_parser(
        function.__name__, help=description.splitlines()[0], description=description
    )
    command.set_defaults(function=function)
    command.add_argument("--data", required=True, help="the folder with the raw tables")
    command.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    for parameter in _get_command_parameters(function):
        if parameter.annotation in SETTINGS_CLASSES:
            for field in dataclasses.fields(parameter.annotation):
                _add_option(command, field.name, field.type, is_required=False)
        else:
            _add_option(
                command,
                parameter.name,
                parameter.annotation,
                parameter.default is parameter.empty,
            )
    return command


def _add_option(
    command: argparse.ArgumentParser, name: str, annotation: Any, is_required: bool
) -> None:
    """Add the option for a parameter, unless it takes Python objects such as encoders, checks or policies."""
    if isinstance(annotation, UnionType):
        (annotation,) = set(get_args(annotation)) - {NoneType}
    origin_type = get_origin(annotation)
    type_args = get_args(annotation)
    if annotation is bool:
        kwargs = {"action": "store_true"}
    elif annotation in PARSERS:
        kwargs = {"type": PARSERS[annotation], "metavar": annotation.__name__.upper()}
    elif origin_type is Sequence:
        kwargs = {
            "type": PARSERS[type_args[0]],
            "nargs": "*",
            "metavar": type_args[0].__name__.upper(),
        }
    elif origin_type is Mapping and get_origin(type_args[1]) is not Callable:
        kwargs = {"type": json.loads, "metavar": "JSON"}
    else:
        return
    now = datetime.now(UTC).replace(microsecond=0)
    time_defaults = {"run_time": now, "poll_time": now, "run_date": now.date()}
    default = time_defaults.get(name) if is_required else argparse.SUPPRESS
    command.add_argument(
        f"--{name.replace('_', '-')}",
        required=default is None,
        default=default,
        **kwargs,
    )
