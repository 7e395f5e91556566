"""Command-line interface: `tallyhouse <area> <command> [options]` and `tallyhouse query <name>`.

Public functions in a domain's `commands` module are exposed as commands, and those in its `queries`
module as queries. Parameters after the Spark session become options. `--run-date` and `--now`
default to the current UTC date and time unless the function defines its own default.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from importlib import import_module
from types import NoneType, UnionType
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import JobError
from tallyhouse.functions.clock import utc_now
from tallyhouse.session import build_session

log = logging.getLogger(__name__)

DOMAINS = [
    "plans",
    "ingest",
    "warehouse",
    "reports",
    "quality",
    "sensors",
    "streaming",
    "serving",
    "monitoring",
    "governance",
    "ml",
]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on `JobError`."""
    return run_command(build_parser(), argv)


def run_command(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> int:
    """Parse the arguments and dispatch to a function registered with `add_subcommands`."""
    options = vars(parser.parse_args(argv))
    command, master, output, show_rows = (
        options.pop(k) for k in ("run", "master", "output", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(command.__name__, master)
    try:
        result = command(spark, **options)
    except JobError as error:
        log.error("%s", error)
        return 1
    if isinstance(result, DataFrame) and output:
        result.write.parquet(output)
    elif isinstance(result, DataFrame):
        result.show(show_rows, truncate=False)
    elif result is not None:
        print(result)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands and queries."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description=__doc__.partition("\n")[0]
    )
    subparsers = parser.add_subparsers(required=True, metavar="AREA")
    for domain in DOMAINS:
        help_text = import_module(f"tallyhouse.{domain}").__doc__
        add_subcommands(
            subparsers.add_parser(domain, help=help_text),
            get_public_functions(domain, "commands"),
        )
    help_text = (
        "Run a query on a folder of source tables, and keep nothing but its result."
    )
    add_subcommands(subparsers.add_parser("query", help=help_text), get_all_queries())
    return parser


def get_public_functions(domain: str, module_name: str) -> list[Callable[..., Any]]:
    """Return the public functions defined in a domain's module."""
    module = import_module(f"tallyhouse.{domain}.{module_name}")
    functions = (value for value in vars(module).values() if inspect.isfunction(value))
    return [
        f for f in functions if f.__module__ == module.__name__ and f.__name__[0] != "_"
    ]


def get_all_queries() -> list[Callable[..., DataFrame]]:
    """Return the query functions from all domains."""
    return [
        query for domain in DOMAINS for query in get_public_functions(domain, "queries")
    ]


def add_subcommands(
    parent: argparse.ArgumentParser, functions: list[Callable[..., Any]]
) -> None:
    subparsers = parent.add_subparsers(required=True, metavar="COMMAND")
    time_defaults = {"now": utc_now(), "run_date": utc_now().date()}
    for function in functions:
        docstring = inspect.getdoc(function)
        parser = subparsers.add_parser(
            function.__name__.replace("_", "-"),
            help=docstring.partition("\n")[0],
            description=docstring,
        )
        parser.set_defaults(run=function)
        for name, parameter in list(inspect.signature(function).parameters.items())[1:]:
            has_default = parameter.default is not parameter.empty
            default = parameter.default if has_default else time_defaults.get(name)
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                default=default,
                required=not has_default and name not in time_defaults,
                help=None if default is None else "default: %(default)s",
                **_get_argument_options(parameter.annotation),
            )
        parser.add_argument(
            "--master", help="Spark master; leave out under spark-submit"
        )
        parser.add_argument(
            "--output", help="new folder to write the result to, as Parquet"
        )
        parser.add_argument(
            "--show", type=int, default=50, help="result rows to print otherwise"
        )


def _get_argument_options(annotation: Any) -> dict[str, Any]:
    """Map a type annotation to keyword arguments for `add_argument`."""
    origin = get_origin(annotation)
    type_args = [a for a in get_args(annotation) if a is not NoneType]
    if origin is UnionType:
        return _get_argument_options(type_args[0])
    if origin is Sequence:
        return {**_get_argument_options(type_args[0]), "nargs": "+"}
    if origin is Literal:
        return {"choices": type_args}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {
        "type": {date: date.fromisoformat, datetime: _iso_time}.get(
            annotation, annotation
        )
    }


def _iso_time(text: str) -> datetime:
    dt = datetime.fromisoformat(text)
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)
