"""Command-line interface: one sub-command per operational job, plus ``run`` for the predefined plans."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import UTC, date, datetime
from typing import get_args, get_origin

from pyspark.sql import SparkSession

import ordermill
from ordermill.analytics.wording import UnclearQuestion
from ordermill.commands import COMMANDS
from ordermill.functions.dates import Period
from ordermill.plans.catalogue import PLANS
from ordermill.session import build_session


def period(text: str) -> Period:
    """Parse a single date or a ``FIRST..LAST`` range in which either bound may be omitted."""
    start, end = text.split("..") if ".." in text else (text, text)
    return Period(
        date.fromisoformat(start) if start else date.min,
        date.fromisoformat(end) if end else date.max,
    )


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_ARGUMENT_PARSERS = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: instant,
    Period: period,
}


def _add_option(
    parser: argparse.ArgumentParser,
    parameter: inspect.Parameter,
    defaults: dict[str, object],
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    arg_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
    default = defaults.get(parameter.name, parameter.default)
    nargs = "+" if get_origin(parameter.annotation) is Sequence else None
    if parameter.name == "folder":
        parser.add_argument("folder", help="a snapshot or a warehouse; it is only read")
    elif arg_type is bool:
        parser.add_argument(flag, action="store_true")
    elif default is parameter.empty:
        parser.add_argument(
            flag, type=_ARGUMENT_PARSERS[arg_type], nargs=nargs, required=True
        )
    elif arg_type in _ARGUMENT_PARSERS:
        parser.add_argument(
            flag,
            type=_ARGUMENT_PARSERS[arg_type],
            nargs=nargs,
            default=default,
            help="default: %(default)s",
        )


def _add_command(subparsers, name: str, function: Callable) -> None:
    summary = inspect.getdoc(function).splitlines()[0]
    parser = subparsers.add_parser(name, help=summary, description=summary)
    parser.set_defaults(function=function)
    now = datetime.now(UTC)
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        _add_option(
            parser,
            parameter,
            {"today": now.date(), "now": now, "period": Period(end=now.date())},
        )
    parser.add_argument(
        "--output", help="a new folder to write the whole result to, as Parquet"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print without --output",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, deriving each sub-command's options from its function signature."""
    parser = argparse.ArgumentParser(prog="ordermill", description=ordermill.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        _add_command(subparsers, command.__name__.replace("_", "-"), command)
    run_parser = subparsers.add_parser(
        "run", help="Run a report, or rehearse a job on a copy of the tables."
    )
    plan_subparsers = run_parser.add_subparsers(required=True, metavar="PLAN")
    for name, plan in PLANS.items():
        _add_command(plan_subparsers, name, plan)
    return parser


def _execute(spark: SparkSession, options: argparse.Namespace) -> None:
    parameters = inspect.signature(options.function).parameters
    kwargs = {
        name: value for name, value in vars(options).items() if name in parameters
    }
    result = options.function(spark, **kwargs)
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(options.show, truncate=False)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one sub-command and return the exit code, creating a Spark session if none is given."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(ordermill.__name__).setLevel(logging.INFO)
    try:
        with nullcontext(spark) if spark else build_session() as session:
            _execute(session, options)
    except UnclearQuestion as error:
        print(error, file=sys.stderr)
        return 2
    return 0
