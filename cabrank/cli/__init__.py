"""Command-line interface. Each command is a function in `commands` whose parameters define its options."""

import argparse
import datetime as dt
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from types import UnionType
from typing import Any, Literal, get_args, get_origin

from cabrank.cli.commands import COMMANDS
from cabrank.operators.checks import DataQualityError
from cabrank.session import get_session

_PARSERS = {dt.date: dt.date.fromisoformat, dt.datetime: dt.datetime.fromisoformat}

# Commands with one of these options use tables that must persist across runs. Spark's default in-memory catalog
# loses them when the process exits.
_CATALOG_OPTIONS = ("table", "schema", "view", "as_table")
_PERSISTENT_CATALOG = {"spark.sql.catalogImplementation": "hive"}


def _argparse_options(annotation: Any) -> dict[str, Any]:
    """Map a type annotation to `add_argument` keyword arguments."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is UnionType:
        return _argparse_options(type_args[0])
    if origin is Sequence:
        return {"nargs": "+", **_argparse_options(type_args[0])}
    if origin is Literal:
        return {"choices": type_args}
    return (
        {"action": "store_true"}
        if annotation is bool
        else {"type": _PARSERS.get(annotation, annotation)}
    )


def _add_command(subparsers: Any, command: Callable[..., None]) -> None:
    description = inspect.getdoc(command)
    parser = subparsers.add_parser(
        command.__name__.replace("_", "-"),
        help=description.splitlines()[0],
        description=description,
    )
    parser.set_defaults(command=command)
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        kwargs = {"required": True}
        if parameter.default is not parameter.empty:
            kwargs = {"default": parameter.default, "help": "default: %(default)s"}
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            **kwargs,
            **_argparse_options(parameter.annotation),
        )


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if an error-severity data quality check fails."""
    parser = argparse.ArgumentParser(
        prog="cabrank", description="Taxi and for-hire trip analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        _add_command(subparsers, command)
    options = vars(parser.parse_args(argv))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cabrank").setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    if any(options.get(name) for name in _CATALOG_OPTIONS):
        spark_conf = _PERSISTENT_CATALOG | spark_conf
    spark = get_session(options.pop("master"), spark_conf)
    try:
        options.pop("command")(spark, **options)
    except DataQualityError as exc:
        print(exc, file=sys.stderr)
        return 1
    return 0
