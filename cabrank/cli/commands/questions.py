"""Commands that run a named query or ad hoc SQL on a directory of source tables."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from cabrank.cli.results import deliver
from cabrank.plans.exploration import analyst_sql
from cabrank.sources.datasets import read_sources

QUERY_PACKAGES = (
    "plans.ingest",
    "plans.reports",
    "plans.models",
    "plans.warehouse",
    "plans.quality",
    "plans.exploration",
    "plans.tips",
    "streaming",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all `queries` modules, keyed by name."""
    modules = (
        import_module(f"cabrank.{package}.queries") for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def list_queries(spark: SparkSession) -> None:
    """List the named queries."""
    for name, function in discover_queries().items():
        print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a named query on a directory of source tables and show or write the result."""
    if name not in discover_queries():
        raise SystemExit(f"there is no query named {name}; see list-queries")
    deliver(discover_queries()[name](spark, data), output)


def sql(
    spark: SparkSession, statement: str, data: str, output: str | None = None
) -> None:
    """Run SQL on a directory of source tables and show or write the result."""
    deliver(analyst_sql.run(spark, statement, read_sources(spark, data)), output)


COMMANDS = (list_queries, query, sql)
