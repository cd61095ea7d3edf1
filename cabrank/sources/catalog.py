"""Manage schemas, views and external tables in the Spark catalog."""

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from cabrank.schemas import Columns, to_ddl
from cabrank.sources.storage import Storage


def to_sql_literal(value: object) -> str:
    """Format a value as an escaped SQL string literal."""
    escaped = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def to_sql_properties(properties: Mapping[str, object]) -> str:
    """Format a mapping as the body of an OPTIONS or TBLPROPERTIES clause."""
    return ", ".join(
        f"{to_sql_literal(key)} = {to_sql_literal(value)}"
        for key, value in properties.items()
    )


def create_schema(spark: SparkSession, name: str, location: str | None = None) -> None:
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {name}"
        + (f" LOCATION {to_sql_literal(location)}" if location else "")
    )


def replace_view(spark: SparkSession, name: str, query: str) -> None:
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def replace_external_table(
    spark: SparkSession,
    name: str,
    patterns: Sequence[str],
    columns: Columns,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> None:
    """Create or replace an external table over existing files. Fail if the name belongs to another table type.

    Every glob pattern must match at least one path, because Spark would read a mistyped location as an empty table.
    """
    storage = Storage(spark)
    if unmatched := [pattern for pattern in patterns if not storage.glob(pattern)]:
        raise FileNotFoundError(f"nothing matches {unmatched}")
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        spark.sql(f"DROP TABLE {name}")
    settings = {
        **(options or {}),
        "path": merge_glob_patterns([storage.qualified(path) for path in patterns]),
    }
    spark.sql(
        f"CREATE TABLE {name} ({to_ddl(columns)}) USING {file_format} OPTIONS ({to_sql_properties(settings)})"
    )


def merge_glob_patterns(patterns: Sequence[str]) -> str:
    """Merge patterns into one brace glob under their common parent, since a table has only one location."""
    if len(patterns) == 1:
        return patterns[0]
    parent = patterns[0]
    while parent and not all(pattern.startswith(f"{parent}/") for pattern in patterns):
        parent = parent.rpartition("/")[0]
    if not parent or parent.endswith("/"):
        raise ValueError(
            f"the files of one table must be on one file system: {list(patterns)}"
        )
    return f"{parent}/{{{','.join(pattern.removeprefix(f'{parent}/') for pattern in patterns)}}}"


def list_tables(spark: SparkSession, schema: str) -> list[str]:
    """Return the sorted table names in a schema, excluding permanent and temporary views."""
    tables = spark.catalog.listTables(schema)
    return sorted(
        table.name for table in tables if table.tableType in ("MANAGED", "EXTERNAL")
    )
