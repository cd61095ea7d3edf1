"""Commands that inspect CSV files and load them into a database, the lake or the warehouse."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import SparkSession

from cabrank.cli.results import deliver
from cabrank.plans.ingest import inspection, to_lake, to_tables
from cabrank.schemas import CSV_LAYOUTS, FHVHV_COLUMNS
from cabrank.sources import line_archive
from cabrank.sources.csv_files import read_untyped
from cabrank.sources.database import Database
from cabrank.sources.external_csv import ExternalCsvTable
from cabrank.sources.lake import Lake
from cabrank.sources.parquet_files import read_parquet

Service = Literal["yellow", "green", "fhv", "fhvhv"]


def preview_csv(spark: SparkSession, files: Sequence[str]) -> None:
    """Show the first rows of CSV files as strings, using the header for column names."""
    deliver(read_untyped(spark, files))


def inspect_csv(spark: SparkSession, landing: str, output: str) -> None:
    """Quarantine malformed lines from a landing directory and infer a schema for each file."""
    lines = line_archive.pack(spark, landing)
    inspection.quarantine_bad_lines(lines, output)
    inspection.propose_schemas(lines, output)


def load_database(
    spark: SparkSession,
    files: Sequence[str],
    url: str,
    table: str,
    service: Service = "yellow",
    connections: int = 8,
) -> None:
    """Overwrite a database table over JDBC with the valid rows from CSV files."""
    to_tables.load_database(
        spark, files, Database(url, max_connections=connections), table, service
    )


def load_occupied(
    spark: SparkSession, files: Sequence[str], table: str, trial_rows: int | None = None
) -> None:
    """Overwrite a warehouse table with yellow trips from CSV files, excluding trips with zero passengers."""
    to_tables.load_occupied_trips(spark, files, table, trial_rows=trial_rows)


def convert_months(
    spark: SparkSession,
    landing: str,
    lake: str,
    service: Service,
    year: int,
    months: Sequence[int] = tuple(to_lake.ALL_MONTHS),
) -> None:
    """Overwrite monthly lake partitions with the valid rows from their CSV files."""
    to_lake.convert_months(landing, Lake(spark, lake, service), year, months)


def fill_lake(
    spark: SparkSession,
    landing: str,
    lake: str,
    service: Service,
    years: Sequence[int],
    files: int = 4,
) -> None:
    """Backfill missing monthly lake partitions and show a summary of all months.

    With --files 0, each month's file count is derived from its data size.
    """
    target = Lake(spark, lake, service)
    to_lake.backfill_months(landing, target, years, files or None)
    to_lake.describe_months(target, years).orderBy("file_year", "file_month").show(
        12 * len(years)
    )


def csv_to_parquet(
    spark: SparkSession,
    sources: Sequence[str],
    output: str,
    service: Service,
    files: int = 12,
    any_header: bool = False,
) -> None:
    """Convert CSV files to evenly sized Parquet files in a new directory."""
    to_lake.csv_to_parquet(spark, sources, output, service, files, any_header)


def split_months(spark: SparkSession, trips: str, output: str, files: int = 24) -> None:
    """Rewrite high-volume for-hire (FHVHV) trips as evenly sized files partitioned by pickup month."""
    to_lake.split_by_pickup_month(
        read_parquet(spark, trips, FHVHV_COLUMNS), output, files
    )


def append_trips(spark: SparkSession, trips: str, table: str) -> None:
    """Append Parquet trips to a warehouse table, filling null passenger counts with 0."""
    to_tables.append_to_warehouse(spark.read.parquet(trips), table)


def declare_external(
    spark: SparkSession, table: str, patterns: Sequence[str], service: Service
) -> None:
    """Register CSV files as a typed external table without copying them."""
    ExternalCsvTable(spark, table, CSV_LAYOUTS[service]).declare(patterns)


COMMANDS = (
    preview_csv,
    inspect_csv,
    load_database,
    load_occupied,
    convert_months,
    fill_lake,
    csv_to_parquet,
    split_months,
    append_trips,
    declare_external,
)
