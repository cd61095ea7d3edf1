"""Ingestion jobs that run on a directory of source tables. Each job reads back and returns its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from cabrank.functions.trips import sum_to_cents
from cabrank.operators.conform import union_all
from cabrank.operators.loads import split_into_runs
from cabrank.plans.ingest import inspection, to_lake
from cabrank.sources.datasets import read_source
from cabrank.sources.lake import Lake
from cabrank.workspace import Workspace

DATABASE_URL_SETTING = "spark.cabrank.database.url"


def fhvhv_split_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite FHVHV trips as 24 evenly sized files per pickup month and return per-partition statistics."""
    trips_df = read_source(spark, data_dir, "fhvhv_trips")
    written_df = to_lake.split_by_pickup_month(trips_df, Workspace(spark).path("fhvhv"))
    return written_df.groupBy("pickup_year", "pickup_month").agg(
        count("*").alias("row_count"),
        sum_to_cents("driver_pay").alias("driver_pay"),
        count_distinct("_metadata.file_path").cast("int").alias("file_count"),
    )


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw CSV lines from all services that fail schema validation, with the rejection reason."""
    lines_df = read_source(spark, data_dir, "trip_csv_lines")
    return inspection.quarantine_bad_lines(
        lines_df, Workspace(spark).path("quarantine")
    ).rejected_lines


def csv_file_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted and rejected line counts per raw CSV file, to identify files that need redelivery."""
    lines_df = read_source(spark, data_dir, "trip_csv_lines")
    return inspection.quarantine_bad_lines(
        lines_df, Workspace(spark).path("quarantine")
    ).file_report


def csv_infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each raw CSV file from its first 1,000 lines."""
    lines_df = read_source(spark, data_dir, "trip_csv_lines")
    return inspection.propose_schemas(
        lines_df, Workspace(spark).path("schemas")
    ).column_types
