"""Queries that run the revenue reports and enrichment jobs on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabrank.operators.conform import conform_services
from cabrank.operators.user_code import python_rule
from cabrank.plans.ingest.to_lake import backfill_months
from cabrank.plans.reports import enrichment, revenue
from cabrank.sources.datasets import read_source, source_path
from cabrank.sources.lake import Lake
from cabrank.sources.parquet_files import write_parquet
from cabrank.workspace import Workspace

CAB_SERVICES = ("green", "yellow")
COMBINED_VIEW = "cab_trips"
GREEN_HOURLY_SCHEMA = "hour timestamp_ntz, zone bigint, revenue double, count bigint"


def _read_cab_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        service: read_source(spark, data_dir, f"{service}_trips")
        for service in CAB_SERVICES
    }


def trips_conformed_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union green and yellow trips on their common columns and register the `cab_trips` temp view."""
    trips = conform_services(_read_cab_sources(spark, data_dir))
    trips.createOrReplaceTempView(COMBINED_VIEW)
    return trips


def service_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw records per cab service with a SQL query over the combined trips."""
    query = "SELECT service_type, count(*) AS record_count FROM {trips} GROUP BY service_type"
    return spark.sql(query, trips=trips_conformed_union(spark, data_dir))


def monthly_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw trip revenue by pickup zone id, month and service, and write it as one Parquet file."""
    green_path, yellow_path = (
        source_path(data_dir, f"{service}_trips") for service in CAB_SERVICES
    )
    return revenue.write_monthly_revenue(
        spark, green_path, yellow_path, Workspace(spark).path("monthly_revenue")
    )


def yellow_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yellow cab revenue and trip counts per hour and pickup zone since 2020."""
    trips = read_source(spark, data_dir, "yellow_trips")
    return revenue.write_hourly_revenue(trips, Workspace(spark).path("hourly_revenue"))


def green_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report green cab revenue and trip counts per hour and pickup zone since 2020, with an explicit schema."""
    schema = StructType.fromDDL(GREEN_HOURLY_SCHEMA)
    report = (
        revenue.hourly_revenue(read_source(spark, data_dir, "green_trips"))
        .toDF(*schema.names)
        .to(schema)
    )
    return write_parquet(report, Workspace(spark).path("hourly_revenue"))


def hourly_revenue_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the green and yellow hourly reports and return their full outer join on hour and zone."""
    return revenue.write_hourly_total(
        _read_cab_sources(spark, data_dir), Workspace(spark).path("hourly_revenue")
    )


def hourly_revenue_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report green and yellow hourly revenue with zone details, for zones in the zone lookup."""
    workspace = Workspace(spark)
    zones = write_parquet(
        read_source(spark, data_dir, "taxi_zones"), workspace.path("zones")
    )
    joined = revenue.join_hourly_reports(
        *map(revenue.hourly_revenue, _read_cab_sources(spark, data_dir).values())
    )
    return write_parquet(
        revenue.with_zone_details(joined, zones), workspace.path("hourly_revenue")
    )


def fhvhv_base_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each high-volume for-hire trip's dates and zones, with a short code for its dispatching base."""
    return enrichment.with_base_ids(read_source(spark, data_dir, "fhvhv_trips"))


def fhv_base_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per for-hire base, normalizing base numbers with a Python UDF."""
    rule = python_rule(enrichment.base_id_of, "string")
    return enrichment.base_directory(read_source(spark, data_dir, "fhv_trips"), rule)


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each green trip's duration with a batch model that assumes five minutes per mile."""
    return enrichment.predict_durations(
        read_source(spark, data_dir, "green_trips"),
        enrichment.make_constant_pace_model(5),
    )
