"""Exploratory queries that run on a directory of source tables."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cabrank.operators.zones import find_orphan_zone_rows
from cabrank.plans.exploration import analyst_sql
from cabrank.plans.warehouse.maintenance import delete_where
from cabrank.sources.datasets import read_cab_services, read_source
from cabrank.sources.tables import Table
from cabrank.workspace import Workspace

RETIRED_ZONE = 142


def fhvhv_license_trips(
    spark: SparkSession, data_dir: str, license_number: str = "HV0003"
) -> DataFrame:
    """Return the pickup and dropoff times and zones of FHVHV trips for one operator license."""
    trips_df = read_source(spark, data_dir, "fhvhv_trips").filter(
        col("hvfhs_license_num") == license_number
    )
    return trips_df.select(
        "pickup_datetime", "dropoff_datetime", "pulocationid", "dolocationid"
    )


def sql_overlong_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips from all services that lasted more than a day, using ad hoc SQL."""
    table_names = (
        "green_trips",
        "yellow_trips",
        "fhv_trips",
        "fhvhv_trips",
        "taxi_zones",
    )
    tables = {name: read_source(spark, data_dir, name) for name in table_names}
    return analyst_sql.run(spark, analyst_sql.OVERLONG_TRIPS, tables)
