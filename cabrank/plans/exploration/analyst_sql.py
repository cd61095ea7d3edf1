"""Run ad hoc Spark SQL against the trip and zone tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

OVERLONG_TRIPS = """
WITH trips (service_type, pickup_datetime, dropoff_datetime, pulocationid, dolocationid) AS (
    SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime, pulocationid, dolocationid FROM green_trips
    UNION ALL SELECT 'yellow', tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid FROM yellow_trips
    UNION ALL SELECT 'fhv', pickup_datetime, dropoff_datetime, pulocationid, dolocationid FROM fhv_trips
    UNION ALL SELECT 'fhvhv', pickup_datetime, dropoff_datetime, pulocationid, dolocationid FROM fhvhv_trips
)
SELECT service_type, pickup_datetime, dropoff_datetime, dateadd(DAY, 1, pickup_datetime) AS cutoff_time,
       origin.zone_name AS pickup_zone, destination.zone_name AS dropoff_zone,
       CAST(dropoff_datetime - cutoff_time AS DECIMAL(18, 6)) / 3600D AS hours_over
FROM trips, taxi_zones origin, taxi_zones destination
WHERE pulocationid = origin.locationid AND dolocationid = destination.locationid
  AND dropoff_datetime > dateadd(DAY, 1, pickup_datetime)"""


def run(
    spark: SparkSession, statement: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Register `tables` as temporary views under their names and return the result of `statement`."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)
