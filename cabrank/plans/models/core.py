"""Core models: the zone dimension, the trip facts, the revenue mart and the dashboard metrics."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    month,
    nullifzero,
    replace,
    try_sum,
    year,
)

from cabrank.functions.times import month_start, in_date_range
from cabrank.operators.conform import union_with_label
from cabrank.operators.zones import join_zone, filter_known_zones
from cabrank.plans.reports.revenue import MONTHLY_SUMS
from cabrank.sources.layout import Layout, Partitioning

TRIP_KEY = ("pickup_datetime", "vendorid")
FACT_KEY = (*TRIP_KEY, "service_type")
FACT_LAYOUT = Layout(Partitioning("pickup_month", "pickup_datetime", "month"))


def zone_dimension(zones: DataFrame) -> DataFrame:
    """Build the zone dimension, renaming "Boro" service zones to "Green" after the cabs that serve them."""
    return zones.withColumn(
        "service_zone", replace("service_zone", lit("Boro"), lit("Green"))
    )


def _union_and_join_known_zones(
    trips_by_service: dict[str, DataFrame], zones: DataFrame
) -> DataFrame:
    """Union staged trips, keep those with both zones known, and add borough and zone after each location ID."""
    facts = union_with_label(trips_by_service, "service_type")
    service_type, trip_id, provider, *other_columns = facts.columns
    for prefix in ("pickup", "dropoff"):
        zone_columns = {
            f"{prefix}_borough": col("borough"),
            f"{prefix}_zone": col("zone_name"),
        }
        facts = join_zone(
            facts, filter_known_zones(zones), f"{prefix}_locationid", zone_columns
        )
        insert_at = other_columns.index(f"{prefix}_locationid") + 1
        other_columns[insert_at:insert_at] = zone_columns
    return facts.select(trip_id, provider, service_type, *other_columns)


def trip_facts(green: DataFrame, yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the staged cab trips that start and end in known zones."""
    return _union_and_join_known_zones({"Green": green, "Yellow": yellow}, zones)


def fhv_facts(fhv: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the staged for-hire trips that start and end in known zones."""
    return _union_and_join_known_zones({"FHV": fhv}, zones)


def monthly_zone_revenue(facts: DataFrame) -> DataFrame:
    """Aggregate exact revenue, trip counts and averages by pickup zone name, month and service.

    Location IDs that share a zone name are grouped together.
    """
    avg_distance = try_sum("trip_distance").cast("double") / nullifzero(
        count("trip_distance")
    )
    return facts.groupBy(
        col("pickup_zone").alias("revenue_zone"),
        month_start(col("pickup_datetime")).alias("revenue_month"),
        "service_type",
    ).agg(
        *(try_sum(amount).alias(name) for name, amount in MONTHLY_SUMS.items()),
        count("*").alias("total_monthly_trips"),
        avg("passenger_count").alias("avg_monthly_passenger_count"),
        avg_distance.alias("avg_monthly_trip_distance"),
    )


def compute_service_shares(
    facts: DataFrame, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Compute each service's share of the trips picked up from `start_date` to `end_date`, inclusive."""
    trips_in_range = facts.filter(
        in_date_range(col("pickup_datetime"), start_date, end_date)
    )
    return (
        trips_in_range.groupBy("service_type")
        .agg(count("*").alias("trips"))
        .withColumn("all_trips", F.sum("trips").over(Window.partitionBy()))
        .withColumn("share_percent", 100 * col("trips") / col("all_trips"))
    )


def count_trips_per_month(facts: DataFrame) -> DataFrame:
    """Count trips per pickup month and flag each year's busiest months."""
    counts = facts.groupBy(
        year("pickup_datetime").alias("pickup_year"),
        month("pickup_datetime").alias("pickup_month"),
    ).agg(count("*").alias("trips"))
    return counts.withColumn(
        "is_busiest",
        col("trips") == F.max("trips").over(Window.partitionBy("pickup_year")),
    )
