"""Queries that run the data quality audits on a directory of source tables."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cabrank.operators.cleaning import audit_passenger_rules
from cabrank.operators.conform import union_with_label
from cabrank.plans.quality import audits
from cabrank.schemas import LOADED_SOURCES
from cabrank.sources.datasets import read_cab_services, read_source
from cabrank.workspace import Workspace


def dq_duplicate_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the raw trips, distinguishing exact duplicates from key collisions."""
    services = read_cab_services(spark, data_dir)
    duplicates = {
        label: audits.find_duplicate_keys(trips, "vendorid")
        for label, trips in services.items()
    }
    duplicates["FHV"] = audits.find_duplicate_keys(
        read_source(spark, data_dir, "fhv_trips"), "dispatching_base_num"
    )
    return union_with_label(duplicates, "service_type")


def dq_orphan_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zone ids in any trip source that are missing from the zone lookup, with affected row counts."""
    sources = {
        name: read_source(spark, data_dir, name)
        for name in (*LOADED_SOURCES, "fhvhv_trips")
    }
    return audits.find_orphan_zone_ids(
        sources, read_source(spark, data_dir, "taxi_zones")
    )


def dq_source_freshness(
    spark: SparkSession, data_dir: str, now: dt.datetime = dt.datetime(2021, 8, 5, 12)
) -> DataFrame:
    """Check whether each trip source was loaded within six hours of `now`."""
    return audits.freshness(
        {name: read_source(spark, data_dir, name) for name in LOADED_SOURCES}, now
    )


def dq_failing_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw cab trips that fail a standard check or have a dropoff before pickup, with the failed checks."""
    failing_trips, _ = audits.store_failing_trips(
        read_cab_services(spark, data_dir),
        read_source(spark, data_dir, "taxi_zones"),
        Workspace(spark).path("failing_trips"),
        custom={"dropoff_before_pickup": "dropoff_datetime < pickup_datetime"},
    )
    return failing_trips


def passenger_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the effect on yellow trips of dropping zero passenger counts or filling null counts."""
    return audit_passenger_rules(read_source(spark, data_dir, "yellow_trips"))


def revenue_report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw revenue report with the revenue mart, per service and month."""
    zones = read_source(spark, data_dir, "taxi_zones")
    services = read_cab_services(spark, data_dir)
    return union_with_label(
        {
            label: audits.reconcile_revenue(trips, zones)
            for label, trips in services.items()
        },
        "service_type",
    )
