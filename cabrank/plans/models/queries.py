"""Queries that build the warehouse models in a new schema from a directory of source tables."""

import datetime as dt
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cabrank.operators.conform import union_with_label
from cabrank.operators.loads import compute_load_cutoffs
from cabrank.plans.models import core, incremental, release
from cabrank.plans.models.build import (
    BUILD_RESULT_SCHEMA,
    CHECK_RESULT_SCHEMA,
    QUERY_TEST_RESULT_SCHEMA,
    Warehouse,
)
from cabrank.plans.models.monthly_load import MonthlyLoad, list_delivered_months
from cabrank.plans.models.project import MODELS, ZONE_SEED
from cabrank.plans.models.staging import CAB_SERVICES
from cabrank.schemas import LOADED_AT
from cabrank.sources.csv_files import write_seed
from cabrank.sources.datasets import read_cab_services, read_source, create_small_df
from cabrank.sources.tables import Table
from cabrank.workspace import Workspace


def _build_warehouse(
    spark: SparkSession, data_dir: str, *model_names: str, **options
) -> Warehouse:
    """Create a warehouse and materialize the given models and their upstream dependencies."""
    warehouse = Warehouse(spark, Workspace(spark).schema, **options)
    warehouse.materialize_from(data_dir, *model_names)
    return warehouse


def _build_model(
    spark: SparkSession, data_dir: str, model_name: str, **options
) -> DataFrame:
    return _build_warehouse(spark, data_dir, model_name, **options).read(model_name)


def _create_seeded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse and load the zone lookup from a CSV seed."""
    workspace = Workspace(spark)
    write_seed(read_source(spark, data_dir, ZONE_SEED), workspace.path("zone_list"))
    warehouse = Warehouse(spark, workspace.schema)
    warehouse.load_zones(workspace.path("zone_list"))
    return warehouse


def stg_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the green trips staging view, with one typed row per vendor and pickup time."""
    return _build_model(spark, data_dir, "stg_green_trips")


def stg_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the yellow trips staging view, which has the same schema as the green view."""
    return _build_model(spark, data_dir, "stg_yellow_trips")


def stg_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view of 2019 for-hire trips, without deduplication."""
    return _build_model(spark, data_dir, "stg_fhv_trips")


def staging_test_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the three staging views in test mode, which limits each to 100 rows."""
    view_names = [model.name for model in MODELS if model.materialized == "view"]
    warehouse = _build_warehouse(spark, data_dir, *view_names, test_run=True)
    output_columns = (
        "tripid",
        "pickup_datetime",
        "pickup_locationid",
        "dropoff_locationid",
    )
    return union_with_label(
        {name: warehouse.read(name).select(*output_columns) for name in view_names},
        "model_name",
    )


def dim_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone dimension from the zone lookup's CSV seed."""
    warehouse = _create_seeded_warehouse(spark, data_dir)
    warehouse.materialize(warehouse.models["dim_zones"])
    return warehouse.read("dim_zones")


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of deduplicated green and yellow trips between known zones."""
    return _build_model(spark, data_dir, "fact_trips")


def fact_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of 2019 for-hire trips between known zones."""
    return _build_model(spark, data_dir, "fact_fhv_trips")


def dm_monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the revenue mart: exact sums of the trip facts by pickup zone name, month and service."""
    return _build_model(spark, data_dir, "dm_monthly_zone_revenue")


def service_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the green and yellow cab shares of the 2019 and 2020 trip facts."""
    facts = _build_model(
        spark, data_dir, "fact_trips", ephemeral=["dim_zones", "fact_trips"]
    )
    return core.compute_service_shares(
        facts, dt.date(2019, 1, 1), dt.date(2020, 12, 31)
    )


def fhv_trips_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count for-hire trip facts per month of 2019 and flag the busiest month."""
    facts = _build_model(
        spark, data_dir, "fact_fhv_trips", ephemeral=["dim_zones", "fact_fhv_trips"]
    )
    return core.count_trips_per_month(facts)


def model_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every declared data test, continuing after failures, and return the results."""
    tested_models = [model.name for model in MODELS if model.tests]
    table_models = [model.name for model in MODELS if model.materialized == "table"]
    warehouse = _build_warehouse(
        spark, data_dir, *tested_models, ephemeral=table_models
    )
    return create_small_df(
        spark, warehouse.test(warehouse.select(*tested_models)), CHECK_RESULT_SCHEMA
    )


def model_query_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the aggregate and cross-model data tests written as standalone SQL queries."""
    warehouse = _build_warehouse(spark, data_dir, "dm_monthly_zone_revenue")
    return create_small_df(spark, warehouse.run_query_tests(), QUERY_TEST_RESULT_SCHEMA)


def fact_trips_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip facts that would change if staging kept each trip's most recently loaded record."""
    sql_builders = {
        (service.source,): partial(service.staging_sql, prefer=[f"{LOADED_AT} DESC"])
        for service in CAB_SERVICES
    }
    changed_models = [
        replace(model, define=sql_builders[model.inputs])
        for model in MODELS
        if model.inputs in sql_builders
    ]
    production = _build_warehouse(spark, data_dir, "fact_trips")
    return release.preview(
        production, changed_models, data_dir, "fact_trips", core.FACT_KEY
    ).differences.selectExpr(
        "service_type",
        "vendorid",
        "pickup_datetime",
        "change_type",
        "array_join(changed_columns, ',') AS changed_columns",
        "production.total_amount AS production_total_amount",
        "candidate.total_amount AS candidate_total_amount",
    )


def model_build_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the whole warehouse, and report each model's status and size."""
    warehouse = _create_seeded_warehouse(spark, data_dir)
    warehouse.attach_sources(data_dir, ["green_trips", "yellow_trips", "fhv_trips"])
    return create_small_df(
        spark, warehouse.build(warehouse.select()), BUILD_RESULT_SCHEMA
    )


def fact_trips_incremental_merge(
    spark: SparkSession, data_dir: str, num_runs: int = 3
) -> DataFrame:
    """Incrementally upsert all loads, including corrections, and return the resulting trip facts."""
    table = Workspace(spark).table("fact_trips")
    sources = read_cab_services(spark, data_dir)
    zones = read_source(spark, data_dir, ZONE_SEED)
    for cutoff in compute_load_cutoffs(num_runs, *sources.values()):
        incremental.merge_trip_facts(sources, zones, table, cutoff)
    return Table.open(spark, table).read()


def yellow_incremental_append(
    spark: SparkSession, data_dir: str, num_runs: int = 3
) -> DataFrame:
    """Incrementally append yellow trips not yet in the table and return the deduplicated result."""
    table = Workspace(spark).table("unique_yellow_trips")
    source = read_source(spark, data_dir, "yellow_trips")
    for cutoff in compute_load_cutoffs(num_runs, source):
        incremental.append_new_trips(source, table, cutoff)
    return Table.open(spark, table).read()
