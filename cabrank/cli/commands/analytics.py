"""Commands that write revenue reports, build models and run data quality checks."""

import datetime as dt
from collections.abc import Sequence
from pkgutil import resolve_name

from pyspark.sql import SparkSession

from cabrank.cli.results import deliver
from cabrank.operators.user_code import python_rule
from cabrank.plans.models import core, incremental, release
from cabrank.plans.models.build import Warehouse, raise_on_error
from cabrank.plans.models.monthly_load import MonthlyLoad, list_delivered_months
from cabrank.plans.models.project import QUERY_TESTS, QueryTest
from cabrank.plans.quality import audits
from cabrank.plans.reports import enrichment, revenue
from cabrank.schemas import LOADED_SOURCES, ZONE_LOOKUP_COLUMNS
from cabrank.sources.csv_files import read_seed
from cabrank.sources.datasets import read_cab_services, read_source
from cabrank.sources.lake import Month


def monthly_revenue(
    spark: SparkSession, green: str, yellow: str, output: str, as_table: bool = False
) -> None:
    """Write revenue per zone, month and service to a single Parquet file or a new warehouse table."""
    job = revenue.store_monthly_revenue if as_table else revenue.write_monthly_revenue
    job(spark, green, yellow, output)


def hourly_revenue(spark: SparkSession, green: str, yellow: str, output: str) -> None:
    """Write revenue per hour and zone for each service, plus a report joining both services."""
    revenue.write_hourly_total(revenue.read_cab_trips(spark, green, yellow), output)


def build_models(
    spark: SparkSession,
    data: str,
    zones_csv: str,
    schema: str,
    select: Sequence[str] = (),
    ancestors: bool = False,
    test_run: bool = False,
) -> None:
    """Build and test all models, or the selected ones, in a target schema."""
    warehouse = Warehouse(spark, schema, test_run=test_run)
    warehouse.load_zones(zones_csv)
    warehouse.attach_sources(data, LOADED_SOURCES)
    results = warehouse.build(warehouse.select(*select, ancestors=ancestors))
    print(*results, sep="\n")
    raise_on_error(results)


def load_months(
    spark: SparkSession,
    landing: str,
    lake: str,
    zones_csv: str,
    schema: str,
    months: Sequence[str] = (),
) -> None:
    """Load new green and yellow CSV files through to the revenue mart, for all months or those given as YYYY-MM."""
    target_months = [
        Month(*map(int, month.split("-"))) for month in months
    ] or list_delivered_months(spark, landing)
    MonthlyLoad(spark, landing, lake, schema).apply(
        target_months, read_seed(spark, zones_csv, ZONE_LOOKUP_COLUMNS)
    )


def preview_release(
    spark: SparkSession, data: str, schema: str, changed: str, output: str | None = None
) -> None:
    """Diff a schema's trip facts against a build with changed models, a list referenced as MODULE:NAME."""
    preview = release.preview(
        Warehouse(spark, schema),
        resolve_name(changed),
        data,
        "fact_trips",
        core.FACT_KEY,
    )
    deliver(preview.differences, output)


def base_directory(
    spark: SparkSession,
    data: str,
    rule: str,
    result_type: str = "string",
    output: str | None = None,
) -> None:
    """List for-hire bases and their trips, grouped by a Python function referenced as MODULE:NAME."""
    trips = read_source(spark, data, "fhv_trips")
    deliver(
        enrichment.base_directory(trips, python_rule(resolve_name(rule), result_type)),
        output,
    )


def merge_facts(
    spark: SparkSession, data: str, table: str, until: dt.datetime | None = None
) -> None:
    """Incrementally merge new loads into a trip fact table."""
    incremental.merge_trip_facts(
        read_cab_services(spark, data),
        read_source(spark, data, "taxi_zones"),
        table,
        until,
    )


def append_new_trips(
    spark: SparkSession, data: str, table: str, until: dt.datetime | None = None
) -> None:
    """Incrementally append new yellow trips to a table."""
    incremental.append_new_trips(read_source(spark, data, "yellow_trips"), table, until)


def check_models(spark: SparkSession, schema: str, select: Sequence[str] = ()) -> None:
    """Run data tests on models that have already been built."""
    warehouse = Warehouse(spark, schema)
    results = warehouse.test(warehouse.select(*select))
    print(*results, sep="\n")
    raise_on_error(results)


def check_queries(
    spark: SparkSession,
    schema: str,
    error: Sequence[str] = (),
    warn: Sequence[str] = (),
) -> None:
    """Run query-based data tests. Add custom tests with --error 'NAME=SELECT ... FROM {fact_trips}'."""
    specs = {"error": error, "warn": warn}
    custom_tests = [
        QueryTest(*test.split("=", 1), severity)
        for severity, tests in specs.items()
        for test in tests
    ]
    results = Warehouse(spark, schema).run_query_tests([*QUERY_TESTS, *custom_tests])
    print(*results, sep="\n")
    raise_on_error(results)


def check_freshness(
    spark: SparkSession,
    data: str,
    now: dt.datetime | None = None,
    max_age_hours: float = audits.MAX_AGE_HOURS,
) -> None:
    """Report source freshness and fail if any trip source is stale."""
    sources = {name: read_source(spark, data, name) for name in LOADED_SOURCES}
    report = audits.freshness(sources, now or dt.datetime.now(), max_age_hours)
    report.show()
    audits.raise_if_stale(report)


def check_trips(
    spark: SparkSession, data: str, output: str, custom: Sequence[str] = ()
) -> None:
    """Store the cab trips that fail a row-level check. Add your own as --custom 'refund=total_amount < 0'."""
    conditions = dict(check.split("=", 1) for check in custom)
    zones = read_source(spark, data, "taxi_zones")
    audits.store_failing_trips(
        read_cab_services(spark, data), zones, output, conditions
    )


COMMANDS = (
    monthly_revenue,
    hourly_revenue,
    build_models,
    load_months,
    preview_release,
    base_directory,
    merge_facts,
    append_new_trips,
    check_models,
    check_queries,
    check_freshness,
    check_trips,
)
