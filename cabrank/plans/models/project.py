"""Warehouse project definition: the models, their dependencies and their data tests."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame

from cabrank.functions.trips import PAYMENT_TYPES
from cabrank.operators.checks import (
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    Severity,
    Unique,
)
from cabrank.plans.models import core, staging
from cabrank.sources.layout import DEFAULT_LAYOUT, Layout

ZONE_SEED = "taxi_zones"


@dataclass(frozen=True)
class Model:
    """A named dataset that `define` builds from `inputs`, which are sources or other models.

    For a view, `define` takes the input table names and returns SQL. Otherwise it takes and returns DataFrames.
    An ephemeral model is not materialized; its query plan is inlined into downstream tables.
    """

    name: str
    materialized: Literal["view", "table", "ephemeral"]
    inputs: tuple[str, ...]
    define: Callable[..., str | DataFrame]
    tests: tuple[Check, ...] = ()
    layout: Layout = DEFAULT_LAYOUT


@dataclass(frozen=True)
class QueryTest:
    """A data test defined as a SQL query; each returned row is a failure.

    The query references models and sources in braces, as in `SELECT * FROM {fact_trips}`.
    """

    name: str
    sql: str
    severity: Severity = "error"


def _staging_tests(dropoff_severity: Severity) -> tuple[Check, ...]:
    return (
        Unique("tripid", severity="warn"),
        NotNull("tripid", severity="warn"),
        Relationship("pickup_locationid", ZONE_SEED, "locationid", severity="warn"),
        Relationship(
            "dropoff_locationid", ZONE_SEED, "locationid", severity=dropoff_severity
        ),
        AcceptedValues("payment_type", tuple(PAYMENT_TYPES), severity="warn"),
    )


# Topological order: each model must be listed after its dependencies.
MODELS = (
    Model(
        "stg_green_trips",
        "view",
        ("green_trips",),
        staging.GREEN_CABS.staging_sql,
        _staging_tests("error"),
    ),
    Model(
        "stg_yellow_trips",
        "view",
        ("yellow_trips",),
        staging.YELLOW_CABS.staging_sql,
        _staging_tests("warn"),
    ),
    Model("stg_fhv_trips", "view", ("fhv_trips",), staging.fhv_staging_sql),
    Model("dim_zones", "table", (ZONE_SEED,), core.zone_dimension),
    Model(
        "fact_trips",
        "table",
        ("stg_green_trips", "stg_yellow_trips", "dim_zones"),
        core.trip_facts,
        # Hexadecimal trip IDs make up much of the table, and the default codec can't compress them.
        layout=replace(core.FACT_LAYOUT, compression="zstd"),
    ),
    Model(
        "fact_fhv_trips",
        "table",
        ("stg_fhv_trips", "dim_zones"),
        core.fhv_facts,
        layout=core.FACT_LAYOUT,
    ),
    Model(
        "dm_monthly_zone_revenue",
        "table",
        ("fact_trips",),
        core.monthly_zone_revenue,
        (NotNull("revenue_monthly_total_amount"),),
    ),
)


def _mart_mismatches_sql(trips_sql: str) -> str:
    """Return SQL that finds the services and months where the mart's trip count or revenue differs from `trips_sql`."""
    return f"""
        SELECT *
        FROM (SELECT service_type, date(revenue_month) AS month, sum(total_monthly_trips) AS trips,
                     try_sum(revenue_monthly_total_amount) AS revenue
              FROM {{dm_monthly_zone_revenue}} GROUP BY ALL) mart
        FULL JOIN (SELECT service_type, trunc(date(pickup_datetime), 'month') AS month, count(*) AS trips,
                          try_sum(total_amount) AS revenue
                   FROM {trips_sql} GROUP BY ALL) source
          ON mart.service_type = source.service_type AND mart.month <=> source.month
        WHERE NOT (mart.trips <=> source.trips AND mart.revenue <=> source.revenue)"""


_STAGED_TRIPS = """(SELECT 'Green' AS service_type, * FROM {stg_green_trips}
                    UNION ALL SELECT 'Yellow', * FROM {stg_yellow_trips})"""

QUERY_TESTS = (
    QueryTest("mart_matches_facts", _mart_mismatches_sql("{fact_trips}")),
    QueryTest("mart_matches_staging", _mart_mismatches_sql(_STAGED_TRIPS), "warn"),
    QueryTest(
        "fact_tripid_unique",
        "SELECT tripid FROM {fact_trips} GROUP BY 1 HAVING count(tripid) > 1",
        "warn",
    ),
    QueryTest(
        "zone_name_unique",
        "SELECT zone_name FROM {dim_zones} GROUP BY 1 HAVING count(zone_name) > 1",
        "warn",
    ),
)
