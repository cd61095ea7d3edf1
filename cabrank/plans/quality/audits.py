"""Data quality audits of the raw trip sources."""

import datetime as dt
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from cabrank.functions.times import (
    epoch_micros,
    to_micros,
    month_start,
    timestamp_ntz_lit,
)
from cabrank.functions.trips import PAYMENT_TYPES, sum_to_cents
from cabrank.operators import checks
from cabrank.operators.conform import (
    conform_services,
    union_with_label,
    normalize_timestamp_names,
)
from cabrank.operators.dedup import first_per_key, semi_join
from cabrank.operators.sizing import broadcast_if_small
from cabrank.operators.tally import WriteMetrics
from cabrank.operators.zones import find_orphan_zone_rows, join_zone, filter_known_zones
from cabrank.schemas import LOADED_AT
from cabrank.sources.parquet_files import write_parquet
from cabrank.workspace import stored

log = logging.getLogger(__name__)

ZONE_COLUMNS = ("pulocationid", "dolocationid")
MAX_AGE_HOURS = 6.0

TRIP_CHECKS: Mapping[str, checks.Check] = {
    "vendor_null": checks.NotNull("vendorid"),
    "payment_type_unlisted": checks.AcceptedValues(
        "payment_type", tuple(PAYMENT_TYPES)
    ),
    "pickup_zone_unlisted": checks.Relationship("pulocationid", "zones", "locationid"),
    "dropoff_zone_unlisted": checks.Relationship("dolocationid", "zones", "locationid"),
}


def find_duplicate_keys(trips: DataFrame, provider_column: str) -> DataFrame:
    """Find duplicate (`provider_column`, pickup time) keys and count their rows, distinct versions and loads.

    One distinct version means exact duplicates; more mean corrections or key collisions between different trips.
    Keys are counted first using only the two key columns, and only rows with duplicate keys are compared. The
    distinct counts shuffle on the whole row, so a skewed key is spread across all tasks.
    """
    trips = normalize_timestamp_names(trips).filter(col(provider_column).isNotNull())
    key = (provider_column, "pickup_datetime")
    duplicate_keys = stored(
        trips.groupBy(*key).count().filter("count > 1").select(*key)
    )
    version = struct(*(name for name in trips.columns if name not in (*key, LOADED_AT)))
    return (
        semi_join(trips, broadcast_if_small(duplicate_keys), key)
        .groupBy(col(provider_column).alias("provider"), "pickup_datetime")
        .agg(
            count("*").alias("row_count"),
            count_distinct(version).alias("distinct_versions"),
            count_distinct(LOADED_AT).alias("load_count"),
        )
        .withColumn("provider", col("provider").cast("string"))
    )


def find_orphan_zone_ids(
    sources: Mapping[str, DataFrame], zones: DataFrame
) -> DataFrame:
    """Count rows per source, column and zone id missing from the zone lookup, aggregating before the join."""
    zone_ids = {
        name: trips.unpivot([], list(ZONE_COLUMNS), "column_name", "locationid")
        for name, trips in sources.items()
    }
    grouped = union_with_label(zone_ids, "table_name").groupBy(
        "table_name", "column_name", "locationid"
    )
    return find_orphan_zone_rows(
        grouped.agg(count("*").alias("failing_rows")), zones, "locationid"
    )


def freshness(
    sources: Mapping[str, DataFrame],
    now: dt.datetime,
    max_age_hours: float = MAX_AGE_HOURS,
) -> DataFrame:
    """Return each source's last load time and age, with status 'error' if it is stale or was never loaded."""
    last_loads = {
        name: df.agg(F.max(LOADED_AT).alias("last_loaded_at"))
        for name, df in sources.items()
    }
    age_hours = (
        epoch_micros(timestamp_ntz_lit(now)) - epoch_micros(col("last_loaded_at"))
    ) / to_micros(dt.timedelta(hours=1))
    status = when(age_hours <= max_age_hours, "pass").otherwise("error")
    return union_with_label(last_loads, "table_name").withColumns(
        {"age_hours": age_hours, "status": status}
    )


def raise_if_stale(report: DataFrame) -> None:
    """Raise `DataQualityError` if any source in a `freshness` report has status 'error'."""
    if stale_sources := [
        row.table_name for row in report.filter("status = 'error'").collect()
    ]:
        raise checks.DataQualityError(f"stale sources: {', '.join(stale_sources)}")


def store_failing_trips(
    services: Mapping[str, DataFrame],
    zones: DataFrame,
    output: str,
    custom: Mapping[str, str] | None = None,
) -> tuple[DataFrame, dict[str, int]]:
    """Write cab trips that fail a row-level check to a new directory, with the names of the failed checks.

    `custom` maps additional check names to SQL predicates that are true for a failing trip. Returns the
    written rows and the failure count per check.
    """
    all_checks = {
        **TRIP_CHECKS,
        **{name: checks.Custom("*", sql) for name, sql in (custom or {}).items()},
    }
    output_columns = (
        "service_type",
        "vendorid",
        "pickup_datetime",
        "dropoff_datetime",
        *ZONE_COLUMNS,
        "payment_type",
    )
    failures = checks.failing_rows(
        conform_services(services), all_checks, {"zones": zones}
    )
    failures = failures.select(*output_columns, "failed_checks")
    metrics = WriteMetrics(
        failures,
        **{
            name: count_if(array_contains("failed_checks", name)) for name in all_checks
        },
    )
    written = write_parquet(
        metrics.rows.withColumn("failed_checks", array_join("failed_checks", ",")),
        output,
    )
    failure_counts = metrics.result()
    log.info("failing trips per check: %s", failure_counts)
    return written, failure_counts


def reconcile_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Reconcile one service's raw trips with the trip facts per pickup month, counting dropped rows by reason."""
    trips = normalize_timestamp_names(trips)
    month = month_start(col("pickup_datetime")).alias("revenue_month")
    raw_totals = trips.groupBy(month).agg(
        count("*").alias("raw"),
        count("vendorid").alias("keyed"),
        F.sum("total_amount").alias("raw_amount"),
    )

    deduplicated = first_per_key(
        trips.filter(col("vendorid").isNotNull()), ["pickup_datetime", "vendorid"]
    )
    for column in ZONE_COLUMNS:
        deduplicated = join_zone(
            deduplicated,
            filter_known_zones(zones),
            column,
            {f"{column}_known": lit(True)},
            "left",
        )
    has_known_zones = col("pulocationid_known") & col("dolocationid_known")
    deduplicated_totals = deduplicated.groupBy(month).agg(
        count("*").alias("survivors"),
        count_if(has_known_zones).alias("facts"),
        F.sum(when(has_known_zones, col("total_amount"))).alias("fact_amount"),
    )

    combined = raw_totals.unionByName(
        deduplicated_totals, allowMissingColumns=True
    ).fillna(0, ["survivors", "facts"])
    return combined.groupBy("revenue_month").agg(
        F.sum("raw").alias("raw_rows"),
        (F.sum("raw") - F.sum("keyed")).alias("no_vendor_rows"),
        (F.sum("keyed") - F.sum("survivors")).alias("repeated_rows"),
        (F.sum("survivors") - F.sum("facts")).alias("unknown_zone_rows"),
        F.sum("facts").alias("fact_rows"),
        sum_to_cents("raw_amount").alias("report_amount"),
        sum_to_cents("fact_amount").alias("mart_amount"),
    )
