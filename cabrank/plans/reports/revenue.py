"""Revenue reports over all raw rows, including duplicates, refunds and zones missing from the lookup.

The revenue mart in `plans.models` computes the same metrics from cleaned facts and by zone name, so the two
differ by design. All sums are partially aggregated before the shuffle, so skew on a zone is not a problem.
"""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from cabrank.functions.times import hour_start, month_start, timestamp_ntz_lit
from cabrank.functions.trips import sum_to_cents
from cabrank.operators.conform import conform_services, normalize_timestamp_names
from cabrank.operators.zones import join_zone, zone_columns
from cabrank.schemas import GREEN_COLUMNS, YELLOW_COLUMNS
from cabrank.sources.parquet_files import read_parquet, write_parquet
from cabrank.sources.tables import Table

# Maps each monthly revenue column to the trip amount column it sums.
MONTHLY_SUMS = {
    "revenue_monthly_fare": "fare_amount",
    "revenue_monthly_extra": "extra",
    "revenue_monthly_mta_tax": "mta_tax",
    "revenue_monthly_tip_amount": "tip_amount",
    "revenue_monthly_tolls_amount": "tolls_amount",
    "revenue_monthly_improvement_surcharge": "improvement_surcharge",
    "revenue_monthly_total_amount": "total_amount",
    "revenue_monthly_congestion_surcharge": "congestion_surcharge",
}

HOURLY_REPORT_START = dt.date(2020, 1, 1)
HOURLY_REPORT_FILES = 20


def monthly_revenue(services: Mapping[str, DataFrame]) -> DataFrame:
    """Compute revenue, average passenger count and average distance per pickup zone id, month and service."""
    trips = conform_services(services)
    return trips.groupBy(
        col("pulocationid").alias("revenue_zone"),
        month_start(col("pickup_datetime")).alias("revenue_month"),
        "service_type",
    ).agg(
        *(sum_to_cents(column).alias(name) for name, column in MONTHLY_SUMS.items()),
        *(
            avg(name).alias(f"avg_monthly_{name}")
            for name in ("passenger_count", "trip_distance")
        ),
    )


def read_cab_trips(
    spark: SparkSession, green: str, yellow: str
) -> dict[str, DataFrame]:
    """Read green and yellow trips from Parquet paths or glob patterns."""
    return {
        "green": read_parquet(spark, green, GREEN_COLUMNS),
        "yellow": read_parquet(spark, yellow, YELLOW_COLUMNS),
    }


def write_monthly_revenue(
    spark: SparkSession, green: str, yellow: str, output: str
) -> DataFrame:
    """Compute monthly revenue from two Parquet paths or globs and overwrite `output` with a single file."""
    return write_parquet(
        monthly_revenue(read_cab_trips(spark, green, yellow)),
        output,
        replace=True,
        files=1,
    )


def store_monthly_revenue(
    spark: SparkSession, green: str, yellow: str, table: str
) -> DataFrame:
    """Compute monthly revenue from two Parquet paths or globs and save it as `table`, which must not exist yet."""
    target = Table(spark, table)
    target.create(monthly_revenue(read_cab_trips(spark, green, yellow)))
    return target.read()


def hourly_revenue(trips: DataFrame, since: dt.date = HOURLY_REPORT_START) -> DataFrame:
    """Compute one service's `amount` and `number_records` per pickup `hour` and `zone`."""
    pickup_time = col("pickup_datetime")
    return (
        normalize_timestamp_names(trips)
        .filter(pickup_time >= timestamp_ntz_lit(since))
        .groupBy(
            hour_start(pickup_time).alias("hour"), col("pulocationid").alias("zone")
        )
        .agg(
            sum_to_cents("total_amount").alias("amount"),
            count("*").alias("number_records"),
        )
    )


def write_hourly_revenue(
    trips: DataFrame, output: str, num_files: int = HOURLY_REPORT_FILES
) -> DataFrame:
    """Overwrite `output` with one service's hourly revenue and read the result back."""
    return write_parquet(hourly_revenue(trips), output, replace=True, files=num_files)


def join_hourly_reports(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Full outer join two hourly reports, leaving nulls where a service has no trips. Null zones don't match."""

    def prefix_metrics(report: DataFrame, service: str) -> DataFrame:
        return report.withColumnsRenamed(
            {name: f"{service}_{name}" for name in ("amount", "number_records")}
        )

    return prefix_metrics(green, "green").join(
        prefix_metrics(yellow, "yellow"), ["hour", "zone"], "full"
    )


def write_hourly_total(trips: Mapping[str, DataFrame], output: str) -> DataFrame:
    """Overwrite the `green`, `yellow` and `total` hourly reports under `output`, and return the total."""
    reports = {
        service: write_hourly_revenue(df, f"{output}/{service}")
        for service, df in trips.items()
    }
    return write_parquet(
        join_hourly_reports(reports["green"], reports["yellow"]),
        f"{output}/total",
        replace=True,
    )


def with_zone_details(report: DataFrame, zones: DataFrame) -> DataFrame:
    """Add borough, zone name and service zone to an hourly report, dropping rows with no match in `zones`."""
    return join_zone(
        report, zones, "zone", zone_columns("borough", "zone_name", "service_zone")
    )
