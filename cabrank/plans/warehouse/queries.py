"""Build and query external, partitioned, clustered and nested tables from a source data directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from cabrank.functions.times import timestamp_ntz_lit
from cabrank.operators.conform import union_with_label
from cabrank.operators.loads import split_into_runs
from cabrank.plans.warehouse import inventory, loading, maintenance, nesting
from cabrank.plans.warehouse.scan_costs import ScanCost, measure_scans
from cabrank.schemas import CSV_LAYOUTS, LOADED_AT
from cabrank.session import scoped_settings
from cabrank.sources.datasets import read_source, create_small_df
from cabrank.sources.external_csv import ExternalCsvTable
from cabrank.sources.layout import DEFAULT_LAYOUT, Layout, Partitioning
from cabrank.sources.tables import SMALL_PAGE_OPTIONS, Table
from cabrank.workspace import Workspace, checkpoint_df

PICKUP_TIME_COLUMN = "tpep_pickup_datetime"
BY_PICKUP_DAY = Partitioning("pickup_date", PICKUP_TIME_COLUMN, "day")
BY_PICKUP_MONTH = Partitioning("pickup_month", PICKUP_TIME_COLUMN, "month")

JUNE_2019 = (dt.date(2019, 6, 1), dt.date(2019, 6, 30))
JUNE_2019_TO_END_OF_2020 = (dt.date(2019, 6, 1), dt.date(2020, 12, 31))
AUDITED_BASES = ("B00987", "B02279", "B02060")


def _create_table(
    workspace: Workspace, name: str, df: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> Table:
    table = Table(workspace.spark, workspace.table(name), layout)
    table.replace(df)
    return table


def _create_yellow_table(spark: SparkSession, data_dir: str, layout: Layout) -> Table:
    return _create_table(
        Workspace(spark),
        "yellow_trips_partitioned",
        read_source(spark, data_dir, "yellow_trips"),
        layout,
    )


def _read_june_trips(table: Table) -> DataFrame:
    return table.read_days(PICKUP_TIME_COLUMN, *JUNE_2019).select("vendorid")


def _read_first_vendor_trips(table: Table) -> DataFrame:
    return (
        table.read_days(PICKUP_TIME_COLUMN, *JUNE_2019_TO_END_OF_2020)
        .filter("vendorid = 1")
        .select("vendorid")
    )


def yellow_partition_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the daily partitions of a yellow trip table by row count to show partition skew."""
    table = _create_yellow_table(spark, data_dir, Layout(BY_PICKUP_DAY))
    return inventory.rank_partitions_by_size(table).withColumnRenamed(
        BY_PICKUP_DAY.name, "partition_date"
    )


def yellow_zone_range_partitions(
    spark: SparkSession, data_dir: str, width: int = 20
) -> DataFrame:
    """Range-partition a yellow trip table by pickup zone ID and rank the partitions by row count."""
    layout = Layout(Partitioning("first_zone", "pulocationid", width))
    return inventory.rank_partitions_by_size(
        _create_yellow_table(spark, data_dir, layout)
    )


def partitioned_june_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vendors active in June 2019, pruning the scan to that month's daily partitions."""
    return _read_june_trips(
        _create_yellow_table(spark, data_dir, Layout(BY_PICKUP_DAY))
    ).distinct()


def clustered_vendor_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vendor 1's trips from June 2019 through 2020, using daily partitions clustered by vendor."""
    table = _create_yellow_table(spark, data_dir, Layout(BY_PICKUP_DAY, ("vendorid",)))
    return _read_first_vendor_trips(table).agg(count("*").alias("trips"))


def fhv_clustered_base_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the audited bases' trips with a dropoff from 2019-01-01 through 2019-03-31 00:00:00, per layout."""
    workspace = Workspace(spark)
    trips = read_source(spark, data_dir, "fhv_trips")
    layouts = {
        "plain": DEFAULT_LAYOUT,
        "partitioned_clustered": Layout(
            Partitioning("dropoff_date", "dropoff_datetime"), ("dispatching_base_num",)
        ),
    }
    counts = {
        name: _create_table(workspace, f"fhv_trips_{name}", trips, layout)
        .read_between(
            "dropoff_datetime",
            timestamp_ntz_lit(dt.date(2019, 1, 1)),
            timestamp_ntz_lit(dt.date(2019, 3, 31)),
        )
        .filter(col("dispatching_base_num").isin(*AUDITED_BASES))
        .agg(count("*").alias("trips"))
        for name, layout in layouts.items()
    }
    return union_with_label(counts, "layout")


def layout_bytes_scanned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the files, rows and bytes scanned by a date filter and a vendor filter under three table layouts.

    Partitions are daily, and all three tables use the same small Parquet page size, so only the layout differs.
    """
    workspace = Workspace(spark)
    trips = read_source(spark, data_dir, "yellow_trips")
    layouts = {
        "plain": DEFAULT_LAYOUT,
        "partitioned": Layout(BY_PICKUP_DAY),
        "partitioned_clustered": Layout(BY_PICKUP_DAY, ("vendorid",)),
    }
    with scoped_settings(spark, SMALL_PAGE_OPTIONS):
        tables = {
            name: _create_table(workspace, f"yellow_trips_{name}", trips, layout)
            for name, layout in layouts.items()
        }
    queries = {
        "june_vendors": _read_june_trips,
        "vendor_trip_count": _read_first_vendor_trips,
    }
    scans = {
        (query_name, name): query(table)
        for query_name, query in queries.items()
        for name, table in tables.items()
    }
    costs = [
        (*scan_key, *cost)
        for scan_key, cost in zip(
            scans, measure_scans(spark, list(scans.values())), strict=True
        )
    ]
    metrics_ddl = ", ".join(f"{name} bigint" for name in ScanCost._fields)
    return create_small_df(
        spark, costs, f"query_name string, layout string, {metrics_ddl}"
    )


def warehouse_table_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw sources into a new schema, and list its tables with their sizes."""
    workspace = Workspace(spark)
    for name in ("yellow_trips", "green_trips", "fhv_trips", "taxi_zones"):
        _create_table(workspace, name, read_source(spark, data_dir, name))
    return inventory.table_listing(spark, workspace.schema)


def recluster_after_append(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Append the for-hire trips to a clustered table in batches, recluster it, and return partition statistics."""
    base_column = "dispatching_base_num"
    layout = Layout(
        Partitioning("dropoff_month", "dropoff_datetime", "month"), (base_column,)
    )
    table = Table(spark, Workspace(spark).table("fhv_trips"), layout)
    for batch_df in split_into_runs(
        read_source(spark, data_dir, "fhv_trips"), num_batches
    ):
        table.append(batch_df)
    maintenance.recluster(table)
    return maintenance.clustering_report(table).select(
        "dropoff_month",
        "row_count",
        col("min_key")[base_column].alias("min_base"),
        col("max_key")[base_column].alias("max_base"),
        "file_count",
        "overlapping_files",
    )


def load_partition_expiry(
    spark: SparkSession,
    data_dir: str,
    today: dt.date = dt.date(2021, 8, 5),
    retention_months: int = 12,
) -> DataFrame:
    """Count the rows per ingestion month of a yellow trip table, before and after partition expiry."""
    table = _create_yellow_table(
        spark, data_dir, Layout(Partitioning("load_month", LOADED_AT, "month"))
    )
    counts_before = checkpoint_df(
        inventory.get_partition_sizes(table).toDF("load_month", "rows_before")
    )
    expired = maintenance.expire_partitions(table, today, retention_months)
    return counts_before.join(
        inventory.get_partition_sizes(table), "load_month", "left"
    ).select(
        "load_month",
        col("load_month").cast("string").isin(expired).alias("expired"),
        "rows_before",
        coalesce("total_rows", lit(0)).alias("rows_after"),
    )


def delete_zone_trips(spark: SparkSession, data_dir: str, zone: int = 142) -> DataFrame:
    """Delete all trips picked up in `zone` from a yellow trip table and return the remaining rows."""
    table = _create_yellow_table(spark, data_dir, Layout(BY_PICKUP_MONTH))
    maintenance.delete_where(table, col("pulocationid") == zone)
    return table.read()


def nested_zone_day_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table with one row per pickup day and zone, with its yellow trips nested in an array."""
    trips = read_source(spark, data_dir, "yellow_trips")
    zones = read_source(spark, data_dir, "taxi_zones")
    return _create_table(
        Workspace(spark), "zone_day_trips", nesting.nest_by_day_and_zone(trips, zones)
    ).read()


def nested_zone_day_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the nested table with paginated trip arrays, for groups too large for one row."""
    trips = read_source(spark, data_dir, "yellow_trips")
    zones = read_source(spark, data_dir, "taxi_zones")
    return _create_table(
        Workspace(spark), "zone_day_pages", nesting.nest_in_pages(trips, zones)
    ).read()
