"""Commands that partition, cluster, list and maintain warehouse tables."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import expr

from cabrank.cli.results import deliver
from cabrank.plans.warehouse import inventory, maintenance
from cabrank.sources.layout import Layout, Partitioning
from cabrank.sources.tables import Table


def copy_table(
    spark: SparkSession,
    source: str,
    table: str,
    partition_by: str | None = None,
    step: str = "day",
    cluster_by: Sequence[str] = (),
) -> None:
    """Create or replace a table from another, with optional time or integer-range partitioning and clustering."""
    granularity = int(step) if step.isdecimal() else step
    partitioning = (
        Partitioning(f"{partition_by}_{step}", partition_by, granularity)
        if partition_by
        else None
    )
    Table(spark, table, Layout(partitioning, tuple(cluster_by))).replace(
        spark.table(source)
    )


def list_tables(spark: SparkSession, schema: str) -> None:
    """List a schema's tables with their sizes."""
    deliver(inventory.table_listing(spark, schema))


def list_partitions(spark: SparkSession, table: str, output: str | None = None) -> None:
    """List a table's partitions ranked by row count."""
    deliver(inventory.rank_partitions_by_size(Table.open(spark, table)), output)


def delete_rows(spark: SparkSession, table: str, where: str) -> None:
    """Delete the rows of a table that match a SQL predicate."""
    maintenance.delete_where(Table.open(spark, table), expr(where))


def expire_partitions(
    spark: SparkSession, table: str, retention_months: int, today: dt.date | None = None
) -> None:
    """Drop a table's partitions that are older than the retention period."""
    maintenance.expire_partitions(
        Table.open(spark, table), today or dt.date.today(), retention_months
    )


def recluster(spark: SparkSession, table: str) -> None:
    """Recluster a table where appends have degraded its clustering."""
    maintenance.recluster(Table.open(spark, table))


COMMANDS = (
    copy_table,
    list_tables,
    list_partitions,
    delete_rows,
    expire_partitions,
    recluster,
)
