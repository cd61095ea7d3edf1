"""Table maintenance. Each job rewrites or drops only the affected partitions."""

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from cabrank.sources.tables import NULL_PARTITION, Table

log = logging.getLogger(__name__)


def delete_where(table: Table, condition: Column) -> int:
    """Delete the rows where `condition` is true (not null) and return the deleted row count."""
    matched_df = table.read().filter(condition)
    keep_condition = ~condition.eqNullSafe(True)
    if table.layout.partitioning:
        counts_by_partition = table.aggregate_by_partition(matched_df, count("*"))
        deleted_count = sum(counts_by_partition.values())
        table.replace_partitions(
            counts_by_partition,
            table.read_partitions(counts_by_partition).filter(keep_condition),
        )
    elif deleted_count := matched_df.count():
        table.replace(table.read().filter(keep_condition))
    log.info("deleted %d rows from %s", deleted_count, table.name)
    return deleted_count


def expire_partitions(table: Table, today: dt.date, retention_months: int) -> list[str]:
    """Drop and return the partitions whose month is more than `retention_months` before the month of `today`."""
    if table.partitioning.step not in ("hour", "day", "month") or retention_months < 0:
        raise ValueError(
            "expiry needs partitions by hour, day or month and a retention of 0 months or more"
        )
    year, month = divmod(today.year * 12 + today.month - 1 - retention_months, 12)
    cutoff = dt.datetime(year, month + 1, 1)
    non_null_partitions = (
        partition for partition in table.partitions() if partition != NULL_PARTITION
    )
    expired = [
        partition
        for partition in non_null_partitions
        if dt.datetime.fromisoformat(partition) < cutoff
    ]
    table.drop_partitions(expired)
    log.info("dropped %d expired partitions of %s", len(expired), table.name)
    return expired


def clustering_report(table: Table) -> DataFrame:
    """Return each partition's row count, file count, min and max clustering key, and overlapping file pair count.

    Two files overlap if each one's min key is below the other's max key. Pairs are counted without a self-join:
    a sweep line over the range endpoints tracks how many ranges are open when another one starts.
    """
    partition_column = table.partitioning.name
    cluster_by = table.layout.cluster_by
    if not cluster_by:
        raise ValueError(f"{table.name} is not clustered")
    cluster_key = when(col(cluster_by[0]).isNotNull(), struct(*cluster_by))
    file_stats = (
        table.scan()
        .groupBy(partition_column, "_metadata.file_name")
        .agg(
            count("*").alias("file_rows"),
            F.min(cluster_key).alias("low"),
            F.max(cluster_key).alias("high"),
        )
    )
    # Events with the same key sort in this order: range ends, single-key files, range starts.
    is_range = coalesce((col("low") < col("high")).cast("int"), lit(0))
    start_event = struct(
        col("low").alias("key"), is_range.alias("opened"), lit(True).alias("is_start")
    )
    end_event = struct(
        col("high").alias("key"),
        (-is_range).alias("opened"),
        lit(False).alias("is_start"),
    )
    preceding_window = (
        Window.partitionBy(partition_column)
        .orderBy("key", "opened")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        file_stats.select("*", inline(array(start_event, end_event)))
        .withColumn(
            "open_files", coalesce(F.sum("opened").over(preceding_window), lit(0))
        )
        .filter("is_start")
        .groupBy(partition_column)
        .agg(
            F.sum("file_rows").alias("row_count"),
            F.min("low").alias("min_key"),
            F.max("high").alias("max_key"),
            count("*").cast("int").alias("file_count"),
            F.sum("open_files").alias("overlapping_files"),
        )
    )


def recluster(table: Table) -> list[str]:
    """Rewrite, in clustering order, the partitions where appends have left files with overlapping key ranges."""
    overlapping_df = clustering_report(table).filter("overlapping_files > 0")
    partition_rows = overlapping_df.select(
        col(table.partitioning.name).cast("string")
    ).collect()
    affected_partitions = [name or NULL_PARTITION for (name,) in partition_rows]
    table.replace_partitions(
        affected_partitions, table.read_partitions(affected_partitions)
    )
    log.info("reclustered %d partitions of %s", len(affected_partitions), table.name)
    return affected_partitions
