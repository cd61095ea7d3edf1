"""Table and partition size statistics for the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, count, desc, lit

from cabrank.operators.conform import union_with_label
from cabrank.operators.running import add_sort_position_single_partition
from cabrank.sources.catalog import list_tables
from cabrank.sources.datasets import create_small_df
from cabrank.sources.tables import Table


def table_listing(spark: SparkSession, schema: str) -> DataFrame:
    """Return the name, column count and row count of each catalog table in `schema`."""
    tables = {
        name: spark.table(f"{schema}.`{name}`") for name in list_tables(spark, schema)
    }
    if not tables:
        return create_small_df(
            spark, [], "table_name string, column_count int, row_count bigint"
        )
    sizes = {
        name: df.agg(
            lit(len(df.columns)).alias("column_count"), count("*").alias("row_count")
        )
        for name, df in tables.items()
    }
    return union_with_label(sizes, "table_name")


def get_partition_sizes(table: Table) -> DataFrame:
    """Return `total_rows` per partition, reading only the file footers."""
    return (
        table.scan()
        .groupBy(table.partitioning.name)
        .agg(count("*").alias("total_rows"))
    )


def rank_partitions_by_size(table: Table) -> DataFrame:
    """Rank all partitions by `total_rows`, largest first."""
    order = desc("total_rows"), asc_nulls_last(table.partitioning.name)
    ranked_df = add_sort_position_single_partition(get_partition_sizes(table), *order)
    return ranked_df.select(lit(table.name.rpartition(".")[2]).alias("table_name"), "*")
