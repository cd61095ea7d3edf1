"""Managed Parquet tables in the warehouse, with writes that are safe to interrupt and retry."""

import datetime as dt
import json
import logging
from collections.abc import Collection
from contextlib import AbstractContextManager, nullcontext
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit

from cabrank.functions.times import timestamp_ntz_lit
from cabrank.operators.sizing import shuffled_bytes_per_task
from cabrank.session import scoped_settings, get_unset_defaults
from cabrank.sources.catalog import to_sql_properties, to_sql_literal
from cabrank.sources.layout import DEFAULT_LAYOUT, Layout, Partitioning

log = logging.getLogger(__name__)

PARTITION_WARNING_LIMIT = 4000
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Small pages let a filter on the clustering columns skip most of a sorted file.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}

_LAYOUT_PROPERTY = "cabrank.layout"
_COMPLETE_PROPERTY = "cabrank.complete"
# Set while a rewrite is staged but not yet applied. Lists the partitions that the rewrite leaves empty.
_PENDING_REWRITE_PROPERTY = "cabrank.pending_rewrite"


class Table:
    """A catalog table and its layout. Partitions are identified by their string value, as in directory names.

    New data is always fully staged before old data is removed, and the commit is recorded in the table
    properties. If a run is interrupted mid-commit, the next access to the table completes it. Concurrent
    writers are not supported.
    """

    def __init__(self, spark: SparkSession, name: str, layout: Layout = DEFAULT_LAYOUT):
        self.spark = spark
        self.name = name
        self.layout = layout

    @classmethod
    def open(
        cls, spark: SparkSession, name: str, default: Layout = DEFAULT_LAYOUT
    ) -> "Table":
        """Open a table with its stored layout, or with `default` if it does not exist yet."""
        table = cls(spark, name, default)
        if table.exists():
            layout_json = table.properties().get(_LAYOUT_PROPERTY)
            if layout_json is None:
                raise ValueError(
                    f"{name} was not created by this library, so its layout is unknown"
                )
            table.layout = Layout.from_json(layout_json)
        return table

    @property
    def partitioning(self) -> Partitioning:
        if not self.layout.partitioning:
            raise ValueError(f"{self.name} is not partitioned")
        return self.layout.partitioning

    def exists(self) -> bool:
        self._recover()
        return self._in_catalog()

    def properties(self) -> dict[str, str]:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())

    def set_property(self, key: str, value: str) -> None:
        self._alter(f"SET TBLPROPERTIES ({to_sql_properties({key: value})})")

    def scan(self) -> DataFrame:
        """Return all rows, including the partition column."""
        self._recover()
        return self.spark.table(self.name)

    def read(self) -> DataFrame:
        """Return all rows, without the derived partition column."""
        return self.scan().drop(*self.layout.partition_columns)

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        return self._only(self.scan(), partitions)

    def in_partitions(self, rows: DataFrame, partitions: Collection[str]) -> DataFrame:
        """Filter `rows` to those that belong in `partitions`. The rows need not be stored in the table."""
        return self._only(self.layout.with_partition(rows), partitions)

    def read_between(
        self, column: str, lower_bound: Column, upper_bound: Column
    ) -> DataFrame:
        """Return the rows where `column` is between `lower_bound` and `upper_bound`, inclusive.

        Spark only prunes partitions on the partition column itself, so a range filter on its source column
        is also applied to the partition column.
        """
        df = self.scan().filter(col(column).between(lower_bound, upper_bound))
        partitioning = self.layout.partitioning
        if partitioning and partitioning.source == column:
            min_partition = partitioning.value_of(lower_bound)
            max_partition = partitioning.value_of(upper_bound)
            df = df.filter(col(partitioning.name).between(min_partition, max_partition))
        return df.drop(*self.layout.partition_columns)

    def read_days(self, column: str, start: dt.date, end: dt.date) -> DataFrame:
        """Return the rows whose timestamp `column` falls on a date from `start` to `end`, inclusive."""
        return self.read_between(
            column,
            timestamp_ntz_lit(start),
            timestamp_ntz_lit(dt.datetime.combine(end, dt.time.max)),
        )

    def partitions(self) -> list[str]:
        """Return the partition values registered in the catalog."""
        self._recover()
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return [row.partition.partition("=")[2] for row in partition_rows]

    def aggregate_by_partition(
        self, rows: DataFrame, agg_expr: Column
    ) -> dict[str, Any]:
        """Aggregate `rows` by target partition and return the results keyed by partition value."""
        partition_value = self.partitioning.value_of(col(self.partitioning.source))
        aggregated_df = rows.groupBy(partition_value.alias("value")).agg(
            agg_expr.alias("result")
        )
        partition_name = coalesce(col("value").cast("string"), lit(NULL_PARTITION))
        return dict(aggregated_df.select(partition_name, "result").collect())

    def create_if_absent(self, like: DataFrame) -> None:
        """Create an empty table with the schema of `like` if the table does not exist."""
        if not self.exists():
            self._declare(like)

    def create(self, rows: DataFrame) -> None:
        """Create the table from `rows`. Raise `FileExistsError` if it already exists."""
        if self.exists():
            raise FileExistsError(f"table {self.name} already exists")
        self.replace(rows)

    def replace(self, rows: DataFrame) -> None:
        """Create or replace the table. The new data is fully staged first, so `rows` may read from this table."""
        self._recover()
        replacement_table = self._successor()
        self.spark.sql(f"DROP TABLE IF EXISTS {replacement_table.name}")
        replacement_table._declare(rows)
        replacement_table._insert(rows)
        replacement_table.set_property(_COMPLETE_PROPERTY, "true")
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        replacement_table._alter(f"RENAME TO {self.name}")
        self._warn_if_overpartitioned()

    def append(self, rows: DataFrame) -> None:
        """Append `rows` as new files, creating the table if it does not exist."""
        self.create_if_absent(like=rows)
        self._insert(rows)
        self._warn_if_overpartitioned()

    def add_partitions(self, partitions: Collection[str]) -> None:
        """Register partitions in the catalog before a write, so that every file written to them is visible."""
        if partitions:
            self._alter("ADD IF NOT EXISTS " + " ".join(map(self._spec, partitions)))

    def drop_partitions(self, partitions: Collection[str]) -> None:
        """Drop partitions and their files through the catalog."""
        if partitions:
            self._alter("DROP IF EXISTS " + ", ".join(map(self._spec, partitions)))

    def replace_partitions(
        self,
        partitions: Collection[str],
        retained_df: DataFrame,
        new_df: DataFrame | None = None,
    ) -> None:
        """Overwrite `partitions` with `retained_df`, a filtered scan of this table, plus the rows in `new_df`.

        The rows are written to a staging table and then overwrite the partitions in place. No stale files
        remain, so reading by path and by table name gives the same result. The staging table is kept until the
        overwrite completes, because an interrupted overwrite can leave a partition without any files.
        """
        if not partitions:
            return
        self._recover()
        staging = self._staging()
        self.spark.sql(f"DROP TABLE IF EXISTS {staging.name}")
        staging._declare(self.spark.table(self.name))
        with staging._write_settings(retained_df, new_df):
            staging._in_column_order(
                staging.layout.rearrange(retained_df, new_df)
            ).write.insertInto(staging.name)
        staged_partitions = set(staging.partitions())
        if unexpected_partitions := staged_partitions - set(partitions):
            self.spark.sql(f"DROP TABLE {staging.name}")
            raise ValueError(
                f"rows belong in partitions that are not being replaced: {sorted(unexpected_partitions)}"
            )
        empty_partitions = sorted(set(partitions) - staged_partitions)
        self.set_property(_PENDING_REWRITE_PROPERTY, json.dumps(empty_partitions))
        self._apply_rewrite(empty_partitions)

    def _only(self, rows: DataFrame, partitions: Collection[str]) -> DataFrame:
        name = self.partitioning.name
        data_type = rows.schema[name].dataType
        predicate = col(name).isin(
            [
                lit(value).cast(data_type)
                for value in partitions
                if value != NULL_PARTITION
            ]
        )
        return rows.filter(
            predicate | isnull(name) if NULL_PARTITION in partitions else predicate
        ).drop(name)

    def _staging(self) -> "Table":
        return Table(self.spark, f"{self.name}__rewrite", Layout(self.partitioning))

    def _apply_rewrite(self, empty_partitions: Collection[str]) -> None:
        """Overwrite partitions with the staged rows and drop `empty_partitions`. Safe to retry."""
        staging_name = self._staging().name
        staged_df = self.spark.table(staging_name)
        dynamic_overwrite_settings = {
            "spark.sql.sources.partitionOverwriteMode": "dynamic"
        }
        with self._write_settings(staged_df), scoped_settings(
            self.spark, dynamic_overwrite_settings
        ):
            self._in_column_order(self.layout.rearrange(staged_df)).write.insertInto(
                self.name, overwrite=True
            )
        self.drop_partitions(empty_partitions)
        self._alter(
            f"UNSET TBLPROPERTIES IF EXISTS ({to_sql_literal(_PENDING_REWRITE_PROPERTY)})"
        )
        self.spark.sql(f"DROP TABLE {staging_name}")

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")

    def _recover(self) -> None:
        if self._in_catalog():
            if self.layout.partitioning and (
                empty_partitions_json := self.properties().get(
                    _PENDING_REWRITE_PROPERTY
                )
            ):
                self._apply_rewrite(json.loads(empty_partitions_json))
            return
        replacement_table = self._successor()
        if (
            replacement_table._in_catalog()
            and _COMPLETE_PROPERTY in replacement_table.properties()
        ):
            replacement_table._alter(f"RENAME TO {self.name}")

    def _successor(self) -> "Table":
        return Table(self.spark, f"{self.name}__next", self.layout)

    def _in_catalog(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def _declare(self, rows: DataFrame) -> None:
        columns = ", ".join(
            f"`{name}` {data_type}"
            for name, data_type in self.layout.with_partition(rows).dtypes
        )
        partition_clause = (
            f"PARTITIONED BY ({self.partitioning.name})"
            if self.layout.partitioning
            else ""
        )
        options = (
            f"OPTIONS (compression {to_sql_literal(self.layout.compression)})"
            if self.layout.compression
            else ""
        )
        properties = to_sql_properties({_LAYOUT_PROPERTY: self.layout.to_json()})
        self.spark.sql(
            f"CREATE TABLE {self.name} ({columns}) USING parquet {options} {partition_clause} TBLPROPERTIES ({properties})"
        )

    def _insert(self, rows: DataFrame) -> None:
        with self._write_settings(rows):
            self._in_column_order(self.layout.arrange(rows)).write.insertInto(self.name)

    def _in_column_order(self, rows: DataFrame) -> DataFrame:
        columns = self.spark.table(self.name).columns
        if sorted(columns) != sorted(rows.columns):
            raise ValueError(
                f"{self.name} has the columns {columns}, not {rows.columns}"
            )
        return rows.select(*columns)

    def _write_settings(
        self, *input_dfs: DataFrame | None
    ) -> AbstractContextManager[None]:
        if self.layout == DEFAULT_LAYOUT:
            return nullcontext()
        task_bytes = shuffled_bytes_per_task(
            *(df for df in input_dfs if df is not None)
        )
        settings = get_unset_defaults(
            self.spark,
            {"spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes)},
        )
        # Opening a file has a fixed cost regardless of row count, so spread even small shuffles across all cores.
        settings["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "1k"
        if self.layout.cluster_by:
            settings |= SMALL_PAGE_OPTIONS
        return scoped_settings(self.spark, settings)

    def _spec(self, value: str) -> str:
        return f"PARTITION ({self.partitioning.name} = {'NULL' if value == NULL_PARTITION else to_sql_literal(value)})"

    def _warn_if_overpartitioned(self) -> None:
        if (
            self.layout.partitioning
            and (count := len(self.partitions())) > PARTITION_WARNING_LIMIT
        ):
            log.warning(
                "%s has %d partitions; use longer periods, expiry or clustering",
                self.name,
                count,
            )
