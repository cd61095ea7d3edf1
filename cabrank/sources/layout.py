"""Physical table layout: directory partitioning and clustering within partitions."""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    substring,
    translate,
    trunc,
    try_subtract,
)

from cabrank.operators.skew import repartition_by_range

MAX_CLUSTER_COLUMNS = 4
TIME_UNITS = ("hour", "day", "month", "year")


@dataclass(frozen=True)
class Partitioning:
    """A partition spec that derives the partition column `name` from the column `source`.

    `step` is a time unit for a temporal column, or a range width for an integer column. The partition value
    is the start of the row's period or range; the lowest range is clamped to the data type's minimum value.
    """

    name: str
    source: str
    step: str | int = "day"

    def __post_init__(self) -> None:
        if self.step not in TIME_UNITS and not (
            isinstance(self.step, int) and self.step > 0
        ):
            raise ValueError(
                f"step must be one of {TIME_UNITS} or a positive width, not {self.step!r}"
            )

    def value_of(self, source: Column) -> Column:
        if isinstance(self.step, int):
            # Overflow fallback: within one step of the type's minimum, clearing the low bits yields that minimum.
            type_min = source.bitwiseAND(-1 << self.step.bit_length())
            return coalesce(
                try_subtract(source, pmod(source, lit(self.step))), type_min
            )
        if self.step == "hour":
            return translate(
                substring(source.cast("string"), 1, len("yyyy-MM-dd HH")), " ", "T"
            )
        return (
            source.cast("date")
            if self.step == "day"
            else trunc(source.cast("date"), self.step)
        )


@dataclass(frozen=True)
class Layout:
    partitioning: Partitioning | None = None
    cluster_by: tuple[str, ...] = ()
    # Parquet compression codec; overrides the session default.
    compression: str | None = None

    def __post_init__(self) -> None:
        if len(self.cluster_by) > MAX_CLUSTER_COLUMNS:
            raise ValueError(
                f"a table takes at most {MAX_CLUSTER_COLUMNS} clustering columns"
            )

    @property
    def partition_columns(self) -> list[str]:
        return [self.partitioning.name] if self.partitioning else []

    def with_partition(self, df: DataFrame) -> DataFrame:
        if not self.partitioning:
            return df
        return df.withColumn(
            self.partitioning.name,
            self.partitioning.value_of(col(self.partitioning.source)),
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the partition column and repartition to produce a few well-sized files per partition.

        Skewed partitions and clustering keys are split across tasks according to their size. Clustered files
        are sorted and cover non-overlapping ranges, so scans can skip most of them using Parquet statistics.
        """
        df = self.with_partition(df)
        if not self.cluster_by:
            return (
                df.hint("rebalance", *self.partition_columns)
                if self.partitioning
                else df
            )
        sort_columns = [*self.partition_columns, *self.cluster_by]
        return repartition_by_range(df, sort_columns).sortWithinPartitions(
            *sort_columns
        )

    def rearrange(
        self, existing_df: DataFrame, new_df: DataFrame | None = None
    ) -> DataFrame:
        """Like `arrange`, but for rows read from files already in this layout, plus any rows in `new_df`.

        Existing rows are already grouped by partition, so they are only reshuffled for clustered layouts.
        """
        if self.cluster_by:
            return self.arrange(
                existing_df if new_df is None else existing_df.unionByName(new_df)
            )
        partitioned_df = self.with_partition(existing_df)
        return (
            partitioned_df
            if new_df is None
            else partitioned_df.unionByName(self.arrange(new_df))
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "Layout":
        spec = json.loads(text)
        partitioning = spec["partitioning"] and Partitioning(**spec["partitioning"])
        return cls(partitioning, tuple(spec["cluster_by"]), spec.get("compression"))


DEFAULT_LAYOUT = Layout()
