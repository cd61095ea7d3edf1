"""Data lake storage: typed Parquet partitioned as `SERVICE/file_year=YYYY/file_month=M`."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cabrank.schemas import CSV_LAYOUTS, to_ddl
from cabrank.sources.datasets import create_small_df
from cabrank.sources.storage import Storage

MONTH_COLUMNS = {"file_year": "int", "file_month": "int"}
_SUCCESS_MARKER = "_SUCCESS"
_OUTDATED = "_OUTDATED"


class Month(NamedTuple):
    year: int
    month: int


class Lake:
    """The data lake dataset for one service. A month partition is complete once it has a `_SUCCESS` marker."""

    def __init__(self, spark: SparkSession, root: str, service: str):
        self.spark = spark
        self.service = service
        self.layout = CSV_LAYOUTS[service]
        self.folder = f"{root}/{service}"
        self._storage = Storage(spark)

    def year_folder(self, year: int) -> str:
        return f"{self.folder}/file_year={year}"

    def month_folder(self, month: Month) -> str:
        return f"{self.year_folder(month.year)}/file_month={month.month}"

    def add_years(self, years: Collection[int]) -> None:
        """Create year partition directories so that a year without files reads as empty instead of failing."""
        for year in years:
            self._storage.make_folder(self.year_folder(year))

    def is_finished(self, month: Month) -> bool:
        return self._storage.exists(f"{self.month_folder(month)}/{_SUCCESS_MARKER}")

    def read(self) -> DataFrame:
        """Read all trips, including `file_year` and `file_month`. Filters on these columns prune partitions."""
        schema = to_ddl({**self.layout, **MONTH_COLUMNS})
        if not self._storage.exists(self.folder):
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self.folder)

    def replace_months(
        self, trips_df: DataFrame, months: Collection[Month], compression: str
    ) -> None:
        """Overwrite the `months` partitions with `trips_df` in one write, leaving other partitions unchanged."""
        partition_dirs = [self.month_folder(month) for month in months]
        for partition_dir in partition_dirs:
            self._storage.touch(f"{partition_dir}/{_OUTDATED}")
        (
            trips_df.select(*self.layout, *MONTH_COLUMNS)
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(self.folder, "overwrite", list(MONTH_COLUMNS), compression)
        )
        for partition_dir in partition_dirs:
            # Dynamic overwrite skips partitions that receive no rows, so truncate any still marked as outdated.
            if self._storage.exists(f"{partition_dir}/{_OUTDATED}"):
                create_small_df(self.spark, [], to_ddl(self.layout)).write.parquet(
                    partition_dir, "overwrite"
                )
            self._storage.touch(f"{partition_dir}/{_SUCCESS_MARKER}")
