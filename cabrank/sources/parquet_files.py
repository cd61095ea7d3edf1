"""Read Parquet datasets and write them with a configurable number of evenly sized files."""

import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
)

from cabrank.schemas import Columns, to_ddl
from cabrank.sources.storage import Storage

MAX_PARALLEL_MONTHS = 240

_OUTPUT_FILE_PATTERN = re.compile(r"part-.*\.parquet|_SUCCESS|_temporary|\..*\.crc")


def read_parquet(spark: SparkSession, pattern: str, columns: Columns) -> DataFrame:
    """Recursively read `columns` from all paths that match a glob pattern."""
    return spark.read.schema(to_ddl(columns)).parquet(pattern, recursiveFileLookup=True)


def stream_parquet(spark: SparkSession, pattern: str, columns: Columns) -> DataFrame:
    """Stream existing and newly arriving files from all paths that match a glob pattern, recursively."""
    return spark.readStream.schema(to_ddl(columns)).parquet(
        pattern, recursiveFileLookup=True
    )


def write_parquet(
    df: DataFrame, path: str, *, replace: bool = False, files: int | None = None
) -> DataFrame:
    """Write `df` to a Parquet directory and return a DataFrame that reads it back.

    Fail if the directory exists, unless `replace` is set and it contains only output from a previous Parquet write.
    `files` sets the file count with a shuffle, so upstream stages keep their parallelism even for a single file.
    """
    if replace:
        existing_names = Storage(df.sparkSession).children(path)
        if unexpected_names := [
            name for name in existing_names if not _OUTPUT_FILE_PATTERN.fullmatch(name)
        ]:
            raise FileExistsError(
                f"{path} is not earlier output: it holds {unexpected_names[0]}"
            )
    output_df = df.repartition(files) if files else df
    output_df.write.parquet(path, mode="overwrite" if replace else "errorifexists")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repartition_by_month(
    df: DataFrame, year: str, month: str, files: int, num_tasks: int
) -> DataFrame:
    """Repartition so that a write partitioned by `year` and `month` produces `files` evenly sized files per month.

    Each input task distributes a month's rows round-robin, which avoids skew even with many duplicate rows.
    Sorting within partitions keeps the assignment deterministic on task retry. Consecutive months are written
    in parallel across roughly `num_tasks` tasks, and each file of a month is written by a different task.
    """
    num_buckets = min(math.ceil(num_tasks / files), MAX_PARALLEL_MONTHS)
    month_bucket = pmod(coalesce(col(year) * 12 + col(month), lit(0)), lit(num_buckets))
    file_index = pmod(
        monotonically_increasing_id() + F.hash(spark_partition_id()), lit(files)
    )
    return (
        df.sortWithinPartitions(
            year, month, *(name for name in df.columns if name not in (year, month))
        )
        .withColumn("_task", (month_bucket * files + file_index).cast("int"))
        .repartitionById(num_buckets * files, "_task")
        .drop("_task")
    )


def get_file_sizes(spark: SparkSession, folder: str) -> list[int]:
    """Return the size in bytes of each Parquet file directly under `folder`."""
    return Storage(spark).sizes(f"{folder}/*.parquet")
