"""Read source tables stored as `NAME.parquet` in a data directory, and create small in-memory DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabrank.schemas import SOURCE_TABLES, to_ddl
from cabrank.sources.storage import Storage


def source_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema, which also determines the column order."""
    return spark.read.schema(to_ddl(SOURCE_TABLES[name])).parquet(
        source_path(data_dir, name)
    )


def read_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the source tables that exist in `data_dir`, keyed by name."""
    storage = Storage(spark)
    existing_tables = (
        name for name in SOURCE_TABLES if storage.exists(source_path(data_dir, name))
    )
    return {name: read_source(spark, data_dir, name) for name in existing_tables}


def read_cab_services(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the raw green and yellow trips, keyed by their warehouse service label."""
    return {
        label: read_source(spark, data_dir, f"{label.lower()}_trips")
        for label in ("Green", "Yellow")
    }


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow so that the planner knows its exact size."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
