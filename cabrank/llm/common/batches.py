"""Apply vectorized Arrow functions to a text column in size-bounded slices."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabrank.session import get_unset_defaults
from cabrank.shipping import ship_package

# Small enough for a slice's intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 20
# Cap the Arrow batch size: each batch is copied several times on its way to Python, all off-heap.
BATCH_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(7 << 20)}

# One array or list per schema field.
Columns = Sequence[Sequence]


def text_or_empty(col_name: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with the empty string."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def temp_column_name() -> str:
    """Return a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, each at most `slice_bytes` excluding its first text."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // slice_bytes
    )
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(texts)]
    ):
        yield texts[start:end]


def _apply_batch_defaults(spark: SparkSession) -> None:
    """Ship the package to the executors and apply defaults for any unset batch configs.

    Spark reads the batch size at execution time, so the defaults must stay set on the session.
    """
    ship_package(spark)
    for key, value in get_unset_defaults(spark, BATCH_DEFAULTS).items():
        spark.conf.set(key, value)


def _batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def with_computed_columns(
    df: DataFrame,
    text_col: str,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to each slice of `text_col`.

    Only that column is sent to Python, with nulls as empty strings. Existing columns with the same names are replaced.
    """
    _apply_batch_defaults(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def compute_udf(texts: pa.Array) -> pa.Array:
        batches = (
            _batch(compute(text_slice), arrow_schema)
            for text_slice in iter_slices(texts, slice_bytes)
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Catalyst would inline a deterministic UDF into downstream filters on its result and evaluate it twice.
    udf = compute_udf.asNondeterministic()
    temp_col = temp_column_name()
    return (
        df.withColumn(temp_col, udf(text_or_empty(text_col)))
        .drop(*spark_schema.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `transform` to each partition's Arrow batches, producing any number of output rows."""
    _apply_batch_defaults(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_batch(columns, arrow_schema) for columns in transform(batches))

    return df.mapInArrow(transform_partition, spark_schema)
