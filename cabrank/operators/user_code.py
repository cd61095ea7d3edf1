"""Run Python UDFs on trips. Only the required columns are sent to Python, in Arrow batches."""

from collections.abc import Callable, Sequence
from typing import Any

import pandas as pd
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct, udf

ColumnRule = Callable[[Column], Column]
BatchModel = Callable[[pd.DataFrame], ArrayLike]

MAX_BATCH_ROWS = 10_000


def python_rule(func: Callable[[Any], Any], return_type: str) -> ColumnRule:
    """Wrap a single-argument function as an Arrow-optimized UDF returning `return_type`. Nulls are passed as None."""
    return udf(func, return_type, useArrow=True)


def score_batches(
    df: DataFrame,
    model: BatchModel,
    input_cols: Sequence[str],
    output: str,
    batch_rows: int = MAX_BATCH_ROWS,
) -> DataFrame:
    """Run batch inference with `model` on `input_cols` and add the predictions as column `output`.

    The model receives pandas DataFrames of at most `batch_rows` rows, regardless of partition size. Columns
    are Arrow-backed, so nullable integers keep their precision. Missing or NaN predictions become null.
    """
    if batch_rows < 1:
        raise ValueError("batch_rows must be at least 1")

    @arrow_udf("double")
    def predict(records: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_struct_array(records)
        predictions = []
        for offset in range(0, batch.num_rows, batch_rows):
            pdf = batch.slice(offset, batch_rows).to_pandas(types_mapper=pd.ArrowDtype)
            scores = pd.Series(model(pdf)).to_numpy("float64", na_value=float("nan"))
            predictions.append(pa.array(scores, from_pandas=True))
        return pa.chunked_array(predictions, pa.float64()).combine_chunks()

    return df.withColumn(output, predict(struct(*input_cols)))
