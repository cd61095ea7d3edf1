"""Detect and split skewed groups that are too large for a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

SPLITS_PER_TASK = 4
SAMPLED_ROWS_PER_SPLIT = 100


def sample_for_splits(df: DataFrame, num_splits: int) -> DataFrame:
    """Sample enough rows to estimate the boundaries of `num_splits` balanced splits, regardless of input size."""
    sample_size = num_splits * SAMPLED_ROWS_PER_SPLIT
    return df.sample(sample_size / max(df.count(), sample_size), seed=0)


def find_hot_keys(
    df: DataFrame, extract_keys: Callable[[DataFrame], DataFrame], num_tasks: int
) -> dict[tuple, int]:
    """Return the number of splits needed for each key with at least half the average row count per task.

    `extract_keys` maps rows to their keys. It runs on a sample only, since the result affects partitioning
    but never correctness. Only a few keys per task can reach the threshold, so the collected result is small.
    """
    keys_df = extract_keys(sample_for_splits(df, num_tasks * SPLITS_PER_TASK))
    hot_keys_df = (
        keys_df.groupBy(*keys_df.columns)
        .count()
        .filter(f"count >= {2 * SAMPLED_ROWS_PER_SPLIT}")
    )
    return {
        tuple(key): row_count // SAMPLED_ROWS_PER_SPLIT
        for *key, row_count in hot_keys_df.collect()
    }


def repartition_by_range(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Range-partition `df` by `sort_cols` (nulls first) into partitions of similar size.

    The input partition ID breaks ties, so even a heavily skewed key is split across several partitions.
    """
    partitioned_df = df.withColumn(
        "_input_task", spark_partition_id()
    ).repartitionByRange(*sort_cols, "_input_task")
    return partitioned_df.drop("_input_task")
