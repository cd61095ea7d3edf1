"""Size-based broadcast and parallelism decisions, made from plan statistics without running a job."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

BROADCAST_LIMIT_BYTES = 8 << 20
BYTES_PER_TASK = 64 << 20
MIN_BYTES_PER_TASK = 2 << 20
MAX_TASKS = 200_000
# Approximate upper bound on the ratio of shuffle size to Parquet file size.
SHUFFLE_GROWTH = 4


def estimated_bytes(rows: DataFrame) -> int:
    """Return Catalyst's size estimate, which is very large if the plan's size is unknown."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_if_small(
    rows: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint only if the estimated size of `rows` is at most `limit_bytes`.

    Larger inputs use a shuffle join, where adaptive query execution (AQE) splits skewed partitions.
    """
    return broadcast(rows) if estimated_bytes(rows) <= limit_bytes else rows


def estimate_task_count(*scan_dfs: DataFrame) -> int:
    """Estimate the task count for a stage that AQE can't resize: at least one per core, scaling with input size."""
    num_cores = scan_dfs[0].sparkSession.sparkContext.defaultParallelism
    tasks_by_size = math.ceil(sum(map(estimated_bytes, scan_dfs)) / BYTES_PER_TASK)
    return max(num_cores, min(tasks_by_size, MAX_TASKS))


def shuffled_bytes_per_task(*scan_dfs: DataFrame) -> int:
    """Return the threshold for splitting a skewed group: shuffle bytes per core, clamped to the task size limits."""
    num_cores = scan_dfs[0].sparkSession.sparkContext.defaultParallelism
    bytes_per_core = SHUFFLE_GROWTH * sum(map(estimated_bytes, scan_dfs)) // num_cores
    return max(MIN_BYTES_PER_TASK, min(bytes_per_core, BYTES_PER_TASK))
