"""Running totals, running maxima and row numbers over windows too large for a single task."""

import math
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc, lit, row_number

from cabrank.operators.skew import sample_for_splits

BLOCKS_PER_TASK = 4
MAX_BLOCKS = 50_000


def with_running_aggregate(
    df: DataFrame,
    output_col: str,
    agg_fn: Callable[[str], Column],
    value: Column,
    *,
    keys: Sequence[str],
    block: Column,
    order: Sequence[Column],
    carried: DataFrame | None = None,
) -> DataFrame:
    """Add `output_col`, the running `agg_fn` of `value` per key, up to and including the current row.

    A plain window would shuffle all rows of a key to one task. Instead, `block` partitions them into ranges
    (it must be non-decreasing with `order`, nulls last). Only the per-block totals are scanned sequentially.
    Each cumulative total becomes a seed row at the start of the next block, and the blocks then run in parallel.

    `agg_fn` must be able to merge its own partial results, like `sum` and `max`. `carried` holds the keys and
    their initial `output_col` values. `df` is read twice, so materialize it if it is expensive to compute.
    """
    input_df = df.withColumns({"_block": block, output_col: value, "_seed": lit(False)})

    block_totals_df = input_df.groupBy(*keys, "_block", "_seed").agg(
        agg_fn(output_col).alias(output_col)
    )
    if carried is not None:
        initial_df = carried.select(*keys, output_col, lit(True).alias("_seed"))
        block_totals_df = block_totals_df.unionByName(
            initial_df, allowMissingColumns=True
        )
    preceding_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy(desc("_seed"), asc_nulls_last("_block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds_df = (
        block_totals_df.withColumn(
            output_col, agg_fn(output_col).over(preceding_blocks_window)
        )
        .filter("NOT _seed")
        .withColumn("_seed", lit(True))
    )

    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(desc("_seed"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        input_df.unionByName(seeds_df, allowMissingColumns=True)
        .withColumn(output_col, agg_fn(output_col).over(running_window))
        .filter("NOT _seed")
        .drop("_block", "_seed")
    )


def with_quantile_blocks(df: DataFrame, column: str) -> DataFrame:
    """Add a `block` column that buckets a numeric `column` into ascending ranges, several per shuffle partition.

    The boundaries are quantiles, so gaps and clusters in the values don't matter. They are computed on a sample,
    because full-data sketches precise enough for a large cluster would be too big to merge on one node.
    """
    num_blocks = min(
        BLOCKS_PER_TASK * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        MAX_BLOCKS,
    )
    sample_df = sample_for_splits(df.select(column), num_blocks)
    boundaries = sample_df.approxQuantile(
        column, [i / num_blocks for i in range(1, num_blocks)], 0.5 / num_blocks
    )
    splits = [-math.inf, *sorted({0.0, *boundaries}), math.inf]
    return Bucketizer(splits=splits, inputCol=column, outputCol="block").transform(df)


def add_sort_position_distributed(
    df: DataFrame, leading_key: Column, *tiebreakers: Column
) -> DataFrame:
    """Add a 1-based `sort_position`, ordered by `leading_key` (ascending, nulls last) and then `tiebreakers`.

    Only the distinct values of `leading_key` go to a single task, so it should have low cardinality, like a date.
    """
    increment = lit(1).cast("bigint")
    return with_running_aggregate(
        df,
        "sort_position",
        F.sum,
        increment,
        keys=[],
        block=leading_key,
        order=tiebreakers,
    )


def add_sort_position_single_partition(df: DataFrame, *order: Column) -> DataFrame:
    """Add a 1-based `sort_position` in one task. Use for data that doesn't grow with trip volume (days, zones)."""
    return df.withColumn(
        "sort_position", row_number().over(Window.orderBy(*order)).cast("bigint")
    )
