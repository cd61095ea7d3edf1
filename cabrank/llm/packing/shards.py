"""Range-partition a corpus by id into shards of roughly equal size."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, lit, octet_length

from cabrank.operators.running import with_quantile_blocks, with_running_aggregate
from cabrank.operators.sizing import MAX_TASKS
from cabrank.workspace import scratch_tables

BYTES_PER_TASK = 16 << 20
# Beyond this limit shards grow in size rather than number, which caps the boundary array at 8 MB.
MAX_SHARDS = 1_000_000

_MIN_ID = -(1 << 63)


def partition_into_shards(df: DataFrame, shard_bytes: int) -> DataFrame:
    """Assign a `shard` to each (`id`, `text`) row and distribute the shards round-robin across partitions.

    A new shard starts where the exact cumulative text size crosses a multiple of the shard size. Rows with a
    duplicate or null id are spread across all shards that start at that id.
    """
    sc = df.sparkSession.sparkContext
    key = coalesce("id", lit(_MIN_ID))
    boundaries, total_bytes = _compute_shard_boundaries(df, key, shard_bytes)
    boundaries_broadcast = sc.broadcast(boundaries)

    @arrow_udf("last bigint, width bigint")
    def find_shard_ranges(ids: pa.Array) -> pa.Array:
        left, right = (
            np.searchsorted(boundaries_broadcast.value, ids.to_numpy(), side)
            for side in ("left", "right")
        )
        return pa.StructArray.from_arrays([right, right - left], ["last", "width"])

    ranges_df = df.withColumn("shards", find_shard_ranges(key)).select(
        "id", "text", "shards.*"
    )
    single_shard_exprs = ["id", "text", "last AS shard", "1L AS copies"]
    if (boundaries[1:] == boundaries[:-1]).any():
        sharded_df = (
            ranges_df.filter("width <= 1")
            .selectExpr(*single_shard_exprs)
            .union(_distribute_skewed_rows(ranges_df.filter("width > 1")))
        )
    else:
        sharded_df = ranges_df.selectExpr(*single_shard_exprs)
    num_partitions = min(
        max(sc.defaultParallelism, math.ceil(total_bytes / BYTES_PER_TASK)),
        len(boundaries) + 1,
        MAX_TASKS,
    )
    repartitioned_df = sharded_df.repartitionById(
        num_partitions, col("shard").cast("int")
    )
    return repartitioned_df.selectExpr(
        "id", "text", "shard", "explode(sequence(1, copies)) AS copy"
    ).drop("copy")


def _compute_shard_boundaries(
    df: DataFrame, key: Column, shard_bytes: int
) -> tuple[np.ndarray, int]:
    """Return the sorted start ids of all shards except the first, and the total text size in bytes."""
    with scratch_tables(df.sparkSession) as materialize:
        size_expr = F.sum(octet_length("text") + 1)
        sizes_df = materialize(
            df.groupBy(key.alias("id")).agg(
                size_expr.alias("bytes"), count("*").alias("texts")
            )
        )
        total_bytes = sizes_df.agg(F.sum("bytes")).first()[0] or 0
        target_bytes = max(shard_bytes, math.ceil(total_bytes / MAX_SHARDS))
        blocks_df = with_quantile_blocks(sizes_df, "id")
        cumulative_df = with_running_aggregate(
            blocks_df,
            "end",
            F.sum,
            col("bytes"),
            keys=[],
            block=col("block"),
            order=[col("id")],
        )
        shard_counts_df = cumulative_df.selectExpr(
            "id",
            f"least(end div {target_bytes} - (end - bytes) div {target_bytes}, texts) AS shards",
        )
        boundaries = shard_counts_df.filter("shards > 0").toArrow()
    return (
        np.sort(
            np.repeat(boundaries["id"].to_numpy(), boundaries["shards"].to_numpy())
        ),
        total_bytes,
    )


def _distribute_skewed_rows(skewed_df: DataFrame) -> DataFrame:
    """Hash-partition rows by text across the `width` shards ending at `last`, spreading duplicates round-robin.

    Duplicates are shuffled as a `copies` count. Assignment depends only on row values, so retries are deterministic.
    """
    counts_df = skewed_df.groupBy("id", "text", "last", "width").count()
    salted_df = counts_df.selectExpr(
        "*", "explode(sequence(0, least(count, width) - 1)) AS turn"
    )
    shard_expr = "last - (pmod(xxhash64(text), width) + turn) % width AS shard"
    return salted_df.selectExpr(
        "id", "text", shard_expr, "(count - turn + width - 1) div width AS copies"
    )
