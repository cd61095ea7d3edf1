"""Measure message lateness in a topic to help choose grace periods for windows and joins."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from cabrank.functions.times import epoch_micros, to_micros
from cabrank.operators.running import with_quantile_blocks, with_running_aggregate

# Candidate grace periods: none, the window count default, one minute, the join default, one hour and one day.
GRACE_SECONDS = (0, 5, 60, 300, 3600, 86400)


def with_partition_stream_time(
    messages: DataFrame, initial_stream_times: DataFrame | None = None
) -> DataFrame:
    """Add `sent` (message time) and `clock` (stream time: the running max of `sent` per partition, by offset).

    Both are in microseconds. `initial_stream_times` holds the starting `clock` for each `topic_partition`.
    """
    timestamped_df = messages.withColumn("sent", epoch_micros(col("msg_time")))
    return with_running_aggregate(
        with_quantile_blocks(timestamped_df, "log_offset"),
        "clock",
        F.max,
        col("sent"),
        keys=["topic_partition"],
        block=col("block"),
        order=[col("log_offset")],
        carried=initial_stream_times,
    ).drop("block")


def compute_lateness_profile(
    messages: DataFrame, grace_seconds: Sequence[int] = GRACE_SECONDS
) -> DataFrame:
    """For each grace period, count the messages that lag their partition's stream time by more than that period.

    Only message metadata is read, so messages with malformed payloads are counted too.
    """
    delay = col("clock") - col("sent")
    counts_per_grace = (
        struct(
            lit(seconds).cast("bigint").alias("grace_seconds"),
            count("*").alias("messages"),
            count_if(delay > to_micros(dt.timedelta(seconds=seconds))).alias(
                "late_messages"
            ),
        )
        for seconds in grace_seconds
    )
    stream_time_df = with_partition_stream_time(
        messages.select("log_offset", "topic_partition", "msg_time")
    )
    return stream_time_df.agg(array(*counts_per_grace).alias("outcomes")).select(
        inline("outcomes")
    )
