"""Ride counts per message key in tumbling, hopping and sliding event-time windows."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, count_if, explode, lit
from pyspark.sql.streaming import StreamingQuery

from cabrank.functions.times import (
    epoch_micros,
    floor_to_multiple,
    from_epoch_micros,
    format_interval,
    to_micros,
)
from cabrank.operators.caching import cached
from cabrank.schemas import ENVELOPE, Columns, to_ddl
from cabrank.streaming.counts import filter_countable_rides
from cabrank.streaming.event_time import event_window, from_event_time, to_event_time
from cabrank.streaming.lateness import with_partition_stream_time
from cabrank.streaming.outputs import BatchLog, ChangeTable, Sink
from cabrank.streaming.runner import StreamRun

WINDOW_SIZE = dt.timedelta(seconds=10)
WINDOW_GRACE = dt.timedelta(seconds=5)

# Window bounds are serialized with second precision when published to a topic.
WINDOW_COUNT_PAYLOAD: Columns = {
    "window_start": "timestamp_ntz",
    "window_end": "timestamp_ntz",
    "ride_count": "bigint",
}


def window_count_table(spark: SparkSession, folder: str) -> ChangeTable:
    schema = "msg_key string, window_start timestamp_ntz, window_end timestamp_ntz, ride_count bigint"
    return ChangeTable(spark, folder, schema, ["msg_key", "window_start"])


def start_window_counts(
    messages: DataFrame,
    sink: Sink,
    run: StreamRun,
    size: dt.timedelta = WINDOW_SIZE,
    step: dt.timedelta | None = None,
    grace: dt.timedelta = WINDOW_GRACE,
) -> StreamingQuery:
    """Publish updated counts for windows of `size` that advance by `step` (tumbling by default).

    Open windows are published too. A window closes and its state is evicted once a processed batch contains
    a message at least `grace` past the window end. Messages in the first batch are never late.
    """
    counts = (
        filter_countable_rides(messages)
        .select("msg_key", to_event_time(col("msg_time")).alias("sent"))
        .withWatermark("sent", format_interval(grace))
        .groupBy("msg_key", event_window("sent", size, step or size))
        .agg(count("*").alias("ride_count"))
    )
    bounds = (
        from_event_time(col(f"window.{bound}")).alias(f"window_{bound}")
        for bound in ("start", "end")
    )
    return run.for_each_batch(
        counts.select("msg_key", *bounds, "ride_count"), sink.write, "update"
    )


class SlidingCounts:
    """Counts rides per key in a window of `size` ending at each ride's event time, with inclusive bounds.

    The table has one row per key and timestamp (`tick`), holding the number of rides at that timestamp and the
    count for the window ending there. Each batch recomputes only the rows near its own timestamps, so late rides
    are never lost. Counting is partitioned by key and window-sized time bucket (`cell`) to reduce hot-key skew.
    """

    def __init__(
        self, spark: SparkSession, folder: str, size: dt.timedelta = WINDOW_SIZE
    ):
        self._size = to_micros(size)
        schema = "msg_key string, tick bigint, arrivals bigint, ride_count bigint"
        self._ticks = ChangeTable(spark, folder, schema, ["msg_key", "tick"])

    def start(self, messages: DataFrame, run: StreamRun) -> StreamingQuery:
        rides = filter_countable_rides(messages).select(
            "msg_key", epoch_micros(col("msg_time")).alias("tick")
        )
        return run.for_each_batch(rides, self._apply)

    def read(self) -> DataFrame:
        return self._ticks.read().select(
            "msg_key",
            from_epoch_micros(col("tick") - self._size).alias("window_start"),
            from_epoch_micros(col("tick")).alias("window_end"),
            "ride_count",
        )

    def _cells(self, *shifts: int) -> Column:
        return array(
            *(
                floor_to_multiple(col("tick"), self._size) + shift * self._size
                for shift in shifts
            )
        )

    def _arrivals_in_window(self) -> Column:
        """Count rides as the difference of two running sums. A sliding frame would re-sum the window for each row."""
        window_spec = Window.partitionBy("msg_key", "cell").orderBy("tick")
        sum_to_end = F.sum("arrivals").over(
            window_spec.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        )
        sum_before_start = F.sum("arrivals").over(
            window_spec.rangeBetween(Window.unboundedPreceding, -self._size - 1)
        )
        return sum_to_end - coalesce(sum_before_start, lit(0))

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            batch_df.groupBy("msg_key", "tick").agg(count("*").alias("arrivals"))
        ) as incoming:
            min_time, max_time = incoming.agg(F.min("tick"), F.max("tick")).first()
            if min_time is None:
                return
            event_bucket = floor_to_multiple(col("tick"), self._size)
            nearby_buckets = incoming.select(
                "msg_key", explode(self._cells(-1, 0, 1)).alias("cell")
            ).distinct()
            existing = (
                self._ticks.read(before=batch_id)
                .filter(
                    col("tick").between(min_time - self._size, max_time + self._size)
                )
                .withColumn("cell", event_bucket)
                .join(nearby_buckets, ["msg_key", "cell"], "left_semi")
            )
            recomputed = (
                incoming.unionByName(existing, allowMissingColumns=True)
                .withColumn("cell", explode(self._cells(0, 1)))
                .withColumn("recount", self._arrivals_in_window())
                .filter(col("cell") == event_bucket)
                .groupBy("msg_key", "cell", "tick")
                .agg(
                    F.sum("arrivals").alias("arrivals"),
                    F.max("recount").alias("new"),
                    F.max("ride_count").alias("old"),
                )
            )
            # Counts only increase. Rows loaded only as lookback for other windows are undercounted, so skip them.
            changes = recomputed.filter("old IS NULL OR new > old")
            self._ticks.write(
                changes.selectExpr("msg_key", "tick", "arrivals", "new AS ride_count"),
                batch_id,
            )


@dataclass(frozen=True)
class GraceAudit:
    """Audits which rides a tumbling window count would accept if lateness were evaluated per message.

    Spark's watermark advances only between batches. This audit tracks each partition's stream time (`clock`),
    the maximum event time up to each offset, and drops a ride if that is at least `grace` past its window end.
    """

    spark: SparkSession
    folder: str
    size: dt.timedelta = WINDOW_SIZE
    grace: dt.timedelta = WINDOW_GRACE

    def start(self, messages: DataFrame, run: StreamRun) -> StreamingQuery:
        return run.for_each_batch(filter_countable_rides(messages), self._apply)

    def read(self) -> DataFrame:
        """Return accepted and dropped ride counts per key and window."""
        totals = (
            F.sum(name).alias(name) for name in ("accepted_count", "dropped_count")
        )
        return self._tallies.read().groupBy("msg_key", "window_start").agg(*totals)

    @property
    def dropped(self) -> BatchLog:
        """The envelopes of the dropped messages."""
        return BatchLog(self.spark, f"{self.folder}/dropped", to_ddl(ENVELOPE))

    @property
    def _tallies(self) -> BatchLog:
        schema = "msg_key string, window_start timestamp_ntz, accepted_count bigint, dropped_count bigint"
        return BatchLog(self.spark, f"{self.folder}/tallies", schema)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        key_cols = ["topic_partition"]
        stream_times = ChangeTable(
            self.spark,
            f"{self.folder}/clocks",
            "topic_partition int, clock bigint",
            key_cols,
        )
        window_start = floor_to_multiple(col("sent"), to_micros(self.size))
        is_late = col("clock") >= window_start + to_micros(self.size + self.grace)
        with cached(batch_df) as rides, cached(
            with_partition_stream_time(rides, stream_times.read(before=batch_id))
        ) as timed_rides:
            windows = timed_rides.groupBy(
                "msg_key", from_epoch_micros(window_start).alias("window_start")
            )
            count_exprs = count_if(~is_late).alias("accepted_count"), count_if(
                is_late
            ).alias("dropped_count")
            self._tallies.write(windows.agg(*count_exprs), batch_id)
            self.dropped.write(timed_rides.filter(is_late).select(*ENVELOPE), batch_id)
            stream_times.write(
                timed_rides.groupBy(*key_cols).agg(F.max("clock").alias("clock")),
                batch_id,
            )
