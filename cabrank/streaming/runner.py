"""Checkpoint, state store and trigger configuration for streaming jobs."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cabrank.session import scoped_settings, get_unset_defaults

BatchHandler = Callable[[DataFrame, int], None]

# RocksDB lets state grow beyond the executor heap, and changelog checkpointing uploads only the changes.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would add a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamRun:
    """Run configuration for one streaming job.

    `folder` identifies the job and must be on shared storage. If `every` sets a trigger interval, such as
    '10 seconds', the job runs until stopped; otherwise it processes the available data and exits. `partitions`
    is the number of state partitions, fixed at first start; it defaults to the session's shuffle partition count.
    """

    folder: str
    every: str | None = None
    partitions: int | None = None

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def delivery(self, batch_id: int) -> str:
        """Return an idempotency key for a batch, unique across jobs that publish to the same topic."""
        return f"{uuid.uuid5(uuid.NAMESPACE_URL, self.folder).hex}-{batch_id}"

    def for_each_batch(
        self, df: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start the job. `handler` must be idempotent because a batch is replayed after a failure."""
        return self._start(
            df.sparkSession,
            df.writeStream.outputMode(output_mode).foreachBatch(handler),
        )

    def to_parquet(
        self, df: DataFrame, output: str, *partition_by: str
    ) -> StreamingQuery:
        """Start the job, appending its rows to a Parquet directory exactly once."""
        writer = (
            df.writeStream.format("parquet")
            .option("path", output)
            .partitionBy(*partition_by)
        )
        return self._start(df.sparkSession, writer)

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        settings = get_unset_defaults(spark, STATE_DEFAULTS)
        if self.partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.partitions)
        writer = (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )
        with scoped_settings(spark, settings):
            return writer.option("checkpointLocation", self.path("checkpoint")).start()
