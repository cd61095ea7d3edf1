"""A versioned zone lookup table that can be updated while rides stream, and a point-in-time join against it."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, coalesce, col, collect_list, lit, struct
from pyspark.sql.streaming import StreamingQuery

from cabrank.operators.sizing import broadcast_if_small
from cabrank.schemas import ZONE_LOOKUP_COLUMNS, to_ddl
from cabrank.streaming.json_messages import readable, parse_zone_key
from cabrank.streaming.outputs import BatchLog, Sink
from cabrank.streaming.runner import StreamRun
from cabrank.streaming.topics import Topic, get_last_offsets

VERSIONED_RIDE_SCHEMA = f"log_offset bigint, msg_time timestamp_ntz, zone_version int, {to_ddl(ZONE_LOOKUP_COLUMNS)}"


class ZoneHistory:
    """Stores each zone lookup version, numbered from 1, with the ride topic offsets at which it took effect.

    Each ride is joined to the version in effect when it arrived, even if the job lags or is stopped during an edit.
    Concurrent edits are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str, rides: Topic):
        self.rides = rides
        self._lists = BatchLog(
            spark, f"{folder}/lists", f"zone_version int, {to_ddl(ZONE_LOOKUP_COLUMNS)}"
        )
        self._ends = BatchLog(
            spark,
            f"{folder}/ends",
            "zone_version int, topic_partition int, last_offset bigint",
        )

    def edit(self, transform: Callable[[DataFrame], DataFrame]) -> int:
        """Apply `transform` to the current lookup (initially empty), save the result and return its version.

        The first version also applies to rides that are already in the topic.
        """
        version = self._newest()
        if version:
            self._ends.write(
                get_last_offsets(self.rides).withColumn("zone_version", lit(version)),
                version,
            )
        updated_zones = transform(self._lists.read_last().drop("zone_version"))
        self._lists.write(
            updated_zones.withColumn("zone_version", lit(version + 1)), version + 1
        )
        return version + 1

    def start_join(self, sink: Sink, run: StreamRun) -> StreamingQuery:
        """Publish rides whose key matched a zone on arrival, enriched with that zone and the lookup version."""
        if not self._newest():
            raise FileNotFoundError(
                "store a first version of the zone list before starting the join"
            )
        rides = readable(self.rides.stream(), {}).withColumn(
            "locationid", parse_zone_key(col("msg_key"))
        )
        return run.for_each_batch(
            rides,
            lambda batch_df, batch_id: sink.write(self._with_zone(batch_df), batch_id),
        )

    def _newest(self) -> int:
        return max(self._lists.batches(), default=0)

    def _with_zone(self, rides: DataFrame) -> DataFrame:
        latest_version = self._newest()
        end_offsets = self._ends.read().groupBy("topic_partition")
        end_offsets = end_offsets.agg(
            collect_list(struct("zone_version", "last_offset")).alias("ends")
        )
        candidate_versions = F.filter(
            "ends", lambda end: col("log_offset") <= end["last_offset"]
        )["zone_version"]
        return (
            rides.join(broadcast_if_small(end_offsets), "topic_partition", "left")
            .withColumn(
                "zone_version",
                coalesce(array_min(candidate_versions), lit(latest_version)),
            )
            .join(
                broadcast_if_small(self._lists.read()), ["zone_version", "locationid"]
            )
            .select("log_offset", "msg_time", "zone_version", *ZONE_LOOKUP_COLUMNS)
        )
