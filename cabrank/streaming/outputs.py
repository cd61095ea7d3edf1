"""Idempotent sinks for streaming jobs: writing the same batch again has no effect."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, localtimestamp

from cabrank.functions.json_values import to_payload
from cabrank.operators.dedup import latest_per_key, anti_join
from cabrank.operators.sizing import broadcast_if_small
from cabrank.schemas import Columns
from cabrank.sources.datasets import create_small_df
from cabrank.sources.storage import Storage
from cabrank.streaming.runner import StreamRun
from cabrank.streaming.topics import Topic, write_noop

DELETED = "_deleted"
SNAPSHOT_EVERY_BATCHES = 20


class Sink(Protocol):
    def write(self, df: DataFrame, batch_id: int) -> None: ...


@dataclass(frozen=True)
class TopicSink:
    """Publishes each row's `fields` as a JSON message, keyed by `msg_key` and timestamped at publish time."""

    topic: Topic
    fields: Columns
    run: StreamRun

    def write(self, df: DataFrame, batch_id: int) -> None:
        messages = df.select("msg_key", localtimestamp(), to_payload(self.fields))
        self.topic.publish(
            messages.toDF("msg_key", "msg_time", "payload"), self.run.delivery(batch_id)
        )


def _read_folders(
    spark: SparkSession, folders: Sequence[str], schema: str
) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*folders)
        if folders
        else create_small_df(spark, [], schema)
    )


class BatchLog:
    """An append-only log of typed rows. Each batch is staged as a Parquet folder and moved into place when complete."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.schema = schema
        self._storage = Storage(spark)
        self.folder = self._storage.qualified(folder)

    def write(self, df: DataFrame, batch_id: int) -> None:
        target_path = self.batch_folder(batch_id)
        if self._storage.exists(target_path):
            write_noop(df)
            return
        staging_path = f"{self.folder}/_writing/{uuid.uuid4().hex}"
        df.write.parquet(staging_path)
        self._storage.move(staging_path, target_path)

    def batch_folder(self, batch_id: int) -> str:
        return f"{self.folder}/batch-{batch_id}"

    def batches(self, before: int | None = None) -> list[int]:
        batch_ids = (
            int(name.removeprefix("batch-"))
            for name in self._storage.names(f"{self.folder}/batch-*")
        )
        return sorted(
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        )

    def read(self) -> DataFrame:
        return _read_folders(
            self.spark,
            [self.batch_folder(batch_id) for batch_id in self.batches()],
            self.schema,
        )

    def read_last(self, before: int | None = None) -> DataFrame:
        """Read the latest batch, considering only batch IDs below `before` if given."""
        return _read_folders(
            self.spark,
            [self.batch_folder(batch_id) for batch_id in self.batches(before)[-1:]],
            self.schema,
        )


class ChangeTable:
    """A keyed merge-on-read table stored as a changelog, so write cost scales with the number of changed rows.

    Each batch upserts at most one row per key; a row with `_deleted` set to true is a tombstone. Reads return
    the latest row per key from the most recent snapshot and the batches written after it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = SNAPSHOT_EVERY_BATCHES,
    ):
        self.spark = spark
        self.keys = keys
        self.snapshot_every = snapshot_every
        storage_schema = f"{schema}, {DELETED} boolean, _batch bigint"
        self.changes = BatchLog(spark, f"{folder}/changes", storage_schema)
        self._snapshots = BatchLog(spark, f"{folder}/snapshots", storage_schema)

    def write(self, df: DataFrame, batch_id: int) -> None:
        def with_change_metadata(changes_df: DataFrame) -> DataFrame:
            is_deleted = col(DELETED) if DELETED in changes_df.columns else lit(False)
            return changes_df.withColumns(
                {DELETED: is_deleted, "_batch": lit(batch_id).cast("bigint")}
            )

        self.changes.write(with_change_metadata(df), batch_id)
        if batch_id and batch_id % self.snapshot_every == 0:
            # Sort by the last key column, usually a timestamp, so range filters on it skip most Parquet pages.
            snapshot_df = self.read(before=batch_id + 1).sortWithinPartitions(
                self.keys[-1]
            )
            self._snapshots.write(with_change_metadata(snapshot_df), batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch `before`, which a retry of that batch must see.

        Most rows are in the oldest folder. As long as the later changes are small enough to broadcast, those
        rows aren't shuffled, and filters on any column are pushed down to their scan.
        """
        folders = self._live_folders(before)
        df = _read_folders(self.spark, folders[:1], self.changes.schema)
        if len(folders) > 1:
            changes_df = _read_folders(self.spark, folders[1:], self.changes.schema)
            unchanged_df = anti_join(df, broadcast_if_small(changes_df), self.keys)
            df = unchanged_df.unionByName(
                latest_per_key(changes_df, self.keys, "_batch")
            )
        return df.filter(f"{DELETED} IS NOT TRUE").drop(DELETED, "_batch")

    def read_sql(self) -> str:
        """Return SQL that reads the table as of its latest batch, for use in a catalog view."""
        columns = ", ".join(self.read().columns)
        versions_sql = " UNION ALL ".join(
            f"SELECT {columns}, {DELETED}, _batch FROM parquet.`{folder}`"
            for folder in self._live_folders(None)
        )
        row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY _batch DESC) AS age"
        return f"SELECT {columns} FROM (SELECT *, {row_number_sql} FROM ({versions_sql})) WHERE age = 1 AND {DELETED} IS NOT TRUE"

    def _live_folders(self, before: int | None) -> list[str]:
        snapshot_ids = self._snapshots.batches(before)[-1:]
        change_ids = [
            batch_id
            for batch_id in self.changes.batches(before)
            if not snapshot_ids or batch_id > snapshot_ids[0]
        ]
        return [
            *map(self._snapshots.batch_folder, snapshot_ids),
            *map(self.changes.batch_folder, change_ids),
        ]
