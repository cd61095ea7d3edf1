"""Topics: append-only logs of messages with `log_offset`, `topic_partition`, `msg_key` and `msg_time`."""

import datetime as dt
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    pmod,
    substr,
    substring,
    unhex,
    when,
)

from cabrank.functions.times import from_instant, timestamp_ntz_lit
from cabrank.operators.dedup import latest_per_key
from cabrank.schemas import AVRO_MESSAGE, JSON_MESSAGE, Columns
from cabrank.sources.parquet_files import read_parquet, stream_parquet
from cabrank.sources.storage import Storage

FOLDER_TOPIC_PARTITIONS = 12
_MIN_OFFSET = -(2**63)
# Confluent wire format: a zero magic byte, a 4-byte big-endian schema ID, then the Avro record.
_MAGIC_BYTE = b"\0"
_FRAME_HEADER_BYTES = 5


class Topic(Protocol):
    def read(self) -> DataFrame:
        """Return the messages currently in the topic."""

    def stream(self) -> DataFrame:
        """Stream all messages from the earliest offset."""

    def stream_latest(self, bookmark_dir: str) -> DataFrame:
        """Stream from the latest offset. A restart recovers the starting offset from `bookmark_dir`."""

    def publish(self, messages: DataFrame, delivery: str | None = None) -> None:
        """Append messages with a key, timestamp and payload. `delivery` is an idempotency key for retries."""


class FolderTopic:
    """A Parquet-backed topic: either a single file or a directory with one segment per write.

    Segments are staged and then moved into place, so readers see complete segments in offset order and
    duplicate deliveries are detected by segment name. Concurrent publishers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, columns: Columns = JSON_MESSAGE):
        self.spark = spark
        self.path = path
        self.columns = columns
        self._storage = Storage(spark)

    @classmethod
    def create(
        cls, spark: SparkSession, path: str, columns: Columns = JSON_MESSAGE
    ) -> "FolderTopic":
        """Open a topic, creating an empty one if it doesn't exist."""
        Storage(spark).make_folder(path)
        return cls(spark, path, columns)

    def read(self) -> DataFrame:
        return read_parquet(self.spark, self.path, self.columns)

    def stream(self) -> DataFrame:
        return stream_parquet(self.spark, self.path, self.columns)

    def stream_latest(self, bookmark_dir: str) -> DataFrame:
        if not self._storage.glob(f"{bookmark_dir}/offset-*"):
            self._storage.touch(
                f"{bookmark_dir}/offset-{_next_offset(self.read(), _MIN_OFFSET)}"
            )
        start_offset = int(
            self._storage.names(f"{bookmark_dir}/offset-*")[0].removeprefix("offset-")
        )
        return self.stream().filter(col("log_offset") >= start_offset)

    def publish(self, messages: DataFrame, delivery: str | None = None) -> None:
        position_cols = {
            "log_offset": monotonically_increasing_id() + self._end_offset(),
            "topic_partition": pmod(F.hash("msg_key"), lit(FOLDER_TOPIC_PARTITIONS)),
        }
        self.replay(messages.withColumns(position_cols), delivery)

    def replay(self, messages: DataFrame, delivery: str | None = None) -> None:
        """Append messages with their original offsets and partitions. Offsets must exceed those in the topic."""
        if delivery and self._storage.glob(f"{self.path}/segment-*-{delivery}"):
            write_noop(messages)
            return
        write_id = uuid.uuid4().hex
        staging_path = f"{self.path}/_writing/{write_id}"
        messages.select(*self.columns).write.parquet(staging_path)
        staged_messages = read_parquet(self.spark, staging_path, self.columns)
        end_offset = _next_offset(staged_messages, self._end_offset())
        self._storage.move(
            staging_path,
            f"{self.path}/segment-{end_offset:020d}-{delivery or write_id}",
        )

    def _end_offset(self) -> int:
        end_offsets = (
            name.removeprefix("segment-")[:20]
            for name in self._storage.names(f"{self.path}/segment-*")
        )
        return max(map(int, end_offsets), default=0)


def _next_offset(messages: DataFrame, default: int) -> int:
    last_offset = messages.agg(F.max("log_offset")).first()[0]
    return default if last_offset is None else last_offset + 1


def get_last_offsets(topic: Topic) -> DataFrame:
    """Return the current `last_offset` of each `topic_partition`."""
    return (
        topic.read()
        .groupBy("topic_partition")
        .agg(F.max("log_offset").alias("last_offset"))
    )


def arrived_since(messages: DataFrame, start_date: dt.date) -> Column:
    """Return a predicate matching all offsets from the first message timestamped on or after `start_date`."""
    start_offset = (
        messages.filter(col("msg_time") >= timestamp_ntz_lit(start_date))
        .agg(F.min("log_offset"))
        .first()[0]
    )
    return lit(False) if start_offset is None else col("log_offset") >= start_offset


def compact(messages: DataFrame) -> DataFrame:
    """Return the latest message per key, unless it is a tombstone. Messages with a null key are dropped."""
    latest_messages = latest_per_key(
        messages.filter("msg_key IS NOT NULL"), ["msg_key"], "log_offset"
    )
    return latest_messages.filter("payload IS NOT NULL")


def write_noop(batch_df: DataFrame) -> None:
    """Force evaluation of an already written batch, because Spark commits state only when a batch is evaluated."""
    batch_df.write.format("noop").mode("append").save()


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic of text or Avro messages, accessed via Spark's Kafka connector. Publishing is at-least-once."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    avro: bool = False

    def read(self) -> DataFrame:
        return from_kafka(
            self.spark.read.format("kafka").load(**self._options(subscribe=self.name)),
            self.avro,
        )

    def stream(self) -> DataFrame:
        return self._stream("earliest")

    def stream_latest(self, bookmark_dir: str) -> DataFrame:
        """Stream from the latest offsets. Spark checkpoints the starting offsets, so `bookmark_dir` is unused."""
        return self._stream("latest")

    def publish(self, messages: DataFrame, delivery: str | None = None) -> None:
        to_kafka(messages, self.avro).write.format("kafka").save(
            **self._options(topic=self.name)
        )

    def _stream(self, starting_offsets: str) -> DataFrame:
        options = self._options(subscribe=self.name, startingOffsets=starting_offsets)
        return from_kafka(
            self.spark.readStream.format("kafka").load(**options), self.avro
        )

    def _options(self, **options: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options, **options}


def open_topic(spark: SparkSession, address: str, avro: bool = False) -> Topic:
    """Open a JSON or Avro topic from a `kafka://SERVERS/NAME` URI or a filesystem path."""
    if address.startswith("kafka://"):
        servers, _, name = address.removeprefix("kafka://").partition("/")
        return KafkaTopic(spark, servers, name, avro=avro)
    return FolderTopic(spark, address, AVRO_MESSAGE if avro else JSON_MESSAGE)


def from_kafka(records: DataFrame, avro: bool = False) -> DataFrame:
    """Convert Kafka records to messages. Offsets are per partition, so (partition, offset) identifies a message.

    With `avro`, a value that lacks the wire-format header is passed through with a null schema ID.
    """
    value = col("value")
    value_cols = [value.cast("string").alias("payload")]
    if avro:
        has_header = (length(value) >= _FRAME_HEADER_BYTES) & (
            substring(value, 1, 1) == lit(_MAGIC_BYTE)
        )
        schema_id = conv(
            F.hex(substring(value, 2, _FRAME_HEADER_BYTES - 1)), 16, 10
        ).cast("bigint")
        payload = when(
            has_header, substr(value, lit(_FRAME_HEADER_BYTES + 1))
        ).otherwise(value)
        value_cols = [
            when(has_header, schema_id).alias("schema_id"),
            payload.alias("payload"),
        ]
    return records.select(
        col("offset").alias("log_offset"),
        col("partition").alias("topic_partition"),
        col("key").cast("string").alias("msg_key"),
        from_instant(col("timestamp")).alias("msg_time"),
        *value_cols,
    )


def to_kafka(messages: DataFrame, avro: bool = False) -> DataFrame:
    """Convert messages to Kafka records. The connector sets each record's timestamp at send time."""
    value = col("payload")
    if avro:
        value = concat(
            lit(_MAGIC_BYTE),
            unhex(lpad(F.hex("schema_id"), 2 * (_FRAME_HEADER_BYTES - 1), "0")),
            value,
        )
    return messages.select(col("msg_key").alias("key"), value.alias("value"))
