"""Streaming jobs that consume the ride topic to decode, archive, deduplicate, upsert or enrich rides."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    isnull,
    lit,
    min_by,
    pmod,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from cabrank.functions.times import format_month
from cabrank.operators.dedup import latest_per_key
from cabrank.operators.zones import join_zone, zone_columns
from cabrank.schemas import JSON_MESSAGE, RIDE_PAYLOAD, to_ddl
from cabrank.streaming.event_time import to_event_time
from cabrank.streaming.json_messages import (
    decode,
    readable,
    ride_fields,
    parse_zone_key,
)
from cabrank.streaming.outputs import DELETED, ChangeTable, Sink
from cabrank.streaming.runner import StreamRun

RIDE_COLUMNS = {name.lower(): data_type for name, data_type in RIDE_PAYLOAD.items()}

DECODED_SCHEMA = to_ddl({**JSON_MESSAGE, **RIDE_COLUMNS, "readable": "boolean"})
ARCHIVE_SCHEMA = to_ddl({**JSON_MESSAGE, "msg_month": "string"})
UNIQUE_RIDE_SCHEMA = "vendorid string, tpep_pickup_datetime timestamp_ntz, log_offset bigint, dolocationid bigint, total_amount double"
ZONED_RIDE_SCHEMA = (
    "log_offset bigint, msg_time timestamp_ntz, vendorid string, total_amount double, "
    "locationid bigint, borough string, zone_name string"
)

DEDUPLICATION_SALTS = 4096
_TRIP_KEY = ("vendorid", "tpep_pickup_datetime")
_TRIP_VALUES = ("log_offset", "dolocationid", "total_amount")


def start_decoding(messages: DataFrame, output: str, run: StreamRun) -> StreamingQuery:
    """Write decoded rides to `output/readable=true`, and all other messages unchanged to `output/readable=false`."""
    decoded_df = decode(messages, RIDE_PAYLOAD)
    fields = {name: when(col("readable"), col(name)) for name in RIDE_COLUMNS}
    output_df = decoded_df.withColumns(
        {**fields, "payload": when(~col("readable"), col("payload"))}
    )
    return run.to_parquet(output_df, output, "readable")


def start_archive(messages: DataFrame, output: str, run: StreamRun) -> StreamingQuery:
    """Archive every message unchanged, partitioned by the month it was sent."""
    return run.to_parquet(
        messages.withColumn("msg_month", format_month(col("msg_time"))),
        output,
        "msg_month",
    )


def start_deduplication(
    messages: DataFrame, sink: Sink, run: StreamRun, horizon: str | None = None
) -> StreamingQuery:
    """Append rides to `sink`, deduplicated by vendor and pickup time. Rides missing either field are dropped.

    By default, keys stay in state indefinitely. A `horizon` such as '3 days' bounds the state with a watermark:
    a key expires that long after its message, and messages that arrive later than that are dropped.
    """
    fields = ride_fields(
        "VendorID", "tpep_pickup_datetime", "DOLocationID", "total_amount"
    )
    rides = (
        readable(messages, fields)
        .dropna(subset=_TRIP_KEY)
        .select(*_TRIP_KEY, *_TRIP_VALUES, "msg_time")
    )
    if horizon:
        return run.for_each_batch(
            _deduplicate_within_watermark(rides, horizon), sink.write
        )
    return run.for_each_batch(_deduplicate_rides(rides), sink.write, "update")


def _deduplicate_rides(rides: DataFrame) -> DataFrame:
    """Deduplicate rides with an aggregation, emitting each key only in the batch where it first appears.

    `dropDuplicates` would send all duplicates of a ride to one task; partial aggregation merges them before
    the shuffle. On a stream, `current_timestamp` is the batch timestamp, which is unchanged when the batch is
    replayed. A key is new if it has been seen at only one batch timestamp.
    """
    first_values = (min_by(name, "log_offset").alias(name) for name in _TRIP_VALUES)
    return (
        rides.withColumn("batch_time", current_timestamp())
        .groupBy(*_TRIP_KEY)
        .agg(
            *first_values, (F.min("batch_time") == F.max("batch_time")).alias("is_new")
        )
        .filter("is_new")
        .drop("is_new")
    )


def _deduplicate_within_watermark(rides: DataFrame, horizon: str) -> DataFrame:
    """Deduplicate in two passes. The salted first pass spreads hot keys and keeps one row per key and salt."""
    salt = pmod(F.hash("log_offset"), lit(DEDUPLICATION_SALTS))
    return (
        rides.withColumns({"sent": to_event_time(col("msg_time")), "salt": salt})
        .withWatermark("sent", horizon)
        .dropDuplicatesWithinWatermark([*_TRIP_KEY, "salt"])
        .dropDuplicatesWithinWatermark(list(_TRIP_KEY))
        .select(*_TRIP_KEY, *_TRIP_VALUES)
    )


def latest_ride_table(spark: SparkSession, folder: str) -> ChangeTable:
    schema = (
        "msg_key string, log_offset bigint, msg_time timestamp_ntz, "
        "vendorid string, tpep_dropoff_datetime timestamp_ntz, total_amount double"
    )
    return ChangeTable(spark, folder, schema, ["msg_key"])


def start_latest_rides(
    messages: DataFrame, table: ChangeTable, run: StreamRun
) -> StreamingQuery:
    """Upsert the ride with the highest offset per key into `table`. A tombstone (null payload) deletes its key."""
    fields = ride_fields("VendorID", "tpep_dropoff_datetime", "total_amount")
    changes = (
        decode(messages.filter("msg_key IS NOT NULL"), fields)
        .filter("readable OR payload IS NULL")
        .select(
            "msg_key",
            "log_offset",
            "msg_time",
            *map(str.lower, fields),
            isnull("payload").alias(DELETED)
        )
    )
    return run.for_each_batch(
        latest_per_key(changes, ["msg_key"], "log_offset"), table.write, "update"
    )


def start_zone_lookup(
    messages: DataFrame, zones: DataFrame, output: str, run: StreamRun
) -> StreamingQuery:
    """Append the rides whose key matches a zone in `zones`, enriched with the zone's borough and name."""
    rides = readable(messages, ride_fields("VendorID", "total_amount")).select(
        "log_offset",
        "msg_time",
        "vendorid",
        "total_amount",
        parse_zone_key(col("msg_key")).alias("locationid"),
    )
    return run.to_parquet(
        join_zone(rides, zones, "locationid", zone_columns("borough", "zone_name")),
        output,
    )
