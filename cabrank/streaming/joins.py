"""Stream-stream join of finished rides and nearby pickups, showing which vendor had a cab available.

Joining on zone alone would compare every ride with every buffered pickup in that zone in a single task. The
join key is therefore a bucket plus a salt:

- A bucket consists of a zone, a payload-time `slot` as long as the maximum wait, and a message-time `period`.
  Each ride belongs to one bucket. Each pickup is replicated to every bucket it could match, so a pair joins
  exactly once. Both timestamps are used because a producer's stuck clock can make either one identical
  across any number of messages.
- Every bucket is salted on both sides, so a burst at any time is spread across several tasks. A message gets
  its own side's salt from its offset and is replicated across the other side's salts, so a pair still joins
  exactly once. The `*_lane` columns hold the combined salt. Buckets that are skewed in the initial backlog
  get more salts.
"""

import datetime as dt
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    pmod,
    sequence,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from cabrank.functions.json_values import to_payload
from cabrank.functions.times import (
    epoch_micros,
    epoch_seconds,
    floor_to_multiple,
    format_interval,
    to_micros,
)
from cabrank.operators.caching import cached
from cabrank.operators.conform import union_with_label
from cabrank.operators.sizing import broadcast_if_small
from cabrank.operators.skew import find_hot_keys
from cabrank.schemas import JSON_MESSAGE, PICKUP_PAYLOAD, Columns, to_ddl
from cabrank.sources.datasets import create_small_df
from cabrank.sources.storage import Storage
from cabrank.streaming.event_time import from_event_time, to_event_time
from cabrank.streaming.json_messages import readable, ride_fields, parse_zone_key
from cabrank.streaming.outputs import BatchLog
from cabrank.streaming.runner import StreamRun
from cabrank.streaming.topics import FolderTopic, Topic, get_last_offsets

JoinType = Literal["inner", "left", "full"]

PAIR_PAYLOAD: Columns = {
    "ride_offset": "bigint",
    "pickup_offset": "bigint",
    "vendorid": "string",
    "pulocationid": "bigint",
    "pickup_time": "timestamp_ntz",
    "last_dropoff_time": "timestamp_ntz",
}

# Period length as a multiple of `sent_within`, large enough that few pickups are replicated across a boundary.
WINDOWS_PER_PERIOD = 12
# Salts per join side. Doubling this spreads a burst over four times as many tasks and doubles the state size.
JOIN_SALTS = 2

# Kafka offsets are unique only within a partition.
_PARTITION_COLUMNS: Columns = {"ride_partition": "int", "pickup_partition": "int"}
_BUCKET_KEY = ["zone", "slot", "period"]
_SKEWED_BUCKET_SCHEMA = (
    "zone bigint, slot bigint, period bigint, ride_lanes int, pickup_lanes int"
)
_SENTINEL_TIME = dt.datetime(9999, 12, 31)
# The sentinel has no zone, so it never matches. It needs a time, or the join would drop it before the watermark.
_SENTINEL_PAYLOAD = f'{{"tpep_pickup_datetime": "{_SENTINEL_TIME}"}}'


@dataclass(frozen=True)
class MatchRule:
    """Time constraints for matching a ride with a pickup in its drop-off zone.

    The messages must be sent within `sent_within` of each other. The drop-off and pickup times must be at most
    `max_wait_minutes` whole minutes apart in either direction, so 10 allows up to 10:59. `grace` is the
    allowed lateness.
    """

    sent_within: dt.timedelta = dt.timedelta(minutes=20)
    max_wait_minutes: int = 10
    grace: dt.timedelta = dt.timedelta(minutes=5)

    @property
    def reach_seconds(self) -> int:
        return (self.max_wait_minutes + 1) * 60

    @property
    def period_micros(self) -> int:
        return max(WINDOWS_PER_PERIOD * to_micros(self.sent_within), 1)

    def slot_of(self, payload_seconds: Column) -> Column:
        return floor_to_multiple(payload_seconds, self.reach_seconds)

    def period_of(self, sent_micros: Column) -> Column:
        return floor_to_multiple(sent_micros, self.period_micros)

    def slots_near(self, payload_seconds: Column) -> Column:
        """Return the slots that could contain a match for the given payload time."""
        return array(
            *(
                self.slot_of(payload_seconds) + shift * self.reach_seconds
                for shift in (-1, 0, 1)
            )
        )

    def periods_near(self, sent_micros: Column) -> Column:
        first, last = (
            self.period_of(sent_micros + shift * to_micros(self.sent_within))
            for shift in (-1, 1)
        )
        return sequence(first, last, lit(self.period_micros).cast("bigint"))


DEFAULT_RULE = MatchRule()


def start_ride_pickup_join(
    rides: Topic,
    pickups: Topic,
    output: Topic,
    run: StreamRun,
    how: JoinType = "inner",
    rule: MatchRule = DEFAULT_RULE,
    topics_ended: bool = False,
    lanes: int = JOIN_SALTS,
) -> StreamingQuery:
    """Publish each matching pair as JSON, keyed by zone.

    A 'left' join also publishes unmatched rides, and a 'full' join adds unmatched pickups, once the watermark
    rules out a match. `topics_ended` signals the end of input and flushes the remaining unmatched rows;
    restarting such a job with new messages raises an error. `lanes` is the minimum number of salts per join
    side in each bucket and must not change after the first run.
    """
    ride_stream = rides.stream()
    pickup_stream = pickups.stream()
    _pin_salt_count(Storage(ride_stream.sparkSession), run, lanes)
    if how != "inner":
        _reject_messages_after_end(rides, pickups, run, topics_ended)
        ride_stream = _with_end_sentinel(
            ride_stream, run.path("end_of_rides"), topics_ended
        )
        pickup_stream = _with_end_sentinel(
            pickup_stream, run.path("end_of_pickups"), topics_ended
        )
    skewed_buckets = _get_skewed_buckets(rides.read(), pickups.read(), rule, run)
    left = _salt_join_side(
        "ride", _bucket_rides(ride_stream, rule), skewed_buckets, rule, lanes
    )
    right = _salt_join_side(
        "pickup", _bucket_pickups(pickup_stream, rule), skewed_buckets, rule, lanes
    )

    sent_within = expr(f"INTERVAL {format_interval(rule.sent_within)}")
    join_conditions = [
        *(col(f"ride_{key}") == col(f"pickup_{key}") for key in (*_BUCKET_KEY, "lane")),
        col("pickup_sent").between(
            col("ride_sent") - sent_within, col("ride_sent") + sent_within
        ),
        expr(f"(ride_second - pickup_second) DIV {rule.reach_seconds} = 0"),
    ]
    joined_df = left.join(right, join_conditions, how).select(
        *PAIR_PAYLOAD,
        *_PARTITION_COLUMNS,
        coalesce("pulocationid", "dolocationid").cast("string").alias("msg_key"),
        from_event_time(greatest("ride_sent", "pickup_sent")).alias("msg_time"),
        when(isnull("pickup_offset"), col("ride_share"))
        .when(isnull("ride_offset"), col("pickup_share"))
        .otherwise(1)
        .alias("share"),
    )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        if how == "inner":
            output.publish(_to_messages(batch_df), run.delivery(batch_id))
            return
        with cached(batch_df):
            output.publish(
                _to_messages(_merge_salted_copies(batch_df)), run.delivery(batch_id)
            )

    return run.for_each_batch(joined_df, publish_batch)


def read_pairs(output: Topic) -> DataFrame:
    """Read and decode the pairs published by a join."""
    return readable(output.read(), PAIR_PAYLOAD).select(*PAIR_PAYLOAD)


def _pin_salt_count(storage: Storage, run: StreamRun, lanes: int) -> None:
    """Validate and persist the salt count. Changing it would make rows in the join state miss their matches."""
    if storage.names(run.path("lanes-*")) not in ([], [f"lanes-{lanes}"]) or lanes < 1:
        raise ValueError(
            f"lanes must be positive and stay as at the first start of {run.folder}"
        )
    storage.touch(run.path(f"lanes-{lanes}"))


def _reject_messages_after_end(
    rides: Topic, pickups: Topic, run: StreamRun, topics_ended: bool
) -> None:
    """Record the final offsets at the end of input, and fail if a later run finds new messages.

    An ended job's watermark is past every timestamp, so it would drop all new messages as late.
    """
    if topics_ended and run.every:
        raise ValueError("a job whose topics have ended can't keep running")
    offsets = union_with_label(
        {"rides": get_last_offsets(rides), "pickups": get_last_offsets(pickups)},
        "topic",
    )
    final_offsets_log = BatchLog(
        offsets.sparkSession, run.path("final_offsets"), offsets.schema.toDDL()
    )
    if final_offsets_log.batches():
        if not offsets.subtract(final_offsets_log.read()).isEmpty():
            raise RuntimeError(
                f"the job in {run.folder} was ended, but its topics have new messages"
            )
    elif topics_ended:
        final_offsets_log.write(offsets, 0)


def _with_end_sentinel(
    messages: DataFrame, folder: str, topics_ended: bool
) -> DataFrame:
    """Union with a control topic whose end-of-input sentinel advances the watermark past all other messages."""
    control_topic = FolderTopic.create(messages.sparkSession, folder)
    if topics_ended:
        sentinel_df = create_small_df(
            messages.sparkSession,
            [(0, 0, None, _SENTINEL_TIME, _SENTINEL_PAYLOAD)],
            to_ddl(JSON_MESSAGE),
        )
        control_topic.replay(
            sentinel_df.withColumn("msg_time", expr("msg_time + INTERVAL 100 YEARS")),
            delivery="end",
        )
    return messages.unionByName(control_topic.stream())


def _bucket_rides(messages: DataFrame, rule: MatchRule) -> DataFrame:
    dropoff_seconds = epoch_seconds(col("tpep_dropoff_datetime"))
    return readable(messages, ride_fields("VendorID", "tpep_dropoff_datetime")).select(
        col("log_offset").alias("ride_offset"),
        col("topic_partition").alias("ride_partition"),
        "msg_time",
        "vendorid",
        parse_zone_key(col("msg_key")).alias("dolocationid"),
        col("tpep_dropoff_datetime").alias("last_dropoff_time"),
        dropoff_seconds.alias("ride_second"),
        parse_zone_key(col("msg_key")).alias("zone"),
        rule.slot_of(dropoff_seconds).alias("slot"),
        rule.period_of(epoch_micros(col("msg_time"))).alias("period"),
        lit(1.0).alias("share"),
    )


def _bucket_pickups(messages: DataFrame, rule: MatchRule) -> DataFrame:
    pickup_seconds = epoch_seconds(col("tpep_pickup_datetime"))
    slots = rule.slots_near(pickup_seconds)
    periods = rule.periods_near(epoch_micros(col("msg_time")))
    return readable(messages, PICKUP_PAYLOAD).select(
        col("log_offset").alias("pickup_offset"),
        col("topic_partition").alias("pickup_partition"),
        "msg_time",
        "pulocationid",
        col("tpep_pickup_datetime").alias("pickup_time"),
        pickup_seconds.alias("pickup_second"),
        col("pulocationid").alias("zone"),
        explode(slots).alias("slot"),
        explode(periods).alias("period"),
        (1 / array_size(slots) / array_size(periods)).alias("share"),
    )


def _get_skewed_buckets(
    rides: DataFrame, pickups: DataFrame, rule: MatchRule, run: StreamRun
) -> DataFrame:
    """Return skewed buckets and their salt counts, fixed on the first run because the join state depends on them."""
    spark = rides.sparkSession
    bucket_log = BatchLog(spark, run.path("crowded_cells"), _SKEWED_BUCKET_SCHEMA)
    if not bucket_log.batches():
        num_partitions = run.partitions or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        ride_salts = find_hot_keys(
            rides,
            lambda df: _bucket_rides(df, rule).select(_BUCKET_KEY),
            num_partitions,
        )
        pickup_salts = find_hot_keys(
            pickups,
            lambda df: _bucket_pickups(df, rule).select(_BUCKET_KEY),
            num_partitions,
        )
        buckets = [
            (*key, ride_salts.get(key, 1), pickup_salts.get(key, 1))
            for key in ride_salts | pickup_salts
        ]
        bucket_log.write(create_small_df(spark, buckets, bucket_log.schema), 0)
    return bucket_log.read()


def _salt_join_side(
    side: Literal["ride", "pickup"],
    bucketed_df: DataFrame,
    skewed_buckets: DataFrame,
    rule: MatchRule,
    lanes: int,
) -> DataFrame:
    """Salt each message and replicate it across the other side's salts, splitting its `share` among the copies.

    A message with a null zone or time can't match. It is keyed by its offset to avoid skew from null keys.
    """
    other_side, null_key_salt = ("pickup", -1) if side == "ride" else ("ride", -2)
    salted_df = (
        bucketed_df.join(broadcast_if_small(skewed_buckets), _BUCKET_KEY, "left")
        .withColumns(
            {
                name: greatest(name, lit(lanes))
                for name in ("ride_lanes", "pickup_lanes")
            }
        )
        .withColumn(
            f"{side}_choice", pmod(F.hash(f"{side}_offset"), col(f"{side}_lanes"))
        )
        .withColumn(
            f"{other_side}_choice",
            explode(sequence(lit(0), col(f"{other_side}_lanes") - 1)),
        )
    )
    has_join_key = col("zone").isNotNull() & col("slot").isNotNull()
    salt = col("ride_choice").cast("bigint") * col("pickup_lanes") + col(
        "pickup_choice"
    )
    return salted_df.select(
        *bucketed_df.drop(*_BUCKET_KEY, "msg_time", "share").columns,
        coalesce("zone", lit(0)).alias(f"{side}_zone"),
        coalesce(when(has_join_key, col("slot")), f"{side}_offset", lit(0)).alias(
            f"{side}_slot"
        ),
        col("period").alias(f"{side}_period"),
        coalesce(when(has_join_key, salt), lit(null_key_salt)).alias(f"{side}_lane"),
        (col("share") / col(f"{other_side}_lanes")).alias(f"{side}_share"),
        to_event_time(col("msg_time")).alias(f"{side}_sent"),
    ).withWatermark(f"{side}_sent", format_interval(rule.grace))


def _merge_salted_copies(joined_df: DataFrame) -> DataFrame:
    """Return the matched pairs plus one row for each message whose copies are all unmatched.

    Copies of a message have the same event time, so they are evicted from state in the same batch.
    """
    columns = joined_df.drop("share").columns
    unmatched_df = (
        joined_df.filter("share < 1")
        .groupBy(*columns)
        .agg(F.sum("share").alias("share"))
    )
    return joined_df.filter("share = 1").unionByName(
        unmatched_df.filter("share > 1 - 1e-9")
    )


def _to_messages(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        "msg_key",
        "msg_time",
        to_payload({**PAIR_PAYLOAD, **_PARTITION_COLUMNS}).alias("payload"),
    )
