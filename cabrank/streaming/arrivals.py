"""Jobs that process the ride and pickup topics as one sequence, ordered by offset with rides first on ties.

Both topics must share one offset sequence. Each batch is scanned in parallel offset blocks, starting from the
state of previous batches, so the jobs are insensitive to zone skew and batch size.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from cabrank.functions.times import epoch_micros, epoch_seconds, to_micros
from cabrank.operators.caching import cached
from cabrank.operators.running import with_quantile_blocks, with_running_aggregate
from cabrank.schemas import PICKUP_PAYLOAD, Columns
from cabrank.streaming.joins import DEFAULT_RULE, MatchRule
from cabrank.streaming.json_messages import (
    decode,
    readable,
    ride_fields,
    parse_zone_key,
)
from cabrank.streaming.outputs import BatchLog, ChangeTable, Sink
from cabrank.streaming.runner import StreamRun

LAST_RIDE_PAYLOAD: Columns = {
    "pickup_offset": "bigint",
    "pulocationid": "bigint",
    "pickup_time": "timestamp_ntz",
    "ride_offset": "bigint",
    "vendorid": "string",
    "last_dropoff_time": "timestamp_ntz",
}

_RIDE_STRUCT = (
    "struct<ride_offset: bigint, vendorid: string, last_dropoff_time: timestamp_ntz>"
)


def _with_running_max(
    messages: DataFrame, column: str, keys: list[str], previous_state: DataFrame
) -> DataFrame:
    """Replace `column` with its running maximum per key, in offset order."""
    blocks = with_quantile_blocks(messages, "log_offset")
    order = [col("log_offset"), col("is_pickup")]
    return with_running_aggregate(
        blocks,
        column,
        F.max,
        col(column),
        keys=keys,
        block=col("block"),
        order=order,
        carried=previous_state,
    ).drop("block")


def start_last_ride_join(
    rides: DataFrame, pickups: DataFrame, sink: Sink, run: StreamRun
) -> StreamingQuery:
    """Join each pickup to its zone's latest ride as of the pickup's arrival, and publish it keyed by zone.

    A tombstone (null payload) deletes its zone's ride. Unmatched pickups are published with nulls and never updated.
    """
    schema = f"zone bigint, change struct<log_offset: bigint, ride: {_RIDE_STRUCT}>"
    state = ChangeTable(rides.sparkSession, run.path("latest_rides"), schema, ["zone"])
    ride = when(
        col("readable"),
        struct("log_offset", "vendorid", "tpep_dropoff_datetime").cast(_RIDE_STRUCT),
    )
    ride_changes = (
        decode(rides, ride_fields("VendorID", "tpep_dropoff_datetime"))
        .withColumn("zone", parse_zone_key(col("msg_key")))
        .filter("zone IS NOT NULL AND (readable OR payload IS NULL)")
        .select(
            "log_offset",
            "zone",
            struct("log_offset", ride.alias("ride")).alias("change"),
        )
        .withColumn("is_pickup", lit(False))
    )
    pickup_events = readable(pickups, PICKUP_PAYLOAD).selectExpr(
        "log_offset",
        "pulocationid AS zone",
        "tpep_pickup_datetime AS pickup_time",
        "true AS is_pickup",
    )

    def enrich_pickups(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            enriched_df = _with_running_max(
                batch_df, "change", ["zone"], state.read(before=batch_id)
            )
            columns = (
                "string(zone) AS msg_key",
                "log_offset AS pickup_offset",
                "zone AS pulocationid",
                "pickup_time",
            )
            sink.write(
                enriched_df.filter("is_pickup").selectExpr(*columns, "change.ride.*"),
                batch_id,
            )
            state.write(
                batch_df.filter("NOT is_pickup")
                .groupBy("zone")
                .agg(F.max("change").alias("change")),
                batch_id,
            )

    return run.for_each_batch(
        ride_changes.unionByName(pickup_events, allowMissingColumns=True),
        enrich_pickups,
    )


@dataclass(frozen=True)
class JoinGraceAudit:
    """Audit of the pairs that the ride-pickup join would drop if it evaluated lateness per message.

    Stream time (the `clock` column) is the maximum message time seen so far across both topics. A pair is lost
    if, when its second message arrives, stream time is past the first message by more than the send window plus
    the grace period. To match arbitrarily late messages, the audit stores a few numeric fields for every message
    and reads back those near each batch's time range.
    """

    spark: SparkSession
    folder: str
    rule: MatchRule = DEFAULT_RULE

    def start(
        self, rides: DataFrame, pickups: DataFrame, run: StreamRun
    ) -> StreamingQuery:
        join_sides = (
            (
                readable(rides, ride_fields("tpep_dropoff_datetime")),
                parse_zone_key(col("msg_key")),
                "dropoff",
            ),
            (readable(pickups, PICKUP_PAYLOAD), col("pulocationid"), "pickup"),
        )
        ride_events, pickup_events = (
            messages.select(
                "log_offset",
                lit(event_type == "pickup").alias("is_pickup"),
                zone.alias("zone"),
                epoch_seconds(col(f"tpep_{event_type}_datetime")).alias("second"),
                epoch_micros(col("msg_time")).alias("sent"),
            )
            for messages, zone, event_type in join_sides
        )
        return run.for_each_batch(ride_events.union(pickup_events), self._apply)

    def read(self) -> DataFrame:
        """Return the number of kept and lost pairs per pickup zone."""
        totals = (F.sum(name).alias(name) for name in ("kept_pairs", "lost_pairs"))
        return self._tallies.read().groupBy("pulocationid").agg(*totals)

    @property
    def lost(self) -> BatchLog:
        """Log of the ride and pickup offsets of each lost pair."""
        schema = "pulocationid bigint, ride_offset bigint, pickup_offset bigint"
        return BatchLog(self.spark, f"{self.folder}/lost", schema)

    @property
    def _tallies(self) -> BatchLog:
        schema = "pulocationid bigint, kept_pairs bigint, lost_pairs bigint"
        return BatchLog(self.spark, f"{self.folder}/tallies", schema)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        history = BatchLog(
            self.spark,
            f"{self.folder}/seen",
            f"{batch_df.schema.toDDL()}, clock bigint, batch bigint",
        )
        clock_log = BatchLog(self.spark, f"{self.folder}/clocks", "clock bigint")
        with cached(
            batch_df.withColumns(
                {"clock": col("sent"), "batch": lit(batch_id).cast("bigint")}
            )
        ) as events:
            previous_clock = clock_log.read_last(before=batch_id)
            history.write(
                _with_running_max(events, "clock", [], previous_clock), batch_id
            )
            clock_log.write(
                previous_clock.union(events.select("clock")).agg(
                    F.max("clock").alias("clock")
                ),
                batch_id,
            )
            earliest, latest = events.agg(F.min("sent"), F.max("sent")).first()
        if earliest is None:
            return
        window = to_micros(self.rule.sent_within)
        pairs = self._new_pairs(
            history.read().filter(
                col("sent").between(earliest - window, latest + window)
            ),
            batch_id,
        )
        pair_counts = count_if(~pairs.is_lost).alias("kept_pairs"), count_if(
            pairs.is_lost
        ).alias("lost_pairs")
        self._tallies.write(pairs.groupBy("pulocationid").agg(*pair_counts), batch_id)
        self.lost.write(pairs.filter("is_lost").drop("is_lost"), batch_id)

    def _new_pairs(self, candidates: DataFrame, batch_id: int) -> DataFrame:
        """Return the pairs this batch completes. Both sides are materialized, so AQE can split skewed join keys."""
        rule = self.rule
        event_seconds = col("second")
        sent_micros = col("sent")
        rides = candidates.filter("NOT is_pickup").select(
            struct("*").alias("ride"),
            "zone",
            rule.slot_of(event_seconds).alias("slot"),
            rule.period_of(sent_micros).alias("period"),
        )
        pickups = candidates.filter("is_pickup").select(
            struct("*").alias("pickup"),
            "zone",
            explode(rule.slots_near(event_seconds)).alias("slot"),
            explode(rule.periods_near(sent_micros)).alias("period"),
        )
        delay_sql = "IF(ride.log_offset <= pickup.log_offset, pickup.clock - ride.sent, ride.clock - pickup.sent)"
        join_keys = ["zone", "slot", "period"]
        is_new_ride = col("ride.batch") == batch_id
        return (
            rides.filter(is_new_ride)
            .join(pickups, join_keys)
            .union(
                rides.filter(~is_new_ride).join(
                    pickups.filter(col("pickup.batch") == batch_id), join_keys
                )
            )
            .filter(f"abs(ride.sent - pickup.sent) <= {to_micros(rule.sent_within)}")
            .filter(f"abs(ride.second - pickup.second) < {rule.reach_seconds}")
            .selectExpr(
                "zone AS pulocationid",
                "ride.log_offset AS ride_offset",
                "pickup.log_offset AS pickup_offset",
                f"{delay_sql} > {to_micros(rule.sent_within + rule.grace)} AS is_lost",
            )
        )
