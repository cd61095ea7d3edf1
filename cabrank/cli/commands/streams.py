"""Commands that publish to topics and run streaming jobs on them."""

import datetime as dt
from collections.abc import Sequence
from functools import partial
from typing import Literal

from pyspark.sql import SparkSession

from cabrank.cli.results import deliver
from cabrank.schemas import (
    RIDE_PAYLOAD,
    SOURCE_TABLES,
    YELLOW_COLUMNS,
    ZONE_LOOKUP_COLUMNS,
    Columns,
)
from cabrank.sources.csv_files import read_seed
from cabrank.sources.parquet_files import read_parquet
from cabrank.streaming import (
    arrivals,
    consumers,
    continuous_sql,
    counts,
    joins,
    lateness,
    producers,
    windows,
)
from cabrank.streaming.outputs import BatchLog, Sink, TopicSink
from cabrank.streaming.peaks import ZonePeaks
from cabrank.streaming.runner import StreamRun
from cabrank.streaming.sessions import PaymentSessions
from cabrank.streaming.topics import KafkaTopic, open_topic
from cabrank.streaming.zone_history import VERSIONED_RIDE_SCHEMA, ZoneHistory

RideJob = Literal[
    "decode",
    "archive",
    "dedup",
    "latest",
    "counts",
    "changelog",
    "sliding",
    "grace-audit",
]


def publish_rides(
    spark: SparkSession,
    files: Sequence[str],
    topic: str,
    now: dt.datetime | None = None,
) -> None:
    """Publish yellow CSV trips as just-completed rides. A topic is a directory or kafka://SERVERS/NAME."""
    producers.publish_finished_rides(
        spark, files, open_topic(spark, topic), now or dt.datetime.now()
    )


def publish_pickups(spark: SparkSession, trips: str, topic: str) -> None:
    """Publish the pickup location and time of each yellow trip in Parquet files."""
    producers.publish_pickups(
        read_parquet(spark, trips, YELLOW_COLUMNS), open_topic(spark, topic)
    )


def publish_short_rides(
    spark: SparkSession,
    trips: str,
    topic: str,
    schema_id: int,
    now: dt.datetime | None = None,
) -> None:
    """Publish the vendor, passenger count and distance of yellow trips as Avro with a registered schema ID."""
    target = open_topic(spark, topic, avro=True)
    producers.publish_short_rides(
        read_parquet(spark, trips, YELLOW_COLUMNS),
        target,
        schema_id,
        now or dt.datetime.now(),
    )


def profile_lateness(
    spark: SparkSession, topic: str, grace: Sequence[int] = lateness.GRACE_SECONDS
) -> None:
    """Show a topic's late message count for each grace period, given in seconds."""
    deliver(lateness.compute_lateness_profile(open_topic(spark, topic).read(), grace))


def _create_topic_sink(
    spark: SparkSession, output: str, to_topic: bool, payload: Columns, run: StreamRun
) -> Sink | None:
    topic = open_topic(spark, output)
    return (
        TopicSink(topic, payload, run)
        if to_topic or isinstance(topic, KafkaTopic)
        else None
    )


def stream(
    spark: SparkSession,
    job: RideJob,
    rides: str,
    output: str,
    state: str,
    to_topic: bool = False,
    every: str | None = None,
) -> None:
    """Run a streaming job on the ride topic until it catches up, or indefinitely with --every '10 seconds'.

    Counts are written to a table, or published to a topic if the output is a Kafka address or --to-topic is set.
    """
    messages = open_topic(spark, rides).stream()
    run = StreamRun(state, every)
    match job:
        case "decode":
            query = consumers.start_decoding(messages, output, run)
        case "archive":
            query = consumers.start_archive(messages, output, run)
        case "dedup":
            dedup_sink = BatchLog(spark, output, consumers.UNIQUE_RIDE_SCHEMA)
            query = consumers.start_deduplication(messages, dedup_sink, run)
        case "latest":
            query = consumers.start_latest_rides(
                messages, consumers.latest_ride_table(spark, output), run
            )
        case "counts":
            sink = _create_topic_sink(
                spark, output, to_topic, counts.COUNT_PAYLOAD, run
            )
            query = counts.start_key_counts(
                messages, sink or counts.key_count_table(spark, output), run
            )
        case "changelog":
            query = counts.start_count_changelog(
                messages, BatchLog(spark, output, counts.COUNT_UPDATE_SCHEMA), run
            )
        case "sliding":
            query = windows.SlidingCounts(spark, output).start(messages, run)
        case "grace-audit":
            query = windows.GraceAudit(spark, output).start(messages, run)
    query.awaitTermination()
    if skipped_count := counts.count_skipped_messages(spark, run):
        print(f"skipped {skipped_count} messages without a key or a readable payload")


def stream_sql(
    spark: SparkSession,
    statement: str,
    rides: str,
    output: str,
    state: str,
    every: str | None = None,
) -> None:
    """Run SQL on the ride_stream view of all ride fields and write each micro-batch's new or updated rows."""
    continuous_sql.register_stream_view(
        open_topic(spark, rides).stream(), fields=RIDE_PAYLOAD
    )
    changelog = BatchLog(spark, output, spark.sql(statement).schema.toDDL())
    continuous_sql.start_sql(
        spark, statement, changelog, StreamRun(state, every)
    ).awaitTermination()


def stream_windows(
    spark: SparkSession,
    rides: str,
    output: str,
    state: str,
    size: float = 10,
    step: float | None = None,
    grace: float = 5,
    to_topic: bool = False,
    every: str | None = None,
) -> None:
    """Count rides per key in tumbling windows, or hopping windows with --step. Durations are in seconds.

    Counts are written to a table, or published to a topic if the output is a Kafka address or --to-topic is set.
    """
    durations = (
        dt.timedelta(seconds=seconds) for seconds in (size, step or size, grace)
    )
    messages = open_topic(spark, rides).stream()
    run = StreamRun(state, every)
    sink = _create_topic_sink(
        spark, output, to_topic, windows.WINDOW_COUNT_PAYLOAD, run
    )
    if sink and (size % 1 or (step or 0) % 1):
        raise SystemExit("windows that are published to a topic must be whole seconds")
    sink = sink or windows.window_count_table(spark, output)
    windows.start_window_counts(messages, sink, run, *durations).awaitTermination()


def stream_peaks(
    spark: SparkSession,
    key_counts: str,
    window_counts: str,
    output: str,
    state: str,
    view: str | None = None,
    every: str | None = None,
) -> None:
    """Update and show each zone's total count and peak window from the key count and window count topics."""
    streams = (
        open_topic(spark, topic).stream() for topic in (key_counts, window_counts)
    )
    peaks = ZonePeaks(spark, output, view)
    peaks.start(*streams, StreamRun(state, every)).awaitTermination()
    deliver(peaks.read())


def stream_sessions(
    spark: SparkSession,
    rides: str,
    output: str,
    state: str,
    view: str | None = None,
    every: str | None = None,
) -> None:
    """Sessionize rides by payment type, optionally exposing the sessions as a catalog view."""
    messages = open_topic(spark, rides).stream()
    PaymentSessions(spark, output, view).start(
        messages, StreamRun(state, every)
    ).awaitTermination()


def stream_zones(
    spark: SparkSession,
    rides: str,
    zones: str,
    output: str,
    state: str,
    every: str | None = None,
) -> None:
    """Enrich each ride with the borough and name of its drop-off zone and write the result."""
    messages = open_topic(spark, rides).stream()
    zone_lookup = read_parquet(spark, zones, ZONE_LOOKUP_COLUMNS)
    consumers.start_zone_lookup(
        messages, zone_lookup, output, StreamRun(state, every)
    ).awaitTermination()


def edit_zones(spark: SparkSession, zones_csv: str, history: str, rides: str) -> None:
    """Load a CSV file as the next zone lookup version, effective for rides that arrive afterwards."""
    version = ZoneHistory(spark, history, open_topic(spark, rides)).edit(
        lambda _: read_seed(spark, zones_csv, ZONE_LOOKUP_COLUMNS)
    )
    print(f"stored version {version}")


def stream_zone_history(
    spark: SparkSession,
    rides: str,
    history: str,
    output: str,
    state: str,
    every: str | None = None,
) -> None:
    """Enrich each ride with its drop-off zone as of message arrival, using the versions created by edit-zones."""
    zones = ZoneHistory(spark, history, open_topic(spark, rides))
    zones.start_join(
        BatchLog(spark, output, VERSIONED_RIDE_SCHEMA), StreamRun(state, every)
    ).awaitTermination()


def stream_vendor_totals(
    spark: SparkSession,
    rides: str,
    schemas: str,
    output: str,
    state: str,
    every: str | None = None,
) -> None:
    """Maintain running ride, passenger and mileage totals per vendor from an Avro topic and its schema table."""
    messages = open_topic(spark, rides, avro=True).stream()
    read_schemas = partial(read_parquet, spark, schemas, SOURCE_TABLES["ride_schemas"])
    counts.start_vendor_totals(
        messages, read_schemas, output, StreamRun(state, every)
    ).awaitTermination()


def stream_join(
    spark: SparkSession,
    rides: str,
    pickups: str,
    output: str,
    state: str,
    how: joins.JoinType = "inner",
    topics_ended: bool = False,
    lanes: int = joins.JOIN_SALTS,
    every: str | None = None,
) -> None:
    """Join the ride and pickup topics, and publish the pairs to an output topic."""
    topics = (open_topic(spark, address) for address in (rides, pickups, output))
    run = StreamRun(state, every)
    joins.start_ride_pickup_join(
        *topics, run, how, topics_ended=topics_ended, lanes=lanes
    ).awaitTermination()


def stream_last_rides(
    spark: SparkSession,
    rides: str,
    pickups: str,
    output: str,
    state: str,
    every: str | None = None,
) -> None:
    """Join each pickup to the most recently completed ride in its zone and publish the result."""
    streams = (open_topic(spark, topic).stream() for topic in (rides, pickups))
    run = StreamRun(state, every)
    sink = TopicSink(open_topic(spark, output), arrivals.LAST_RIDE_PAYLOAD, run)
    arrivals.start_last_ride_join(*streams, sink, run).awaitTermination()


def audit_join_grace(
    spark: SparkSession,
    rides: str,
    pickups: str,
    output: str,
    state: str,
    grace: float = 300,
    every: str | None = None,
) -> None:
    """Show the retained and dropped ride-pickup pairs per zone for a grace period given in seconds."""
    streams = (open_topic(spark, topic).stream() for topic in (rides, pickups))
    audit = arrivals.JoinGraceAudit(
        spark, output, joins.MatchRule(grace=dt.timedelta(seconds=grace))
    )
    audit.start(*streams, StreamRun(state, every)).awaitTermination()
    deliver(audit.read())


COMMANDS = (
    publish_rides,
    publish_pickups,
    publish_short_rides,
    profile_lateness,
    stream,
    stream_sql,
    stream_windows,
    stream_peaks,
    stream_sessions,
    stream_zones,
    edit_zones,
    stream_zone_history,
    stream_vendor_totals,
    stream_join,
    stream_last_rides,
    audit_join_grace,
)
