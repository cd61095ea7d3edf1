"""Entry points that run the producers and streaming jobs over all available data in a source directory."""

import datetime as dt
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower

from cabrank.operators.conform import union_with_label
from cabrank.operators.sizing import estimate_task_count
from cabrank.schemas import AVRO_MESSAGE, PICKUP_PAYLOAD, RIDE_PAYLOAD, SOURCE_TABLES
from cabrank.sources.datasets import read_source, source_path
from cabrank.streaming import (
    arrivals,
    avro_messages,
    consumers,
    continuous_sql,
    counts,
    joins,
    producers,
    windows,
)
from cabrank.streaming.json_messages import readable
from cabrank.streaming.lateness import compute_lateness_profile
from cabrank.streaming.outputs import BatchLog, ChangeTable, TopicSink
from cabrank.streaming.peaks import ZonePeaks
from cabrank.streaming.runner import StreamRun
from cabrank.streaming.sessions import PaymentSessions
from cabrank.streaming.topics import FolderTopic, arrived_since, compact
from cabrank.workspace import Workspace

PUBLISHED_AT = dt.datetime(2021, 8, 1, 12)
FIRST_RIDE_SCHEMA_ID = 101


def _open_source_topic(
    spark: SparkSession, data_dir: str, topic_name: str
) -> FolderTopic:
    return FolderTopic(
        spark, source_path(data_dir, topic_name), SOURCE_TABLES[topic_name]
    )


def _create_run(workspace: Workspace, *topics: FolderTopic) -> StreamRun:
    """Create a run with its state partition count sized for the topics' backlog."""
    return StreamRun(
        workspace.path("job"),
        partitions=estimate_task_count(*(topic.read() for topic in topics)),
    )


def _create_job(
    spark: SparkSession, data_dir: str, topic_name: str = "ride_messages"
) -> tuple[DataFrame, str, StreamRun]:
    """Return the topic's stream, a new output path and a new run."""
    workspace = Workspace(spark)
    topic = _open_source_topic(spark, data_dir, topic_name)
    return topic.stream(), workspace.path("output"), _create_run(workspace, topic)


def publish_pickups_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a pickup message for each yellow trip and return the decoded messages."""
    topic = FolderTopic.create(spark, Workspace(spark).path("pickups"))
    producers.publish_pickups(read_source(spark, data_dir, "yellow_trips"), topic)
    return readable(topic.read(), PICKUP_PAYLOAD).drop("log_offset", "topic_partition")


def publish_rides_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each complete yellow trip as a short Avro record and return the keys and hex-encoded payloads."""
    topic = FolderTopic.create(
        spark, Workspace(spark).path("short_rides"), AVRO_MESSAGE
    )
    trips = read_source(spark, data_dir, "yellow_trips")
    producers.publish_short_rides(trips, topic, FIRST_RIDE_SCHEMA_ID, PUBLISHED_AT)
    return topic.read().select("msg_key", lower(F.hex("payload")).alias("payload_hex"))


def avro_rides_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode Avro rides of any schema version into the current schema, reporting the reason for each failure."""
    messages = read_source(spark, data_dir, "ride_avro_messages").select(
        "log_offset", "schema_id", "payload"
    )
    return avro_messages.decode(messages, read_source(spark, data_dir, "ride_schemas"))


def avro_schema_compatibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reader/writer compatibility matrix of the registered ride schemas, with affected message counts."""
    messages = read_source(spark, data_dir, "ride_avro_messages")
    return avro_messages.build_compatibility_matrix(
        read_source(spark, data_dir, "ride_schemas"), messages
    )


def stream_avro_vendor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain ride, passenger and mileage totals per vendor across all schema versions of the Avro topic."""
    messages, output_path, run = _create_job(spark, data_dir, "ride_avro_messages")
    read_schemas = partial(read_source, spark, data_dir, "ride_schemas")
    counts.start_vendor_totals(
        messages, read_schemas, output_path, run
    ).awaitTermination()
    return counts.vendor_total_table(spark, output_path).read()


def compact_ride_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a compacted copy of the ride topic, which gives new consumers the latest message per key."""
    compacted_topic = FolderTopic.create(spark, Workspace(spark).path("rides"))
    compacted_topic.replay(
        compact(_open_source_topic(spark, data_dir, "ride_messages").read())
    )
    return compacted_topic.read()


def consume_rides_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the ride topic into typed rows, skipping unreadable messages."""
    messages, output_path, run = _create_job(spark, data_dir)
    consumers.start_decoding(messages, output_path, run).awaitTermination()
    decoded = spark.read.schema(consumers.DECODED_SCHEMA).parquet(output_path)
    return decoded.filter("readable").drop("topic_partition", "payload", "readable")


def stream_archive_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the ride topic by month, stopping halfway and resuming from the checkpoint."""
    workspace = Workspace(spark)
    messages = read_source(spark, data_dir, "ride_messages")
    topic = FolderTopic.create(spark, workspace.path("rides"))
    archive_path = workspace.path("archive")
    mid_offset = messages.selectExpr(
        "coalesce(min(log_offset) DIV 2 + max(log_offset) DIV 2, 0)"
    ).first()[0]
    for offset_filter in (
        col("log_offset") <= mid_offset,
        col("log_offset") > mid_offset,
    ):
        topic.replay(messages.filter(offset_filter))
        consumers.start_archive(
            topic.stream(), archive_path, StreamRun(workspace.path("job"))
        ).awaitTermination()
    return spark.read.schema(consumers.ARCHIVE_SCHEMA).parquet(archive_path)


def stream_ride_subscription(
    spark: SparkSession, data_dir: str, start_date: dt.date = dt.date(2020, 1, 1)
) -> DataFrame:
    """Return the rides received by 'earliest' and 'latest' subscribers that start just before `start_date`."""
    workspace = Workspace(spark)
    source_messages = read_source(spark, data_dir, "ride_messages")
    is_new = arrived_since(source_messages, start_date)
    topic = FolderTopic.create(spark, workspace.path("rides"))
    topic.replay(source_messages.filter(~is_new))

    streams = {
        "earliest": topic.stream(),
        "latest": topic.stream_latest(workspace.path("latest/bookmark")),
    }
    schema = (
        "log_offset bigint, vendorid string, trip_distance double, payment_type string"
    )
    sinks = {
        mode: BatchLog(spark, workspace.path(f"{mode}/inbox"), schema)
        for mode in streams
    }
    with ExitStack() as stack:
        subscribers = []
        for mode, messages in streams.items():
            continuous_sql.register_stream_view(messages)
            run = StreamRun(workspace.path(f"{mode}/job"), every="0 seconds")
            subscribers.append(
                continuous_sql.start_sql(
                    spark, continuous_sql.ALL_RIDES, sinks[mode], run
                )
            )
            stack.callback(subscribers[-1].stop)
        topic.replay(source_messages.filter(is_new))
        for subscriber in subscribers:
            subscriber.processAllAvailable()
    return union_with_label(
        {mode: sink.read() for mode, sink in sinks.items()}, "start_mode"
    )


def stream_latest_ride_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ride per key after applying all upserts and deletes from the ride topic."""
    messages, output_path, run = _create_job(spark, data_dir)
    table = consumers.latest_ride_table(spark, output_path)
    consumers.start_latest_rides(messages, table, run).awaitTermination()
    return table.read()


def stream_dedup_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the ride stream by vendor and pickup time."""
    messages, output_path, run = _create_job(spark, data_dir)
    sink = BatchLog(spark, output_path, consumers.UNIQUE_RIDE_SCHEMA)
    consumers.start_deduplication(messages, sink, run).awaitTermination()
    return sink.read()


def stream_zone_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the ride stream with the borough and name of each drop-off zone."""
    messages, output_path, run = _create_job(spark, data_dir)
    zones = read_source(spark, data_dir, "taxi_zones")
    consumers.start_zone_lookup(messages, zones, output_path, run).awaitTermination()
    return spark.read.schema(consumers.ZONED_RIDE_SCHEMA).parquet(output_path)


def stream_count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published ride count per message key (the drop-off zone)."""
    messages, output_path, run = _create_job(spark, data_dir)
    table = counts.key_count_table(spark, output_path)
    counts.start_key_counts(messages, table, run).awaitTermination()
    return table.read()


def stream_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count changelog, with one update per ride message."""
    messages, output_path, run = _create_job(spark, data_dir)
    changelog = BatchLog(spark, output_path, counts.COUNT_UPDATE_SCHEMA)
    counts.start_count_changelog(messages, changelog, run).awaitTermination()
    return changelog.read()


def _run_continuous_count(
    spark: SparkSession, data_dir: str, query: str, key: str
) -> DataFrame:
    messages, output_path, run = _create_job(spark, data_dir)
    table = ChangeTable(spark, output_path, f"{key} string, ride_count bigint", [key])
    continuous_sql.register_stream_view(messages)
    continuous_sql.start_sql(spark, query, table, run).awaitTermination()
    return table.read()


def stream_vendor_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides per vendor with a continuous SQL query over the ride stream view."""
    return _run_continuous_count(
        spark, data_dir, continuous_sql.RIDES_PER_VENDOR, "vendorid"
    )


def stream_payment_type_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count card and cash rides with a continuous SQL query over the ride stream view."""
    return _run_continuous_count(
        spark, data_dir, continuous_sql.CARD_AND_CASH_RIDES, "payment_type"
    )


def _run_window_counts(
    spark: SparkSession, data_dir: str, step: dt.timedelta | None
) -> DataFrame:
    messages, output_path, run = _create_job(spark, data_dir)
    table = windows.window_count_table(spark, output_path)
    windows.start_window_counts(messages, table, run, step=step).awaitTermination()
    return table.read()


def stream_tumbling_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides per message key in 10-second tumbling windows."""
    return _run_window_counts(spark, data_dir, step=None)


def stream_hopping_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides per message key in 10-second hopping windows that advance by 5 seconds."""
    return _run_window_counts(spark, data_dir, step=dt.timedelta(seconds=5))


def stream_counts_to_zone_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's total and peak window using only the output topics of two upstream count jobs."""
    workspace = Workspace(spark)
    rides = _open_source_topic(spark, data_dir, "ride_messages")
    producers_by_topic = {
        "key_counts": (counts.start_key_counts, counts.COUNT_PAYLOAD),
        "window_counts": (windows.start_window_counts, windows.WINDOW_COUNT_PAYLOAD),
    }
    topics = []
    for name, (start_job, payload_schema) in producers_by_topic.items():
        topics.append(FolderTopic.create(spark, workspace.path(name)))
        run = StreamRun(
            workspace.path(f"{name}_job"), partitions=estimate_task_count(rides.read())
        )
        start_job(
            rides.stream(), TopicSink(topics[-1], payload_schema, run), run
        ).awaitTermination()
    peaks = ZonePeaks(
        spark, workspace.path("peaks"), view=workspace.table("zone_peaks")
    )
    peaks.start(
        *(topic.stream() for topic in topics), _create_run(workspace, *topics)
    ).awaitTermination()
    return peaks.read()


def stream_sliding_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides per key in the 10-second sliding window ending at each ride's event time."""
    messages, output_path, run = _create_job(spark, data_dir)
    sliding_counts = windows.SlidingCounts(spark, output_path)
    sliding_counts.start(messages, run).awaitTermination()
    return sliding_counts.read()


def stream_window_grace_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and dropped rides per key and 10-second window, given a 5-second grace period."""
    messages, output_path, run = _create_job(spark, data_dir)
    audit = windows.GraceAudit(spark, output_path)
    audit.start(messages, run).awaitTermination()
    return audit.read()


def topic_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late messages per topic for each of several grace periods."""
    topics = ("ride_messages", "pickup_messages", "ride_avro_messages")
    return union_with_label(
        {
            name: compute_lateness_profile(read_source(spark, data_dir, name))
            for name in topics
        },
        "topic",
    )


def stream_payment_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize rides by payment type, closing a session after more than a minute of inactivity."""
    workspace = Workspace(spark)
    rides = _open_source_topic(spark, data_dir, "ride_messages")
    sessions = PaymentSessions(
        spark, workspace.path("sessions"), view=workspace.table("payment_sessions")
    )
    sessions.start(rides.stream(), _create_run(workspace, rides)).awaitTermination()
    return sessions.read()


def _run_ride_pickup_join(
    spark: SparkSession, data_dir: str, how: joins.JoinType
) -> DataFrame:
    workspace = Workspace(spark)
    rides, pickups = (
        _open_source_topic(spark, data_dir, name)
        for name in ("ride_messages", "pickup_messages")
    )
    pairs_topic = FolderTopic.create(spark, workspace.path("pairs"))
    run = _create_run(workspace, rides, pickups)
    joins.start_ride_pickup_join(
        rides, pickups, pairs_topic, run, how, topics_ended=True
    ).awaitTermination()
    return joins.read_pairs(pairs_topic)


def stream_vendor_info_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each pickup to the vendors with a drop-off in the same zone within 10 minutes."""
    return _run_ride_pickup_join(spark, data_dir, "inner")


def stream_rides_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join rides to the pickups near their drop-off, keeping unmatched rides."""
    return _run_ride_pickup_join(spark, data_dir, "left")


def stream_rides_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join rides and pickups, keeping unmatched rows from both sides."""
    return _run_ride_pickup_join(spark, data_dir, "full")


def stream_pickup_last_ride_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each pickup to the latest ride that had ended in its zone as of the pickup's arrival."""
    workspace = Workspace(spark)
    rides, pickups = (
        _open_source_topic(spark, data_dir, name)
        for name in ("ride_messages", "pickup_messages")
    )
    joined_topic = FolderTopic.create(spark, workspace.path("joined"))
    run = _create_run(workspace, rides, pickups)
    sink = TopicSink(joined_topic, arrivals.LAST_RIDE_PAYLOAD, run)
    arrivals.start_last_ride_join(
        rides.stream(), pickups.stream(), sink, run
    ).awaitTermination()
    return readable(joined_topic.read(), sink.fields).select(*sink.fields)


def stream_join_grace_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained and dropped ride-pickup pairs per pickup zone, given a 5-minute grace period."""
    workspace = Workspace(spark)
    rides, pickups = (
        _open_source_topic(spark, data_dir, name)
        for name in ("ride_messages", "pickup_messages")
    )
    audit = arrivals.JoinGraceAudit(spark, workspace.path("audit"))
    audit.start(
        rides.stream(), pickups.stream(), _create_run(workspace, rides, pickups)
    ).awaitTermination()
    return audit.read()
