"""Tests for streaming jobs across micro-batches, restarts and crashes, using synthetic messages."""

import datetime as dt
from collections import Counter
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, timestamp_seconds

from cabrank.functions.times import as_instant
from cabrank.schemas import AVRO_MESSAGE
from cabrank.sources.datasets import read_source, create_small_df
from cabrank.streaming import (
    consumers,
    continuous_sql,
    counts,
    equivalent_sql,
    queries,
    topics,
    windows,
)
from cabrank.streaming.json_messages import readable
from cabrank.streaming.lateness import compute_lateness_profile
from cabrank.streaming.outputs import DELETED, BatchLog, ChangeTable, TopicSink
from cabrank.streaming.peaks import ZonePeaks
from cabrank.streaming.sessions import PaymentSessions
from cabrank.streaming.zone_history import VERSIONED_RIDE_SCHEMA, ZoneHistory
from tests.support.builders import NOON, StreamHarness, at, message, create_source_df
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    to_tuples,
)


@pytest.fixture
def harness(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def key_counts(harness):
    table = counts.key_count_table(harness.spark, harness.output)
    return partial(counts.start_key_counts, sink=table, run=harness.run), table.read


def changelog(harness):
    log = BatchLog(harness.spark, harness.output, counts.COUNT_UPDATE_SCHEMA)
    return partial(counts.start_count_changelog, sink=log, run=harness.run), log.read


def latest_rides(harness):
    table = consumers.latest_ride_table(harness.spark, harness.output)
    return (
        partial(consumers.start_latest_rides, table=table, run=harness.run),
        table.read,
    )


def archive(harness):
    read = partial(
        harness.spark.read.schema(consumers.ARCHIVE_SCHEMA).parquet, harness.output
    )
    return (
        partial(consumers.start_archive, output=harness.output, run=harness.run),
        read,
    )


def stored_job(job_class, harness):
    job = job_class(harness.spark, harness.output)
    return partial(job.start, run=harness.run), job.read


JOBS = {
    "key_counts": (key_counts, equivalent_sql.RIDES_PER_KEY),
    "changelog": (changelog, equivalent_sql.COUNT_UPDATES),
    "latest_rides": (latest_rides, equivalent_sql.LATEST_RIDES),
    "archive": (archive, equivalent_sql.ARCHIVED_MESSAGES),
    "sliding": (
        partial(stored_job, windows.SlidingCounts),
        equivalent_sql.SLIDING_COUNTS,
    ),
    "grace_audit": (
        partial(stored_job, windows.GraceAudit),
        equivalent_sql.WINDOW_GRACE_AUDIT,
    ),
    "sessions": (partial(stored_job, PaymentSessions), equivalent_sql.PAYMENT_SESSIONS),
}


@pytest.mark.parametrize("job", JOBS)
def test_result_is_unaffected_by_batching_restarts_and_crashes(
    spark, harness, odd_data_dir, job
):
    job_factory, sql = JOBS[job]
    start, read = job_factory(harness)
    messages = sorted(to_tuples(read_source(spark, odd_data_dir, "ride_messages")))
    harness.deliver(messages[:130], start)
    harness.deliver(messages[130:140], start)
    harness.forget_last_commit()
    harness.deliver(messages[140:], start)
    harness.deliver([], start)
    assert_matches_sql(read(), sql, odd_data_dir)


def test_each_batch_publishes_only_changed_counts(spark, harness):
    table = counts.key_count_table(spark, harness.output)
    start = partial(counts.start_key_counts, sink=table, run=harness.run)
    harness.deliver([message(1, "100", 0)], start)
    harness.deliver([message(2, "200", 0)], start)
    harness.deliver(
        [message(3, "100", 0), message(4, None, 0), (5, 0, "100", NOON, "cut {")], start
    )
    changes_df = table.changes.read().select("_batch", "msg_key", "ride_count")
    assert_same_rows(changes_df, [(0, "100", 1), (1, "200", 1), (2, "100", 2)])
    assert counts.count_skipped_messages(spark, harness.run) == 2


def test_counts_are_published_exactly_once_and_skipped_count_persists_across_restarts(
    spark, harness
):
    output_topic = topics.FolderTopic.create(spark, harness.output)
    sink = TopicSink(output_topic, counts.COUNT_PAYLOAD, harness.run)
    start = partial(counts.start_key_counts, sink=sink, run=harness.run)
    harness.deliver([message(1, "100", 0), message(2, None, 0)], start)
    harness.deliver(
        [message(3, "200", 0), message(4, "100", 0), message(5, None, 0)], start
    )
    harness.forget_last_commit()
    harness.deliver([message(6, None, 0)], start)
    received_df = readable(output_topic.read(), counts.COUNT_PAYLOAD).select(
        "msg_key", "ride_count"
    )
    assert_same_rows(received_df, [("100", 1), ("200", 1), ("100", 2)])
    assert counts.count_skipped_messages(spark, harness.run) == 3


def test_zone_peaks_track_increasing_counts_and_ignore_redeliveries(
    spark, harness, tmp_path
):
    def window_message(offset, start_seconds, ride_count):
        return message(
            offset, "a", 0, window_start=at(start_seconds), ride_count=ride_count
        )

    def start(window_counts_df):
        return peaks.start(totals_topic.stream(), window_counts_df, harness.run)

    peaks = ZonePeaks(spark, harness.output)
    totals_topic = topics.FolderTopic.create(spark, str(tmp_path / "totals"))
    harness.send(
        [message(1, "a", 0, ride_count=4), message(2, "b", 0, ride_count=1)],
        totals_topic,
    )
    harness.deliver([window_message(1, 0, 1), window_message(2, 10, 3)], start)
    harness.send(
        [message(3, "a", 0, ride_count=7), message(4, "a", 0, ride_count=4)],
        totals_topic,
    )
    harness.deliver(
        [window_message(3, 0, 3), window_message(4, 10, 3), window_message(5, 20, 1)],
        start,
    )
    harness.forget_last_commit()
    harness.deliver([window_message(6, 0, 1)], start)
    assert_same_rows(
        peaks.read(), [("a", 7, 3, 7, 3, at(0)), ("b", 1, None, None, None, None)]
    )


def test_rides_join_zone_version_as_of_arrival_despite_downtime(
    spark, harness, tmp_path
):
    history = ZoneHistory(spark, str(tmp_path / "zones"), harness.topic)
    sink = BatchLog(spark, harness.output, VERSIONED_RIDE_SCHEMA)
    zone_snapshots = [[(1, "Old")], [(1, "New"), (2, "Added")], [], [(2, "Back")]]
    for index, zones in enumerate(zone_snapshots):
        zones_df = create_source_df(
            spark,
            "taxi_zones",
            *({"locationid": zone, "zone_name": name} for zone, name in zones),
        )
        assert history.edit(lambda _, zones_df=zones_df: zones_df) == index + 1
        harness.send(
            [message(10 * index, "1", 0), (10 * index + 1, index, "2", NOON, "{}")]
        )
        if index in (0, 3):
            history.start_join(sink, harness.run).awaitTermination()
            harness.forget_last_commit()
    expected = [(0, 1, "Old"), (10, 2, "New"), (11, 2, "Added"), (31, 4, "Back")]
    assert_same_rows(
        sink.read().select("log_offset", "zone_version", "zone_name"), expected
    )


def test_window_accepts_late_rides_until_grace_period_expires(spark, harness):
    table = windows.window_count_table(spark, harness.output)
    start = partial(windows.start_window_counts, sink=table, run=harness.run)
    harness.deliver([message(1, "a", 14.999), message(2, "a", 0)], start)
    harness.deliver([message(3, "a", 9.999), message(4, "a", 15)], start)
    harness.deliver([message(5, "a", 1), message(6, "a", 10)], start)
    assert_same_rows(table.read(), [("a", at(0), at(10), 2), ("a", at(10), at(20), 3)])


@pytest.mark.parametrize(("size", "step"), [(10, 10), (10, 5), (13, 11)])
def test_windows_count_backlog_with_timestamps_at_or_before_epoch(
    spark, harness, size, step
):
    epoch = dt.datetime(1970, 1, 1)
    second = dt.timedelta(seconds=1)
    timestamps = [0, -1, -11, -11, -(10**10), 1_600_000_003]
    table = windows.window_count_table(spark, harness.output)
    start = partial(
        windows.start_window_counts,
        sink=table,
        run=harness.run,
        size=size * second,
        step=step * second,
    )
    harness.deliver(
        [
            (offset, 0, "a", epoch + ts * second, "{}")
            for offset, ts in enumerate(timestamps)
        ],
        start,
    )
    ride_counts = Counter(
        begin
        for ts in timestamps
        for begin in range(ts - size + 1, ts + 1)
        if begin % step == 0
    )
    expected = [
        (epoch + begin * second, epoch + (begin + size) * second, n)
        for begin, n in ride_counts.items()
    ]
    assert_same_rows(table.read().drop("msg_key"), expected)


def test_grace_audit_records_dropped_messages(spark, harness):
    audit = windows.GraceAudit(spark, harness.output)
    start = partial(audit.start, run=harness.run)
    other_partition_msg = (4, 1, "b", at(0), "{}")
    harness.deliver(
        [message(1, "a", 14.999), message(2, "a", 0), message(3, "a", 15)], start
    )
    harness.deliver([other_partition_msg, message(5, "a", 9)], start)
    assert_same_rows(
        audit.read(), [("a", at(0), 1, 1), ("a", at(10), 2, 0), ("b", at(0), 1, 0)]
    )
    assert to_tuples(audit.dropped.read()) == [(5, 0, "a", at(9))]


def test_lateness_is_measured_against_earlier_messages_in_same_partition(harness):
    other_partition_msg = (5, 1, None, at(-999), None)
    harness.send(
        [
            *(
                message(n, "a", second)
                for n, second in enumerate([0, 10, 10, 5, 4.999])
            ),
            other_partition_msg,
        ]
    )
    assert to_tuples(compute_lateness_profile(harness.topic.read(), [0, 5, 6])) == [
        (0, 6, 2),
        (5, 6, 1),
        (6, 6, 0),
    ]


def test_late_ride_increments_subsequent_sliding_window_counts(harness):
    start, read = stored_job(windows.SlidingCounts, harness)
    harness.deliver(
        [message(n, "a", second) for n, second in enumerate([-9, -1, 9, 19, 19.001])],
        start,
    )
    harness.deliver([message(9, "a", 9), message(10, "b", -30)], start)
    expected = {-9: 1, -1: 2, 9: 3, 19: 3, 19.001: 2}
    counts_df = read().filter("msg_key = 'a'").select("window_end", "ride_count")
    assert_same_rows(
        counts_df, [(at(second), ride_count) for second, ride_count in expected.items()]
    )


def test_sliding_window_includes_both_bounds_with_one_ride_per_millisecond(harness):
    start, read = stored_job(windows.SlidingCounts, harness)
    milliseconds = range(25_000)
    harness.deliver([message(ms, "a", ms / 1000) for ms in milliseconds], start)
    expected = [(at(ms / 1000), min(ms, 10_000) + 1) for ms in milliseconds]
    assert_same_rows(read().select("window_end", "ride_count"), expected)


def test_late_ride_merges_sessions_or_moves_session_start(spark, workspace, harness):
    view = workspace.table("sessions")
    start = partial(PaymentSessions(spark, harness.output, view).start, run=harness.run)
    read = partial(spark.newSession().table, view)
    seconds = [0, 120, 180.001, 500]
    harness.deliver(
        [
            message(n, None, second, payment_type="1")
            for n, second in enumerate(seconds)
        ],
        start,
    )
    assert read().count() == 4
    harness.deliver(
        [
            message(8, None, 60, payment_type="1"),
            message(9, None, 440, payment_type="1"),
        ],
        start,
    )
    assert_same_rows(
        read(),
        [
            ("1", at(0), at(120), 3),
            ("1", at(180.001), at(180.001), 1),
            ("1", at(440), at(500), 2),
        ],
    )


def test_late_ride_is_merged_into_middle_of_multi_day_session(harness):
    start, read = stored_job(PaymentSessions, harness)
    minutes = range(3 * 24 * 60)
    harness.deliver(
        [message(minute, None, 60 * minute, payment_type="1") for minute in minutes],
        start,
    )
    harness.deliver([message(9999, None, 24 * 3600 + 5, payment_type="1")], start)
    assert_same_rows(read(), [("1", at(0), at(60 * minutes[-1]), len(minutes) + 1)])


def test_tombstoned_key_is_reinserted_by_next_ride(harness):
    start, read = latest_rides(harness)
    harness.deliver(
        [message(1, "a", 9, total_amount=1), message(2, "b", 9, total_amount=2)], start
    )
    harness.deliver([(3, 0, "a", NOON, None), (4, 0, "b", NOON, "unreadable")], start)
    assert to_tuples(read().select("msg_key", "total_amount")) == [("b", 2.0)]
    harness.deliver([message(5, "a", -9, total_amount=5)], start)
    assert_same_rows(read().select("msg_key", "total_amount"), [("a", 5.0), ("b", 2.0)])


@pytest.mark.parametrize("horizon", [None, "1 hour"])
def test_removes_duplicates_across_batches(spark, harness, horizon):
    sink = BatchLog(spark, harness.output, consumers.UNIQUE_RIDE_SCHEMA)
    start = partial(
        consumers.start_deduplication, sink=sink, run=harness.run, horizon=horizon
    )
    ride_message = partial(message, key=None, seconds=0, tpep_pickup_datetime=NOON)
    harness.deliver(
        [ride_message(1, VendorID="1"), ride_message(2, VendorID=None)], start
    )
    harness.forget_last_commit()
    harness.deliver(
        [ride_message(3, VendorID="1"), ride_message(4, VendorID="2")], start
    )
    harness.catch_up(start)
    assert_same_rows(sink.read().select("log_offset"), [(1,), (4,)])


def test_deduplication_keeps_one_intact_message_per_vendor_and_pickup_time(
    spark, any_data_dir
):
    deduped_df = queries.stream_dedup_rides(spark, any_data_dir)
    sql = (
        f"SELECT {', '.join(deduped_df.columns)} FROM ({equivalent_sql.DECODED_RIDES})"
    )
    candidates = {
        row for row in to_tuples(run_sql(sql, any_data_dir)) if None not in row[:2]
    }
    assert set(to_tuples(deduped_df)) <= candidates
    assert sorted(row[:2] for row in to_tuples(deduped_df)) == sorted(
        {row[:2] for row in candidates}
    )


def test_malformed_messages_are_quarantined_with_raw_payload(spark, harness):
    start = partial(consumers.start_decoding, output=harness.output, run=harness.run)
    harness.deliver(
        [message(1, "a", 0, VendorID="1"), (2, 0, "a", NOON, '{"VendorID":"1",')], start
    )
    harness.forget_last_commit()
    harness.catch_up(start)
    output_df = spark.read.schema(consumers.DECODED_SCHEMA).parquet(harness.output)
    expected = [(1, True, "1", None), (2, False, None, '{"VendorID":"1",')]
    assert_same_rows(
        output_df.select("log_offset", "readable", "vendorid", "payload"), expected
    )


def test_consumer_started_at_latest_offset_receives_messages_sent_during_downtime(
    spark, harness
):
    sink = BatchLog(spark, harness.output, "log_offset bigint")

    def run_consumer():
        continuous_sql.register_stream_view(
            harness.topic.stream_latest(harness.run.path("bookmark"))
        )
        continuous_sql.start_sql(
            spark, continuous_sql.ALL_RIDES, sink, harness.run
        ).awaitTermination()

    for offset in (1, 2):
        harness.send([message(offset, "a", 0)])
        run_consumer()
    assert to_tuples(sink.read()) == [(2,)]


def test_unexpected_error_stops_job_and_propagates_to_caller(harness, tmp_path):
    (tmp_path / "topic" / "broken.parquet").write_text(
        "made-up bytes that are no Parquet"
    )
    with pytest.raises(StreamingQueryException, match="broken.parquet"):
        harness.catch_up(archive(harness)[0])


def test_change_table_reads_are_consistent_across_snapshots(spark, tmp_path):
    table = ChangeTable(
        spark, str(tmp_path), "k string, v int", ["k"], snapshot_every=2
    )
    batches = [
        [("a", 1, False), ("b", 1, False)],
        [("a", 2, False)],
        [("b", None, True)],
        [("c", 3, False)],
    ]
    for batch_id, rows in enumerate(batches):
        table.write(
            create_small_df(spark, rows, f"k string, v int, {DELETED} boolean"),
            batch_id,
        )
    table.write(create_small_df(spark, [("c", 99)], "k string, v int"), 3)
    assert_same_rows(table.read(), [("a", 2), ("c", 3)])
    assert_same_rows(table.read(before=2), [("a", 2), ("b", 1)])
    assert not any("changes/batch-0" in path for path in table.read().inputFiles())


def test_topic_publish_is_idempotent_and_assigns_increasing_offsets(spark, harness):
    schema = "msg_key string, msg_time timestamp_ntz, payload string"
    for delivery_id in ("first", "second", "first"):
        harness.topic.publish(
            create_small_df(
                spark, [(key, NOON, delivery_id) for key in "abab"], schema
            ),
            delivery_id,
        )
    rows = harness.topic.read().orderBy("log_offset").collect()
    assert [row.payload for row in rows] == ["first"] * 4 + ["second"] * 4
    assert len({row.log_offset for row in rows}) == 8
    assert len({(row.msg_key, row.topic_partition) for row in rows}) == 2


def test_topic_replays_full_int64_offset_range(harness):
    offsets = [-(2**63), -5, 2**63 - 1]
    for offset in offsets:
        harness.send([message(offset, "a", 0)])
    assert_same_rows(
        harness.topic.read().select("log_offset"), [(offset,) for offset in offsets]
    )


def test_kafka_conversion_preserves_partition_and_offset(spark):
    rows = [(b"77", b"{}", partition, 5, NOON) for partition in (0, 5000)]
    kafka_df = create_small_df(
        spark,
        rows,
        "key binary, value binary, partition int, offset bigint, sent timestamp_ntz",
    )
    messages_df = topics.from_kafka(
        kafka_df.withColumn("timestamp", as_instant(col("sent")))
    )
    assert to_tuples(messages_df) == [
        (5, 0, "77", NOON, "{}"),
        (5, 5000, "77", NOON, "{}"),
    ]
    assert to_tuples(topics.to_kafka(messages_df)) == [("77", "{}")] * 2
    topic = topics.open_topic(spark, "kafka://one:9092,two:9092/rides")
    assert topic == topics.KafkaTopic(spark, "one:9092,two:9092", "rides")


def test_avro_schema_id_round_trips_through_confluent_wire_format(spark):
    sent_rows = [(258, b"\x02\xff"), (1, b""), (None, None)]
    avro_df = create_small_df(
        spark, sent_rows, "schema_id bigint, payload binary"
    ).withColumn("msg_key", lit("2"))
    values = [value for _, value in to_tuples(topics.to_kafka(avro_df, avro=True))]
    assert values == [b"\0\0\0\x01\x02\x02\xff", b"\0\0\0\0\x01", None]

    unframed = [b"\0\0", b"plain text"]
    rows = [(b"2", value, 0, offset) for offset, value in enumerate(values + unframed)]
    kafka_df = create_small_df(
        spark, rows, "key binary, value binary, partition int, offset bigint"
    )
    received_df = topics.from_kafka(
        kafka_df.withColumn("timestamp", timestamp_seconds(lit(0))), avro=True
    )
    assert dict(received_df.dtypes) == AVRO_MESSAGE
    assert to_tuples(received_df.select("schema_id", "payload")) == sent_rows + [
        (None, value) for value in unframed
    ]
