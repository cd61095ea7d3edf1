"""Edge case tests for the stream-stream join of rides and pickups, using synthetic messages."""

import datetime as dt
from itertools import pairwise

import pytest

from cabrank.sources.datasets import read_source
from cabrank.streaming import arrivals, equivalent_sql, joins
from cabrank.streaming.json_messages import readable
from cabrank.streaming.outputs import TopicSink
from cabrank.streaming.runner import StreamRun
from cabrank.streaming.topics import FolderTopic
from tests.support.builders import NOON, StreamHarness, at, message
from tests.support.compare import assert_matches_sql, assert_same_rows, to_tuples


class JoinHarness(StreamHarness):
    def __init__(self, spark, folder):
        super().__init__(spark, folder)
        self.pickups = FolderTopic.create(spark, str(folder / "pickups"))
        self.pairs = FolderTopic.create(spark, self.output)

    def join(self, rides, pickups, how, **options):
        """Send one batch to each topic, run the join, and return the offsets of all pairs emitted so far."""
        self.send(rides)
        self.send(pickups, self.pickups)
        joins.start_ride_pickup_join(
            self.topic, self.pickups, self.pairs, self.run, how, **options
        ).awaitTermination()
        return joins.read_pairs(self.pairs).select("ride_offset", "pickup_offset")


@pytest.fixture
def harness(spark, tmp_path):
    return JoinHarness(spark, tmp_path)


def ride(offset, msg_seconds, dropoff_seconds=0, key="77"):
    return message(
        offset,
        key,
        msg_seconds,
        VendorID="2",
        tpep_dropoff_datetime=at(dropoff_seconds),
    )


def pickup(offset, msg_seconds, pickup_seconds=0, zone=77):
    return message(
        offset,
        "ignored",
        msg_seconds,
        PULocationID=zone,
        tpep_pickup_datetime=at(pickup_seconds),
    )


def test_join_matches_same_zone_within_message_time_and_wait_time_bounds(harness):
    matching = [
        pickup(1, 0, 659),
        pickup(2, 0, -659),
        pickup(3, 1200),
        pickup(4, -1200),
    ]
    unmatched = [
        pickup(5, 0, 660),
        pickup(6, 0, -660),
        pickup(7, 1200.001),
        pickup(8, -1200.001),
        pickup(9, 0, zone=7),
    ]
    pairs_df = harness.join(
        [ride(1, 0), ride(2, 0, key="077")], matching + unmatched, "inner"
    )
    assert_same_rows(pairs_df, [(1, 1), (1, 2), (1, 3), (1, 4)])
    assert (1, 1, "2", 77, at(659), at(0)) in to_tuples(joins.read_pairs(harness.pairs))
    assert to_tuples(harness.pairs.read().select("msg_key").distinct()) == [("77",)]


def test_full_join_matches_across_batches_and_emits_unmatched_rows_after_watermark(
    harness,
):
    assert_same_rows(
        harness.join([ride(1, 0), ride(2, 0, key="1")], [pickup(1, 0, zone=2)], "full"),
        [],
    )

    within_grace = pickup(2, -299)
    too_late = pickup(3, -301)
    assert_same_rows(harness.join([], [within_grace, too_late], "full"), [(1, 2)])

    emitted = [(1, 2), (2, None), (None, 1)]
    assert_same_rows(
        harness.join([ride(3, 1600, key="3")], [pickup(4, 1600, zone=4)], "full"),
        emitted,
    )

    harness.forget_last_commit()
    assert_same_rows(harness.join([], [], "full"), emitted)
    assert_same_rows(
        harness.join([], [], "full", topics_ended=True),
        [*emitted, (3, None), (None, 4)],
    )


@pytest.mark.parametrize("how", ["left", "full"])
def test_hot_keys_on_either_side_are_salted_without_changing_result(
    spark, harness, how
):
    hot_offsets = range(1000, 1400)
    rides = [ride(offset, 0) for offset in hot_offsets] + [
        ride(1, 0, key="5"),
        ride(2, 9999, key="5"),
    ]
    pickups = [
        pickup(offset, 5000 if offset > 1000 else 0, zone=5) for offset in hot_offsets
    ]
    pickups += [pickup(1, 0), pickup(2, 9999)]
    expected = [(offset, 1) for offset in hot_offsets] + [(1, 1000), (2, None)]
    if how == "full":
        expected += [(None, offset) for offset in (2, *hot_offsets[1:])]
    assert_same_rows(harness.join(rides, pickups, how, topics_ended=True), expected)

    hot_keys_df = spark.read.parquet(harness.run.path("crowded_cells/batch-0")).drop(
        "slot", "period"
    )
    assert_same_rows(hot_keys_df, [(77, 4, 1), *[(5, 1, 4)] * 3])


def test_backlog_is_fully_joined_despite_producer_clock_skew(harness):
    timestamps = [
        dt.datetime(1900, 1, 1),
        dt.datetime(1970, 1, 1),
        dt.datetime(9999, 12, 31, 23, 59),
    ]
    events = list(
        enumerate((timestamp - NOON).total_seconds() for timestamp in timestamps)
    )
    rides = [ride(offset, ts) for offset, ts in events] + [
        ride(10 + n, ts, key="1") for n, ts in events
    ]
    pairs_df = harness.join(
        rides, [pickup(offset, ts) for offset, ts in events], "left", topics_ended=True
    )
    assert_same_rows(
        pairs_df, [(0, 0), (1, 1), (2, 2), (10, None), (11, None), (12, None)]
    )


def test_join_matches_on_message_time_when_payload_times_are_identical(harness):
    ride_times = range(-20_000, 20_000, 2900)
    pickup_times = range(-16_000, 30_000, 400)
    pairs = [(r, p) for r in ride_times for p in pickup_times if abs(r - p) <= 1200]
    left_only = [(r, None) for r in set(ride_times) - {r for r, _ in pairs}]
    right_only = [(None, p) for p in set(pickup_times) - {p for _, p in pairs}]
    rides = [ride(ts, ts) for ts in ride_times]
    pickups = [pickup(ts, ts) for ts in pickup_times]
    assert_same_rows(
        harness.join(rides, pickups, "full", topics_ended=True),
        pairs + left_only + right_only,
    )


def test_salting_spreads_burst_across_partitions_after_starting_on_empty_topics(
    spark, harness
):
    harness.run = StreamRun(harness.run.folder, partitions=8)
    harness.join([], [], "inner", lanes=3)
    offsets = range(60)
    pairs_df = harness.join(
        [ride(n, 0) for n in offsets], [pickup(n, 0) for n in offsets], "inner", lanes=3
    )
    assert_same_rows(
        pairs_df,
        [
            (ride_offset, pickup_offset)
            for ride_offset in offsets
            for pickup_offset in offsets
        ],
    )
    left_state_df = (
        spark.read.format("statestore")
        .option("joinSide", "left")
        .load(harness.run.path("checkpoint"))
    )
    assert left_state_df.select("partition_id").distinct().count() > 3
    with pytest.raises(ValueError, match="lanes"):
        harness.join([], [], "inner", lanes=2)


def test_finalized_join_raises_on_new_messages(harness):
    other_partition_ride = (1, 5000, *ride(1, 0)[2:])
    harness.join([ride(1, 0), other_partition_ride], [], "left", topics_ended=True)
    assert_same_rows(harness.join([], [], "left"), [(1, None)] * 2)
    with pytest.raises(RuntimeError, match="was ended"):
        harness.join([ride(2, 0)], [pickup(2, 0)], "left")


def test_arrival_order_jobs_are_unaffected_by_batching_and_crashes(
    spark, harness, odd_data_dir, tmp_path
):
    sink = TopicSink(harness.pairs, arrivals.LAST_RIDE_PAYLOAD, harness.run)
    audit_harness = StreamHarness(spark, tmp_path / "audit")
    audit = arrivals.JoinGraceAudit(spark, audit_harness.output)
    rides, pickups = (
        to_tuples(read_source(spark, odd_data_dir, f"{side}_messages"))
        for side in ("ride", "pickup")
    )
    offsets = sorted(row[0] for row in pickups)
    for low, high in pairwise(
        [-(2**63), offsets[len(offsets) // 3], offsets[len(offsets) // 2], 2**63]
    ):
        harness.send([row for row in rides if low <= row[0] < high])
        harness.send([row for row in pickups if low <= row[0] < high], harness.pickups)
        streams = harness.topic.stream(), harness.pickups.stream()
        arrivals.start_last_ride_join(*streams, sink, harness.run).awaitTermination()
        audit.start(*streams, audit_harness.run).awaitTermination()
        harness.forget_last_commit()
        audit_harness.forget_last_commit()
    joined_df = readable(harness.pairs.read(), sink.fields).select(*sink.fields)
    assert_matches_sql(joined_df, equivalent_sql.PICKUPS_WITH_LAST_RIDE, odd_data_dir)
    assert_matches_sql(audit.read(), equivalent_sql.JOIN_GRACE_AUDIT, odd_data_dir)


def test_grace_audit_records_pair_as_lost_only_after_window_plus_grace_period(
    spark, harness
):
    harness.send([ride(1, 0), ride(2, 1500, key=None), ride(4, 1500.001, key=None)])
    harness.send([pickup(3, 0), pickup(4, 0)], harness.pickups)
    audit = arrivals.JoinGraceAudit(spark, harness.output)
    audit.start(
        harness.topic.stream(), harness.pickups.stream(), harness.run
    ).awaitTermination()
    assert to_tuples(audit.read()) == [(77, 1, 1)] and to_tuples(audit.lost.read()) == [
        (77, 1, 4)
    ]
