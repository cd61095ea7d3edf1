"""Streaming ride counts per message key, and totals per vendor."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from cabrank.operators.caching import cached
from cabrank.operators.running import with_quantile_blocks, with_running_aggregate
from cabrank.schemas import AVRO_MESSAGE, Columns, to_ddl
from cabrank.streaming import avro_messages
from cabrank.streaming.json_messages import decode, readable
from cabrank.streaming.outputs import BatchLog, ChangeTable, Sink
from cabrank.streaming.runner import StreamRun

log = logging.getLogger(__name__)

COUNT_PAYLOAD: Columns = {"ride_count": "bigint"}
COUNT_UPDATE_SCHEMA = "log_offset bigint, msg_key string, ride_count bigint"


def filter_countable_rides(messages: DataFrame) -> DataFrame:
    """Return the envelope columns of messages that count as rides: those with a key and a single JSON object."""
    return readable(messages.filter("msg_key IS NOT NULL"), {})


def count_skipped_messages(spark: SparkSession, run: StreamRun) -> int:
    """Return the number of messages a key count job has skipped since it first started."""
    return _skipped_totals_log(spark, run).read().agg(F.max("messages")).first()[0] or 0


def _skipped_totals_log(spark: SparkSession, run: StreamRun) -> BatchLog:
    return BatchLog(spark, run.path("skipped"), "messages bigint")


def key_count_table(spark: SparkSession, folder: str) -> ChangeTable:
    return ChangeTable(spark, folder, "msg_key string, ride_count bigint", ["msg_key"])


def start_key_counts(messages: DataFrame, sink: Sink, run: StreamRun) -> StreamingQuery:
    """After every batch, publish the updated count for each key with rides in that batch.

    Skipped (non-ride) messages are counted under the null key, so their total is as exact as the other counts.
    It is logged and stored with the job's state whenever it increases.
    """
    keys_df = decode(messages, {}).select(
        when(col("readable"), col("msg_key")).alias("msg_key")
    )

    def publish(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            sink.write(batch_df.filter("msg_key IS NOT NULL"), batch_id)
            skipped_df = batch_df.filter("msg_key IS NULL").selectExpr(
                "ride_count AS messages"
            )
            for (total,) in skipped_df.collect():
                _skipped_totals_log(batch_df.sparkSession, run).write(
                    skipped_df, batch_id
                )
                log.info(
                    "skipped %d messages so far, for want of a key or a readable payload",
                    total,
                )

    return run.for_each_batch(
        keys_df.groupBy("msg_key").agg(count("*").alias("ride_count")),
        publish,
        "update",
    )


def start_count_changelog(
    messages: DataFrame, sink: Sink, run: StreamRun
) -> StreamingQuery:
    """Publish one update per ride, with its key's running count (1, 2, 3, ...) in offset order.

    A streaming aggregation only emits once per batch, so this job computes running counts in parallel blocks
    instead, starting from the totals of previous batches.
    """
    totals = key_count_table(messages.sparkSession, run.path("totals"))

    def publish_running_counts(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as rides:
            batch_counts = rides.groupBy("msg_key").agg(count("*").alias("ride_count"))
            previous_counts = totals.read(before=batch_id).join(
                batch_counts, "msg_key", "left_semi"
            )
            updates = with_running_aggregate(
                with_quantile_blocks(rides, "log_offset"),
                "ride_count",
                F.sum,
                lit(1).cast("bigint"),
                keys=["msg_key"],
                block=col("block"),
                order=[col("log_offset")],
                carried=previous_counts,
            )
            sink.write(updates.drop("block"), batch_id)
            totals.write(
                batch_counts.union(previous_counts)
                .groupBy("msg_key")
                .agg(F.sum("ride_count").alias("ride_count")),
                batch_id,
            )

    return run.for_each_batch(
        filter_countable_rides(messages).select("log_offset", "msg_key"),
        publish_running_counts,
    )


def vendor_total_table(spark: SparkSession, folder: str) -> ChangeTable:
    schema = "vendor_id string, ride_count bigint, passengers bigint, miles double"
    return ChangeTable(spark, folder, schema, ["vendor_id"])


def dead_letter_log(spark: SparkSession, folder: str) -> BatchLog:
    """Return the log of undecodable Avro messages for the vendor totals in `folder`, raw and with their `status`."""
    return BatchLog(
        spark, f"{folder}/undecoded", f"{to_ddl(AVRO_MESSAGE)}, status string"
    )


def start_vendor_totals(
    messages: DataFrame,
    read_schemas: Callable[[], DataFrame],
    folder: str,
    run: StreamRun,
) -> StreamingQuery:
    """Maintain per-vendor totals of Avro rides in `folder`. A negative passenger count means unknown.

    Every batch reloads and snapshots the schema registry, so that a replayed batch decodes the same rides.
    """
    spark = messages.sparkSession
    totals = vendor_total_table(spark, folder)
    dead_letters = dead_letter_log(spark, folder)
    registry_snapshots = BatchLog(
        spark, run.path("schemas"), "schema_id bigint, schema_text string"
    )
    measures = {
        "ride_count": "1L",
        "passengers": "bigint(greatest(passenger_count, 0))",
        "miles": "trip_distance",
    }

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        registry_snapshots.write(read_schemas(), batch_id)
        registry = registry_snapshots.read_last()
        with cached(
            avro_messages.decode(
                batch_df.withColumn("original", col("payload")), registry
            )
        ) as decoded_df:
            failed_df = decoded_df.filter("status <> 'ok'").withColumnRenamed(
                "original", "payload"
            )
            dead_letters.write(failed_df.select(*AVRO_MESSAGE, "status"), batch_id)
            rides = decoded_df.filter("status = 'ok'").selectExpr(
                "vendor_id", *measures.values()
            )
            previous_totals = totals.read(before=batch_id).join(
                rides.select("vendor_id").distinct(), "vendor_id", "left_semi"
            )
            sums = (F.sum(name).alias(name) for name in measures)
            totals.write(
                previous_totals.union(rides).groupBy("vendor_id").agg(*sums), batch_id
            )

    return run.for_each_batch(messages, update_totals)
