"""Publish stored trips to topics, in parallel and without a shuffle."""

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit

from cabrank.functions.json_values import to_payload
from cabrank.functions.times import timestamp_ntz_lit
from cabrank.operators.csv_lines import valid_lines
from cabrank.operators.tally import WriteMetrics
from cabrank.schemas import PICKUP_PAYLOAD, RIDE_PAYLOAD, YELLOW_COLUMNS
from cabrank.sources.csv_files import read_lines
from cabrank.streaming.avro_messages import SHORT_RIDE_RECORD, encode_record_sql
from cabrank.streaming.topics import Topic

log = logging.getLogger(__name__)

REPLAYED_RIDE_LENGTH = dt.timedelta(minutes=20)


def publish_finished_rides(
    spark: SparkSession, files: Sequence[str], topic: Topic, now: dt.datetime
) -> dict[str, int]:
    """Publish the valid lines of yellow taxi CSV files as 20-minute rides ending at `now`.

    Messages are JSON, keyed by drop-off zone. Returns the counts of valid and invalid lines.
    """
    trips, metrics = valid_lines(read_lines(spark, files), YELLOW_COLUMNS)
    timestamps = {
        "tpep_pickup_datetime": timestamp_ntz_lit(now - REPLAYED_RIDE_LENGTH),
        "tpep_dropoff_datetime": timestamp_ntz_lit(now),
    }
    topic.publish(
        trips.withColumns(timestamps).select(
            col("dolocationid").cast("string").alias("msg_key"),
            timestamp_ntz_lit(now).alias("msg_time"),
            to_payload(RIDE_PAYLOAD).alias("payload"),
        )
    )
    counts = metrics.result()
    log.info("published rides: %s", counts)
    return counts


def publish_pickups(trips: DataFrame, topic: Topic) -> None:
    """Publish each yellow trip's pickup zone and time as JSON keyed by zone, skipping trips where either is null."""
    topic.publish(
        trips.dropna(subset=["pulocationid", "tpep_pickup_datetime"]).select(
            col("pulocationid").cast("string").alias("msg_key"),
            col("tpep_pickup_datetime").alias("msg_time"),
            to_payload(PICKUP_PAYLOAD).alias("payload"),
        )
    )


def publish_short_rides(
    trips: DataFrame, topic: Topic, schema_id: int, now: dt.datetime
) -> dict[str, int]:
    """Publish each trip's vendor, passenger count and distance as an Avro record, keyed by vendor.

    All three fields are required, so trips missing any are skipped. Returns the published and skipped counts.
    """
    records = trips.withColumn("vendor_id", col("vendorid").cast("string")).select(
        *SHORT_RIDE_RECORD
    )
    has_required_fields = expr(
        " AND ".join(f"{name} IS NOT NULL" for name in SHORT_RIDE_RECORD)
    )
    metrics = WriteMetrics(
        records,
        published=count_if(has_required_fields),
        unfit=count_if(~has_required_fields),
    )
    topic.publish(
        metrics.rows.filter(has_required_fields).select(
            col("vendor_id").alias("msg_key"),
            timestamp_ntz_lit(now).alias("msg_time"),
            lit(schema_id).cast("bigint").alias("schema_id"),
            expr(encode_record_sql(SHORT_RIDE_RECORD)).alias("payload"),
        )
    )
    counts = metrics.result()
    log.info("published short rides: %s", counts)
    return counts
