"""Streaming SQL queries over a view of the ride stream. Results are written to a sink as they change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cabrank.schemas import Columns
from cabrank.streaming.json_messages import readable, ride_fields
from cabrank.streaming.outputs import Sink
from cabrank.streaming.runner import StreamRun

RIDE_STREAM = "ride_stream"
RIDE_STREAM_FIELDS = ride_fields("VendorID", "trip_distance", "payment_type")

ALL_RIDES = (
    f"SELECT log_offset, vendorid, trip_distance, payment_type FROM {RIDE_STREAM}"
)

RIDES_PER_VENDOR = f"""
    SELECT vendorid, count(*) AS ride_count FROM {RIDE_STREAM} WHERE vendorid IS NOT NULL GROUP BY vendorid"""

CARD_AND_CASH_RIDES = f"""
    SELECT payment_type, count(*) AS ride_count FROM {RIDE_STREAM}
    WHERE payment_type IN ('1', '2') GROUP BY payment_type"""


def register_stream_view(
    messages: DataFrame, name: str = RIDE_STREAM, fields: Columns = RIDE_STREAM_FIELDS
) -> None:
    """Register a stream's readable messages as a temporary view, with their envelope columns and `fields`."""
    readable(messages, fields).createOrReplaceTempView(name)


def start_sql(
    spark: SparkSession, query: str, sink: Sink, run: StreamRun
) -> StreamingQuery:
    """Run `query` in update mode, writing new rows or updated aggregates to `sink` after every batch."""
    return run.for_each_batch(spark.sql(query), sink.write, "update")
