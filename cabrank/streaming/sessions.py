"""Ride sessionization by payment type, materialized as a queryable table."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnull, lit, sequence, when
from pyspark.sql.streaming import StreamingQuery

from cabrank.functions.times import (
    epoch_micros,
    floor_to_multiple,
    from_epoch_micros_sql,
    to_micros,
)
from cabrank.operators.caching import cached
from cabrank.sources.catalog import replace_view
from cabrank.streaming.json_messages import readable, ride_fields
from cabrank.streaming.outputs import DELETED, ChangeTable
from cabrank.streaming.runner import StreamRun

SESSION_GAP = dt.timedelta(seconds=60)

_DAY_MICROS = to_micros(dt.timedelta(days=1))
_SESSION_KEY = ["payment_type", "opened"]

# Times are stored as epoch microseconds because Spark can skip Parquet pages on integers but not on timestamp_ntz.
_SESSION_COLUMNS = (
    "payment_type",
    f"{from_epoch_micros_sql('opened')} AS session_start",
    f"{from_epoch_micros_sql('closed')} AS session_end",
    "ride_count",
)


class PaymentSessions:
    """Groups rides into sessions per payment type, split by inactivity longer than `gap`.

    Spark's session windows either withhold open sessions or rewrite all sessions in every batch. They also
    shuffle each key to a single task, and the data is skewed toward one payment type. Instead, rides are
    pre-aggregated into one interval per `gap`-sized time bucket, since a bucket's rides always share a session.
    The intervals are merged per day, so at most two sessions per day reach each payment type's final merge task.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        view: str | None = None,
        gap: dt.timedelta = SESSION_GAP,
    ):
        """If `view` is given, also maintain a catalog view of the sessions under that name."""
        self._spark = spark
        self._view = view
        self._gap = to_micros(gap)
        schema = "payment_type string, opened bigint, closed bigint, ride_count bigint"
        self._sessions = ChangeTable(spark, folder, schema, _SESSION_KEY)

    def start(self, messages: DataFrame, run: StreamRun) -> StreamingQuery:
        rides = readable(messages, ride_fields("payment_type")).filter(
            "payment_type IS NOT NULL"
        )
        event_time = epoch_micros(col("msg_time")).alias("sent")
        return run.for_each_batch(rides.select("payment_type", event_time), self._apply)

    def read(self) -> DataFrame:
        return self._sessions.read().selectExpr(*_SESSION_COLUMNS)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        intervals = batch_df.groupBy(
            "payment_type", floor_to_multiple(col("sent"), self._gap).alias("stretch")
        ).agg(
            F.min("sent").alias("opened"),
            F.max("sent").alias("closed"),
            count("*").alias("ride_count"),
        )
        with cached(intervals.drop("stretch")) as incoming:
            min_time, max_time = incoming.agg(F.min("opened"), F.max("closed")).first()
            if min_time is None:
                return
            is_within_gap = (col("closed") >= min_time - self._gap) & (
                col("opened") <= max_time + self._gap
            )
            existing = self._sessions.read(before=batch_id).filter(is_within_gap)
            self._sessions.write(
                _diff_sessions(
                    existing, self._sessions_of(incoming.unionByName(existing))
                ),
                batch_id,
            )
        if self._view:
            query = f"SELECT {', '.join(_SESSION_COLUMNS)} FROM ({self._sessions.read_sql()})"
            replace_view(self._spark, self._view, query)

    def _sessions_of(self, intervals: DataFrame) -> DataFrame:
        """Merge intervals within each day in parallel, then merge only those near a day boundary across days."""
        day = col("day")
        first_day = floor_to_multiple(col("opened"), _DAY_MICROS)
        days = sequence(
            first_day, floor_to_multiple(col("closed"), _DAY_MICROS), lit(_DAY_MICROS)
        )
        # An interval is exploded to every day it covers. Assign its rides to the first day to avoid double counting.
        day_rides = when(day == first_day, col("ride_count")).otherwise(0)
        by_day = self._merge(
            intervals.withColumn("day", explode(days)).withColumn(
                "ride_count", day_rides
            ),
            "day",
        )
        is_within_day = (col("opened") - self._gap >= day) & (
            col("closed") + self._gap < day + _DAY_MICROS
        )
        return (
            by_day.filter(is_within_day)
            .drop("day")
            .unionByName(self._merge(by_day.filter(~is_within_day)))
        )

    def _merge(self, intervals: DataFrame, *partition_cols: str) -> DataFrame:
        window_spec = Window.partitionBy("payment_type", *partition_cols).orderBy(
            "opened"
        )
        idle_time = col("opened") - F.max("closed").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals.withColumn(
                "start",
                when(idle_time.isNull() | (idle_time > self._gap), col("opened")),
            )
            .withColumn("opened", F.max("start").over(window_spec))
            .groupBy("payment_type", *partition_cols, "opened")
            .agg(
                F.max("closed").alias("closed"), F.sum("ride_count").alias("ride_count")
            )
        )


def _diff_sessions(old_sessions: DataFrame, new_sessions: DataFrame) -> DataFrame:
    """Return upserts for new or updated sessions and deletes for those merged into an earlier session."""
    old_counts = old_sessions.select(
        *_SESSION_KEY, col("ride_count").alias("earlier_count")
    )
    changes = new_sessions.join(old_counts, _SESSION_KEY, "full").filter(
        "ride_count IS DISTINCT FROM earlier_count"
    )
    return changes.drop("earlier_count").withColumn(DELETED, isnull("ride_count"))
