"""Consume the per-key and per-window count topics to maintain each zone's ride total and peak window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from cabrank.functions.times import epoch_micros, timestamp_ntz_lit
from cabrank.operators.caching import cached
from cabrank.sources import catalog
from cabrank.streaming.counts import COUNT_PAYLOAD
from cabrank.streaming.json_messages import readable
from cabrank.streaming.outputs import ChangeTable
from cabrank.streaming.runner import StreamRun
from cabrank.streaming.windows import WINDOW_COUNT_PAYLOAD

_ZONE_SCHEMA = (
    "msg_key string, ride_count bigint, active_windows bigint, windowed_rides bigint, peak_rides bigint, "
    "peak_window_start timestamp_ntz"
)
_WINDOW_SCHEMA = "msg_key string, window_start timestamp_ntz, rides bigint"
_WINDOW_KEY = ["msg_key", "window_start"]


class ZonePeaks:
    """Tracks each key's ride count, number of active windows, sum of window counts and peak window (earliest on ties).

    Counts increase monotonically, so the maximum is the latest value and duplicate deliveries have no effect.
    Each batch adds its window deltas to the totals without re-aggregating earlier windows. If `view` is set,
    the table is also exposed as a catalog view with that name.
    """

    def __init__(self, spark: SparkSession, folder: str, view: str | None = None):
        self.spark, self.view = spark, view
        self._zones = ChangeTable(spark, f"{folder}/zones", _ZONE_SCHEMA, ["msg_key"])
        self._windows = ChangeTable(
            spark, f"{folder}/windows", _WINDOW_SCHEMA, _WINDOW_KEY
        )

    def start(
        self, key_counts: DataFrame, window_counts: DataFrame, run: StreamRun
    ) -> StreamingQuery:
        totals = readable(key_counts, COUNT_PAYLOAD)
        windows = readable(window_counts, WINDOW_COUNT_PAYLOAD)
        counts = totals.unionByName(windows, allowMissingColumns=True).dropna(
            subset=["msg_key", "ride_count"]
        )
        return run.for_each_batch(
            counts.select(*_WINDOW_KEY, "ride_count"), self._apply
        )

    def read(self) -> DataFrame:
        return self._zones.read()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            batch_df.groupBy(*_WINDOW_KEY).agg(F.max("ride_count").alias("rides"))
        ) as latest_counts:
            windows = latest_counts.filter("window_start IS NOT NULL")
            min_start = windows.agg(F.min("window_start")).first()[0]
            in_batch_range = (
                col("window_start") >= timestamp_ntz_lit(min_start)
                if min_start
                else lit(False)
            )
            previous_windows = (
                self._windows.read(before=batch_id)
                .filter(in_batch_range)
                .withColumnRenamed("rides", "before")
            )
            updated_windows = (
                windows.join(previous_windows, _WINDOW_KEY, "left")
                .fillna(0, ["before"])
                .filter("rides > before")
            )

            previous_zones = self._zones.read(before=batch_id).join(
                latest_counts.select("msg_key").distinct(), "msg_key", "semi"
            )
            totals = latest_counts.filter("window_start IS NULL").selectExpr(
                "msg_key", "rides AS ride_count"
            )
            deltas = updated_windows.selectExpr(
                "msg_key",
                "int(before = 0) AS active_windows",
                "rides - before AS windowed_rides",
                "rides AS peak_rides",
                "window_start AS peak_window_start",
            )
            combined_df = previous_zones.unionByName(
                totals, allowMissingColumns=True
            ).unionByName(deltas, allowMissingColumns=True)
            peak_sort_key = struct(
                "peak_rides", -epoch_micros(col("peak_window_start"))
            )
            updated_zones = combined_df.groupBy("msg_key").agg(
                F.max("ride_count").alias("ride_count"),
                F.sum("active_windows").alias("active_windows"),
                F.sum("windowed_rides").alias("windowed_rides"),
                F.max("peak_rides").alias("peak_rides"),
                max_by("peak_window_start", peak_sort_key).alias("peak_window_start"),
            )
            self._zones.write(updated_zones, batch_id)
            self._windows.write(updated_windows.drop("before"), batch_id)
        if self.view:
            catalog.replace_view(self.spark, self.view, self._zones.read_sql())
