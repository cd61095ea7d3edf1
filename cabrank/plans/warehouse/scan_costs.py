"""Measure the I/O cost of table scans."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabrank.session import scoped_settings
from cabrank.sources.storage import Storage
from cabrank.workspace import get_checkpoint_dir

_SCAN_PROPERTY = "cabrank_scan"
_EVENT_LOG_SCHEMA = (
    f"`Stage Info` struct<`Stage ID`: int>, Properties struct<{_SCAN_PROPERTY}: string>, "
    "`Stage ID` int, `Task Metrics` struct<`Input Metrics`: struct<`Bytes Read`: bigint>>"
)
# Disable vectored reads because they bypass the file system's bytes-read counter.
_READ_METRICS_CONF = {"parquet.hadoop.vectored.io.enabled": "false"}


class ScanCost(NamedTuple):
    """I/O metrics for a filtered scan.

    `files_read` and `file_bytes` are measured after partition pruning. `rows_scanned` counts the rows left after
    data skipping on Parquet statistics. `bytes_scanned` counts the bytes tasks read from storage, including footers.
    """

    files_read: int
    file_bytes: int
    rows_scanned: int
    bytes_scanned: int
    rows_matched: int


def measure_scans(spark: SparkSession, scans: Sequence[DataFrame]) -> list[ScanCost]:
    """Execute the scans and return their metrics. Each scan must only filter and project a single table."""
    costs = {}
    with Storage(spark).scratch_folder(get_checkpoint_dir(spark)) as folder:
        with _capture_event_log(spark, folder), scoped_settings(
            spark, _READ_METRICS_CONF
        ):
            for df in scans:
                label = uuid.uuid4().hex
                costs[label] = _run_labelled_scan(df, label)
        events_df = spark.read.schema(_EVENT_LOG_SCHEMA).json(folder)
        stages_df = (
            events_df.select("`Stage Info`.`Stage ID`", f"Properties.{_SCAN_PROPERTY}")
            .dropna()
            .distinct()
        )
        tasks_by_scan = events_df.join(stages_df, "Stage ID").groupBy(_SCAN_PROPERTY)
        bytes_read = dict(
            tasks_by_scan.agg(
                F.sum("`Task Metrics`.`Input Metrics`.`Bytes Read`")
            ).collect()
        )
    return [
        cost._replace(bytes_scanned=bytes_read.get(label, 0))
        for label, cost in costs.items()
    ]


def _run_labelled_scan(df: DataFrame, label: str) -> ScanCost:
    """Execute a scan and return its physical plan metrics, tagging its stages with `label` in the event log."""
    sc = df.sparkSession.sparkContext
    execution = df._jdf.queryExecution()
    sc.setLocalProperty(_SCAN_PROPERTY, label)
    try:
        rows_matched = execution.toRdd().count()
    finally:
        sc.setLocalProperty(_SCAN_PROPERTY, None)
    metrics = execution.executedPlan().collectLeaves().head().metrics()
    files, file_bytes, num_rows = (
        metrics.apply(name).value()
        for name in ("numFiles", "filesSize", "numOutputRows")
    )
    return ScanCost(files, file_bytes, num_rows, 0, rows_matched)


@contextmanager
def _capture_event_log(spark: SparkSession, folder: str) -> Iterator[None]:
    """Write Spark's event log to `folder` while the context is active, to capture the bytes read per task."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.org.apache.hadoop.fs.Path(folder).toUri()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "scans", sc.applicationAttemptId(), log_uri, conf, sc.hadoopConfiguration()
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
