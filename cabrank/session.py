"""SparkSession creation and configuration. Every job can also run on a caller-provided session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Initial shuffle partitions per cluster core; adaptive query execution coalesces the small ones.
CLUSTER_SHUFFLE_MULTIPLIER = 16
MIN_CLUSTER_SHUFFLE_PARTITIONS = 2048

# A job with several wide plans overflows Spark's default codegen cache of 100 classes.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

LOCAL_SETTINGS = {
    # Local files are cheap to open, so even small inputs are worth splitting across cores.
    "spark.sql.files.openCostInBytes": "256k",
    # Without Hadoop's native library, the default manager spawns several processes for each local rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession and apply the tuning defaults."""
    builder = SparkSession.builder.appName("cabrank").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    tune_session(spark)
    return spark


def tune_session(spark: SparkSession) -> None:
    """Apply shuffle and scan defaults for local or cluster mode without overriding explicit settings."""
    cores = spark.sparkContext.defaultParallelism
    parallelism = (
        cores
        if is_local(spark)
        else max(MIN_CLUSTER_SHUFFLE_PARTITIONS, CLUSTER_SHUFFLE_MULTIPLIER * cores)
    )
    defaults = {
        "spark.sql.shuffle.partitions": str(parallelism),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(parallelism),
        **(LOCAL_SETTINGS if is_local(spark) else {}),
    }
    for key, value in get_unset_defaults(spark, defaults).items():
        spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of `defaults` that are not explicitly set on the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
