"""Versioned exports of the tip model, and batch and streaming scoring of prediction requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode
from pyspark.sql.streaming import StreamingQuery

from cabrank.plans.tips.model import PREDICTION, TipModel
from cabrank.sources.storage import Storage
from cabrank.streaming.outputs import Sink
from cabrank.streaming.runner import StreamRun

RESPONSE_SCHEMA = f"request_id bigint, instance_no int, unseen_categories int, {PREDICTION} double, model_version int"


def _list_versions(spark: SparkSession, folder: str) -> list[int]:
    return sorted(
        int(name) for name in Storage(spark).names(f"{folder}/*") if name.isdecimal()
    )


def export(spark: SparkSession, model: TipModel, folder: str) -> int:
    """Save the model under `folder` as the next version and return the version number. Older versions are retained."""
    version = max(_list_versions(spark, folder), default=0) + 1
    model.save(f"{folder}/{version}", replace=False)
    return version


def get_latest_version(spark: SparkSession, folder: str) -> int:
    """Return the highest version with a completed export."""
    for version in reversed(_list_versions(spark, folder)):
        if Storage(spark).glob(f"{folder}/{version}/part-*"):
            return version
    raise FileNotFoundError(f"no model has been exported to {folder}")


def load_export(
    spark: SparkSession, folder: str, version: int | None = None
) -> TipModel:
    """Load the given model version, defaulting to the latest."""
    return TipModel.load(
        spark,
        f"{folder}/{get_latest_version(spark, folder) if version is None else version}",
    )


def score_requests(requests: DataFrame, model: TipModel) -> DataFrame:
    """Return one prediction per element of each request's `instances`, numbered from 1."""
    instances = requests.select(
        "request_id", posexplode("instances").alias("position", "instance")
    )
    trips = instances.select(
        "request_id", (col("position") + 1).alias("instance_no"), "instance.*"
    )
    return model.serve(trips).select(
        "request_id", "instance_no", "unseen_categories", PREDICTION
    )


def start_scoring(
    requests: DataFrame, folder: str, sink: Sink, run: StreamRun
) -> StreamingQuery:
    """Start scoring a stream of requests, loading the latest export under `folder` for each micro-batch.

    This lets a retrained model go live without a restart. `model_version` records which model scored each row.
    """

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = get_latest_version(batch_df.sparkSession, folder)
        scored_df = score_requests(
            batch_df, load_export(batch_df.sparkSession, folder, version)
        )
        sink.write(scored_df.withColumn("model_version", lit(version)), batch_id)

    return run.for_each_batch(requests, score_batch)
