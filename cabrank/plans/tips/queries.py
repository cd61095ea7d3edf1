"""Tip model jobs that run on the yellow trips in a source data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from cabrank.plans.tips import features, serving, training
from cabrank.plans.tips.training import Penalties, TrainingSet
from cabrank.schemas import SOURCE_TABLES
from cabrank.sources.datasets import read_source, create_small_df, source_path
from cabrank.sources.parquet_files import stream_parquet
from cabrank.sources.tables import Table
from cabrank.streaming.outputs import BatchLog
from cabrank.streaming.runner import StreamRun
from cabrank.workspace import Workspace

log = logging.getLogger(__name__)


def _read_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.filter_labelled(
        features.build_feature_table(read_source(spark, data_dir, "yellow_trips"))
    )


def tip_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of the model's seven features and the tip for all trips with a nonzero fare."""
    table = Table(spark, Workspace(spark).table("tip_features"))
    table.replace(
        features.build_feature_table(read_source(spark, data_dir, "yellow_trips"))
    )
    return table.read()


def tip_feature_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's range, mean, stddev, cardinality and null count over the labelled trips."""
    return features.describe_features(_read_labelled_features(spark, data_dir))


def tip_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the linear tip model, and return its weights."""
    model, _ = training.train(
        _read_labelled_features(spark, data_dir), Workspace(spark).path("tip_model")
    )
    return model.weights()


def tip_model_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model and return its regression metrics over all labelled trips."""
    labelled_df = _read_labelled_features(spark, data_dir)
    return TrainingSet(labelled_df).fit().model.evaluate(labelled_df)


def tip_model_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model and return every labelled trip with its predicted tip."""
    labelled_df = _read_labelled_features(spark, data_dir)
    return TrainingSet(labelled_df).fit().model.predict(labelled_df)


def tip_model_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every labelled trip's prediction with its top three features by absolute attribution."""
    labelled_df = _read_labelled_features(spark, data_dir)
    return TrainingSet(labelled_df).fit().model.explain(labelled_df)


def tip_model_tune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five L1/L2 tuning trials, save the best model, and return the trials with their validation errors."""
    _, trials = training.tune(
        _read_labelled_features(spark, data_dir), Workspace(spark).path("tip_model")
    )
    return create_small_df(spark, trials, training.TRIAL_SCHEMA)


def tip_model_penalized_fit(
    spark: SparkSession, data_dir: str, l1: float = 10.0, l2: float = 1.0
) -> DataFrame:
    """Return the weights fitted with L1 and L2 regularization, which shrinks those of rare zones to or toward zero."""
    fit = TrainingSet(_read_labelled_features(spark, data_dir)).fit(Penalties(l1, l2))
    log.info("final cost %.6f, converged: %s", fit.cost, fit.converged)
    return fit.model.weights().drop("fill_value")


def tip_model_export_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the trained model, reload it, and score all logged requests."""
    model_dir = Workspace(spark).path("tip_model")
    serving.export(
        spark,
        TrainingSet(_read_labelled_features(spark, data_dir)).fit().model,
        model_dir,
    )
    return serving.score_requests(
        read_source(spark, data_dir, "tip_requests"),
        serving.load_export(spark, model_dir),
    )


def stream_tip_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of prediction requests with the latest exported model and return the responses."""
    workspace = Workspace(spark)
    model_dir = workspace.path("tip_model")
    sink = BatchLog(spark, workspace.path("answers"), serving.RESPONSE_SCHEMA)
    serving.export(
        spark,
        TrainingSet(_read_labelled_features(spark, data_dir)).fit().model,
        model_dir,
    )
    requests = stream_parquet(
        spark, source_path(data_dir, "tip_requests"), SOURCE_TABLES["tip_requests"]
    )
    serving.start_scoring(
        requests, model_dir, sink, StreamRun(workspace.path("job"))
    ).awaitTermination()
    return sink.read()
