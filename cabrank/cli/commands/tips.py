"""Commands that train, evaluate and serve the tip model."""

from pyspark.sql import DataFrame, SparkSession

from cabrank.cli.results import deliver
from cabrank.plans.tips import features, serving, training
from cabrank.schemas import SOURCE_TABLES, YELLOW_COLUMNS
from cabrank.sources.parquet_files import read_parquet, stream_parquet
from cabrank.streaming.outputs import BatchLog
from cabrank.streaming.runner import StreamRun


def _read_labelled_features(spark: SparkSession, trips: str) -> DataFrame:
    return features.filter_labelled(
        features.build_feature_table(read_parquet(spark, trips, YELLOW_COLUMNS))
    )


def train_tips(
    spark: SparkSession, trips: str, models: str, tune: bool = False
) -> None:
    """Train the tip model on yellow trips, optionally tuning regularization, and export it as the next version."""
    model, metrics = (training.tune if tune else training.train)(
        _read_labelled_features(spark, trips), f"{models}/current"
    )
    print(
        f"exported version {serving.export(spark, model, models)}; held-out result: {metrics}"
    )


def evaluate_tips(
    spark: SparkSession, trips: str, models: str, version: int | None = None
) -> None:
    """Evaluate an exported tip model (latest version by default) on yellow trips."""
    deliver(
        serving.load_export(spark, models, version).evaluate(
            _read_labelled_features(spark, trips)
        )
    )


def explain_tips(
    spark: SparkSession,
    trips: str,
    models: str,
    output: str | None = None,
    top: int = 3,
    version: int | None = None,
) -> None:
    """Predict tips for yellow trips and report each prediction's top feature attributions."""
    deliver(
        serving.load_export(spark, models, version).explain(
            _read_labelled_features(spark, trips), top
        ),
        output,
    )


def score_tips(
    spark: SparkSession,
    requests: str,
    models: str,
    output: str | None = None,
    version: int | None = None,
) -> None:
    """Score logged prediction requests with an exported tip model (latest version by default)."""
    requests_df = read_parquet(spark, requests, SOURCE_TABLES["tip_requests"])
    deliver(
        serving.score_requests(
            requests_df, serving.load_export(spark, models, version)
        ),
        output,
    )


def stream_tips(
    spark: SparkSession,
    requests: str,
    models: str,
    output: str,
    state: str,
    every: str | None = None,
) -> None:
    """Score prediction requests streamed from a directory, always using the latest exported model."""
    request_stream = stream_parquet(spark, requests, SOURCE_TABLES["tip_requests"])
    response_sink = BatchLog(spark, output, serving.RESPONSE_SCHEMA)
    serving.start_scoring(
        request_stream, models, response_sink, StreamRun(state, every)
    ).awaitTermination()


COMMANDS = (train_tips, evaluate_tips, explain_tips, score_tips, stream_tips)
