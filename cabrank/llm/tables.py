"""Read and filter the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cabrank.operators.sizing import broadcast_if_small
from cabrank.sources.datasets import source_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark`, `pages` or `embeddings`."""
    return spark.read.parquet(source_path(data_dir, name))


def filter_high_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents with `quality = 1` in `labels`."""
    return documents.join(
        broadcast_if_small(labels.filter("quality = 1").select("doc_id")),
        "doc_id",
        "left_semi",
    )
