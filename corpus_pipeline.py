"""From raw documents to packed training sequences: select, deduplicate, decontaminate, redact and pack.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT

Each stage takes the session, the documents that the stage before it kept, and the data folder. All but the last
return the columns they were given, extra ones included, and an empty table stays empty throughout.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cabrank.llm import decontamination, minhash, pii, quality
from cabrank.llm.queries import pack_for_training
from cabrank.llm.tables import filter_high_quality, read_table
from cabrank.session import get_session
from cabrank.workspace import stored


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling toward those labeled high quality, or keep all if there are none.

    Null or empty text is treated as neutral. Rows with the same ID, including a null ID, are all dropped if any is.
    """
    return quality.keep_resampled(
        docs, filter_high_quality(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% similarity of 5-word shingles, keeping one row with the smallest ID per cluster.

    Documents with no words or a null ID are never treated as duplicates.
    """
    return minhash.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item and any rows with the same ID. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. All rows are kept, and null text stays null."""
    return pii.redact(docs).withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split all documents into chunks packed into 4,096-token sequences. Null or empty text yields only EOS."""
    return pack_for_training(docs)


STAGES = [
    ("quality", select_by_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(get_session(), sys.argv[1]).write.parquet(sys.argv[2])
