"""Queries that run each corpus operator with production parameters on the full tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat,
    concat_ws,
    count,
    crc32,
    sha2,
    size,
    transform,
)

from cabrank.llm import (
    decontamination,
    embeddings,
    html,
    language,
    licenses,
    minhash,
    packing,
    pii,
    quality,
    toxicity,
)
from cabrank.llm.common.sampling import assign_fold
from cabrank.llm.pii.rules import RULE_KINDS
from cabrank.llm.tables import filter_high_quality, read_table
from cabrank.operators.sizing import broadcast_if_small

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
MIN_COSINE = 0.93


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of leaked benchmark items and highest similarity."""
    documents = read_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(
        documents, read_table(spark, data_dir, "benchmark")
    )
    leak_stats = leaks.groupBy("doc_id").agg(
        count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    report = (
        documents.select("doc_id")
        .join(leak_stats, "doc_id", "left")
        .fillna(0, ["n_items", "similarity"])
    )
    return report.select(
        "doc_id", (col("n_items") > 0).alias("contaminated"), "n_items", "similarity"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's rule-based PII spans, plus all of its spans as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("personal_data", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    return pii.with_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in RULE_KINDS
        ),
        sha2(serialize_spans(filter_spans(*RULE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("personal_data")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text of each web page."""
    return html.with_visible_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "title", "text"
    )


def pack_for_training(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents with the production tokenizer, loaded from `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    tokenizer = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return packing.pack(documents, tokenizer, end_id=END_OF_DOCUMENT_ID).withColumn(
        "ids_crc32", crc32("token_ids")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position and checksum of each chunk."""
    chunks = pack_for_training(read_table(spark, data_dir, "documents"))
    return chunks.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license phrase positions and the labels of its matched phrases and templates."""

    def serialize_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    return licenses.with_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("phrases").cast("bigint").alias("n_base"),
        array_min("phrases.word").alias("first_word"),
        array_max("phrases.word").alias("last_word"),
        serialize_labels(col("phrases.label")).alias("base_labels"),
        serialize_labels(concat("phrases.label", "licenses.label")).alias("labels"),
        col("license_score").alias("score"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and connected component within its label, at cosine similarity >= 0.93."""
    return embeddings.group_similar_vectors(
        read_table(spark, data_dir, "embeddings"), MIN_COSINE, within="label"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out one of five folds from training."""
    is_held_out = assign_fold("doc_id", 5) == 0
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    train_labels = (
        read_table(spark, data_dir, "labels")
        .select("doc_id", "toxic")
        .filter(~is_held_out)
    )
    model = toxicity.fit_toxicity(
        documents.join(broadcast_if_small(train_labels), "doc_id")
    )
    return toxicity.with_toxicity(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out one of four folds from training."""
    is_held_out = assign_fold("doc_id", 4) == 2
    documents = read_table(spark, data_dir, "documents")
    return language.with_language(
        documents, language.fit_languages(documents.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("language").alias("lang_pred"),
        col("language_score").alias("score"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking those with word-bigram Jaccard similarity >= 0.8."""
    return minhash.group_near_duplicates(
        read_table(spark, data_dir, "documents"), minhash.Likeness(shingle_words=2)
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against the high-quality subset and whether it is sampled."""
    documents = read_table(spark, data_dir, "documents")
    return quality.resample(
        documents, filter_high_quality(documents, read_table(spark, data_dir, "labels"))
    )
