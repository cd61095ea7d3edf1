"""Tests for the pipeline from documents to packed sequences. All texts and PII are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.support import (
    corpus,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import to_tuples

BENCHMARK_ITEM = generate_text("item", 30)
CLEAN_DOCS = [(i, generate_text(i, 200)) for i in range(40)] + [
    (40, None),
    (41, ""),
    (42, generate_text("long", 100_000)),
]
LOW_QUALITY_DOCS = [
    (100 + i, generate_text(i, 100).replace(" ", " ### ")) for i in range(8)
]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[0][1]),
    (201, replace_words(CLEAN_DOCS[1][1], 0, 1)),
    CLEAN_DOCS[2],
]
CONTAMINATED_DOC = (300, f"{generate_text('leak', 200)} {BENCHMARK_ITEM}")
PII_DOC = (None, f"{generate_text('private', 200)} jo@example.test")


def write_tables(spark, folder, documents, labels, benchmark_items):
    metadata_columns = {
        "lang": lit(None).cast("string"),
        "source": lit("web"),
        "n_chars": lit(None).cast("bigint"),
    }
    tables = {
        "documents": with_conflicting_columns(
            corpus(spark, documents).withColumns(metadata_columns)
        ),
        "labels": corpus(spark, labels, "doc_id bigint, quality int"),
        "benchmark": corpus(spark, benchmark_items, "item_id bigint, text string"),
    }
    for name, df in tables.items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    labels = [*((doc_id, 1) for doc_id in (*range(20), 42)), (100, 0), (101, None)]
    documents = [
        *CLEAN_DOCS,
        *LOW_QUALITY_DOCS,
        *DUPLICATE_DOCS,
        CONTAMINATED_DOC,
        PII_DOC,
    ]
    return write_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents,
        labels,
        [(1, BENCHMARK_ITEM)],
    )


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, [], [], [])
    ).isEmpty()
