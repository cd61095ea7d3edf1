"""Tests for importance resampling. All high- and low-quality texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from cabrank.llm import quality, queries
from tests.llm.support import (
    corpus,
    to_pandas,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, to_tuples

HIGH_QUALITY_DOCS = [(i, generate_text(i, 200)) for i in range(60)]
LOW_QUALITY_DOCS = [
    (100 + i, generate_text(i, 100).replace(" ", " | ")) for i in range(10)
]
LOW_QUALITY_DOCS += [(110 + i, f"word{i} " * 100) for i in range(5)]


def test_weights_match_likelihood_ratios_from_global_ngram_counts(spark):
    def count_ngrams(rows):
        buckets = [
            quality.compute_ngram_buckets(pa.array([text]))[0].ravel()
            for _, text in rows
        ]
        return np.bincount(np.concatenate(buckets), minlength=quality.NUM_BUCKETS)

    log_ratio = quality.compute_log_ratios(
        count_ngrams(HIGH_QUALITY_DOCS[:20]),
        count_ngrams(HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS),
    )
    resampled_df = quality.resample(
        corpus(spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS).repartition(3),
        corpus(spark, HIGH_QUALITY_DOCS[:20]),
    )
    expected = [
        (row[0], float(count_ngrams([row]) @ log_ratio), row[0] < 100)
        for row in HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS
    ]
    assert_same_rows(resampled_df.select("doc_id", "log_weight", "kept"), expected)


def test_ratios_match_frequencies_for_large_counts_and_are_neutral_for_small_counts():
    log_ratios = quality.compute_log_ratios(
        np.array([3e8, 1e8, 0, 3]), np.array([4e8, 4e8, 8, 3])
    )
    assert np.exp(log_ratios) == pytest.approx([1.5, 0.5, 1, 1], abs=1e-3)


def test_sample_follows_weights_and_has_exact_size(spark):
    documents_df = corpus(spark, [(i, "ab"[i % 2]) for i in range(20_000)])
    target_df = corpus(spark, [(i, "aaab"[i % 4]) for i in range(20_000)])
    resampled = to_pandas(quality.resample(documents_df, target_df, size=800))
    assert (
        sorted(resampled.draw_rank) == list(range(1, 20_001))
        and resampled.kept.sum() == 800
    )
    # The unigram and bigram features each make "a" three times as likely as "b".
    assert (resampled.doc_id[resampled.kept] % 2 == 0).mean() == pytest.approx(
        0.9, abs=0.03
    )
    repartitioned_df = (
        quality.resample(documents_df.repartition(5), target_df, size=800)
        .where("kept")
        .select("doc_id")
    )
    reseeded_df = (
        quality.resample(documents_df, target_df, size=800, seed=1)
        .where("kept")
        .select("doc_id")
    )
    assert (
        {(doc_id,) for doc_id in resampled.doc_id[resampled.kept]}
        == set(to_tuples(repartitioned_df))
        != set(to_tuples(reseeded_df))
    )


def test_selection_agrees_with_held_out_labels(spark, large_data_dir, tmp_path):
    labels = table(large_data_dir, "labels")
    labels[::2].to_parquet(tmp_path / "labels.parquet")
    table(large_data_dir, "documents").to_parquet(tmp_path / "documents.parquet")
    held_out = to_pandas(queries.quality_selection(spark, str(tmp_path))).merge(
        labels[1::2]
    )
    assert (
        held_out.kept[held_out.quality == 1].mean() > 0.99
        and held_out.kept[held_out.quality == 0].mean() < 0.03
    )


def test_keeps_entire_high_quality_corpus_regardless_of_text_length(spark):
    documents_df = corpus(
        spark,
        [
            *HIGH_QUALITY_DOCS,
            *((100 + i, generate_text((i,), 3**i)) for i in range(11)),
        ],
    )
    assert (
        quality.resample(documents_df, corpus(spark, HIGH_QUALITY_DOCS[:20]))
        .where("NOT kept")
        .isEmpty()
    )


def test_handles_edge_case_rows(spark):
    edge_cases = [
        (200, None),
        (201, ""),
        (None, HIGH_QUALITY_DOCS[0][1]),
        HIGH_QUALITY_DOCS[1],
        (202, generate_text(2, 100_000) + " | x" * 9000),
    ]
    documents_df = with_conflicting_columns(
        corpus(spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS[:10] + edge_cases)
    )
    selected_df = quality.keep_resampled(
        documents_df, corpus(spark, [*HIGH_QUALITY_DOCS[:20], (0, None)])
    )
    assert selected_df.columns == documents_df.columns
    assert_same_rows(
        selected_df.select("doc_id", "text"), HIGH_QUALITY_DOCS + edge_cases[:-1]
    )


def test_empty_target_keeps_all_rows_and_empty_corpus_returns_no_rows(spark):
    assert set(
        to_tuples(
            quality.resample(corpus(spark, LOW_QUALITY_DOCS), corpus(spark, [])).select(
                "log_weight", "kept"
            )
        )
    ) == {(0.0, True)}
    assert quality.resample(
        corpus(spark, []), corpus(spark, HIGH_QUALITY_DOCS)
    ).isEmpty()
