"""Tests for language identification. The model fixture is trained on two synthetic languages."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from cabrank.llm import queries
from cabrank.llm.language import fit_languages, with_language
from cabrank.llm.language.identification import split_into_windows
from cabrank.llm.language.network import ByteNetwork
from tests.llm.support import (
    corpus,
    to_pandas,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, to_tuples

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def generate_greek_text(seed, num_words):
    return generate_text(seed, num_words).translate(
        str.maketrans("aeiouklmn", "αειουκλμν")
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, generate_text(i), "common") for i in range(2000)]
    rows += [(3000 + i, generate_greek_text(i, 60), "rare") for i in range(5)]
    rows += [
        (4000, None, "silent"),
        (4001, "12", "silent"),
        (4002, "text", None),
        (None, generate_text(0), "common"),
    ]
    return fit_languages(
        with_conflicting_columns(corpus(spark, rows, LABELLED_SCHEMA)),
        max_texts=60,
        steps=150,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(3, (1, 4), 5, rng)
    windows = rng.integers(1, 40, (6, 12), np.uint8)
    labels = np.arange(6) % 3

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    for param, gradient in zip(
        network.parameters(), network.gradients(windows, labels), strict=True
    ):
        perturbation = 1e-4 * np.sign(gradient)
        baseline_loss = compute_loss()
        param += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (perturbation * gradient).sum(), rel=0.05
        )
        param -= perturbation


def test_windows_cover_all_bytes_without_crossing_documents():
    texts = ["É" * 200, "", "b" * 128, "c"]
    windows, doc_indices = split_into_windows(pa.array(texts))
    assert [
        windows[doc_indices == i].tobytes().rstrip(b"\0").decode() for i in range(4)
    ] == [text.lower() for text in texts]


def test_predicts_language_of_held_out_documents(spark, large_data_dir):
    result_pdf = to_pandas(queries.document_languages(spark, large_data_dir)).merge(
        table(large_data_dir, "documents")
    )
    assert list(result_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in result_pdf.doc_id
    ]
    assert (result_pdf.lang == result_pdf.lang_pred)[
        result_pdf.held_out
    ].mean() > 0.99 and result_pdf.score.between(0, 1).all()


def test_held_out_labels_do_not_affect_predictions(spark, data_dir, tmp_path):
    documents_pdf = table(data_dir, "documents")
    is_held_out = [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in documents_pdf.doc_id
    ]
    documents_pdf.assign(lang=documents_pdf.lang.mask(is_held_out, "xx")).to_parquet(
        tmp_path / "documents.parquet"
    )
    expected = to_tuples(queries.document_languages(spark, data_dir))
    assert_same_rows(queries.document_languages(spark, str(tmp_path)), expected)


def test_learns_rare_language_and_predicts_from_full_text(spark, model):
    rows = [
        (1, f"{generate_text('a', 60_000)} {generate_greek_text('b', 200_000)}"),
        (None, generate_text("c", 3)),
    ]
    rows += [(2, generate_greek_text("d", 3).upper())] * 2
    assert model.languages == ("common", "rare")
    result_df = with_language(
        with_conflicting_columns(corpus(spark, rows)), model
    ).select("doc_id", "language")
    assert_same_rows(
        result_df, [(1, "rare"), (None, "common"), (2, "rare"), (2, "rare")]
    )


def test_returns_undetermined_for_non_alphabetic_text_or_empty_model(spark, model):
    non_alphabetic_df = with_language(
        corpus(spark, enumerate([None, "", "12 + 3", "😀 — ²"])), model
    )
    assert set(to_tuples(non_alphabetic_df.select("language", "language_score"))) == {
        ("und", 0.0)
    }
    assert with_language(corpus(spark, []), model).isEmpty()
    for rows, expected in (([], ("und", 0.0)), ([(1, "word", "only")], ("only", 1.0))):
        result_df = with_language(
            corpus(spark, [(1, "other")]),
            fit_languages(corpus(spark, rows, LABELLED_SCHEMA)),
        )
        assert to_tuples(result_df.select("language", "language_score")) == [expected]
