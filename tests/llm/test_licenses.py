"""Tests for license detection against a brute-force search of synthetic documents."""

import re
import string

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabrank.llm import queries
from cabrank.llm.licenses import PHRASES, TEMPLATES, Scanner, with_licenses
from cabrank.llm.licenses.automaton import SuffixAutomaton
from tests.llm.support import corpus, generate_text, table, with_conflicting_columns
from tests.support.compare import assert_same_rows

SCANNER = Scanner()
NOTICES = dict(TEMPLATES)
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SYMBOLS = st.lists(st.integers(0, 2), max_size=12)


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(LOWER))


def find_reference_matches(text, phrases=PHRASES):
    tokens = split_words(text)
    candidates = (
        (label, phrase.split(), start)
        for label, phrase in phrases
        for start in range(len(tokens))
    )
    return sorted(
        (start, label)
        for label, phrase, start in candidates
        if tokens[start : start + len(phrase)] == phrase
    )


def scan_spans(text):
    return SCANNER.scan(pa.array([text]))[2][0]


@given(st.lists(SYMBOLS, max_size=4), st.lists(st.integers(0, 3), max_size=20))
def test_matching_statistics_and_end_positions_match_brute_force(sequences, text):
    def find_match_ends(pattern):
        candidates = (
            (i, end)
            for i, sequence in enumerate(sequences)
            for end in range(len(pattern), len(sequence) + 1)
        )
        return [
            (i, end)
            for i, end in candidates
            if sequences[i][end - len(pattern) : end] == pattern
        ]

    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(automaton.matching_statistics(text), 1):
        assert length == max(
            (
                size
                for size in range(1, end + 1)
                if find_match_ends(text[end - size : end])
            ),
            default=0,
        )
        assert not length or automaton.ends[state] == find_match_ends(
            text[end - length : end]
        )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "B,", "c", "x"]), max_size=12).map(" ".join),
        min_size=1,
        max_size=4,
    )
)
def test_finds_phrases_within_longer_matches_but_not_across_documents(texts):
    phrases = [("one", "c"), ("two", "a a"), ("three", "a b a"), ("four", "b a b c")]
    word_counts, matches_per_doc, _ = Scanner(
        [("long", "a b a b c a a b")], phrases
    ).scan(pa.array(texts))
    for text, count, matches in zip(texts, word_counts, matches_per_doc, strict=True):
        assert count == len(split_words(text)) and [
            match[::-1] for match in matches
        ] == find_reference_matches(text, phrases)


@pytest.mark.parametrize(
    ("label", "template"), TEMPLATES, ids=[label for label, _ in TEMPLATES]
)
def test_distinguishes_each_template_from_similar_licenses(label, template):
    last_word = len(split_words(template)) - 1
    commented = template.upper().replace("\n", "\n * ")
    assert scan_spans(
        f"{generate_text(1, 20)}\n/* {commented} */ {generate_text(2, 5)}"
    ) == [(label, 20, 20 + last_word, 0, last_word, 1.0)]


def test_chains_matches_across_small_edits_but_not_large_gaps():
    edited = (
        NOTICES["bsd-3-clause"]
        .replace("the copyright holder", "Imaginary Widgets and Sons")
        .replace("2.", "*")
    )
    ((label, first_word, last_word, _, _, coverage),) = scan_spans(edited)
    assert (label, first_word, last_word) == (
        "bsd-3-clause",
        0,
        len(split_words(edited)) - 1,
    ) and 0.9 < coverage < 1

    tokens = NOTICES["mit"].split()
    assert (
        scan_spans(
            " ".join(
                [
                    *tokens[:40],
                    generate_text(0, 100),
                    *tokens[40:80],
                    generate_text(1, 100),
                    *tokens[80:],
                ]
            )
        )
        == []
    )
    consecutive_labels = ["mit", "isc", "mit"]
    assert [
        span[0] for span in scan_spans(" ".join(map(NOTICES.get, consecutive_labels)))
    ] == consecutive_labels


def test_query_positions_match_brute_force(spark, data_dir):
    findings_by_doc = {
        row.doc_id: row for row in queries.license_findings(spark, data_dir).collect()
    }
    for doc_id, text in table(data_dir, "documents")[["doc_id", "text"]].values:
        matches, row = find_reference_matches(text), findings_by_doc.pop(doc_id)
        starts = [start for start, _ in matches] or [None]
        labels = sorted({label for _, label in matches})
        assert row[1:6] == (
            len(split_words(text)),
            len(matches),
            starts[0],
            starts[-1],
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and (
            "MIT License" in text
        ) == ("mit" in row.labels)
    assert not findings_by_doc


def test_handles_edge_case_rows(spark):
    long_text = f"{generate_text(0, 300_000)} MIT License"
    rows = [
        (1, None),
        (2, ""),
        (None, "CC-BY"),
        (3, long_text),
        *[(4, "All rights reserved. " * 5000)] * 2,
    ]
    result_df = with_licenses(with_conflicting_columns(corpus(spark, rows)))
    expected = [
        (1, 0, 0, 0.0),
        (2, 0, 0, 0.0),
        (None, 2, 1, 0.5),
        (3, 300_002, 0, 1.0),
        *[(4, 15_000, 5000, 0.5)] * 2,
    ]
    assert_same_rows(
        result_df.selectExpr("doc_id", "n_words", "size(phrases)", "license_score"),
        expected,
    )
    assert with_licenses(corpus(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="a word each"):
        Scanner([("empty", "...")])
