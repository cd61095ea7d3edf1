"""Tests for PII detection and redaction. All names, numbers, addresses and credentials are synthetic."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabrank.llm import queries
from cabrank.llm.common.arrays import sigmoid
from cabrank.llm.pii import (
    fit_on_annotations,
    redact,
    starter_model,
    with_personal_data,
)
from cabrank.llm.pii.boosting import fit_calibration, fit_trees
from cabrank.llm.pii.examples import generate_synthetic_examples
from cabrank.llm.pii.redaction import detect_pii
from cabrank.llm.pii.rules import find_rule_spans
from tests.llm.support import corpus, generate_text, table, with_conflicting_columns
from tests.support.compare import assert_same_rows, to_tuples

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", value))]
    luhn_sum = sum(
        digit if i % 2 == 0 else 2 * digit - 9 * (digit > 4)
        for i, digit in enumerate(digits)
    )
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    return {
        "email": True,
        "card": 16 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 8 <= len(digits) <= 15,
    }[kind]


def find_reference_spans(text):
    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def found_in(text):
    return [
        (span.kind, text[span.start : span.end])
        for span in detect_pii(pa.array([text]), starter_model()).get(0, [])
    ]


@settings(max_examples=3000, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a1@.+- (é😀٣",
                "256",
                "007",
                "1.2",
                "@b.c",
                "4111111111111111",
                "+1234567",
            ]
        )
    )
)
def test_linear_time_rules_match_reference_patterns(parts):
    assert find_rule_spans("".join(parts)) == find_reference_spans("".join(parts))


def test_trees_learn_an_interaction_and_calibration_matches_frequencies():
    rng = np.random.default_rng(0)
    features = rng.random((20_000, 4))
    true_probs = np.where((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6), 0.9, 0.2)
    labels = rng.random(len(features)) < true_probs
    logits = fit_trees(features[:15_000], labels[:15_000], count=20, depth=3).logits(
        features[15_000:]
    )
    slope, intercept = fit_calibration(3 * logits + 1, labels[15_000:])
    assert (
        np.mean(
            abs(sigmoid(slope * (3 * logits + 1) + intercept) - true_probs[15_000:])
        )
        < 0.04
    )


def test_model_has_high_precision_and_recall_on_unseen_examples():
    examples = generate_synthetic_examples(1500, seed=99)
    findings = detect_pii(pa.array([text for text, _ in examples]), starter_model())
    rule_spans = {
        (row, *span[1:])
        for row, (text, _) in enumerate(examples)
        for span in find_rule_spans(text)
    }
    predicted = {
        (row, span.start, span.end) for row, spans in findings.items() for span in spans
    } - rule_spans
    expected = {
        (row, *span[1:]) for row, (_, spans) in enumerate(examples) for span in spans
    } - rule_spans
    assert len(predicted & expected) > 0.97 * len(expected) and len(
        predicted & expected
    ) > 0.95 * len(predicted)


@pytest.mark.parametrize(
    ("kind", "value", "sentence"),
    [
        ("other_phone", "(202) 555-0143", "You can reach the desk on {} after nine."),
        ("other_phone", "2025550143", "Her mobile is {}."),
        ("national_id", "000-12-3456", "SSN: {}"),
        ("birth_date", "1984-03-17", "He was born on {} in a small town."),
        ("other_email", "jo.doe [at] example [dot] org", "Write to {} for a copy."),
        ("account_number", "4111 1111 1111 1112", "My card {} was declined."),
        ("iban", "DE89 3704 0044 0532 0130 00", "Please transfer it to {} today."),
        ("ipv6", "2001:db8:85a3::8a2e:370:7334", "Last login from {}"),
        ("street_address", "12 Imaginary Lane", "She lives at {}, upstairs."),
        ("name", "Jane Doe", "Hello, my name is {} and I have a question."),
        ("secret", "0123456789abcdef" * 2, 'config: api_key = "{}"'),
    ],
)
def test_model_detects_pii_missed_by_rules(kind, value, sentence):
    assert found_in(sentence.format(value)) == [(kind, value)]


@pytest.mark.parametrize(
    "text",
    [
        "Your order 2025550143 has left the building.",
        "The book was published 1984-03-17 at 12:30:45.",
        f"Fixed in commit {'0123456789abcdef' * 2}.",
        "The population is 14250000 people, up from 1990-2005.",
        "Dear Customer, install left-pad@latest now.",
    ],
)
def test_ignores_non_pii_values_with_similar_formats(text):
    assert found_in(text) == []


def test_model_detects_adjacent_numbers_missed_by_rules():
    phone = "+1 (202) 555-0143"
    card = "4111111111111111"
    assert found_in(f"and so {phone} {card} it goes") == [
        ("account_number", card),
        ("other_phone", phone),
    ]


def test_model_can_be_fitted_on_annotated_texts(spark):
    def make_example(index, prefix, is_pii):
        return (
            f"{prefix} {1_000_000 + 7919 * index}",
            [("other_phone", len(prefix) + 1, len(prefix) + 8)] * is_pii,
        )

    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    rows = [
        make_example(i, prefix, prefix == "ticket")
        for i in range(200)
        for prefix in ("ticket", "phone")
    ]
    model = fit_on_annotations(
        corpus(spark, [*rows, (None, None), ("plain", None)], schema), max_texts=300
    )
    redacted_df = redact(
        corpus(spark, [(1, "ticket 7654321"), (2, "phone 7654321")]), model
    )
    assert_same_rows(redacted_df, [(1, "ticket [OTHER_PHONE]"), (2, "phone 7654321")])
    with pytest.raises(ValueError, match="too few examples"):
        fit_on_annotations(corpus(spark, [], schema))


def test_query_reports_rule_spans_and_includes_them_in_full_span_list(spark, data_dir):
    rows_by_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, data_dir).collect()
    }
    for doc_id, text in table(data_dir, "documents")[["doc_id", "text"]].values:
        spans, row = find_reference_spans(text), rows_by_id.pop(doc_id)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        ]
        assert row.base_sha256 == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)
    assert not rows_by_id


def test_edge_case_rows_are_redacted_in_place(spark):
    long_text = generate_text("long", 200_000)
    pathological_texts = [
        "a" * 300_000 + "@",
        "7" * 300_000,
        "1." * 5 + "0" * 9000,
        "a@" * 50_000,
        "x1-" * 100_000,
    ]
    rows = [
        (1, None),
        (2, ""),
        (None, "😀 a@b.test"),
        (3, f"{long_text} grün.7@b.test"),
    ]
    rows += [(4, "+1 202 555 0143@b.test")] * 2
    documents_df = with_conflicting_columns(corpus(spark, rows))
    redacted_df = redact(documents_df)
    expected = [
        (1, None),
        (2, ""),
        (None, "😀 [EMAIL]"),
        (3, f"{long_text} [OTHER_EMAIL]"),
        *[(4, "[PHONE]")] * 2,
    ]
    assert redacted_df.columns == documents_df.columns
    assert_same_rows(redacted_df.select("doc_id", "text"), expected)

    spans_df = with_personal_data(
        documents_df.filter("doc_id IS NULL OR doc_id < 3"), output="start"
    )
    assert_same_rows(
        spans_df.select("doc_id", "start.start"), [(1, []), (2, []), (None, [2])]
    )
    has_ip_df = with_personal_data(
        corpus(spark, enumerate(pathological_texts))
    ).selectExpr("array_contains(personal_data.kind, 'ip')")
    assert to_tuples(has_ip_df) == [(False,), (False,), (True,), (False,), (False,)]
    assert (
        redact(corpus(spark, [])).isEmpty()
        and with_personal_data(corpus(spark, [])).isEmpty()
    )
