"""Apply the PII rules and model to a corpus in a single scan, without a shuffle."""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from cabrank.llm.common.batches import Columns, temp_column_name, with_computed_columns
from cabrank.llm.common.sampling import collect_sample, downsample
from cabrank.llm.pii.candidates import MODEL_KINDS, find_matching_rows, propose
from cabrank.llm.pii.model import SpanModel, fit_span_model, starter_model
from cabrank.llm.pii.rules import RULE_KINDS, Span, find_rule_spans

KINDS = RULE_KINDS + MODEL_KINDS
MAX_ANNOTATED_TEXTS = 20_000

_FINDING_SCHEMA = (
    "struct<kind: string, start: bigint, end: bigint, probability: double>"
)


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    probability: float


def with_personal_data(
    documents: DataFrame,
    model: SpanModel | None = None,
    *,
    text: str = "text",
    output: str = "personal_data",
) -> DataFrame:
    """Add an array column of each text's PII spans: `kind`, `start`, `end` (in code points) and `probability`.

    Spans are sorted by kind, in `KINDS` order, then by start. Rule-based spans are always included, with
    probability 1. The model, which defaults to the starter model, adds spans of the kinds in `MODEL_KINDS`.

    Null or empty text produces an empty array, and long text is scanned in full. Rows are processed independently,
    so duplicate rows and nulls in other columns pass through. An existing `output` column is overwritten, and
    empty input produces an empty result.
    """
    model = model or starter_model()

    def detect_batch(texts: pa.Array) -> Columns:
        findings_by_row = detect_pii(texts, model)
        return [[findings_by_row.get(row, []) for row in range(len(texts))]]

    return with_computed_columns(
        documents, text, detect_batch, f"`{output}` array<{_FINDING_SCHEMA}>"
    )


def redact(
    documents: DataFrame, model: SpanModel | None = None, *, text: str = "text"
) -> DataFrame:
    """Replace each span that `with_personal_data` detects with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans merge into the placeholder of the earliest span, or the longest if tied. Nulls, texts without
    PII, all other columns and the row count are unchanged.
    """
    model = model or starter_model()

    def redact_batch(texts: pa.Array) -> Columns:
        redacted_by_row = {
            row: "".join(_mask_findings(texts[row].as_py(), spans))
            for row, spans in detect_pii(texts, model).items()
        }
        return [[redacted_by_row.get(row) for row in range(len(texts))]]

    redacted_column = temp_column_name()
    redacted_df = with_computed_columns(
        documents, text, redact_batch, f"{redacted_column} string"
    )
    return redacted_df.withColumn(text, coalesce(redacted_column, text)).drop(
        redacted_column
    )


def fit_on_annotations(
    annotated_df: DataFrame, max_texts: int = MAX_ANNOTATED_TEXTS
) -> SpanModel:
    """Fit a model on at most `max_texts` rows of `text` and `spans`, an array of (`kind`, `start`, `end`) structs."""
    training_df = annotated_df.filter("text IS NOT NULL").select("text", "spans")
    sample = collect_sample(
        downsample(training_df, max_texts, "text"), max_texts
    ).to_pylist()
    return fit_span_model(
        [
            (
                row["text"],
                [Span(*map(span.get, Span._fields)) for span in row["spans"] or []],
            )
            for row in sample
        ]
    )


def detect_pii(texts: pa.Array, model: SpanModel) -> dict[int, list[Finding]]:
    """Return PII findings keyed by row index, omitting texts with no findings."""
    spans_by_row = propose(texts)
    texts_by_row = {
        row: texts[row].as_py()
        for row in {*spans_by_row, *find_matching_rows(texts, "[0-9@]")}
    }
    candidates = [(row, span) for row, spans in spans_by_row.items() for span in spans]
    probabilities = model.chances(
        [(texts_by_row[row], span) for row, span in candidates]
    )
    model_findings = defaultdict(list)
    for (row, span), probability in zip(
        candidates, probabilities.tolist(), strict=True
    ):
        if probability >= model.thresholds[span.kind]:
            model_findings[row].append(Finding(*span, probability))
    findings_by_row = {
        row: _resolve_overlaps(len(text), find_rule_spans(text), model_findings[row])
        for row, text in texts_by_row.items()
    }
    return {row: findings for row, findings in findings_by_row.items() if findings}


def _resolve_overlaps(
    text_length: int, rule_spans: list[Span], model_findings: list[Finding]
) -> list[Finding]:
    """Keep all rule spans and greedily add non-overlapping model findings, by descending length, then probability.

    A model finding may contain and so extend rule spans, but may not lie within or partially overlap one.
    """
    findings = [Finding(*span, 1.0) for span in rule_spans]
    inside_rule = bytearray(text_length + 1)
    covered = bytearray(text_length)
    for span in rule_spans:
        inside_rule[span.start + 1 : span.end] = b"\1" * (span.end - span.start - 1)
    rule_offsets = {(span.start, span.end) for span in rule_spans}
    for finding in sorted(
        model_findings,
        key=lambda finding: (
            finding.start - finding.end,
            -finding.probability,
            finding,
        ),
    ):
        _, start, end, _ = finding
        if not (
            inside_rule[start]
            or inside_rule[end]
            or (start, end) in rule_offsets
            or any(covered[start:end])
        ):
            covered[start:end] = b"\1" * (end - start)
            findings.append(finding)
    return sorted(
        findings, key=lambda finding: (KINDS.index(finding.kind), finding.start)
    )


def _mask_findings(text: str, findings: list[Finding]) -> Iterator[str]:
    cursor = 0
    for finding in sorted(findings, key=lambda finding: (finding.start, -finding.end)):
        if finding.start >= cursor:
            yield f"{text[cursor : finding.start]}[{finding.kind.upper()}]"
        cursor = max(cursor, finding.end)
    yield text[cursor:]
