"""Detect and redact PII using fixed rules and a gradient-boosted tree classifier over candidate spans."""

from cabrank.llm.pii.model import SpanModel, fit_span_model, starter_model
from cabrank.llm.pii.redaction import (
    KINDS,
    fit_on_annotations,
    redact,
    with_personal_data,
)

__all__ = [
    "KINDS",
    "SpanModel",
    "fit_on_annotations",
    "fit_span_model",
    "redact",
    "starter_model",
    "with_personal_data",
]
