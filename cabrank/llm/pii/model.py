"""Classifier that predicts which candidate spans are PII."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from cabrank.llm.common.arrays import sigmoid
from cabrank.llm.pii.boosting import (
    BoostedTrees,
    find_best_threshold,
    fit_calibration,
    fit_trees,
)
from cabrank.llm.pii.candidates import MODEL_KINDS, propose
from cabrank.llm.pii.examples import Example, generate_synthetic_examples
from cabrank.llm.pii.features import features
from cabrank.llm.pii.rules import Span

NUM_SYNTHETIC_EXAMPLES = 6000
# Every Nth text is held out from training and used for calibration.
CALIBRATION_SHARE = 4
CANDIDATES_PER_STEP = 20_000


@dataclass(frozen=True)
class SpanModel:
    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def chances(self, candidates: Sequence[tuple[str, Span]]) -> np.ndarray:
        """Return the calibrated probability that each (text, span) candidate is PII."""
        logits = np.zeros(len(candidates))
        for offset in range(0, len(candidates), CANDIDATES_PER_STEP):
            batch = slice(offset, offset + CANDIDATES_PER_STEP)
            logits[batch] = self.trees.logits(
                np.array(
                    [features(*candidate) for candidate in candidates[batch]], float
                )
            )
        return sigmoid(self.slope * logits + self.intercept)


def fit_span_model(
    examples: Sequence[Example], recall_weight: float = 2.0
) -> SpanModel:
    """Fit a model on fully annotated texts. A candidate is positive if its offsets match an annotated span.

    Held-out texts are used to calibrate the scores and select the threshold with the best F-beta score for each
    kind, where recall is `recall_weight` times as important as precision.
    """
    spans_by_row = propose(pa.array([text for text, _ in examples], pa.string()))
    candidates = [
        (row, span) for row, spans in sorted(spans_by_row.items()) for span in spans
    ]
    labels = np.array(
        [
            any(span[1:] == annotation[1:] for annotation in examples[row][1])
            for row, span in candidates
        ],
        bool,
    )
    is_holdout = np.array([row % CALIBRATION_SHARE == 0 for row, _ in candidates], bool)
    if len(set(zip(labels, is_holdout, strict=True))) < 4:
        raise ValueError(
            "too few examples: fitting and calibration each need personal and harmless candidates"
        )

    feature_matrix = np.array(
        [features(examples[row][0], span) for row, span in candidates], float
    )
    trees = fit_trees(feature_matrix[~is_holdout], labels[~is_holdout])
    logits = trees.logits(feature_matrix[is_holdout])
    holdout_labels = labels[is_holdout]
    slope, intercept = fit_calibration(logits, holdout_labels)
    probabilities = sigmoid(slope * logits + intercept)
    kinds = np.array([span.kind for _, span in candidates])[is_holdout]
    thresholds = {
        kind: find_best_threshold(
            probabilities[kinds == kind], holdout_labels[kinds == kind], recall_weight
        )
        for kind in MODEL_KINDS
    }
    return SpanModel(trees, slope, intercept, thresholds)


@cache
def starter_model() -> SpanModel:
    """Return the default model for unannotated corpora, fitted deterministically on synthetic sentences."""
    return fit_span_model(generate_synthetic_examples(NUM_SYNTHETIC_EXAMPLES))
