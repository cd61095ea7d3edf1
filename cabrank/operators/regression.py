"""Regularized linear regression on numeric and categorical features, with an unpenalized intercept.

Each numeric column and each category has its own weight. Categories and weights stay in DataFrames.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cabrank.shipping import ship_package
from cabrank.workspace import stored

MAX_STEPS = 50_000
TOLERANCE = 1e-13

_SOLUTION_SCHEMA = "feature string, category string, weight double, mean double, cost double, converged boolean"
# Gram matrix inputs are indexed in this order: the constant 1, the label, numeric columns, categorical columns.
_CONSTANT, _LABEL = 0, 1


@dataclass(frozen=True)
class Penalties:
    """Regularization strengths: loss = sum of squared errors + `l1` * sum(|weight|) + `l2` * sum(weight ** 2)."""

    l1: float = 0.0
    l2: float = 0.0

    def __post_init__(self) -> None:
        if self.l1 < 0 or self.l2 < 0:
            raise ValueError(f"penalties can't be negative: {self}")

    def of(self, weights: np.ndarray) -> float:
        return float(self.l1 * np.abs(weights).sum() + self.l2 * weights @ weights)


NO_PENALTIES = Penalties()


class Regression:
    """Linear regression fitted from a Gram matrix that is aggregated once, so refits don't rescan the data.

    The Gram matrix (sums of pairwise input products) determines the squared error for any weights. For categorical
    inputs, these sums are a plain `GROUP BY`. The matrix is sparse, with one entry per pair of co-occurring
    categories regardless of row count. A single task solves it, using the same algorithm at every size.

    Numeric columns must be non-null and should be centred for best precision. Null is treated as its own category.
    """

    def __init__(
        self,
        rows: DataFrame,
        label_col: str,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
    ):
        ship_package(rows.sparkSession)
        self._features = [*numeric_cols, *categorical_cols]
        self._summary = stored(
            _compute_gram_matrix(rows, [label_col, *numeric_cols], categorical_cols)
        )

    def solve(self, penalties: Penalties) -> DataFrame:
        """Fit and return one row per weight: `feature`, `category` ('' if numeric), `weight` and the input's `mean`.

        Every row also has the fit's `cost` and `converged` flag. The result is empty if there is no training data.
        """
        solver = partial(
            _solve, features=self._features, penalties=penalties, max_steps=MAX_STEPS
        )
        return self._summary.groupBy().applyInArrow(
            lambda summary: solver(summary), _SOLUTION_SCHEMA
        )


def _compute_gram_matrix(
    rows: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Compute the upper triangle of the Gram matrix, keyed by the index and category of both inputs."""
    terms = ["1D", *(f"`{name}`" for name in numeric_cols)]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums_df = rows.groupBy(*categorical_cols).agg(
        *(expr(f"sum({terms[i]} * {terms[j]}) _{i}_{j}") for i, j in pairs)
    )
    indicators = [
        f"{index}, `{name}`" for index, name in enumerate(categorical_cols, len(terms))
    ]
    entries = [
        *(f"{i}, '', {j}, '', _{i}_{j}" for i, j in pairs),
        *(
            f"{i}, '', {indicator}, _0_{i}"
            for i in range(len(terms))
            for indicator in indicators
        ),
        *(
            f"{left}, {right}, _0_0"
            for left, right in combinations_with_replacement(indicators, 2)
        ),
    ]
    long_df = sums_df.selectExpr(
        f"stack({len(entries)}, {', '.join(entries)}) AS (i, i_category, j, j_category, part)"
    )
    return long_df.groupBy("i", "i_category", "j", "j_category").agg(
        F.sum("part").alias("total")
    )


def _solve(
    summary: pa.Table, features: Sequence[str], penalties: Penalties, max_steps: int
) -> pa.Table:
    input_ids, categories = (
        pa.chunked_array(summary[i_col].chunks + summary[j_col].chunks).combine_chunks()
        for i_col, j_col in (("i", "j"), ("i_category", "j_category"))
    )
    encoded = categories.dictionary_encode("encode")
    codes = (
        input_ids.to_numpy().astype(np.int64) * len(encoded.dictionary)
        + encoded.indices.to_numpy()
    )
    _, first_idx, inverse_idx = np.unique(codes, return_index=True, return_inverse=True)
    (i, j), totals, size = (
        inverse_idx.reshape(2, -1),
        summary["total"].to_numpy(),
        len(first_idx),
    )

    diagonal = np.bincount(i, totals * (i == j), size)
    row_idx, col_idx, values = (
        np.r_[i, j[i != j]],
        np.r_[j, i[i != j]],
        np.r_[totals, totals[i != j]],
    )
    order = np.lexsort([col_idx, row_idx])
    row_offsets, col_idx, values = (
        np.searchsorted(row_idx[order], np.arange(size)),
        col_idx[order],
        values[order],
    )
    sums = np.bincount(j, totals * (i == _CONSTANT), size)
    means = sums / sums[_CONSTANT]

    def compute_half_gradient(weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each centred input with the errors (prediction minus label)."""
        error_coeffs = weights - (np.arange(size) == _LABEL)
        return np.add.reduceat(
            values * error_coeffs.take(col_idx), row_offsets
        ) - sums * (means @ error_coeffs)

    is_trainable = (np.arange(size) > _LABEL) & (
        diagonal - sums * means > 1e-12 * diagonal
    )
    # Each row has one active input per feature, so the Hessian is bounded by len(features) times its diagonal.
    steps = 1 / np.where(is_trainable, len(features) * diagonal + penalties.l2, np.inf)
    weights, converged = _run_proximal_gradient_descent(
        compute_half_gradient, steps, penalties, max_steps
    )

    half_gradient = compute_half_gradient(weights)
    cost = weights @ half_gradient - half_gradient[_LABEL] + penalties.of(weights)
    feature_slice = slice(_LABEL + 1, None)
    return pa.table(
        {
            "feature": pa.array(features).take(
                input_ids.to_numpy()[first_idx[feature_slice]] - feature_slice.start
            ),
            "category": categories.take(first_idx[feature_slice]),
            "weight": weights[feature_slice],
            "mean": means[feature_slice],
            "cost": np.full(size, cost)[feature_slice],
            "converged": np.full(size, converged)[feature_slice],
        }
    )


def _run_proximal_gradient_descent(
    half_gradient_fn: Callable[[np.ndarray], np.ndarray],
    steps: np.ndarray,
    penalties: Penalties,
    max_steps: int,
) -> tuple[np.ndarray, bool]:
    """Run accelerated proximal gradient descent (FISTA; Beck and Teboulle, 2009) with adaptive restart."""
    weights = lookahead = np.zeros_like(steps)
    inverse_steps = np.divide(1, steps, out=np.zeros_like(steps), where=steps > 0)
    squared_tolerance = TOLERANCE**2 * max(half_gradient_fn(weights) ** 2 @ steps, 1)
    thresholds, k = steps * penalties.l1 / 2, 0
    for _ in range(max_steps):
        candidate = lookahead - steps * (
            half_gradient_fn(lookahead) + penalties.l2 * lookahead
        )
        next_weights = candidate - np.clip(candidate, -thresholds, thresholds)
        if (next_weights - lookahead) ** 2 @ inverse_steps <= squared_tolerance:
            return next_weights, True
        k = (
            0
            if ((lookahead - next_weights) * (next_weights - weights)) @ inverse_steps
            > 0
            else k + 1
        )
        weights, lookahead = next_weights, next_weights + k / (k + 3) * (
            next_weights - weights
        )
    return weights, False
