"""Fit and tune the tip model."""

import logging
import random
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    pmod,
    when,
    xxhash64,
)

from cabrank.operators.regression import NO_PENALTIES, Penalties, Regression
from cabrank.plans.tips.features import (
    CATEGORICAL_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    finite_or_null,
)
from cabrank.plans.tips.model import INTERCEPT, TERM_SCHEMA, TipModel
from cabrank.sources.datasets import create_small_df
from cabrank.workspace import stored

log = logging.getLogger(__name__)

HOLDOUT_FRACTION = 0.2
HOLDOUT_BUCKETS = 1000

# Hyperparameter search space: a range of L1 penalties and a list of L2 penalties.
L1_RANGE = (0.0, 20.0)
L2_CANDIDATES = (0.0, 0.1, 1.0, 10.0)


class FitResult(NamedTuple):
    model: TipModel
    cost: float
    converged: bool


class Trial(NamedTuple):
    trial_id: int
    l1_reg: float
    l2_reg: float
    training_rows: int
    validation_rows: int
    validation_mse: float | None
    baseline_mse: float | None
    is_best: bool


TRIAL_SCHEMA = (
    "trial_id int, l1_reg double, l2_reg double, training_rows bigint, validation_rows bigint, "
    "validation_mse double, baseline_mse double, is_best boolean"
)


class TrainingSet:
    """Summary statistics of labelled rows, computed once and reused across fits."""

    def __init__(self, rows: DataFrame):
        self._spark = rows.sparkSession
        self.size, *means = rows.agg(
            count("*"),
            *(avg(finite_or_null(name)) for name in (*NUMERIC_FEATURES, LABEL)),
        ).first()
        self._means = dict(zip((*NUMERIC_FEATURES, LABEL), means, strict=True))
        self.mean_tip = self._means[LABEL] or 0.0
        # Mean-centring keeps sums of products numerically stable and reduces mean imputation to filling with 0.
        centred = {
            name: coalesce(finite_or_null(name) - (mean or 0.0), lit(0.0))
            for name, mean in self._means.items()
        }
        self._regression = Regression(
            rows.withColumns(centred), LABEL, NUMERIC_FEATURES, CATEGORICAL_FEATURES
        )

    def fit(self, penalties: Penalties = NO_PENALTIES) -> FitResult:
        """Fit the weights that minimize the cost. An empty training set yields a model that predicts 0."""
        solution = stored(self._regression.solve(penalties))
        is_categorical = col("feature").isin(*CATEGORICAL_FEATURES)
        numeric_weights = (
            F.max(when(col("feature") == name, col("weight")))
            for name in NUMERIC_FEATURES
        )
        categorical_sum = F.sum(when(is_categorical, col("weight") * col("mean")))
        summary = solution.agg(
            count_if(~col("converged")),
            F.max("cost"),
            categorical_sum,
            *numeric_weights,
        ).first()
        unconverged_count, cost, categorical_contribution, *weights = (
            value or 0.0 for value in summary
        )
        if unconverged_count:
            log.warning("the fit under %s stopped before it converged", penalties)

        numeric_terms = [
            (name, "", weight, self._means[name])
            for name, weight in zip(NUMERIC_FEATURES, weights, strict=True)
        ]
        intercept = (
            self.mean_tip
            - categorical_contribution
            - sum(weight * (mean or 0.0) for _, _, weight, mean in numeric_terms)
        )
        terms_df = create_small_df(
            self._spark, [(INTERCEPT, "", intercept, 1.0), *numeric_terms], TERM_SCHEMA
        )
        return FitResult(
            TipModel(
                terms_df.union(solution.filter(is_categorical).select(terms_df.columns))
            ),
            cost,
            not unconverged_count,
        )


def split_train_validation(
    rows: DataFrame, holdout_fraction: float = HOLDOUT_FRACTION
) -> tuple[DataFrame, DataFrame]:
    """Split rows into training and validation sets, holding out at most `holdout_fraction` of them.

    Rows are bucketed by hash, so the split is deterministic and duplicates stay in the same set.
    Buckets are selected by actual row count, so heavily duplicated rows can't inflate the validation set.
    """
    bucket = pmod(xxhash64(*rows.columns), lit(HOLDOUT_BUCKETS))
    bucket_sizes = sorted(rows.groupBy(bucket).count().collect())
    remaining_capacity = holdout_fraction * sum(size for _, size in bucket_sizes)
    holdout_buckets = []
    for bucket_id, size in bucket_sizes:
        if size <= remaining_capacity:
            holdout_buckets.append(bucket_id)
            remaining_capacity -= size
    return rows.filter(~bucket.isin(holdout_buckets)), rows.filter(
        bucket.isin(holdout_buckets)
    )


def train(rows: DataFrame, path: str) -> tuple[TipModel, float | None]:
    """Fit on all labelled rows and save the model to `path`. Return it with the validation MSE of a separate fit."""
    training_df, validation_df = split_train_validation(rows)
    validation_mse = (
        TrainingSet(training_df)
        .fit()
        .model.evaluate(validation_df)
        .first()
        .mean_squared_error
    )
    log.info("held-out mean squared error: %s", validation_mse)
    model = TrainingSet(rows).fit().model
    model.save(path)
    return model, validation_mse


def sample_penalties(trials: int, seed: int) -> list[Penalties]:
    """Sample one L1 penalty from each of `trials` equal-width strata, cycling through shuffled L2 candidates."""
    rng = random.Random(seed)
    low, high = L1_RANGE
    l2_order = rng.sample(L2_CANDIDATES, len(L2_CANDIDATES))
    return [
        Penalties(
            low + (high - low) * (stratum + rng.random()) / trials,
            l2_order[stratum % len(l2_order)],
        )
        for stratum in range(trials)
    ]


def tune(
    rows: DataFrame, path: str, trials: int = 5, parallel: int = 2, seed: int = 0
) -> tuple[TipModel, list[Trial]]:
    """Fit `trials` pairs of penalties, `parallel` at a time, and save the model with the lowest validation MSE.

    All trials share one split and one `TrainingSet`, and are scored in a single pass over the validation set.
    An unconverged trial is selected only if no trial converged.
    """
    spark = rows.sparkSession
    training_df, validation_df = split_train_validation(rows)
    training_set = TrainingSet(training_df)
    candidates = sample_penalties(trials, seed)
    with ThreadPoolExecutor(parallel) as pool:
        fits = list(
            pool.map(inheritable_thread_target(spark)(training_set.fit), candidates)
        )

    predictions = [lit(training_set.mean_tip)]
    for index, fit in enumerate(fits):
        validation_df = fit.model.predict(validation_df, f"trial_{index}")
        predictions.append(col(f"trial_{index}"))
    mse_exprs = (avg(F.pow(col(LABEL) - prediction, 2)) for prediction in predictions)
    validation_count, baseline_mse, *trial_mses = validation_df.agg(
        count("*"), *mse_exprs
    ).first()

    best_index = min(
        range(trials),
        key=lambda index: (not fits[index].converged, trial_mses[index] or 0.0),
    )
    fits[best_index].model.save(path)
    return fits[best_index].model, [
        Trial(
            index + 1,
            penalties.l1,
            penalties.l2,
            training_set.size,
            validation_count,
            mse,
            baseline_mse,
            index == best_index,
        )
        for index, (penalties, mse) in enumerate(
            zip(candidates, trial_mses, strict=True)
        )
    ]
