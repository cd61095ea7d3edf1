"""Select documents that resemble a target corpus using importance resampling.

A hashed bag-of-n-grams model is fitted to each of the target and raw corpora. A document's importance weight is
its likelihood ratio under the two models. Adding Gumbel noise to the log weights and taking the top k samples
k documents without replacement, in proportion to their weights (Xie et al., 2023).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log

from cabrank.llm.common.arrays import GOLDEN_GAMMA, mix64
from cabrank.llm.common.batches import (
    Columns,
    map_batches,
    iter_slices,
    text_or_empty,
    with_computed_columns,
)
from cabrank.llm.common.filters import exclude_ids
from cabrank.llm.common.sampling import uniform
from cabrank.llm.common.words import WITH_PUNCTUATION, Words
from cabrank.operators.running import with_quantile_blocks, with_running_aggregate
from cabrank.workspace import stored

BUCKET_BITS = 16
NUM_BUCKETS = 1 << BUCKET_BITS
# Pseudocount added to every bucket in both models. It shrinks the ratio of rare buckets towards 1.
SMOOTHING = 10.0
NOISE_STDDEVS = 3.0
# Weights are only comparable between texts of similar length, so longer texts are normalized to this many tokens.
PASSAGE_TOKENS = 256
# The default sample size is the number of documents at or above this log weight (a ratio of about 1 in 20,000).
MIN_PLAUSIBLE_LOG_WEIGHT = -10.0

_REPEAT_MARKER = GOLDEN_GAMMA
_TEXT_START = np.uint64(1)


def compute_ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's unigram and bigram hash buckets (two rows) and the index of its text.

    Tokens are case-sensitive words, punctuation runs and line breaks. A token equal to the previous one is
    replaced with a repeat marker, so repetition hashes the same way regardless of the word.
    """
    words = Words(texts, WITH_PUNCTUATION)
    first_token_indices = words.bounds[:-1][words.counts > 0]

    def lag(tokens: np.ndarray) -> np.ndarray:
        previous = np.roll(tokens, 1)
        previous[first_token_indices] = _TEXT_START
        return previous

    unigrams = np.where(words.hashes == lag(words.hashes), _REPEAT_MARKER, words.hashes)
    ngrams = np.stack([unigrams, mix64(lag(unigrams) * GOLDEN_GAMMA + unigrams)])
    return (ngrams >> np.uint64(64 - BUCKET_BITS)).view(np.int64), words.owners


def count_ngrams(documents: DataFrame, text: str = "text") -> np.ndarray:
    """Count n-grams per hash bucket. Each task's output, and the result, has at most `NUM_BUCKETS` rows."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(NUM_BUCKETS, np.int64)
        for batch in batches:
            for texts in iter_slices(batch.column(0)):
                counts += np.bincount(
                    compute_ngram_buckets(texts)[0].ravel(), minlength=NUM_BUCKETS
                )
        nonzero_buckets = np.flatnonzero(counts)
        yield nonzero_buckets, counts[nonzero_buckets]

    partial_counts = map_batches(
        documents.select(text_or_empty(text)), count_partition, "bucket int, n bigint"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(NUM_BUCKETS, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def compute_log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return log(target probability / raw probability) per bucket, or all zeros if the target is empty.

    The target model backs off to the raw model, keeping only the part of each difference that exceeds sampling
    noise. Otherwise a small target would penalize documents for every rare word it happens to lack.
    """
    expected = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    residual = target_counts - expected
    noise = NOISE_STDDEVS * np.sqrt(expected)
    denoised = expected + residual - np.clip(residual, -noise, noise)
    target_model, raw_model = (
        (counts + SMOOTHING) / (counts + SMOOTHING).sum()
        for counts in (denoised, expected)
    )
    return np.log(target_model / raw_model)


def with_log_weight(
    documents: DataFrame, log_ratios: np.ndarray, text: str = "text"
) -> DataFrame:
    """Add `log_weight`, the sum of a text's n-gram log ratios, normalized to `PASSAGE_TOKENS` for longer texts."""
    broadcast_ratios = documents.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_log_weights(texts: pa.Array) -> Columns:
        buckets, text_ids = compute_ngram_buckets(texts)
        num_passages = np.maximum(
            np.bincount(text_ids, minlength=len(texts)) / PASSAGE_TOKENS, 1
        )
        return [
            np.bincount(
                text_ids, broadcast_ratios.value[buckets].sum(axis=0), len(texts)
            )
            / num_passages
        ]

    return with_computed_columns(
        documents, text, compute_log_weights, "log_weight double"
    )


def resample(
    documents: DataFrame,
    target: DataFrame,
    *,
    size: int | None = None,
    seed: int = 0,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Sample `size` documents resembling `target`. Return each row's id, `log_weight`, `draw_rank` and `kept`.

    Both models are fitted on their full corpus. `size` defaults to the number of documents whose log weight is at
    least `MIN_PLAUSIBLE_LOG_WEIGHT`, which drops out-of-distribution documents and leaves a clean corpus intact.
    Ranks are exact, start at 1 and are computed in parallel blocks.

    Null and empty texts have weight 1, as does every text if `target` is empty. Long texts are not truncated. All
    rows are ranked, including duplicates and those with a null id; ties are broken by id. Other columns are ignored,
    and empty input gives an empty result.
    """
    raw_df = documents.select(col(id_column).alias("id"), col(text).alias("text"))
    log_ratios = compute_log_ratios(count_ngrams(target, text), count_ngrams(raw_df))
    gumbel = -log(-log(uniform("id", seed=seed)))
    weighted_df = with_log_weight(raw_df, log_ratios)
    keyed_df = stored(
        weighted_df.select(
            "id", "log_weight", (-(col("log_weight") + gumbel)).alias("negated_key")
        )
    )
    if size is None:
        size = keyed_df.filter(col("log_weight") >= MIN_PLAUSIBLE_LOG_WEIGHT).count()

    ranked_df = with_running_aggregate(
        with_quantile_blocks(keyed_df, "negated_key"),
        "draw_rank",
        F.sum,
        lit(1).cast("bigint"),
        keys=[],
        block=col("block"),
        order=[col("negated_key"), col("id")],
    )
    is_sampled = col("draw_rank") <= size
    return ranked_df.select(
        col("id").alias(id_column), "log_weight", "draw_rank", is_sampled.alias("kept")
    )


def keep_resampled(
    documents: DataFrame,
    target: DataFrame,
    *,
    size: int | None = None,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows sampled by `resample`, unchanged.

    Rows that share an id, including a null id, are all dropped if any of them is not sampled.
    """
    decisions = resample(documents, target, size=size, id_column=id_column, text=text)
    return exclude_ids(documents, id_column, decisions.filter("NOT kept"))
