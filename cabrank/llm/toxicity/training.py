"""Learn the lexicon, term weights and misspelling probabilities from labelled texts.

1. Count words per label over the deduplicated texts, and select those associated with toxic texts as candidates.
   Stems are also selected if nearly all of their distinct forms have that association.
2. Fit the candidates' weights jointly by logistic regression on a bounded sample. Words that merely co-occur with
   insults get no weight and are pruned.
3. Run the Levenshtein automata over the full vocabulary to find each term's fuzzy matches.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, exists, explode, expr, length

from cabrank.llm.common.adam import Adam
from cabrank.llm.common.arrays import lengths_to_offsets, sigmoid
from cabrank.llm.common.batches import (
    Columns,
    map_batches,
    iter_slices,
    text_or_empty,
    with_computed_columns,
)
from cabrank.llm.common.sampling import collect_sample, downsample
from cabrank.llm.toxicity.context import SIGNALS, Passages
from cabrank.llm.toxicity.levenshtein import MAX_TERM_LENGTH, LexiconTrie
from cabrank.llm.toxicity.model import SLICE_BYTES, ToxicityModel
from cabrank.llm.toxicity.stems import candidate_stems, find_stem_indices
from cabrank.workspace import scratch_tables, stored

# Common English insults. They start with a positive prior weight, which the labels can override.
SEED_TERMS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "dumbass",
    "idiot",
    "imbecile",
    "jackass",
    "moron",
    "scumbag",
)

# Maximum number of allowlisted words broadcast with the model. The rest stay in a table joined during scoring.
MAX_IN_MEMORY_WORDS = 100_000
MAX_TRAINING_TEXTS = 20_000

# Prior means and their uncertainty: standard deviations, or a pseudocount for `PRIOR_TRUST`.
PRIOR_BIAS, BIAS_SPREAD = -3.0, 1.0
SEED_WEIGHT, WEIGHT_SPREAD = 2.5, 3.0
PRIOR_CONTEXT_FACTORS = {"quoted": 0.2, "reported": 0.4, "addressed": 1.5}
CONTEXT_SPREAD = 0.1
PRIOR_TRUST = (1.0, 0.9, 0.6)
PRIOR_TRUST_WORDS = 8
# Assumed fraction of words that are abusive, and the toxic rate among texts that contain one.
ABUSIVE_WORDS, ABUSIVE_PRECISION = 0.01, 0.9
ABUSIVE_STEM_PRIOR = 0.001

# L1 penalty. It drives a word's weight to zero when other terms already explain its texts.
SPARSITY = 0.1
MIN_ABUSIVE_PROBABILITY = 0.2
MIN_WEIGHT = 0.25
FITTING_STEPS = 400
# A large gradient shrinks Adam's updates for many steps, which would leave words from near-duplicate texts stuck at
# their early weights. Clipping preserves each gradient's sign, and therefore the optimum.
MAX_GRADIENT = 1.0


def fit_toxicity(
    labelled_df: DataFrame,
    *,
    seed_terms: Sequence[str] = SEED_TERMS,
    max_texts: int = MAX_TRAINING_TEXTS,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity model on texts labelled 0 or 1, ignoring other rows. The id is only used for sampling.

    The lexicon is built from `seed_terms` and the words and stems that retain a weight after fitting on at most
    `max_texts` texts. Rows are deduplicated by label and text. With no labels, the model has only the seed terms.
    """
    df = labelled_df.select(
        id_column, col(label).cast("int"), text_or_empty(text)
    ).toDF("id", "label", "text")
    df = df.filter("label IN (0, 1)")
    seeds = sorted({term.lower() for term in seed_terms})
    with scratch_tables(labelled_df.sparkSession) as materialize:
        df = materialize(df.groupBy("label", "text").agg(F.min("id").alias("id")))
        vocabulary = materialize(_count_words(df))
        words = _select_candidate_terms(vocabulary, ABUSIVE_WORDS) | dict.fromkeys(
            seeds, 1.0
        )
        stems = _select_candidate_terms(
            materialize(_count_stem_forms(vocabulary)), ABUSIVE_STEM_PRIOR
        )
        sample = collect_sample(
            _with_exact_match_counts(
                downsample(df, max_texts, "id"), list(words), list(stems)
            ),
            max_texts,
        )
        priors = np.array(
            [SEED_WEIGHT * (word in seeds) for word in words] + [0.0] * len(stems)
        )
        coefs, context_factors, bias = _fit_lexicon(
            sample, priors, np.array([*words.values(), *stems.values()])
        )

        word_coefs, stem_coefs = np.split(np.append(coefs, 0), [len(words)])
        terms, weights = _filter_by_min_weight(
            words,
            word_coefs
            + stem_coefs[
                find_stem_indices(pa.array(list(words), pa.string()), list(stems))
            ],
        )
        stems, stem_weights = _filter_by_min_weight(stems, stem_coefs[:-1])
        fuzzy_matches = materialize(_find_fuzzy_matches(vocabulary, terms))
        stem_matches = vocabulary.filter(
            exists(candidate_stems("word"), lambda stem: stem.isin(*stems))
        )
        allowlist, overflow_df = _build_allowlist(
            stem_matches.union(fuzzy_matches.select(stem_matches.columns)), terms
        )
        confidence = _estimate_misspelling_probabilities(fuzzy_matches, len(terms))
    return ToxicityModel(
        terms,
        weights,
        confidence,
        stems,
        stem_weights,
        context_factors,
        bias,
        allowlist,
        overflow_df,
    )


def _filter_by_min_weight(
    terms: Iterable[str], weights: np.ndarray
) -> tuple[tuple[str, ...], np.ndarray]:
    return tuple(compress(terms, weights >= MIN_WEIGHT)), weights[weights >= MIN_WEIGHT]


def _count_words(df: DataFrame) -> DataFrame:
    """Return the document frequency of each `word` in `toxic` and `clean` texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            labels = batch["label"].to_numpy()
            for texts in iter_slices(batch["text"], SLICE_BYTES):
                passages = Passages(texts)
                pair_keys = np.sort(
                    passages.numbers * np.int64(len(texts)) + passages.words.owners
                )
                word_ids, text_ids = np.divmod(
                    pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(texts)
                )
                counts = np.bincount(
                    2 * word_ids + labels[text_ids],
                    minlength=2 * len(passages.distinct),
                )
                yield passages.distinct, counts[1::2], counts[::2]
                labels = labels[len(texts) :]

    partial_counts = map_batches(
        df.select("label", "text"),
        count_partition,
        "word string, toxic bigint, clean bigint",
    )
    return partial_counts.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _count_stem_forms(vocabulary: DataFrame) -> DataFrame:
    """For each stem (`word`), count the forms that occur mostly in toxic texts (`toxic`) and the rest (`clean`).

    Only distinct forms are counted, so duplicate texts do not inflate the counts.
    """
    forms = vocabulary.select(
        explode(candidate_stems("word")).alias("word"), expr("toxic > clean AS leans")
    )
    return forms.groupBy("word").agg(
        count_if("leans").alias("toxic"), count_if(~col("leans")).alias("clean")
    )


def _select_candidate_terms(
    vocabulary: DataFrame, abusive_prior: float
) -> dict[str, float]:
    """Return candidate words with their posterior probability of being abusive, highest first.

    The baseline toxic rate is macro-averaged over words. If it were weighted by occurrences, near-duplicates of a
    long toxic text would inflate it until no insult stood out.
    """
    baseline_rate = vocabulary.agg(
        F.round(expr("avg(toxic / (toxic + clean))"), 12)
    ).first()[0]
    if baseline_rate in (None, 0, 1):
        return {}
    abusive_rate = baseline_rate + ABUSIVE_PRECISION * (1 - baseline_rate)
    log_odds = (
        math.log(abusive_prior)
        + col("toxic") * math.log(abusive_rate / baseline_rate)
        + col("clean") * math.log((1 - abusive_rate) / (1 - baseline_rate))
    )
    words = vocabulary.filter(length("word") <= MAX_TERM_LENGTH).select(
        "word", log_odds.alias("log_odds")
    )
    candidates = words.filter(
        col("log_odds")
        >= math.log(MIN_ABUSIVE_PROBABILITY / (1 - MIN_ABUSIVE_PROBABILITY))
    )
    ranked = candidates.toArrow().sort_by(
        [("log_odds", "descending"), ("word", "ascending")]
    )
    return dict(
        zip(
            ranked["word"].to_pylist(),
            sigmoid(ranked["log_odds"].to_numpy()).tolist(),
            strict=True,
        )
    )


def _with_exact_match_counts(
    df: DataFrame, words: list[str], stems: list[str]
) -> DataFrame:
    """Replace each text with its exact match counts per term (word or stem) and combination of signals."""
    lexicon = pa.array(words, pa.large_string())
    no_match_id = len(words) + len(stems)

    def count_matches(texts: pa.Array) -> Columns:
        passages = Passages(texts)
        word_ids = (
            pc.index_in(passages.distinct, lexicon).fill_null(no_match_id).to_numpy()
        )
        term_ids = np.stack(
            [word_ids, len(words) + find_stem_indices(passages.distinct, stems)]
        )[:, passages.numbers]
        match_types, positions = np.nonzero(term_ids != no_match_id)
        signal_masks = passages.signals(positions) @ (1 << np.arange(len(SIGNALS)))
        matches = [
            passages.words.owners[positions],
            term_ids[match_types, positions],
            signal_masks,
        ]
        group_keys, counts = np.unique(matches, axis=1, return_counts=True)
        offsets = lengths_to_offsets(np.bincount(group_keys[0], minlength=len(texts)))
        return [
            pa.ListArray.from_arrays(offsets, values)
            for values in (group_keys[1], group_keys[2], counts)
        ]

    return with_computed_columns(
        df,
        "text",
        count_matches,
        "terms array<int>, signals array<int>, counts array<int>",
    ).drop("text")


def _fit_lexicon(
    sample: pa.Table, priors: np.ndarray, term_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit on all texts, then refit without any toxic texts explained mainly by many weights below `MIN_WEIGHT`.

    Such a text identifies no specific word, yet offsets the L1 penalty for all of its words. In the refit, their
    weights must be supported by other texts.
    """
    weights, context_factors, bias = _fit_weights(sample, priors, term_probs)
    term_ids, counts = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("terms", "counts")
    )
    text_ids = pc.list_parent_indices(sample["terms"]).to_numpy()
    evidence = counts * weights[term_ids]
    is_strong = weights[term_ids] >= MIN_WEIGHT
    strong_logits, weak_logits = (
        bias + np.bincount(text_ids, evidence * mask, len(sample))
        for mask in (is_strong, ~is_strong)
    )
    is_diffuse = (weak_logits > np.maximum(strong_logits, 0)) & (
        sample["label"].to_numpy() == 1
    )
    if is_diffuse.any():
        return _fit_weights(sample.filter(~is_diffuse), priors, term_probs)
    return weights, context_factors, bias


def _fit_weights(
    sample: pa.Table, priors: np.ndarray, term_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return MAP estimates of the non-negative term weights, context factors and bias under Gaussian priors."""
    labels = sample["label"].to_numpy()
    text_ids = pc.list_parent_indices(sample["terms"]).to_numpy()
    term_ids, signals, counts = (
        pc.list_flatten(sample[name]).to_numpy()
        for name in ("terms", "signals", "counts")
    )
    term_ids = term_ids.astype(np.intp)
    signals = signals.astype(np.intp)
    combinations = np.arange(1 << len(SIGNALS))[:, None] >> np.arange(len(SIGNALS)) & 1
    prior_log_factors = np.log([PRIOR_CONTEXT_FACTORS[name] for name in SIGNALS])

    # Scale the L1 penalty by a term's mean count per text; otherwise the fit would favour words that a text repeats.
    is_first_in_text = np.diff(text_ids * len(priors) + term_ids, prepend=-1) != 0
    doc_freqs = np.bincount(term_ids[is_first_in_text], minlength=len(priors)).clip(1)
    penalties = (
        SPARSITY
        * (priors == 0)
        * np.bincount(term_ids, counts, len(priors))
        / doc_freqs
    )

    prior_stddevs = term_probs * WEIGHT_SPREAD
    weights = priors.copy()
    log_factors = prior_log_factors.copy()
    bias = np.array([PRIOR_BIAS])
    optimizer = Adam([weights, log_factors, bias])
    for step in range(FITTING_STEPS):
        scaled_counts = counts * np.exp(combinations @ log_factors)[signals]
        errors = (
            sigmoid(
                bias
                + np.bincount(text_ids, scaled_counts * weights[term_ids], len(labels))
            )
            - labels
        )
        match_grads = errors[text_ids] * scaled_counts
        combination_grads = np.bincount(
            signals, match_grads * weights[term_ids], len(combinations)
        )
        gradients = [
            np.bincount(term_ids, match_grads, len(weights))
            + (weights - priors) / prior_stddevs**2
            + penalties,
            combination_grads @ combinations
            + (log_factors - prior_log_factors) / CONTEXT_SPREAD**2,
            errors.sum() + (bias - PRIOR_BIAS) / BIAS_SPREAD**2,
        ]
        clipped = [
            np.clip(gradient, -MAX_GRADIENT, MAX_GRADIENT) for gradient in gradients
        ]
        optimizer.step(clipped, 0.2 * (1 - step / FITTING_STEPS))
        np.maximum(weights, 0, out=weights)
    return weights, np.exp(log_factors), float(bias[0])


def _find_fuzzy_matches(vocabulary: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return non-lexicon words that fuzzy-match a term, with their counts, the `term` index and the `edits`."""
    trie = LexiconTrie(terms)

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            matches = trie.search(batch["word"].to_pylist())
            word_ids, term_ids, edits = matches[
                :, ~np.isin(matches[0], matches[0, matches[2] == 0])
            ]
            yield *batch.take(word_ids).columns, term_ids, edits

    return map_batches(
        vocabulary,
        match_partition,
        "word string, toxic bigint, clean bigint, term bigint, edits bigint",
    )


def _estimate_misspelling_probabilities(
    matches: DataFrame, num_terms: int
) -> np.ndarray:
    """Estimate, per term and edit distance, the probability that an unseen word is a misspelling of the term.

    Words seen in only one text are a proxy for unseen words. Those in clean texts indicate that many harmless words
    resemble the term, and lower the estimate. With no observations, the prior is used.
    """
    singletons = (
        matches.filter("toxic + clean = 1")
        .groupBy("term", "edits")
        .agg(F.sum("toxic"), F.sum("clean"))
    )
    probabilities = np.tile(PRIOR_TRUST, (num_terms, 1))
    for term_id, edits, toxic_count, clean_count in singletons.collect():
        support = PRIOR_TRUST_WORDS * PRIOR_TRUST[edits] + toxic_count - clean_count
        probabilities[term_id, edits] = max(0, support) / (
            PRIOR_TRUST_WORDS + toxic_count + clean_count
        )
    return probabilities


def _build_allowlist(
    matches: DataFrame, terms: Sequence[str]
) -> tuple[frozenset[str], DataFrame | None]:
    """Return the harmless non-lexicon words: the most frequent as a set, and any overflow as a DataFrame."""
    clean_words = matches.filter("clean > toxic").select("word", "clean").distinct()
    top_words = {
        row.word
        for row in clean_words.orderBy(desc("clean"), "word").take(MAX_IN_MEMORY_WORDS)
    }
    overflow_df = None
    if len(top_words) == MAX_IN_MEMORY_WORDS:
        excluded_df = matches.sparkSession.createDataFrame(
            pa.table({"word": [*top_words, *terms]})
        )
        overflow_df = stored(
            clean_words.select("word").join(excluded_df, "word", "left_anti")
        )
    return frozenset(top_words.difference(terms)), overflow_df
