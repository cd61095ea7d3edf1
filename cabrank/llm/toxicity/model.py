"""Score texts for toxicity. Each lexicon match adds evidence based on its term, edit distance and context."""

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_join,
    array_sort,
    collect_set,
    explode,
    lit,
    sha2,
    tanh,
)

from cabrank.llm.common.arrays import lengths_to_offsets, sigmoid
from cabrank.llm.common.batches import Columns, temp_column_name, with_computed_columns
from cabrank.llm.toxicity.context import SIGNALS, Passages
from cabrank.llm.toxicity.levenshtein import LexiconTrie
from cabrank.llm.toxicity.stems import find_stem_indices
from cabrank.operators.sizing import broadcast_if_small
from cabrank.workspace import stored

# Each distinct word is looked up once per slice, so larger slices need fewer lookups.
SLICE_BYTES = 8 << 20

_MATCH_FIELDS = {
    "word": "bigint",
    "spelling": "string",
    "term": "string",
    "edits": "bigint",
}
_MATCH_FIELDS |= dict.fromkeys(SIGNALS, "boolean") | {"evidence": "double"}
_MATCH_SCHEMA = ", ".join(f"{name}: {dtype}" for name, dtype in _MATCH_FIELDS.items())


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over lexicon matches. A text's log odds are `bias` plus the evidence from each match.

    Evidence is the product of the term's entry in `weights`, the match confidence in `trust` (indexed by term and
    edit distance) and the `context_factors` of the active signals. A word that starts with one of the `stems` gets
    at least that stem's entry in `stem_weights`. `ordinary` is an allowlist of harmless words that match a term or
    stem. If it is too large to keep in memory, the overflow is in the `word` column of `rarer_ordinary`.
    """

    terms: tuple[str, ...]
    weights: np.ndarray
    trust: np.ndarray
    stems: tuple[str, ...]
    stem_weights: np.ndarray
    context_factors: np.ndarray
    bias: float
    ordinary: frozenset[str]
    rarer_ordinary: DataFrame | None = None

    @cached_property
    def _trie(self) -> LexiconTrie:
        return LexiconTrie(self.terms)

    def score(self, texts: pa.Array) -> Columns:
        passages = Passages(texts)
        term_ids, edits, scores = self._best_matches(passages.distinct)
        if self.rarer_ordinary is not None:
            matched_ids = np.flatnonzero(scores)
            scores[
                matched_ids[
                    self._is_rarer_ordinary(passages.distinct.take(matched_ids))
                ]
            ] = 0
        positions = np.flatnonzero((scores > 0)[passages.numbers])
        word_ids = passages.numbers[positions]
        text_ids = passages.words.owners[positions]
        signals = passages.signals(positions)
        evidence = scores[word_ids] * np.where(signals, self.context_factors, 1).prod(
            axis=1
        )
        fields = [
            positions - passages.words.bounds[text_ids],
            passages.distinct.take(word_ids),
            pa.array(
                [*self.terms, *(f"{stem}*" for stem in self.stems)], pa.string()
            ).take(term_ids[word_ids]),
            edits[word_ids],
            *signals.T,
            evidence,
        ]
        offsets = lengths_to_offsets(np.bincount(text_ids, minlength=len(texts)))
        matches = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, list(_MATCH_FIELDS))
        )
        return sigmoid(self.bias + np.bincount(text_ids, evidence, len(texts))), matches

    def _is_rarer_ordinary(self, words: pa.Array) -> np.ndarray:
        words_df = self.rarer_ordinary.sparkSession.createDataFrame(
            pa.table({"word": words}), "word string"
        )
        allowlisted = {
            row.word
            for row in self.rarer_ordinary.join(words_df, "word", "left_semi").collect()
        }
        return np.array([word in allowlisted for word in words.to_pylist()], bool)

    def _best_matches(
        self, vocabulary: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's best term or stem index, edit distance and score (0 if unmatched).

        Stem indices are offset by the number of terms.
        """
        words = vocabulary.to_numpy(zero_copy_only=False).tolist()
        term_ids, edits, scores = self._nearest_terms(words)
        stem_ids = find_stem_indices(vocabulary, self.stems)
        stem_scores = np.append(self.stem_weights, 0)[stem_ids]
        stemmed = [
            i
            for i in np.flatnonzero(stem_scores > scores).tolist()
            if words[i] not in self.ordinary
        ]
        term_ids[stemmed], edits[stemmed], scores[stemmed] = (
            len(self.terms) + stem_ids[stemmed],
            0,
            stem_scores[stemmed],
        )
        return term_ids, edits, scores

    def _nearest_terms(
        self, words: list[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's nearest term index, edit distance and score (0 if unmatched).

        Ties in edit distance go to the highest score.
        """
        matches = self._trie.search(words)
        word_ids, term_ids, edits = matches[
            :, [words[i] not in self.ordinary for i in matches[0].tolist()]
        ]
        scores = self.weights[term_ids] * self.trust[term_ids, edits]
        order = np.lexsort([term_ids, -scores, edits, word_ids])
        best = order[np.unique(word_ids[order], return_index=True)[1]]
        outputs = (
            np.zeros(len(words), np.int64),
            np.zeros(len(words), np.int64),
            np.zeros(len(words)),
        )
        for output, values in zip(outputs, (term_ids, edits, scores), strict=True):
            output[word_ids[best]] = values[best]
        return outputs


def with_toxicity(
    documents: DataFrame, model: ToxicityModel, *, text: str = "text"
) -> DataFrame:
    """Add the `toxicity` probability and the matched `toxic_terms`, in one scan without a shuffle.

    Each match has its `word` position, its `spelling`, the matched `term`, the edit distance (`edits`), the
    `quoted`, `reported` and `addressed` flags, and the `evidence` it adds to the log odds. A term ending in `*`
    is a stem. A model with an allowlist overflow table requires a second scan and joins.

    Null and empty texts score the same as texts with no matches, and long texts are not truncated. Rows are scored
    independently, so duplicates and nulls in other columns pass through. Existing columns with the output names are
    overwritten, and empty input gives an empty result.
    """
    bc_model = documents.sparkSession.sparkContext.broadcast(
        replace(model, rarer_ordinary=None)
    )
    schema = f"toxicity double, toxic_terms array<struct<{_MATCH_SCHEMA}>>"
    scored_df = with_computed_columns(
        documents, text, lambda texts: bc_model.value.score(texts), schema, SLICE_BYTES
    )
    return (
        scored_df
        if model.rarer_ordinary is None
        else _exclude_allowlisted_words(scored_df, model.rarer_ordinary, model.bias)
    )


def _exclude_allowlisted_words(
    scored_df: DataFrame, allowlist: DataFrame, bias: float
) -> DataFrame:
    """Drop allowlisted matches and recompute the score. The join key is a hash of each row's matched spellings."""
    join_key = temp_column_name()
    allowed_col = temp_column_name()
    spellings = array_sort(array_distinct("toxic_terms.spelling"))
    keyed_df = scored_df.withColumn(join_key, sha2(array_join(spellings, " "), 256))
    false_positives = keyed_df.select(join_key, explode(spellings).alias("word")).join(
        allowlist, "word", "left_semi"
    )
    lookup_df = stored(
        false_positives.groupBy(join_key).agg(collect_set("word").alias(allowed_col))
    )

    matches = F.filter(
        "toxic_terms",
        lambda match: ~array_contains(allowed_col, match["spelling"]).eqNullSafe(True),
    )
    log_odds = bias + aggregate(
        matches, lit(0.0), lambda acc, match: acc + match["evidence"]
    )
    updates = {"toxicity": 0.5 + 0.5 * tanh(0.5 * log_odds), "toxic_terms": matches}
    return (
        keyed_df.join(broadcast_if_small(lookup_df), join_key, "left")
        .withColumns(updates)
        .drop(join_key, allowed_col)
    )
