"""Scan texts with the suffix automaton and chain partial matches into spans that cover a license template."""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, greatest, when

from cabrank.llm.common.batches import Columns, with_computed_columns
from cabrank.llm.common.words import ALPHANUMERIC, Words
from cabrank.llm.licenses.automaton import SuffixAutomaton
from cabrank.llm.licenses.templates import PHRASES, TEMPLATES

# Templates with at most this many words are treated as license names and must match in full.
NAME_WORDS = 12
# Score for a text that matches a phrase but no template.
PHRASE_SCORE = 0.5
# Caps the size of the broadcast automaton while leaving room for the full texts of all published licenses.
MAX_TEMPLATE_WORDS = 1_000_000

_UNKNOWN_WORD_ID = -1
_SCAN_SCHEMA = (
    "n_words bigint, phrases array<struct<label: string, word: bigint>>, licenses array<struct<label: string, "
    "first_word: bigint, last_word: bigint, template_first: bigint, template_last: bigint, coverage: double>>"
)


class _MatchChain(NamedTuple):
    """A chain of matches in the same order in text and template, with the number of template words covered."""

    covered: int
    start: int
    end: int
    template_start: int
    template_end: int


class Scanner:
    """Match texts against license templates and phrases, both given as (label, text) patterns.

    Words are alphanumeric runs, compared after ASCII lowercasing. Matches of at least `min_match` words are chained
    across gaps of up to `max_gap` words in the text or the template, such as a copyright holder's name. A chain that
    covers at least `min_coverage` of its template is reported as a span. When spans mostly overlap, the one with the
    most matched words is kept.
    """

    def __init__(
        self,
        templates: Sequence[tuple[str, str]] = TEMPLATES,
        phrases: Sequence[tuple[str, str]] = PHRASES,
        *,
        min_match: int = 3,
        max_gap: int = 12,
        min_coverage: float = 0.55,
    ):
        self._min_match = min_match
        self._max_gap = max_gap
        self._templates = len(templates)
        self._labels = [label for label, _ in (*templates, *phrases)]
        words = _tokenize_words(
            pa.array([text for _, text in (*templates, *phrases)], pa.string())
        )
        if len(words) > MAX_TEMPLATE_WORDS or not words.counts.all():
            raise ValueError(
                f"templates and phrases need a word each, and at most {MAX_TEMPLATE_WORDS} together"
            )
        encoded = words.strings().dictionary_encode()
        self._vocabulary = encoded.dictionary
        sequences = [
            encoded.indices[start:end].to_pylist()
            for start, end in pairwise(words.bounds)
        ]
        self._lengths = words.counts.tolist()
        self._needed = [
            max(min(length, NAME_WORDS), math.ceil(min_coverage * length))
            for length in self._lengths
        ]
        self._automaton = SuffixAutomaton(sequences)

        self._pairs = pa.array(
            {
                self._pair(*pair)
                for sequence in sequences
                for pair in pairwise(sequence)
            },
            pa.int64(),
        )
        self._single_words = [
            sequence[0] for sequence in sequences if len(sequence) == 1
        ]
        # For each state, the end positions that complete a pattern shorter than `min_match` words.
        self._short_ends = [
            [
                (pattern_id, end)
                for pattern_id, end in ends
                if end == self._lengths[pattern_id] < min_match
            ]
            for ends in self._automaton.ends
        ]

    def _pair(
        self, first: int | np.ndarray, second: int | np.ndarray
    ) -> int | np.ndarray:
        return first * len(self._vocabulary) + second

    def scan(self, texts: pa.Array) -> Columns:
        """Return the word count, phrase positions and template spans for each text."""
        words = _tokenize_words(texts)
        phrases = [[] for _ in range(len(texts))]
        licenses = [[] for _ in range(len(texts))]
        for text_index, positions, word_ids in self._stretches(words):
            if matches := self._matches(positions, word_ids):
                phrases[text_index], licenses[text_index] = self._phrases(
                    matches
                ), self._spans(matches)
        return words.counts, phrases, licenses

    def _stretches(self, words: Words) -> Iterator[tuple[int, list[int], list[int]]]:
        """Prefilter the automaton's input, yielding (text index, word positions, word ids) per text.

        A word that forms no pattern bigram with either neighbor cannot be part of a multi-word match. Such words
        make up nearly all of a corpus, so each run of them is collapsed to a single unknown-word id. Single-word
        patterns are always kept.
        """
        ids = (
            pc.index_in(words.strings(), self._vocabulary)
            .fill_null(_UNKNOWN_WORD_ID)
            .to_numpy()
            .astype(np.int64)
        )
        in_vocab = np.flatnonzero(
            (ids[:-1] != _UNKNOWN_WORD_ID) & (ids[1:] != _UNKNOWN_WORD_ID)
        )
        is_pattern_bigram = pc.is_in(
            self._pair(ids[in_vocab], ids[in_vocab + 1]), self._pairs
        )
        bigram_starts = in_vocab[is_pattern_bigram.to_numpy(zero_copy_only=False)]
        is_candidate = np.isin(ids, self._single_words)
        is_candidate[bigram_starts] = is_candidate[bigram_starts + 1] = True
        positions = np.flatnonzero(is_candidate | np.roll(is_candidate, 1))
        ids = np.where(
            is_candidate[positions], ids[positions], _UNKNOWN_WORD_ID
        ).tolist()
        for text_index, (start, end) in enumerate(
            pairwise(np.searchsorted(positions, words.bounds))
        ):
            if start < end:
                yield text_index, (
                    positions[start:end] - words.bounds[text_index]
                ).tolist(), ids[start:end]

    def _matches(
        self, positions: list[int], word_ids: list[int]
    ) -> dict[int, list[_MatchChain]]:
        """Return full matches and maximal partial matches of at least `min_match` words, keyed by pattern id.

        Extending a match leaves its text and template start positions unchanged, so it overwrites the shorter entry.
        """
        automaton, match_sizes = self._automaton, {}
        for position, (state, length) in zip(
            positions, automaton.matching_statistics(word_ids), strict=True
        ):
            seen = set()
            for suffix in automaton.suffixes(state):
                size = min(length, automaton.longest[suffix])
                for pattern_id, end in (
                    automaton.ends[suffix]
                    if size >= self._min_match
                    else self._short_ends[suffix]
                ):
                    if (size >= self._min_match or size == end) and (
                        pattern_id,
                        end,
                    ) not in seen:
                        seen.add((pattern_id, end))
                        match_sizes[pattern_id, position + 1 - size, end - size] = size
        matches = defaultdict(list)
        for (pattern_id, start, template_start), size in match_sizes.items():
            matches[pattern_id].append(
                _MatchChain(
                    size, start, start + size, template_start, template_start + size
                )
            )
        return matches

    def _phrases(self, matches: dict[int, list[_MatchChain]]) -> list[tuple[str, int]]:
        occurrences = sorted(
            (match.start, self._labels[pattern_id])
            for pattern_id, pattern_matches in matches.items()
            for match in pattern_matches
            if pattern_id >= self._templates
            and match.covered == self._lengths[pattern_id]
        )
        return [(label, start) for start, label in occurrences]

    def _spans(self, matches: dict[int, list[_MatchChain]]) -> list[tuple]:
        ranked_chains = sorted(
            (
                -chain.covered,
                self._lengths[pattern_id],
                chain.end - chain.start,
                pattern_id,
                chain,
            )
            for pattern_id, pattern_matches in matches.items()
            if pattern_id < self._templates
            for chain in (
                pattern_matches
                if self._lengths[pattern_id] <= NAME_WORDS
                else self._chains(pattern_matches)
            )
            if chain.covered >= self._needed[pattern_id]
        )
        spans, covered_positions = [], set()
        for _, template_length, _, pattern_id, chain in ranked_chains:
            positions = range(chain.start, chain.end)
            if 2 * len(covered_positions.intersection(positions)) < len(positions):
                covered_positions.update(positions)
                bounds = (
                    chain.start,
                    chain.end - 1,
                    chain.template_start,
                    chain.template_end - 1,
                )
                spans.append(
                    (self._labels[pattern_id], *bounds, chain.covered / template_length)
                )
        return sorted(spans, key=itemgetter(1))

    def _chains(self, matches: list[_MatchChain]) -> list[_MatchChain]:
        """Return the highest-coverage chain ending at each match. Overlapping words are counted once."""
        chains: list[_MatchChain] = []
        for match in sorted(matches, key=attrgetter("end")):
            best = match
            for chain in reversed(chains):
                if match.start - chain.end > self._max_gap:
                    break
                gain = min(
                    match.covered,
                    match.end - chain.end,
                    match.template_end - chain.template_end,
                )
                is_within_gap = (
                    match.template_start - chain.template_end <= self._max_gap
                )
                if is_within_gap and gain > 0 and chain.covered + gain > best.covered:
                    best = chain._replace(
                        covered=chain.covered + gain,
                        end=match.end,
                        template_end=match.template_end,
                    )
            chains.append(best)
        return chains


def _tokenize_words(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts), ALPHANUMERIC)


def with_licenses(
    documents: DataFrame, scanner: Scanner | None = None, *, text: str = "text"
) -> DataFrame:
    """Add license detection columns in a single pass, without a shuffle. Word positions are zero-based.

    Added columns:
    - `n_words`: the word count.
    - `phrases`: the `label` and starting `word` position of each phrase occurrence.
    - `licenses`: each span's `label`, its first and last word positions in the text and in the template, and its
      template `coverage`.
    - `license_score`: the highest coverage, `PHRASE_SCORE` if only phrases match, or 0 if nothing matches.

    Null or empty texts have no words and no matches, and long texts are not truncated. Ties go to the first template.
    Rows are processed independently, so duplicate rows and nulls in other columns pass through. Existing columns
    with the same names are overwritten, and empty input produces empty output.
    """
    scanner_bc = documents.sparkSession.sparkContext.broadcast(scanner or Scanner())
    scanned = with_computed_columns(
        documents, text, lambda texts: scanner_bc.value.scan(texts), _SCAN_SCHEMA
    )
    phrase_score = when(F.size("phrases") > 0, PHRASE_SCORE).otherwise(0.0)
    return scanned.withColumn(
        "license_score", greatest(array_max("licenses.coverage"), phrase_score)
    )
