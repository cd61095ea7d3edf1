"""In-memory index over a bounded block of benchmark items, used by tasks to search texts for leaks."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cabrank.llm.common.arrays import lengths_to_offsets, concat_ranges
from cabrank.llm.common.words import ALPHANUMERIC, Words, folded, shingles
from cabrank.llm.decontamination.fingerprints import HammingIndex, simhash_windows
from cabrank.llm.decontamination.windows import (
    stride,
    surviving_window,
    max_window_width,
)

# Matches a character from a script written without spaces, or a full-width punctuation mark.
_CJK_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}ー])|[\x{ff01}-\x{ff0f}\x{ff1a}-\x{ff20}\x{ff3b}-\x{ff40}\x{ff5b}-\x{ff65}]"


@dataclass(frozen=True)
class Matching:
    """Settings for candidate generation and leak verification.

    Words are lowercased alphanumeric runs, and a shingle is `shingle_words` words long. An item has leaked into a
    text if the text contains at least `threshold` of its total shingle weight. An item is a candidate for a text
    if any of their window fingerprints are within Hamming distance `radius` of each other.

    Each Chinese or Japanese character is one word. An item shorter than a shingle must match in full.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 7


class BenchmarkItem(NamedTuple):
    """A benchmark item's ordered word hashes, distinct shingles and shingle weights."""

    item_id: object
    words: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray

    def window_widths(self, matching: Matching) -> set[int]:
        """Return the largest width that fits the item, and the largest that leaves an intact window in any leak."""
        full_width = max_window_width(len(self.words))
        if len(self.words) <= matching.shingle_words:
            return {full_width}
        ordered_shingles = shingles(
            self.words, np.array([len(self.words)]), matching.shingle_words
        )[0]
        _, inverse, counts = np.unique(
            ordered_shingles, return_inverse=True, return_counts=True
        )
        # Breaking one occurrence of a repeated shingle loses no weight.
        costs = (self.weights[self.shingles.argsort()] * (counts == 1))[inverse]
        loss_budget = (1 - matching.threshold) * float(self.weights.sum())
        return {
            full_width,
            surviving_window(
                tuple(costs.tolist()), loss_budget, matching.shingle_words
            ),
        }


def tokenize_words(texts: pa.Array) -> Words:
    return Words(
        pc.replace_substring_regex(folded(texts), _CJK_PATTERN, r" \1 "), ALPHANUMERIC
    )


class ItemIndex:
    """Index of the fingerprints of all windows in the given items, grouped by window width.

    `common_words` are excluded from the SimHash: they would make all fingerprints in the same language similar.
    """

    def __init__(
        self,
        items: Sequence[BenchmarkItem],
        common_words: np.ndarray,
        matching: Matching,
    ):
        self.items, self.matching = items, matching
        self._votes = np.ones(1 << 16, bool)
        self._votes[common_words.astype(np.uint16)] = False

        items_by_width = defaultdict(list)
        for item_idx, item in enumerate(items):
            for width in item.window_widths(matching):
                items_by_width[width].append(item_idx)
        lengths = np.array([len(item.words) for item in items], np.int64)
        offsets = lengths_to_offsets(lengths)
        starts = {
            width: concat_ranges(offsets[indices], lengths[indices] - width + 1)
            for width, indices in items_by_width.items()
        }
        hashes = np.concatenate(
            [np.zeros(0, np.uint64), *(item.words for item in items)]
        )

        self._indexes, self._owners = {}, {}
        for width, fingerprints in self._fingerprints(hashes, starts).items():
            order = fingerprints.argsort()
            distinct, counts = np.unique(fingerprints, return_counts=True)
            self._indexes[width] = HammingIndex(distinct, matching.radius)
            self._owners[width] = (
                lengths_to_offsets(counts),
                np.searchsorted(offsets, starts[width][order], side="right") - 1,
            )

    def _fingerprints(
        self, hashes: np.ndarray, starts: dict[int, np.ndarray]
    ) -> dict[int, np.ndarray]:
        return simhash_windows(
            hashes, self._votes.take(hashes.astype(np.uint16)), starts
        )

    def candidates(self, words: Words) -> list[tuple[int, int]]:
        """Return the sorted (text index, item index) pairs that have windows within the Hamming radius."""
        starts = {
            width: concat_ranges(
                words.bounds[:-1],
                np.maximum((words.counts - width) // stride(width) + 1, 0),
                stride(width),
            )
            for width in self._indexes
        }
        pairs = set()
        for width, fingerprints in self._fingerprints(words.hashes, starts).items():
            windows, entries = self._indexes[width].search(fingerprints)
            text_indices = (
                np.searchsorted(words.bounds, starts[width][windows], side="right") - 1
            )
            offsets, item_indices = self._owners[width]
            for text_idx, entry in set(
                zip(text_indices.tolist(), entries.tolist(), strict=True)
            ):
                pairs.update(
                    (text_idx, item_idx)
                    for item_idx in item_indices[
                        offsets[entry] : offsets[entry + 1]
                    ].tolist()
                )
        return sorted(pairs)

    def leaks(self, texts: pa.Array) -> Iterator[tuple[int, tuple]]:
        """Verify candidates and yield (text index, (item id, similarity, first word, last word)) for each leak."""
        words = tokenize_words(texts)
        for text_idx, pairs in groupby(self.candidates(words), itemgetter(0)):
            word_hashes = words.hashes[
                words.bounds[text_idx] : words.bounds[text_idx + 1]
            ]
            shingle_cache = {}
            for _, item_idx in pairs:
                item = self.items[item_idx]
                width = self.matching.shingle_words
                item_shingles = item.shingles
                if len(item.words) < width:
                    width = len(item.words)
                    item_shingles = shingles(item.words, np.array([width]), width)[0]
                if width not in shingle_cache:
                    shingle_cache[width] = np.unique(
                        shingles(word_hashes, np.array([len(word_hashes)]), width)[0],
                        return_index=True,
                    )
                text_shingles, first_positions = shingle_cache[width]
                lookup_idx = np.minimum(
                    np.searchsorted(text_shingles, item_shingles),
                    len(text_shingles) - 1,
                )
                is_match = text_shingles[lookup_idx] == item_shingles
                similarity = round(
                    float(item.weights[is_match].sum() / item.weights.sum()), 12
                )
                if is_match.any() and similarity >= self.matching.threshold:
                    positions = first_positions[lookup_idx[is_match]]
                    yield text_idx, (
                        item.item_id,
                        similarity,
                        int(positions.min()),
                        min(int(positions.max()) + width, len(word_hashes)) - 1,
                    )
