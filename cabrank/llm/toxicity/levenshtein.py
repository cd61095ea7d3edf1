"""Fuzzy-match words against a lexicon by running Levenshtein automata over a trie.

An edit is an insertion, deletion, substitution or adjacent transposition. The automaton's state is one bitmask
per edit distance: bit i is set if the word's first i characters are within that distance of the trie node's prefix
(Wu and Manber, 1992). Branches with no active state are pruned. Traversal is breadth-first and vectorized over words.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np

from cabrank.llm.common.arrays import lengths_to_offsets, segment_ids, concat_ranges

MAX_EDITS = 2
# The state bitmask of any word that could match must fit in 64 bits.
MAX_TERM_LENGTH = 60
BRANCHES_PER_STEP = 1 << 17

_ONE = np.uint64(1)


def max_edit_distance(term: str) -> int:
    """Return the edit distance allowed for `term`. Short terms must match exactly to avoid false positives."""
    return (len(term) >= 5) + (len(term) >= 9)


class LexiconTrie:
    """A trie of lexicon terms. Nodes are ordered by depth, then prefix, so each node's children are contiguous."""

    def __init__(self, terms: Sequence[str]):
        if not all(0 < len(term) <= MAX_TERM_LENGTH for term in terms):
            raise ValueError(f"a term must have 1 to {MAX_TERM_LENGTH} characters")
        prefixes = sorted(
            {"", *(term[: end + 1] for term in terms for end in range(len(term)))}
        )
        prefixes.sort(key=len)
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        self._longest_word = len(prefixes[-1]) + MAX_EDITS
        self._words_per_step = 1 + BRANCHES_PER_STEP // max(
            Counter(map(len, prefixes)).values()
        )

        parents = np.array([node_ids[prefix[:-1]] for prefix in prefixes[1:]], np.int64)
        self._child_counts = np.bincount(parents, minlength=len(prefixes))
        self._first_children = 1 + lengths_to_offsets(self._child_counts)
        last_characters = [ord(prefix[-1]) if prefix else 0 for prefix in prefixes]
        self._alphabet, self._letters = np.unique(last_characters, return_inverse=True)

        self._terms = np.full(len(prefixes), -1)
        self._edits = np.array([max_edit_distance(term) for term in terms], np.int64)
        # Edit budget per node and word length: the maximum over terms of compatible length in the subtree, or -1.
        self._slack = np.full((len(prefixes), self._longest_word + 1), -1, np.int8)
        for term_id, (term, edits) in enumerate(
            zip(terms, self._edits.tolist(), strict=True)
        ):
            self._terms[node_ids[term]] = term_id
            path = [node_ids[term[:end]] for end in range(len(term) + 1)]
            lengths = slice(len(term) - edits, len(term) + edits + 1)
            self._slack[path, lengths] = np.maximum(self._slack[path, lengths], edits)

    def search(self, words: Sequence[str]) -> np.ndarray:
        """Return all matches as an array with three rows: word index, term index and edit distance."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        within_max_length = np.flatnonzero(lengths <= self._longest_word)
        candidates = within_max_length[self._slack[0, lengths[within_max_length]] >= 0]
        matches = [np.zeros((3, 0), np.int64)]
        for start in range(0, len(candidates), self._words_per_step):
            batch = candidates[start : start + self._words_per_step]
            for word_ids, term_ids, edits in self._walk(
                [words[i] for i in batch.tolist()], lengths[batch]
            ):
                matches.append(np.stack([batch[word_ids], term_ids, edits]))
        return np.concatenate(matches, axis=1)

    def _letter_masks(self, words: Sequence[str]) -> np.ndarray:
        """Build a bitmask per word and alphabet letter, with bit i + 1 set if the letter occurs at position i."""
        characters = np.array(words, str).view(np.uint32).reshape(len(words), -1)
        letter_ids = np.minimum(
            np.searchsorted(self._alphabet, characters), len(self._alphabet) - 1
        )
        letter_ids[self._alphabet[letter_ids] != characters] = 0
        masks = np.zeros((len(words), len(self._alphabet)), np.uint64)
        rows = np.arange(len(words))
        for position, column in enumerate(letter_ids.T):
            masks[rows, column] |= np.uint64(2 << position)
        return masks

    def _walk(
        self, words: Sequence[str], lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        masks = self._letter_masks(words)
        word_ids = np.arange(len(words))
        node_ids = np.zeros(len(words), np.int64)
        states = np.repeat(
            np.array([[(2 << edits) - 1] for edits in range(MAX_EDITS + 1)], np.uint64),
            len(words),
            1,
        )
        pending_swaps = np.zeros_like(states[1:])
        while len(word_ids):
            child_counts = self._child_counts[node_ids]
            parents = segment_ids(child_counts)
            node_ids = concat_ranges(self._first_children[node_ids], child_counts)
            edit_budgets = self._slack[node_ids, lengths[word_ids][parents]]
            feasible = np.flatnonzero(edit_budgets >= 0)
            parents = parents[feasible]
            node_ids = node_ids[feasible]
            edit_budgets = edit_budgets[feasible]
            word_ids = word_ids[parents]
            prev_states = states.take(parents, axis=1)

            match_mask = masks[word_ids, self._letters[node_ids]]
            shifted = prev_states << _ONE
            states = shifted & match_mask
            states[1:] |= (
                prev_states[:-1]
                | shifted[:-1]
                | (pending_swaps.take(parents, axis=1) & (match_mask << _ONE))
            )
            for edits in range(1, MAX_EDITS + 1):
                states[edits] |= states[edits - 1] << _ONE

            active = np.flatnonzero(states[edit_budgets, np.arange(len(word_ids))])
            word_ids = word_ids[active]
            node_ids = node_ids[active]
            states = states.take(active, axis=1)
            pending_swaps = (shifted[:-1].take(active, axis=1) << _ONE) & match_mask[
                active
            ]

            terminals = np.flatnonzero(self._terms[node_ids] >= 0)
            accepting = (
                states[:, terminals] >> lengths[word_ids[terminals]].view(np.uint64)
            ) & _ONE
            edits, term_ids = (
                MAX_EDITS + 1 - accepting.sum(axis=0, dtype=np.int64),
                self._terms[node_ids[terminals]],
            )
            is_match = edits <= self._edits[term_ids]
            yield word_ids[terminals][is_match], term_ids[is_match], edits[is_match]
