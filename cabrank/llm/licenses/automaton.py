"""Generalized suffix automaton that accepts every substring of a set of sequences (Blumer et al., 1987)."""

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Each state represents substrings with the same end positions. Its suffix link leads to their shorter suffixes."""

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.longest = [0]
        self._links = [-1]
        self._moves: list[dict[int, int]] = [{}]
        for sequence in sequences:
            state = ROOT
            for symbol in sequence:
                state = self._extend(state, symbol)

        # For each state, the (sequence index, exclusive end position) of every occurrence of its substrings.
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.longest]
        for sequence_index, sequence in enumerate(sequences):
            for state, length in self.matching_statistics(sequence):
                for suffix in self.suffixes(state):
                    self.ends[suffix].append((sequence_index, length))

    def matching_statistics(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest substring match ending at each input symbol."""
        state, length = ROOT, 0
        for symbol in symbols:
            while state != ROOT and symbol not in self._moves[state]:
                state = self._links[state]
                length = self.longest[state]
            if symbol in self._moves[state]:
                state = self._moves[state][symbol]
                length = length + 1
            yield state, length

    def suffixes(self, state: int) -> Iterator[int]:
        """Yield `state` and its suffix-link ancestors, excluding the root."""
        while state != ROOT:
            yield state
            state = self._links[state]

    def _extend(self, state: int, symbol: int) -> int:
        if symbol in self._moves[state]:
            return self._exact_successor(state, symbol)
        new_state = self._add(self.longest[state] + 1, ROOT, {})
        while state >= 0 and symbol not in self._moves[state]:
            self._moves[state][symbol] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._exact_successor(state, symbol)
        return new_state

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Return the state whose longest substring is that of `state` plus `symbol`, cloning the target if needed."""
        target = self._moves[state][symbol]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add(
            self.longest[state] + 1, self._links[target], dict(self._moves[target])
        )
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(symbol) == target:
            self._moves[state][symbol] = clone
            state = self._links[state]
        return clone

    def _add(
        self, max_length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self.longest.append(max_length)
        self._links.append(suffix_link)
        self._moves.append(transitions)
        return len(self.longest) - 1
