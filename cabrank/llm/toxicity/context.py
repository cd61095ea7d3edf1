"""Tokenize a batch of texts and extract context signals from the window around a word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cabrank.llm.common.words import ALPHANUMERIC, Words, folded

SIGNALS = ("quoted", "reported", "addressed")
WINDOW_WORDS = 4
MAX_QUOTE_DISTANCE_BYTES = 160

# Cue words for reported or discussed speech and for direct address, in English, German, French and Spanish.
REPORTING_WORDS = (
    "said says wrote called calling quoted quote word words term insult slur means "
    "sagte schrieb nannte wort dit écrit traité mot dijo escribió llamó palabra"
)
SECOND_PERSON_WORDS = (
    "you your youre yourself u dich dein bist toi tu vous tú eres usted"
)

_OPENING_MARK = r"«\s?|„"
_CLOSING_MARK = r"\s?»|[“”]"
# A symbol between two letters is an obfuscated letter and must not split the word.
_OBFUSCATION_PATTERN = r"([a-z])[*@$!#]([a-z])"


class Passages:
    """Dictionary-encoded tokens: `distinct` is the vocabulary and `numbers` holds each token's index into it."""

    def __init__(self, texts: pa.Array):
        normalized = folded(
            pc.replace_substring_regex(texts, f"{_OPENING_MARK}|{_CLOSING_MARK}", '"')
        )
        self.words = Words(
            pc.replace_substring_regex(normalized, _OBFUSCATION_PATTERN, r"\10\2"),
            ALPHANUMERIC,
        )
        encoded = self.words.strings().dictionary_encode()
        self.distinct = encoded.dictionary
        self.numbers = encoded.indices.to_numpy()

    def signals(self, positions: np.ndarray) -> np.ndarray:
        """Return a boolean matrix with one row per word position and one column per entry in `SIGNALS`."""
        reported = self._has_cue(
            positions, REPORTING_WORDS, np.arange(-WINDOW_WORDS, 0)
        )
        addressed = self._has_cue(
            positions, SECOND_PERSON_WORDS, np.arange(-WINDOW_WORDS, WINDOW_WORDS + 1)
        )
        quoted = self._is_quoted(positions)
        return np.column_stack([quoted, reported, addressed & ~quoted])

    def _has_cue(
        self, positions: np.ndarray, cues: str, offsets: np.ndarray
    ) -> np.ndarray:
        is_cue = pc.is_in(
            self.distinct, pa.array(cues.split(), self.distinct.type)
        ).to_numpy(zero_copy_only=False)
        text_ids = self.words.owners[positions, None]
        window = np.clip(
            positions[:, None] + offsets,
            self.words.bounds[text_ids],
            self.words.bounds[text_ids + 1] - 1,
        )
        return is_cue[self.numbers[window]].any(axis=1)

    def _is_quoted(self, positions: np.ndarray) -> np.ndarray:
        """Check whether each word lies between an opening quote and the next quote, both nearby in the same text."""
        words = self.words
        quote_offsets = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord('"'))
        quote_offsets = np.concatenate([[-1], quote_offsets, [len(words.data)]])
        starts = words.starts[positions]
        text_ids = words.owners[positions]
        next_indices = np.searchsorted(quote_offsets, starts)
        prev_quote = quote_offsets[next_indices - 1]
        next_quote = quote_offsets[next_indices]
        is_opening = (
            words.starts[np.searchsorted(words.starts, prev_quote)] == prev_quote + 1
        )
        window_start = np.maximum(
            words.byte_bounds[text_ids], starts - MAX_QUOTE_DISTANCE_BYTES
        )
        window_end = np.minimum(
            words.byte_bounds[text_ids + 1], starts + MAX_QUOTE_DISTANCE_BYTES
        )
        return is_opening & (prev_quote >= window_start) & (next_quote < window_end)
