"""Tokenize a corpus with a per-word cache, so recently seen words are not encoded again."""

from array import array
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from tokenizers import AddedToken, Tokenizer

from cabrank.llm.common.arrays import lengths_to_offsets, concat_ranges
from cabrank.llm.common.words import Words

# Together these use 64 to 80 MB per Python worker.
MAX_CACHED_WORDS = 3 << 20
MAX_CACHED_TOKENS = 1 << 23
WORDS_PER_CALL = 128

_SEPARATOR = "\n"
_PROBE_TEXT = "It's  a probe,\tof 12 words:\nNothing more. (Or is it?) Ça va"


class EncodedBatch(NamedTuple):
    """Concatenated token ids for a batch of texts, with the token offsets of text boundaries and word ends."""

    ids: np.ndarray
    bounds: np.ndarray
    word_ends: np.ndarray


class TextEncoder:
    """Encoder for whitespace-sensitive tokenizers. Each text is encoded as a whole."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, words: Words) -> EncodedBatch:
        texts = [
            words.data[start:end].decode() for start, end in pairwise(words.byte_bounds)
        ]
        encodings = self._tokenizer.encode_batch(texts, add_special_tokens=False)
        token_counts = list(map(len, encodings))
        relative_starts = np.array(
            [start for encoding in encodings for start, _ in encoding.offsets], np.int64
        )
        token_starts = relative_starts + np.repeat(
            lengths_to_offsets(list(map(len, texts)))[:-1], token_counts
        )
        char_byte_offsets = np.flatnonzero(
            np.frombuffer(words.data, np.uint8) & 0xC0 != 0x80
        )
        word_ends = np.searchsorted(
            token_starts, np.searchsorted(char_byte_offsets, words.ends)
        )
        token_ids = np.array(
            [token for encoding in encodings for token in encoding.ids], np.uint32
        )
        return EncodedBatch(token_ids, lengths_to_offsets(token_counts), word_ends)


class WordEncoder:
    """Encoder for tokenizers that discard whitespace, with a direct-mapped cache from word hash to token ids."""

    def __init__(
        self,
        tokenizer: Tokenizer,
        cached_words: int = MAX_CACHED_WORDS,
        cached_tokens: int = MAX_CACHED_TOKENS,
    ):
        self._tokenizer = tokenizer
        self._tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._separator_id = self._tokenizer.token_to_id(_SEPARATOR)
        self._slots = np.zeros(
            cached_words,
            [("hash", np.uint64), ("start", np.int32), ("count", np.int32)],
        )
        self._pool = np.zeros(
            cached_tokens, np.min_scalar_type(tokenizer.get_vocab_size())
        )
        self._used = 0

    def encode(self, words: Words) -> EncodedBatch:
        slot_indices = (words.hashes % np.uint64(len(self._slots))).view(np.int64)
        entries = self._slots.take(slot_indices)
        cache_misses = np.flatnonzero(entries["hash"] != words.hashes)
        _, unique_indices, inverse_indices = np.unique(
            words.hashes[cache_misses], return_index=True, return_inverse=True
        )
        new_ids, new_counts = self._encode_anew(words, cache_misses[unique_indices])

        end = self._used + len(new_ids)
        pool = self._pool if end <= len(self._pool) else np.resize(self._pool, end)
        pool[self._used : end] = new_ids
        entries["hash"][cache_misses] = words.hashes[cache_misses]
        entries["start"][cache_misses] = (
            self._used + lengths_to_offsets(new_counts)[inverse_indices]
        )
        entries["count"][cache_misses] = new_counts[inverse_indices]
        if pool is self._pool:
            self._slots[slot_indices[cache_misses]], self._used = (
                entries[cache_misses],
                end,
            )
        else:
            self._slots[:], self._used = 0, 0
        word_offsets = lengths_to_offsets(entries["count"])
        token_ids = pool[concat_ranges(entries["start"], entries["count"])].astype(
            np.uint32
        )
        return EncodedBatch(token_ids, word_offsets[words.bounds], word_offsets[1:])

    def _encode_anew(
        self, words: Words, word_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode uncached words in batches to amortize call overhead. Words never contain the separator."""
        token_buffer = array("I")
        for offset in range(0, len(word_indices), WORDS_PER_CALL):
            batch_indices = word_indices[offset : offset + WORDS_PER_CALL]
            spans = zip(
                words.starts[batch_indices].tolist(),
                words.ends[batch_indices].tolist(),
                strict=True,
            )
            batch_text = "".join(
                [words.data[start:end].decode() + _SEPARATOR for start, end in spans]
            )
            token_buffer.extend(
                self._tokenizer.encode_batch_fast(
                    [batch_text], add_special_tokens=False
                )[0].ids
            )
        token_ids = np.asarray(token_buffer)
        is_separator = token_ids == self._separator_id
        return (
            token_ids[~is_separator],
            np.diff(np.flatnonzero(is_separator), prepend=-1) - 1,
        )


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> TextEncoder | WordEncoder:
    """Return the encoder shared by a Python worker's tasks. A probe text determines whether words can be cached."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    text_encoding, *word_encodings = tokenizer.encode_batch(
        [_PROBE_TEXT, *_PROBE_TEXT.split()], add_special_tokens=False
    )
    is_word_level = text_encoding.ids == [
        token for encoding in word_encodings for token in encoding.ids
    ]
    return WordEncoder(tokenizer) if is_word_level else TextEncoder(tokenizer)
