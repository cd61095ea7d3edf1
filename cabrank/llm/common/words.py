"""Vectorized word tokenization and hashing for batches of texts, without creating a Python object per word."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cabrank.llm.common.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    segment_ids,
    concat_ranges,
)

_WHITESPACE = string.whitespace.encode()
_LETTERS_AND_DIGITS = (string.ascii_letters + string.digits).encode() + bytes(
    range(128, 256)
)
# Unicode ranges for Latin-1 symbols, general punctuation and CJK punctuation.
_UNICODE_PUNCTUATION = r"[\x{80}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{303f}]"
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_byte_classes(*groups: bytes) -> bytes:
    """Build a lookup table from each byte to its one-based group number. Other bytes map to 0 and act as delimiters."""
    class_ids = {
        byte: class_id for class_id, group in enumerate(groups, 1) for byte in group
    }
    return bytes(class_ids.get(byte, 0) for byte in range(256))


# Tokenization modes. All non-ASCII characters are treated as letters.
NON_WHITESPACE = _build_byte_classes(
    bytes(byte for byte in range(256) if byte not in _WHITESPACE)
)
ALPHANUMERIC = _build_byte_classes(_LETTERS_AND_DIGITS)
WITH_PUNCTUATION = _build_byte_classes(
    _LETTERS_AND_DIGITS, string.punctuation.encode(), b"\n"
)


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of `texts` and the byte offsets of each text. Texts must not be null."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def folded(texts: pa.Array) -> pa.Array:
    """Case-fold texts and replace Unicode punctuation with spaces for word-level comparison."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "
    )
    return pc.replace_substring(normalized, "ß", "ss")


class Words:
    """The words in a batch of texts, flattened into one sequence. A word is a maximal run of bytes of the same class.

    Word i is `data[starts[i]:ends[i]]`, and text t spans the words from `bounds[t]` to `bounds[t + 1]` (exclusive).
    """

    def __init__(self, texts: pa.Array, byte_classes: bytes):
        self.data, self.byte_bounds = to_utf8_buffer(texts)
        self._classes = np.frombuffer(self.data.translate(byte_classes), np.uint8)
        is_boundary = np.empty(len(self.data) + 1, bool)
        np.not_equal(self._classes[1:], self._classes[:-1], out=is_boundary[1:-1])
        is_boundary[self.byte_bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(self._classes[boundaries[:-1]] != 0)
        self.starts = boundaries[word_runs]
        self.ends = boundaries[word_runs + 1]
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return segment_ids(self.counts)

    def strings(self) -> pa.Array:
        word_bytes = np.frombuffer(self.data, np.uint8)[self._classes != 0]
        offsets = lengths_to_offsets(self.ends - self.starts)
        return pa.LargeStringArray.from_buffers(
            len(self), pa.py_buffer(offsets), pa.py_buffer(word_bytes)
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word, computed in 8-byte chunks."""
        chunks = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = mix64(
            (chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_GAMMA
        )

        long_words = np.flatnonzero(lengths > 8)
        num_extra_chunks = (lengths[long_words] - 1) // 8
        chunk_starts = concat_ranges(
            self.starts[long_words] + 8, num_extra_chunks, step=8
        )
        bytes_left = np.repeat(self.ends[long_words], num_extra_chunks) - chunk_starts
        chunk_hashes = mix64(
            mix64(chunks[chunk_starts] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)])
            + bytes_left.view(np.uint64)
        )
        hashes[long_words] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(num_extra_chunks)[:-1]
        )
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        return shingles(self.hashes, self.counts, width)


def shingles(
    hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every shingle of `width` words in each text. Return the hashes and the shingle count per text.

    A text shorter than `width` has a single shingle containing all its words. A text with no words has none.
    """
    offsets = lengths_to_offsets(word_counts + width)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], word_counts)] = hashes
    rolling_hashes = padded[:-width].copy()
    for shift in range(1, width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[shift : shift - width]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return (
        mix64(rolling_hashes[concat_ranges(offsets[:-1], shingle_counts)]),
        shingle_counts,
    )
