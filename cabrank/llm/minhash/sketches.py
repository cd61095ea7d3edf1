"""Shingle sets and the compact sketches used to find candidate pairs before exact verification."""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cabrank.llm.common.arrays import GOLDEN_GAMMA, mix64
from cabrank.llm.common.batches import Columns
from cabrank.llm.common.words import NON_WHITESPACE, Words

SKETCH_SCHEMA = "size bigint, digest binary, buckets array<bigint>, parity binary"
PARITY_BITS_PER_SHINGLE = 4

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class Likeness:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Texts are ASCII-lowercased and split on ASCII whitespace. Two texts match if the Jaccard similarity of their
    `shingle_words`-word shingle sets is at least `percent`. Sets with similarity s share no bucket with a probability
    of about (1 - s^rows)^bands, which is five in a million at s = 0.8 with the defaults.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    rows: int = 6

    def allows(
        self, total_size: np.ndarray | int, difference_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether two sets meet the threshold, given their summed sizes and symmetric difference size."""
        return 100 * (total_size - difference_size) >= self.percent * (
            total_size + difference_size
        )


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    hashes, counts = Words(pc.ascii_lower(texts), NON_WHITESPACE).shingles(width)
    shingle_sets = []
    for shingles in np.split(hashes, np.cumsum(counts))[:-1]:
        shingles.sort()
        is_first = np.ones(len(shingles), bool)
        np.not_equal(shingles[1:], shingles[:-1], out=is_first[1:])
        shingle_sets.append(shingles[is_first])
    return shingle_sets


@cache
def _build_probe_tables(bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the densification probe order and its inverse.

    `probe_order[i, t]` is the bin that bin i probes at step t, starting with itself. `probe_rank[j, i]` is the step
    at which bin i probes bin j.
    """
    sort_keys = mix64(
        np.arange(1, bins * bins + 1, dtype=np.uint64) * GOLDEN_GAMMA
    ).reshape(bins, bins)
    np.fill_diagonal(sort_keys, 0)
    probe_order = sort_keys.argsort(axis=1)
    return probe_order, np.ascontiguousarray(
        probe_order.argsort(axis=1).T, np.min_scalar_type(bins)
    )


def compute_signature(shingles: np.ndarray, bins: int) -> np.ndarray:
    """Compute the one-permutation MinHash of a non-empty set, with optimal densification (Shrivastava, 2017).

    Each shingle hash is assigned to one bin, and each bin keeps its minimum. An empty bin probes the others in its
    own pseudorandom order, which is the same for all sets, and copies the value of the first non-empty one.
    """
    min_hashes = np.full(bins, _EMPTY_BIN, np.uint64)
    bin_indices = ((shingles >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
    np.minimum.at(min_hashes, bin_indices.view(np.int64), shingles)
    probe_order, probe_rank = _build_probe_tables(bins)
    return min_hashes[
        probe_order[np.arange(bins), probe_rank[min_hashes != _EMPTY_BIN].min(axis=0)]
    ]


def parity_bitmap_length(size: int) -> int:
    """Return the parity bitmap length in bytes for a set of `size` shingles. It is always a power of two."""
    return max(8, (1 << (PARITY_BITS_PER_SHINGLE * size - 1).bit_length()) // 8)


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap in which each shingle flips one bit.

    The Hamming distance between two bitmaps is a lower bound, usually a tight one, on the size of the sets' symmetric
    difference. It prunes nearly all non-matching pairs with no false negatives (Sandes et al., 2020).
    """
    num_bits = 8 * parity_bitmap_length(len(shingles))
    flip_counts = np.bincount(
        shingles.view(np.int64) & (num_bits - 1), minlength=num_bits
    )
    return np.packbits(flip_counts.astype(np.uint8) & 1).tobytes()


def fold_parity(bitmap: bytes, num_bytes: int) -> np.ndarray:
    """XOR-fold a bitmap into the one the same set would have at `num_bytes` bytes, returned as 64-bit words."""
    return np.bitwise_xor.reduce(
        np.frombuffer(bitmap, np.uint64).reshape(-1, num_bytes // 8)
    )


def sketch(texts: pa.Array, likeness: Likeness) -> Columns:
    """Compute the `SKETCH_SCHEMA` columns. Identical shingle sets share a digest, and empty sets get no buckets."""
    sets = compute_shingle_sets(texts, likeness.shingle_words)
    sizes = np.array([len(shingles) for shingles in sets], np.int64)
    bins = likeness.bands * likeness.rows
    signatures = np.array(
        [compute_signature(shingles, bins) for shingles in sets if len(shingles)],
        np.uint64,
    )
    salted = mix64(
        signatures.reshape(-1, bins) + np.arange(bins, dtype=np.uint64) * GOLDEN_GAMMA
    )
    band_hashes = salted.reshape(-1, likeness.rows).sum(axis=1).view(np.int64)
    buckets = pa.ListArray.from_arrays(
        np.cumsum([0, *likeness.bands * (sizes > 0)]), band_hashes
    )
    return (
        sizes,
        [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        buckets,
        list(map(parity_bitmap, sets)),
    )
