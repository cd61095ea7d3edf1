"""SimHash fingerprints of word windows, and an index for exact Hamming radius search."""

from collections.abc import Mapping

import numpy as np

from cabrank.llm.common.arrays import lengths_to_offsets, concat_ranges

# Each of a window's per-bit counts must fit in one byte.
MAX_WINDOW_WORDS = 255
WORDS_PER_STEP = 1 << 13
CANDIDATES_PER_STEP = 1 << 22
NUM_BLOCKS = 4

_BLOCK_VALUES = np.arange(1 << 16, dtype=np.uint16)


def simhash_windows(
    hashes: np.ndarray, mask: np.ndarray, starts: Mapping[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Compute window fingerprints for each width. `starts` maps each width to its sorted window start positions.

    A bit is set if it is set in a majority of the window's word hashes, counting only words where `mask` is true. The
    64 counts are differences of prefix sums that pack eight one-byte counters per integer; the carries cancel out.
    """
    fingerprints = {
        width: np.empty(len(positions), np.uint64)
        for width, positions in starts.items()
    }
    for offset in range(0, len(hashes), WORDS_PER_STEP):
        chunk = slice(offset, offset + WORDS_PER_STEP + MAX_WINDOW_WORDS)
        bits = (
            np.unpackbits((hashes[chunk] * mask[chunk]).view(np.uint8))
            .view(np.uint64)
            .reshape(-1, 8)
        )
        bit_cumsum = np.zeros((len(bits) + 1, 8), np.uint64)
        np.cumsum(bits, axis=0, out=bit_cumsum[1:])
        mask_cumsum = lengths_to_offsets(mask[chunk])
        for width, positions in starts.items():
            chunk_windows = slice(
                *np.searchsorted(positions, [offset, offset + WORDS_PER_STEP])
            )
            local_starts = positions[chunk_windows] - offset
            counts = (
                bit_cumsum.take(local_starts + width, axis=0)
                - bit_cumsum.take(local_starts, axis=0)
            ).view(np.uint8)
            thresholds = (
                (mask_cumsum[local_starts + width] - mask_cumsum[local_starts]) // 2
            ).astype(np.uint8)
            fingerprints[width][chunk_windows] = np.packbits(
                counts > thresholds[:, None]
            ).view(np.uint64)
    return fingerprints


class HammingIndex:
    """Multi-index hashing (Norouzi et al., 2012) over four 16-bit blocks.

    Block b may differ in r_b bits, where the r_b + 1 sum to `radius` + 1. Fingerprints that exceed this limit in
    every block differ in more than `radius` bits, so probing each block gives no false negatives.
    Bit-flipped variants of each block are precomputed at build time, so a search needs only one lookup per block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        self._tables = []
        for block in range(min(NUM_BLOCKS, radius + 1)):
            flip_masks = _BLOCK_VALUES[
                np.bitwise_count(_BLOCK_VALUES) <= (radius - block) // NUM_BLOCKS
            ]
            keys = (_block(fingerprints, block)[:, None] ^ flip_masks).ravel()
            counts = np.bincount(keys, minlength=len(_BLOCK_VALUES)).astype(np.int32)
            entries = (keys.argsort(kind="stable") // len(flip_masks)).astype(np.int32)
            self._tables.append(
                (counts > 0, counts, lengths_to_offsets(counts), entries)
            )
        self._queries_per_step = 1 + CANDIDATES_PER_STEP // max(
            1, *(int(table[1].max()) for table in self._tables)
        )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of all pairs within the radius. May contain duplicate pairs."""
        matches = [np.zeros((2, 0), np.int64)]
        for start in range(0, len(queries), self._queries_per_step):
            chunk = queries[start : start + self._queries_per_step]
            for block, (is_occupied, counts, offsets, entries) in enumerate(
                self._tables
            ):
                keys = _block(chunk, block)
                hits = np.flatnonzero(is_occupied.take(keys))
                keys = keys[hits]
                query_idx = np.repeat(hits, counts[keys])
                entry_idx = entries[concat_ranges(offsets[keys], counts[keys])]
                in_radius = np.flatnonzero(
                    np.bitwise_count(
                        chunk[query_idx] ^ self.fingerprints.take(entry_idx)
                    )
                    <= self.radius
                )
                matches.append(
                    np.stack([start + query_idx[in_radius], entry_idx[in_radius]])
                )
        return tuple(np.concatenate(matches, axis=1))


def _block(fingerprints: np.ndarray, block: int) -> np.ndarray:
    return fingerprints.view(np.uint16)[block::NUM_BLOCKS]
