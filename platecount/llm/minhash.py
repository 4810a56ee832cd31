"""Shingle sets, MinHash signatures, and the LSH bands and odd sketches derived from them.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit per MinHash value. Values shared by
two documents cancel in the XOR of their sketches, so its population count measures only their
differences. This makes it most precise at the high similarities that matter for deduplication.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from platecount.errors import JobRejectedError
from platecount.llm.arrays import lengths_to_offsets, concat_ranges
from platecount.llm.words import EncodedWords, mix64

NUM_PERMUTATIONS = 256
SKETCH_BITS = 1024

# Probability that a pair exactly at the threshold shares no band. Drops quickly above the threshold.
_MAX_FALSE_NEGATIVE_RATE = 1e-4

# Estimates up to this many standard errors below the threshold still get an exact check.
_STANDARD_ERRORS = 5.5

_MULTIPLIERS = (
    mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Minimum Jaccard similarity, in ``percent``, over shingles of ``shingle_words`` words."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 5 <= self.percent <= 100:
            raise JobRejectedError(
                "a shingle needs a word, and the percentage must be from 5 to 100"
            )

    @property
    def band_samples(self) -> int:
        """The largest band size that stays within the false negative limit at the threshold."""
        threshold = self.percent / 100
        return max(
            n
            for n in range(1, 33)
            if (1 - threshold**n) ** (NUM_PERMUTATIONS // n) <= _MAX_FALSE_NEGATIVE_RATE
        )

    @property
    def least_estimate(self) -> float:
        """The lowest plausible similarity estimate for a pair at the threshold."""
        threshold = self.percent / 100
        return threshold - _STANDARD_ERRORS * math.sqrt(
            threshold * (1 - threshold) / NUM_PERMUTATIONS
        )

    def holds(
        self, intersection_sizes: np.ndarray, size_sums: np.ndarray
    ) -> np.ndarray:
        """Check whether set pairs meet the threshold, given their intersection and summed sizes."""
        return 100 * intersection_sizes >= self.percent * (
            size_sums - intersection_sizes
        )


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text as a ragged array.

    ASCII letters are lowercased. A text with too few words yields one shingle, or none if it has
    no words.
    """
    words = EncodedWords.of(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - shingle_words + 1, np.minimum(words.counts, 1))
    hashes = words.run_hashes(shingle_words)[concat_ranges(words.bounds[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_distinct = hashes != np.roll(hashes, 1)
    is_distinct[offsets[:-1][counts > 0]] = True
    return hashes[is_distinct], lengths_to_offsets(is_distinct)[offsets]


def compute_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each set's MinHash signature, hashing each minimum with its permutation number."""
    non_empty = np.flatnonzero(np.diff(offsets))
    odd_hashes = shingles.astype(np.uint32) | 1
    starts = offsets[non_empty]
    min_hashes = np.zeros((NUM_PERMUTATIONS, len(offsets) - 1), np.uint64)
    for row, multiplier in zip(min_hashes, _MULTIPLIERS):
        row[non_empty] = np.minimum.reduceat(odd_hashes * multiplier, starts)
    return mix64(
        min_hashes.T
        + (np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64) << np.uint64(32))
    )


def compute_band_keys(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Return one 64-bit key per band of consecutive signature values."""
    truncated = signatures[:, : NUM_PERMUTATIONS - NUM_PERMUTATIONS % band_size]
    return (
        truncated.reshape(len(signatures), -1, band_size).sum(axis=2).astype(np.int64)
    )


def compute_odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Compress each signature into a parity bitmap of ``SKETCH_BITS // 8`` bytes."""
    bit_indices = (signatures % SKETCH_BITS).astype(np.int64) + SKETCH_BITS * np.arange(
        len(signatures)
    )[:, None]
    parity = (
        np.bincount(bit_indices.ravel(), minlength=SKETCH_BITS * len(signatures)) & 1
    )
    return np.packbits(parity.reshape(-1, SKETCH_BITS), axis=1)


def estimate_similarity(sketch: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
    """Estimate the Jaccard similarity between one set and several others from their odd sketches."""
    hamming_distance = np.bitwise_count(sketch ^ other_sketches).sum(axis=-1)
    parity_bias = np.maximum(1 - hamming_distance * (2 / SKETCH_BITS), 1 / SKETCH_BITS)
    return 1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * np.log(parity_bias)
