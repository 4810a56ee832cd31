"""Word splitting and hashing. Words are runs of characters delimited by ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from platecount.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    byte_lengths,
    concat_ranges,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Any run of whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"(?:[\x09-\x0D]|\x20[\x20\x09-\x0D])[\x20\x09-\x0D]*"

# The odd-valued constants of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Masks for the first 0 to 8 bytes of a little-endian integer.
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def normalize_whitespace(text: Column) -> Column:
    """Collapse whitespace to single spaces and trim. Null becomes an empty string."""
    return F.trim(
        F.regexp_replace(
            F.coalesce(text, F.lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "
        )
    )


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words of a batch of texts: ragged ``codes`` into a ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split texts into words and dictionary-encode them. Null texts have no words."""
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        counts = pc.list_value_length(word_lists).fill_null(0).to_numpy()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(counts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def spellings(self) -> np.ndarray:
        """Return the vocabulary as ``bytes`` objects."""
        return self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word in the vocabulary."""
        hashes = map(xxhash.xxh3_64_intdigest, self.spellings())
        return np.fromiter(hashes, np.uint64, len(self.vocabulary))

    def run_hashes(self, length: int) -> np.ndarray:
        """Hash the n-gram of ``length`` words starting at each word, truncated at a text's end."""
        hashes = self.vocabulary_hashes()[self.codes]
        ngram_hashes = hashes.copy()
        last_word_indices = self.bounds[1:][self.counts > 0] - 1
        for _ in range(length - 1):
            hashes = np.roll(hashes, -1)
            hashes[last_word_indices] = 0
            ngram_hashes = ngram_hashes * _GOLDEN_GAMMA + hashes
        return mix64(ngram_hashes)

    def run_starts(self, length: int) -> np.ndarray:
        """Return the indices in ``codes`` at which a full n-gram of ``length`` words starts."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))


def hash_words(texts: pa.Array) -> RaggedArray:
    """Return a signed 64-bit hash of each word as a ragged array. Null texts have no words.

    This is much faster than :class:`EncodedWords` when the word strings aren't needed: words of up
    to 16 bytes are read in place as one or two integers, and only longer words are copied.
    """
    joined = b" ".join(
        [b"", *texts.fill_null("").cast(pa.binary()).to_pylist(), b" " * 8]
    )
    data = np.frombuffer(joined, np.uint8)
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    starts, ends = (
        (np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1).reshape(-1, 2).T
    )
    lengths = ends - starts
    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))

    prefixes = uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    hashes = mix64(prefixes) + lengths.astype(np.uint64)
    over_8_bytes = np.flatnonzero(lengths > 8)
    hashes[over_8_bytes] = (
        mix64(hashes[over_8_bytes]) + uint64_view[ends[over_8_bytes] - 8]
    )
    over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
    long_words = (
        joined[start:end]
        for start, end in zip(starts[over_16_bytes], ends[over_16_bytes])
    )
    hashes[over_16_bytes] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, long_words), np.uint64
    )
    return hashes.view(np.int64), np.searchsorted(
        starts, lengths_to_offsets(byte_lengths(texts) + 1)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values, so each output bit depends on all inputs."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))
