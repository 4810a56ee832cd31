"""Task-local steps of repeated substring detection: winnowing and seed extension.

Winnowing (Schleimer et al., 2003) selects the n-gram with the smallest hash in each window of words
as the window's anchor. The choice depends only on the window's words, so identical windows have the
same anchor, and adjacent windows usually share one. A seed is one occurrence of an anchor. Its
context span covers all the windows that selected it, and extension never needs to go beyond that.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd

from platecount.errors import JobRejectedError
from platecount.llm.arrays import run_offsets
from platecount.llm.words import EncodedWords


@dataclass(frozen=True)
class RepeatConfig:
    """Settings for repeated substring detection.

    ``min_words`` is the minimum repeat length. ``anchor_words`` affects only performance.
    """

    min_words: int = 13
    anchor_words: int = 6

    def __post_init__(self):
        if not 1 <= self.anchor_words <= self.min_words:
            raise JobRejectedError("an anchor must have from 1 to min_words words")

    @property
    def slack(self) -> int:
        """Number of words by which an anchor match must be extended to reach ``min_words``."""
        return self.min_words - self.anchor_words


class Seeds(NamedTuple):
    """Parallel arrays with one entry per seed.

    ``row`` is the text index and ``anchor`` the anchor hash. ``start`` and ``length`` locate the
    context span in ``EncodedWords.codes``, and ``lead`` is the anchor's word offset within it.
    """

    row: np.ndarray
    anchor: np.ndarray
    start: np.ndarray
    length: np.ndarray
    lead: np.ndarray

    def take(self, selector: np.ndarray) -> Seeds:
        """Return the seeds selected by a boolean mask or an index array."""
        return Seeds(*(field[selector] for field in self))


def winnow(words: EncodedWords, repeat: RepeatConfig) -> Seeds:
    """Select seeds by winnowing. Hash ties within a window go to the leftmost n-gram."""
    hashes = words.run_hashes(repeat.anchor_words)
    # Pack the window offset into the low bits of each hash, so the minimum also gives the argmin.
    offset_mask = np.uint64((1 << repeat.slack.bit_length()) - 1)
    masked_hashes = hashes & ~offset_mask
    window_min = masked_hashes.copy()
    for offset in range(1, repeat.slack + 1):
        np.minimum(
            window_min[:-offset],
            masked_hashes[offset:] | np.uint64(offset),
            out=window_min[:-offset],
        )

    window_starts = words.run_starts(repeat.min_words)
    window_anchors = window_starts + (window_min[window_starts] & offset_mask).astype(
        np.int64
    )
    run_bounds = run_offsets(window_anchors)
    start = window_starts[run_bounds[:-1]]
    anchor_pos = window_anchors[run_bounds[:-1]]
    row = np.searchsorted(words.bounds, start, "right") - 1
    length = np.diff(run_bounds) + repeat.min_words - 1
    return Seeds(
        row, hashes[anchor_pos].view(np.int64), start, length, anchor_pos - start
    )


def extend_seeds(
    contexts: EncodedWords,
    anchor_offsets: np.ndarray,
    doc_ids: np.ndarray,
    repeat: RepeatConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return how many words each seed's repeats extend left and right of its anchor (-1 if none).

    All seeds are extended together, one word at a time, by refining equivalence classes of seeds
    that still match, which avoids pairwise comparison. A seed is part of a repeat if a seed with a
    smaller ``doc_id`` matches it for ``slack`` more words, split in any way between left and right.
    The words themselves are compared, so anchor hash collisions cannot cause false matches.
    """
    start = contexts.bounds[:-1]
    end = contexts.bounds[1:]
    anchor_pos = start + anchor_offsets

    def refine_at_offset(classes: np.ndarray, offset: int) -> np.ndarray:
        return _refine_classes(
            classes, contexts.codes.take(anchor_pos + offset, mode="clip")
        )

    *_, anchor_classes = accumulate(
        range(repeat.anchor_words), refine_at_offset, initial=np.zeros_like(start)
    )
    classes_by_left = accumulate(
        range(-1, -repeat.slack - 1, -1), refine_at_offset, initial=anchor_classes
    )
    right_offsets = range(repeat.anchor_words, repeat.min_words)
    classes_by_right = list(
        accumulate(right_offsets, refine_at_offset, initial=anchor_classes)
    )

    left_extent, right_extent = np.full((2, len(start)), -1)
    for left, left_classes in enumerate(classes_by_left):
        right = repeat.slack - left
        in_bounds = np.flatnonzero(
            (left <= anchor_offsets) & (anchor_pos + repeat.anchor_words + right <= end)
        )
        classes = _refine_classes(
            left_classes[in_bounds], classes_by_right[right][in_bounds]
        )
        min_doc_ids = np.full(len(in_bounds), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, classes, doc_ids[in_bounds])
        repeated = in_bounds[doc_ids[in_bounds] > min_doc_ids[classes]]
        left_extent[repeated] = left
        right_extent[repeated] = np.maximum(right_extent[repeated], right)
    return left_extent, right_extent


def _refine_classes(classes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Assign a dense id to each distinct ``(class, value)`` pair. Both must be below 2**31."""
    return pd.factorize(classes << 32 | values)[0]
