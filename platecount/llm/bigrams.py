"""Bigram probabilities with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998).

Symbols are integers below ``vocab_size``. A bigram's key is ``previous * vocab_size + symbol``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

DISCOUNT = 0.75


def encode_pair_keys(
    previous: np.ndarray, symbols: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Encode each bigram as a single integer key."""
    return previous.astype(np.int64) * vocab_size + symbols


def continuation_probs(keys: np.ndarray, vocab_size: int) -> np.ndarray:
    """Return the fraction of distinct bigrams that end in each symbol, smoothed to avoid zeros."""
    return continuation_probs_from_counts(
        np.bincount(np.unique(keys) % vocab_size, minlength=vocab_size)
    )


def continuation_probs_from_counts(n_contexts: np.ndarray) -> np.ndarray:
    """Compute :func:`continuation_probs` from each symbol's number of distinct predecessors."""
    smoothed_counts = n_contexts + 0.1
    return smoothed_counts / smoothed_counts.sum()


class BigramModel:
    """Estimate P(symbol | previous) from bigram counts, backing off to ``lower_order_probs``.

    If the rarer bigrams are stored elsewhere, pass statistics computed over all bigrams:
    ``context_totals`` is how often each symbol comes first in a bigram, and ``backoff_weights`` is
    the share of each context's probability mass left for ``lower_order_probs``.
    """

    def __init__(
        self,
        keys: np.ndarray,
        counts: np.ndarray,
        lower_order_probs: np.ndarray,
        context_totals: np.ndarray | None = None,
        backoff_weights: np.ndarray | None = None,
    ):
        self.size = len(lower_order_probs)
        previous = keys // self.size
        if context_totals is None:
            context_totals = np.bincount(previous, counts, self.size)
        self._keys = pd.Index(keys)
        self._lower = lower_order_probs
        self._kept = np.append((counts - DISCOUNT) / context_totals[previous], 0)
        if backoff_weights is None:
            backoff_weights = 1 - np.bincount(previous, self._kept[:-1], self.size)
        self._backoff = backoff_weights

    def probability(self, previous: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the probability of each symbol given its predecessor."""
        return self.look_up(previous, symbols)[0]

    def look_up(
        self, previous: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the probabilities and a mask of those that come from the backoff alone."""
        indices = self._keys.get_indexer(encode_pair_keys(previous, symbols, self.size))
        return (
            self._kept[indices] + self._backoff[previous] * self._lower[symbols],
            indices < 0,
        )
