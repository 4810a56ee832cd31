"""Adaptive softmax (Grave et al., 2017) for predicting a token within its class.

Each class has a head softmax with one output per frequent token and one per band of rarer tokens.
A tail softmax then predicts the token within its band. Every token therefore gets a normalised
probability from the hidden state while evaluating at most a few hundred outputs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from platecount.llm.arrays import lengths_to_offsets

_NUM_FREQUENT_TOKENS = 48
_TOKENS_PER_BAND = 256

# Logits are clipped to this magnitude, which is cheaper than subtracting each short row's maximum.
_MAX_LOGIT = 30


class OutputLayout(NamedTuple):
    """The layout of the output layer.

    ``paths`` holds each token's output index in its head and tail softmax, or -1 for none. The
    outputs of softmax ``n`` start at offset ``bounds[n]`` and are weighted by their ``prior``.
    Unseen tokens of a class share one output, and ``log_shares`` is the log of each token's share
    of its output's probability.
    """

    paths: np.ndarray
    bounds: np.ndarray
    prior: np.ndarray
    log_shares: np.ndarray

    @classmethod
    def by_frequency(cls, classes: np.ndarray, counts: np.ndarray) -> OutputLayout:
        """Build the layout by ranking the tokens of each class by their ``counts``."""
        paths = np.full((len(classes), 2), -1, np.int32)
        log_shares = np.zeros(len(classes))
        smoothed_counts = counts + 0.1
        ranked_tokens = np.argsort(-counts, kind="stable")
        prior, bounds = [], [0]

        def add_softmax(level: int, token_groups: list[np.ndarray]) -> None:
            for tokens in token_groups:
                paths[tokens, level] = len(prior)
                prior.append(smoothed_counts[tokens].sum())
            bounds.append(len(prior))

        for class_id in np.unique(classes):
            class_tokens = ranked_tokens[classes[ranked_tokens] == class_id]
            seen, unseen = np.split(
                class_tokens, [np.count_nonzero(counts[class_tokens])]
            )
            frequent, *bands = np.split(
                seen, range(_NUM_FREQUENT_TOKENS, len(seen), _TOKENS_PER_BAND)
            )
            add_softmax(0, [*frequent[:, None], *filter(len, [*bands, unseen])])
            for band in bands:
                add_softmax(1, [*band[:, None]])
            log_shares[unseen] = -np.log(max(len(unseen), 1))
        return cls(paths, np.array(bounds), np.array(prior, np.float32), log_shares)


class HierarchicalSoftmaxPass:
    """A forward pass that predicts ``tokens`` from the rows of ``hidden``, masked by ``scored``."""

    def __init__(
        self,
        outputs: OutputLayout,
        weights: np.ndarray,
        hidden: np.ndarray,
        tokens: np.ndarray,
        scored: np.ndarray,
    ):
        self._outputs = outputs
        self._weights = weights
        self._tokens = tokens
        self._scored = scored

        # Sort by output index so that each softmax needs only one matrix multiplication.
        paths = outputs.paths.take(tokens, axis=0)
        paths[~scored] = -1
        steps = np.flatnonzero(paths >= 0)
        self._steps = steps = steps.take(paths.take(steps).argsort())
        self._chosen = targets = paths.take(steps)
        self._states = hidden.take(steps >> 1, axis=0)

        # Store all logits in one flat buffer so that operations common to every softmax run once.
        starts = np.searchsorted(targets, outputs.bounds)
        sizes = np.diff(outputs.bounds)
        n_rows = np.diff(starts)
        row_offsets = lengths_to_offsets(sizes.repeat(n_rows))
        self._places = row_offsets[:-1] + targets - outputs.bounds[:-1].repeat(n_rows)
        self._odds = np.empty(row_offsets[-1], hidden.dtype)
        self._totals = np.empty(len(steps), hidden.dtype)
        self._softmaxes = []
        for output_slice, rows, buffer_slice in zip(
            *map(_offsets_to_slices, (outputs.bounds, starts, row_offsets[starts]))
        ):
            if rows.start < rows.stop:
                odds = self._odds[buffer_slice].reshape(rows.stop - rows.start, -1)
                np.matmul(self._states[rows], weights[output_slice].T, out=odds)
                self._softmaxes.append((output_slice, rows, odds))
        exponentiate(self._odds)
        for output_slice, rows, odds in self._softmaxes:
            odds.dot(outputs.prior[output_slice], out=self._totals[rows])

    def log_probabilities(self) -> np.ndarray:
        """Return each token's log-probability within its class, or 0 if it is not scored."""
        outputs, tokens = self._outputs, self._tokens
        probs = (self._odds.take(self._places) / self._totals).astype(np.float64)
        probs *= outputs.prior.take(self._chosen)
        log_probs = np.bincount(self._steps >> 1, np.log(probs), len(tokens))
        return log_probs + outputs.log_shares.take(tokens) * self._scored

    def gradient(self, d_weights: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed negative log-likelihood with respect to ``hidden``.

        The gradient with respect to the weights overwrites ``d_weights``. The computation reuses
        the forward buffer in place, so the pass cannot be used afterwards.
        """
        for output_slice, rows, d_logits in self._softmaxes:
            d_logits *= self._outputs.prior[output_slice]
            d_logits /= self._totals[rows, None]
        self._odds[self._places] -= 1
        del self._odds
        n_steps, hidden_size = self._states.shape
        d_states = np.empty((n_steps + 1, hidden_size), d_weights.dtype)
        d_weights.fill(0)
        for output_slice, rows, d_logits in self._softmaxes:
            np.matmul(d_logits.T, self._states[rows], out=d_weights[output_slice])
            np.matmul(d_logits, self._weights[output_slice], out=d_states[rows])

        # Skipped steps index the zero padding row at the end.
        d_states[-1] = 0
        rows = np.full(2 * len(self._tokens), n_steps)
        rows[self._steps] = np.arange(n_steps)
        head_rows, tail_rows = rows.reshape(-1, 2).T
        d_hidden = d_states.take(head_rows, axis=0)
        rare_indices = np.flatnonzero(tail_rows < n_steps)
        d_hidden[rare_indices] = d_hidden.take(rare_indices, axis=0) + d_states.take(
            tail_rows[rare_indices], axis=0
        )
        return d_hidden


def _offsets_to_slices(bounds: np.ndarray) -> Iterator[slice]:
    return map(slice, bounds[:-1].tolist(), bounds[1:].tolist())


def exponentiate(logits: np.ndarray) -> np.ndarray:
    """Clip and exponentiate ``logits`` in place to get the softmax numerators."""
    return np.exp(logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)
