"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001).

The score of a label sequence is the sum of the feature weights of the items labelled 1, plus a
transition weight for each adjacent pair. There are two transition matrices, and a flag on the second
item of the pair selects which one applies.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from platecount.llm.arrays import offsets_to_row_indices


class LabelledSequences(NamedTuple):
    """Training data as ragged arrays: feature indices per item, and items per sequence."""

    features: np.ndarray
    feature_bounds: np.ndarray
    flags: np.ndarray
    labels: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class CrfModel:
    """CRF parameters: weights by feature name, and ``transitions[flag][previous label][label]``."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def knows(self, feature: str) -> bool:
        """Return whether the model has a weight for ``feature``."""
        return feature in self.weights

    def score(self, features: Iterable[str]) -> float:
        """Return an item's unary score for label 1. Unknown features contribute 0."""
        return sum(self.weights.get(feature, 0.0) for feature in features)

    def viterbi(self, scores: Sequence[float], flags: Sequence[bool]) -> list[bool]:
        """Decode the highest-scoring labels for one sequence, breaking ties in favour of label 0."""
        if not scores:
            return []
        best_0, best_1, backpointers = 0.0, scores[0], []
        for score, flag in zip(scores[1:], flags[1:]):
            (trans_00, trans_01), (trans_10, trans_11) = self.transitions[flag]
            paths_0 = (best_0 + trans_00, best_1 + trans_10)
            paths_1 = (best_0 + trans_01, best_1 + trans_11)
            backpointers.append((paths_0[1] > paths_0[0], paths_1[1] > paths_1[0]))
            best_0 = max(paths_0)
            best_1 = max(paths_1) + score
        labels = [best_1 > best_0]
        for prev_if_0, prev_if_1 in reversed(backpointers):
            labels.append(prev_if_1 if labels[-1] else prev_if_0)
        return labels[::-1]


def fit_crf(
    sequences: LabelledSequences,
    feature_names: Sequence[str],
    penalty: float = 0.1,
    steps: int = 120,
) -> CrfModel:
    """Maximise the log-likelihood with an L2 ``penalty``, using ``steps`` Adam updates with linear decay."""
    params = np.zeros(len(feature_names) + 8)
    weights = params[:-8]
    transitions = params[-8:].reshape(2, 2, 2)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, steps + 1):
        gradient = (
            likelihood_gradient(sequences, weights, transitions) - penalty * params
        )
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        learning_rate = 0.3 * (1 - step / (steps + 1))
        params += (
            learning_rate
            * first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-8)
        )
    return CrfModel(dict(zip(feature_names, weights.tolist())), transitions.tolist())


def likelihood_gradient(
    sequences: LabelledSequences, weights: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood gradient for the weights, followed by that for the transitions.

    The gradient is observed minus expected counts. Expected counts come from the forward-backward
    algorithm, vectorised across all sequences.
    """
    n_items = len(sequences.labels)
    item_indices = offsets_to_row_indices(sequences.feature_bounds)
    unary = np.zeros((n_items, 2))
    unary[:, 1] = np.bincount(item_indices, weights[sequences.features], n_items)
    log_potentials = transitions[sequences.flags] + unary[:, None, :]

    starts = sequences.bounds[:-1]
    lengths = np.diff(sequences.bounds)
    items_by_position = [
        starts[lengths > position] + position
        for position in range(1, lengths.max(initial=0))
    ]
    forward = unary.copy()
    backward = np.zeros_like(unary)
    for items in items_by_position:
        path_scores = forward[items - 1, :, None] + log_potentials[items]
        forward[items] = np.logaddexp(path_scores[:, 0], path_scores[:, 1])
    for items in reversed(items_by_position):
        path_scores = log_potentials[items] + backward[items, None, :]
        backward[items - 1] = np.logaddexp(path_scores[:, :, 0], path_scores[:, :, 1])

    marginal_scores = forward + backward
    log_z = np.logaddexp(marginal_scores[:, 0], marginal_scores[:, 1])
    residuals = sequences.labels - np.exp(marginal_scores[:, 1] - log_z)
    pair_ends = np.concatenate([np.empty(0, np.int64), *items_by_position])
    path_scores = (
        forward[pair_ends - 1, :, None]
        + log_potentials[pair_ends]
        + backward[pair_ends, None, :]
    )
    pair_residuals = -np.exp(path_scores - log_z[pair_ends, None, None])
    pair_residuals[
        np.arange(len(pair_ends)),
        sequences.labels[pair_ends - 1],
        sequences.labels[pair_ends],
    ] += 1
    transition_grads = [
        pair_residuals[sequences.flags[pair_ends] == flag].sum(axis=0).ravel()
        for flag in (0, 1)
    ]
    return np.concatenate(
        [
            np.bincount(sequences.features, residuals[item_indices], len(weights)),
            *transition_grads,
        ]
    )
