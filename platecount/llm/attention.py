"""A single causal self-attention block in NumPy, with backpropagation and an Adam optimizer.

The network reads windows of ``overlap + stride`` tokens. The first ``overlap`` are context only,
and each remaining position predicts the next token from the tokens up to and including itself. It
has one attention head with a learned relative position bias, followed by a ReLU layer. The output
layer is a hierarchical softmax: first over token classes, starting from a given prior for each
position, and then over the tokens within the class.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from platecount.llm.token_softmax import (
    OutputLayout,
    HierarchicalSoftmaxPass,
    exponentiate,
)

# Weights updated per block, so that they stay in the CPU cache across all passes of an Adam step.
_ADAM_BLOCK_SIZE = 1 << 14


@dataclass(frozen=True)
class ModelConfig:
    """Network dimensions. ``outputs`` is set during fitting from the observed tokens."""

    stride: int = 16
    overlap: int = 8
    embeddings: int = 4096
    width: int = 16
    hidden: int = 32
    classes: int = 16
    outputs: int = 0


class AttentionWeights(NamedTuple):
    """Model weights. With one head, query and key only occur as a product, so they are fused."""

    embedding: np.ndarray
    query_key: np.ndarray
    distance: np.ndarray
    value: np.ndarray
    residual: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    token_output: np.ndarray

    @classmethod
    def initial(cls, config: ModelConfig) -> AttentionWeights:
        """Initialize random weights with zeroed output layers, so the model predicts the prior."""
        rng = np.random.default_rng(0)

        def random_normal(n_rows: int, n_cols: int, std: float) -> np.ndarray:
            return rng.normal(0, std, (n_rows, n_cols)).astype(np.float32)

        return cls(
            embedding=random_normal(config.embeddings, config.width, 0.5),
            query_key=random_normal(config.width, config.width, 1 / config.width),
            distance=-np.log1p(
                np.arange(config.overlap + config.stride, dtype=np.float32)
            ),
            value=random_normal(config.width, config.hidden, config.width**-0.5),
            residual=random_normal(config.width, config.hidden, config.width**-0.5),
            bias=np.zeros(config.hidden, np.float32),
            output=np.zeros((config.hidden, config.classes), np.float32),
            token_output=np.zeros((config.outputs, config.hidden), np.float32),
        )

    def flat(self) -> np.ndarray:
        """Flatten all weights into one vector."""
        return np.concatenate([param.ravel() for param in self])

    def with_values(self, flat: np.ndarray) -> AttentionWeights:
        """Return weights of the same shapes as views into the vector ``flat``."""
        chunks = np.split(flat, np.cumsum([param.size for param in self])[:-1])
        return AttentionWeights(
            *(chunk.reshape(param.shape) for chunk, param in zip(chunks, self))
        )


class WindowBatch(NamedTuple):
    """Windows of embedding indices, with each prediction's prior, target class and loss mask.

    Without the target ``tokens`` and their ``outputs`` layout, only classes are predicted.
    """

    inputs: np.ndarray
    prior: np.ndarray
    targets: np.ndarray
    scored: np.ndarray
    tokens: np.ndarray | None = None
    outputs: OutputLayout | None = None


class ForwardPass:
    """The forward pass over one batch.

    Activations are stacks of small per-window matrices with one column per prediction. BLAS
    multiplies these without copying, whereas it would first copy a single long matrix or a
    transposed right operand.
    """

    def __init__(self, weights: AttentionWeights, batch: WindowBatch):
        self._weights, self._batch = weights, batch
        n_windows, window_size = batch.inputs.shape
        stride = len(batch.targets) // n_windows
        width = len(weights.query_key)
        self._gaps = (
            np.arange(window_size - stride, window_size)
            - np.arange(window_size)[:, None]
        )
        self._tokens = embeddings = weights.embedding.take(batch.inputs, axis=0)

        # The ReLU layer's inputs are the attention context, the token embedding and a 1 for the bias.
        layer_weights = np.concatenate(
            [weights.value, weights.residual, weights.bias[None]]
        )
        self._features = np.empty(
            (n_windows, len(layer_weights), stride), embeddings.dtype
        )
        context = self._features[:, :width]
        self._own = self._features[:, width:-1]
        self._own[:], self._features[:, -1] = embeddings[:, -stride:].mT, 1

        self._queries = weights.query_key.T @ self._own
        self._attention = exponentiate(embeddings @ self._queries)
        self._attention *= np.exp(weights.distance[self._gaps]) * (
            self._gaps >= 0
        )  # causal mask
        self._scale = (
            1 / (np.ones(window_size, embeddings.dtype) @ self._attention)[:, None]
        )
        np.multiply(embeddings.mT @ self._attention, self._scale, out=context)

        hidden = layer_weights.T @ self._features
        self._hidden = np.maximum(hidden, np.zeros_like(hidden[0]), out=hidden)
        self._odds = exponentiate(hidden.mT @ weights.output).reshape(batch.prior.shape)
        self._mass = self._odds * batch.prior
        self._total = self._mass @ np.ones_like(batch.prior[0])

        self._states = hidden.mT.reshape(len(batch.targets), -1)
        self._choice = None
        if batch.tokens is not None:
            self._choice = HierarchicalSoftmaxPass(
                batch.outputs,
                weights.token_output,
                self._states,
                batch.tokens,
                batch.scored,
            )

    def log_probabilities(self) -> np.ndarray:
        """Return the log-probability of each target token, 0 at unscored positions."""
        batch = self._batch
        class_log_probs = (
            self.gains() + np.log(batch.prior.take(self._true_places())) * batch.scored
        )
        return class_log_probs + self._choice.log_probabilities()

    def gains(self) -> np.ndarray:
        """Return each target class's log-probability minus its log-prior, 0 at unscored positions."""
        return (
            np.log(self._odds.take(self._true_places()) / self._total)
            * self._batch.scored
        )

    def gradient(self, out: AttentionWeights | None = None) -> AttentionWeights:
        """Compute the gradient of the summed negative log-likelihood, overwriting ``out`` if given.

        Can only be called once per forward pass, because it modifies the activations in place.
        """
        weights = self._weights
        batch = self._batch
        attention = self._attention
        if out is None:
            out = AttentionWeights(*map(np.empty_like, weights))
        d_logits = self._mass
        del self._mass
        d_logits /= self._total[:, None]
        d_logits.reshape(-1)[self._true_places()] -= 1
        d_logits[~batch.scored] = 0
        np.matmul(self._states.T, d_logits, out=out.output)
        n_windows, width, stride = self._own.shape
        d_hidden = weights.output @ d_logits.reshape(n_windows, stride, -1).mT.copy()
        if self._choice is None:
            out.token_output.fill(0)
        else:
            d_hidden += (
                self._choice.gradient(out.token_output)
                .reshape(n_windows, stride, -1)
                .mT
            )
        d_hidden *= self._hidden > 0
        d_layer = _sum_outer_products(self._features, d_hidden)
        out.value[:], out.residual[:], out.bias[:] = (
            d_layer[:width],
            d_layer[width:-1],
            d_layer[-1],
        )

        attention *= self._scale
        d_context = weights.value @ d_hidden
        d_scores = self._tokens @ d_context
        d_scores -= np.einsum("wtp,wtp->wp", d_scores, attention)[:, None]
        d_scores *= attention
        out.distance.fill(0)
        np.add.at(out.distance, self._gaps.ravel(), d_scores.sum(axis=0).ravel())
        d_queries = self._tokens.mT @ d_scores
        out.query_key[:] = _sum_outer_products(self._own, d_queries)

        d_tokens = attention @ d_context.mT
        d_tokens += d_scores @ self._queries.mT
        d_tokens[:, -stride:] += (
            weights.residual @ d_hidden + weights.query_key @ d_queries
        ).mT
        _scatter_sum(batch.inputs.ravel(), d_tokens.reshape(-1, width), out.embedding)
        return out

    def _true_places(self) -> np.ndarray:
        """Return the flat index into ``_odds`` of each prediction's target class."""
        return np.arange(0, self._odds.size, self._odds.shape[1]) + self._batch.targets


def optimize_with_adam(
    weights: AttentionWeights, batches: Iterable[WindowBatch], learning_rate: float
) -> AttentionWeights:
    """Take one Adam step (Kingma and Ba, 2015) for each batch."""
    params = weights.flat()
    state = [params, *np.zeros((3, len(params)), params.dtype)]
    current_weights, gradient = map(weights.with_values, state[:2])
    split_points = range(_ADAM_BLOCK_SIZE, len(params), _ADAM_BLOCK_SIZE)
    blocks = list(zip(*(np.split(vector, split_points) for vector in state)))
    for step, batch in enumerate(batches, 1):
        ForwardPass(current_weights, batch).gradient(gradient)
        for block in blocks:
            _adam_step(*block, learning_rate, step)
    return current_weights


def _adam_step(
    params: np.ndarray,
    gradient: np.ndarray,
    first_moment: np.ndarray,
    second_moment: np.ndarray,
    learning_rate: float,
    step: int,
) -> None:
    """Update the parameters and moment estimates in place, using ``gradient`` as scratch space."""
    update = gradient - first_moment
    update *= 0.1
    first_moment += update
    gradient *= gradient
    gradient -= second_moment
    gradient *= 0.01
    second_moment += gradient
    denominator = np.sqrt(
        np.divide(second_moment, 1 - 0.99**step, out=gradient), out=gradient
    )
    denominator += 1e-3
    np.multiply(first_moment, learning_rate / (1 - 0.9**step), out=update)
    update /= denominator
    params -= update


def _scatter_sum(row_indices: np.ndarray, vectors: np.ndarray, out: np.ndarray) -> None:
    """Set each row of ``out`` to the sum of the ``vectors`` that ``row_indices`` maps to it.

    ``np.add.at`` is much faster on a single column than on the rows of a matrix. Viewing the data
    as complex numbers processes two columns per call.
    """
    out.fill(0)
    if out.shape[1] % 2 == 0:
        complex_dtype = np.result_type(out, np.complex64)
        vectors = vectors.view(complex_dtype)
        out = out.view(complex_dtype)
    for sums, column in zip(out.T, vectors.T):
        np.add.at(sums, row_indices, column)


def _sum_outer_products(inputs: np.ndarray, output_grads: np.ndarray) -> np.ndarray:
    """Sum the outer products of matching columns over all predictions in all windows."""
    return _hstack_windows(inputs) @ _hstack_windows(output_grads).T


def _hstack_windows(stack: np.ndarray) -> np.ndarray:
    """Stack per-window matrices horizontally, copying each short row as one element for speed."""
    rows = stack.view(f"V{stack.shape[2] * stack.itemsize}")[..., 0]
    return rows.T.copy().view(stack.dtype)
