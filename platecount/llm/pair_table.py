"""Language model statistics computed from corpus-wide bigram counts.

The number of bigrams grows with the corpus, so the full table stays in a DataFrame. Only per-token
aggregates and a bounded set of frequent bigrams are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platecount.llm.bigrams import DISCOUNT, BigramModel, continuation_probs_from_counts
from platecount.llm.counting import collect_most_frequent
from platecount.llm.execution import checkpoint_and_release_shuffles


class BigramTable:
    """Materialized ``(key, count)`` bigram rows with Kneser-Ney smoothing.

    ``size`` is the vocabulary size.
    """

    def __init__(self, bigram_counts: DataFrame, size: int):
        self.size = size
        self._counted = bigram_counts
        self._first = F.expr(f"key div {size}")
        self._second = F.col("key") % size
        n_successors, self.totals = self._margins(self._first)
        self._lower = continuation_probs_from_counts(self._margins(self._second)[0])
        self._backoff = np.divide(
            DISCOUNT * n_successors,
            self.totals,
            out=np.ones(size),
            where=self.totals > 0,
        )

    def split(self, limit: int) -> tuple[BigramModel, DataFrame | None]:
        """Return a model of up to ``limit`` frequent bigrams and ``(key, gain)`` rows for the rest.

        ``gain`` is a bigram's log10 probability minus its backoff-only log10 probability. The
        DataFrame is ``None`` if the model holds every bigram.
        """
        keys, counts, min_count = collect_most_frequent(self._counted, limit)
        frequent_model = BigramModel(
            keys, counts, self._lower, self.totals, self._backoff
        )
        if min_count == 1:
            return frequent_model, None
        size = self.size
        continuation_probs = self._lower
        backoff_mass = self._backoff * self.totals

        def compute_gain(keys: pa.Array, counts: pa.Array) -> pa.Array:
            first, second = np.divmod(keys.to_numpy(), size)
            ratio = (counts.to_numpy() - DISCOUNT) / (
                backoff_mass[first] * continuation_probs[second]
            )
            return pa.array(np.log10(1 + ratio))

        gain_col = F.arrow_udf(compute_gain, "double")("key", "count").alias("gain")
        return frequent_model, self._counted.where(F.col("count") < min_count).select(
            "key", gain_col
        )

    def neighbour_sums(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Sum the ``vectors`` of each token's successors and, separately, of its predecessors.

        Each vector is weighted by the square root of the bigram count.
        """
        directions = (self._first, self._second), (self._second, self._first)
        return [
            self._sums(token, neighbour, F.sqrt("count"), vectors)
            for token, neighbour in directions
        ]

    def class_probabilities(self, classes: np.ndarray, n_classes: int) -> np.ndarray:
        """Return, for each token, the probability distribution over the next token's class."""
        one_hot = np.eye(n_classes, dtype=bool)[classes]
        discounted_counts = self._sums(
            self._first, self._second, F.col("count") - DISCOUNT, one_hot
        )
        backoff_probs = np.outer(
            self._backoff, np.bincount(classes, self._lower, n_classes)
        )
        return discounted_counts / np.maximum(self.totals, 1)[:, None] + backoff_probs

    def _margins(self, token: Column) -> list[np.ndarray]:
        """Return each token's number of distinct bigrams and total bigram count."""
        marginals = (
            self._counted.groupBy(token).agg(F.count("*"), F.sum("count")).toArrow()
        )
        tokens, *columns = (column.to_numpy() for column in marginals.columns)
        return [np.bincount(tokens, column, self.size) for column in columns]

    def _sums(
        self, token: Column, neighbour: Column, weight: Column, vectors: np.ndarray
    ) -> np.ndarray:
        """Group by ``token`` and compute the weighted sum of each ``neighbour``'s vector."""
        broadcast_vectors = self._counted.sparkSession.sparkContext.broadcast(
            vectors.T.copy()
        )
        sum_names = [f"sum_{dim}" for dim in range(vectors.shape[1])]

        def aggregate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                token_ids, neighbour_ids, weights = (
                    column.to_numpy() for column in batch.columns
                )
                codes, tokens = pd.factorize(token_ids)
                sums = (
                    np.bincount(codes, weights * values[neighbour_ids])
                    for values in broadcast_vectors.value
                )
                yield pa.record_batch([tokens, *sums], ["token", *sum_names])

        # A token has at most ``size`` bigrams. Sorting keeps them contiguous, so each token yields
        # just one partial sum per batch it spans.
        partial_sums = checkpoint_and_release_shuffles(
            self._counted.select(
                token.alias("own"), neighbour.alias("other"), weight.alias("weight")
            )
            .repartition("own")
            .sortWithinPartitions("own", "other")
            .mapInArrow(
                aggregate_batches,
                ", ".join(["token long", *(f"{name} double" for name in sum_names)]),
            )
        )
        tokens, *columns = (
            column.to_numpy() for column in partial_sums.toArrow().columns
        )
        broadcast_vectors.destroy()
        return np.column_stack(
            [np.bincount(tokens, column, self.size) for column in columns]
        )
