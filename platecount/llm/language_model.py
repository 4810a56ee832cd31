"""Document scoring with a causal self-attention language model over subword ids.

A softmax over the full vocabulary would cost hundreds of times more than the rest of the model, so
the output is factored by class (Goodman, Classes for Fast Maximum Entropy Training, 2001):

    P(token | context) = P(its class | context) * P(token | its class, context)

The attention network predicts both factors. Its token classes and output biases are derived from
counts over all training documents. Training runs local gradient steps on many shards in parallel
and averages their weights after each round (McDonald et al., 2010).

The network can optionally be interpolated with a Kneser-Ney bigram model. The most frequent
bigrams are then broadcast with the network, and the rest are looked up with a join.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from uuid import uuid4

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platecount.execution import distribute
from platecount.llm.arrays import (
    lengths_to_offsets,
    iter_chunk_slices,
    from_binary,
    offsets_to_row_indices,
    concat_ranges,
    to_binary,
    to_list_array,
)
from platecount.llm.attention import (
    WindowBatch,
    ForwardPass,
    ModelConfig,
    AttentionWeights,
    optimize_with_adam,
)
from platecount.llm.bigrams import BigramModel, encode_pair_keys
from platecount.llm.counting import KeyCounts, count_keys, count_by_key
from platecount.llm.execution import checkpoint_and_release_shuffles
from platecount.llm.pair_table import BigramTable
from platecount.llm.spherical import fit_centroids, nearest_centroids, unit_rows
from platecount.llm.token_softmax import OutputLayout
from platecount.llm.tokens import SubwordTokenizer

# Larger chunks have a smaller fraction of distinct words, so they need fewer lookups overall.
_ENCODING_CHUNK_BYTES = 8 << 20

_SCORING_BATCH_SIZE = 256
_TRAINING_BATCH_SIZE = 128
_PROJECTION_DIM = 32
_WEIGHTS_PER_BLOCK = 1024


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Counts and gradient steps both cover all training documents.

    Each document is assigned to one of the training ``rounds``, and within it to a shard of about
    ``shard_tokens``. If a round would have fewer than ``min_tokens``, documents are reused across
    rounds. ``pair_share`` is the interpolation weight of the bigram model, from 0 to 1.
    At most ``broadcast_pairs`` bigrams are held in memory; this limit doesn't affect the scores.
    """

    rounds: int = 4
    min_tokens: int = 500_000
    shard_tokens: int = 500_000
    rate: float = 0.02
    broadcast_pairs: int = 1_000_000
    pair_share: float = 0.0


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. The last token id serves as both the EOS and the BOS token.

    ``rare_pairs`` holds ``(key, gain)`` for any bigrams that don't fit into ``pairs``.
    """

    shape: ModelConfig
    weights: AttentionWeights
    pairs: BigramModel
    embedding_rows: np.ndarray
    classes: np.ndarray
    class_priors: np.ndarray
    outputs: OutputLayout
    pair_share: float = 0.0
    rare_pairs: DataFrame | None = None

    def log10_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Score each text in a ragged array of ids. Requires the whole model to be in memory."""
        if self.pair_share and self.rare_pairs is not None:
            raise ValueError(
                "the model's rare pairs are a table; score with with_scores"
            )
        return self.partial_scores(ids, offsets).field("score").to_numpy()

    def partial_scores(self, ids: np.ndarray, offsets: np.ndarray) -> pa.StructArray:
        """Return each text's ``score`` before rare-bigram gains, and its ``rare`` or unseen keys.

        For each key, ``shares`` is the fraction of the token's probability its gain applies to.
        """
        log_probs = self.token_log_probabilities(ids, offsets)
        rare_indices, keys, shares = (
            np.empty(0, np.intp),
            np.empty(0, np.int64),
            np.empty(0),
        )
        if self.pair_share:
            previous_ids = np.roll(ids, 1)
            previous_ids[offsets[:-1]] = self.pairs.size - 1
            bigram_probs, is_rare = self.pairs.look_up(previous_ids, ids)
            probs = (1 - self.pair_share) * np.exp(
                log_probs
            ) + self.pair_share * bigram_probs
            log_probs, rare_indices = np.log(probs), np.flatnonzero(is_rare)
            keys = encode_pair_keys(
                previous_ids[rare_indices], ids[rare_indices], self.pairs.size
            )
            shares = self.pair_share * bigram_probs[rare_indices] / probs[rare_indices]
        scores = np.add.reduceat(log_probs, offsets[:-1]) / math.log(10)
        by_text = (
            to_list_array(values, np.searchsorted(rare_indices, offsets))
            for values in (keys, shares)
        )
        return pa.StructArray.from_arrays(
            [scores, *by_text], ["score", "rare", "shares"]
        )

    def token_log_probabilities(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the network's log probability of each token given the preceding tokens."""
        windows, target_mask, _ = self.windows(ids, offsets)
        log_probs = np.empty(target_mask.shape)
        for start in range(0, len(windows), _SCORING_BATCH_SIZE):
            rows = slice(start, start + _SCORING_BATCH_SIZE)
            forward = ForwardPass(
                self.weights, self.batch(windows[rows], target_mask[rows])
            )
            log_probs[rows] = forward.log_probabilities().reshape(-1, self.shape.stride)
        return log_probs[target_mask]

    def windows(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Build sliding windows so each token is in the last ``stride`` positions of exactly one.

        Also returns a mask that excludes padding in those positions, and each text's window offsets.
        """
        stride = self.shape.stride
        prefix_length = self.shape.overlap + 1
        lengths = np.diff(offsets)
        n_windows = -(-lengths // stride)
        padded_offsets = lengths_to_offsets(prefix_length + n_windows * stride)
        window_offsets = lengths_to_offsets(n_windows)
        padded = np.full(padded_offsets[-1], self.pairs.size - 1, ids.dtype)
        padded[concat_ranges(padded_offsets[:-1] + prefix_length, lengths)] = ids
        text_indices = offsets_to_row_indices(window_offsets)
        starts = concat_ranges(np.zeros_like(n_windows), n_windows) * stride
        windows = sliding_window_view(padded, prefix_length + stride)[
            padded_offsets[text_indices] + starts
        ]
        return (
            windows,
            np.arange(stride) < (lengths[text_indices] - starts)[:, None],
            window_offsets,
        )

    def batch(self, windows: np.ndarray, target_mask: np.ndarray) -> WindowBatch:
        """Convert windows of token ids into an input batch for the network."""
        stride = self.shape.stride
        tokens = windows[:, -stride:].ravel()
        return WindowBatch(
            inputs=self.embedding_rows.take(windows[:, :-1]),
            prior=self.class_priors.take(windows[:, -stride - 1 : -1].ravel(), axis=0),
            targets=self.classes.take(tokens),
            scored=target_mask.ravel(),
            tokens=tokens,
            outputs=self.outputs,
        )


def with_token_ids(documents: DataFrame, tokenizer: SubwordTokenizer) -> DataFrame:
    """Add or replace ``ids``: the subword ids of the full ``text`` plus an EOS token, as binary.

    Null or empty text yields only the EOS token. Persist the result to train and score on it.
    """

    def encode(texts: pa.Array) -> pa.Array:
        eos_id = tokenizer.size
        id_dtype = _token_id_dtype(tokenizer.size + 1)
        chunks = (
            tokenizer.encode(texts[rows], eos_id)
            for rows in iter_chunk_slices(texts, _ENCODING_CHUNK_BYTES)
        )
        return pa.concat_arrays(
            [to_binary(ids.astype(id_dtype), offsets) for ids, offsets in chunks]
        )

    return documents.withColumn("ids", F.arrow_udf(encode, "binary")("text"))


def fit_language_model(
    encoded_df: DataFrame,
    tokenizer: SubwordTokenizer,
    model_config: ModelConfig = ModelConfig(),
    training: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Train on all ``(doc_id, ids)`` rows from :func:`with_token_ids`, including duplicates.

    Empty input yields a uniform distribution over tokens.
    """
    vocab_size = tokenizer.size + 1

    def count_bigrams(texts: pa.Array) -> KeyCounts:
        ids, _ = from_binary(texts, _token_id_dtype(vocab_size))
        return count_by_key(encode_pair_keys(np.roll(ids, 1), ids, vocab_size))

    bigram_table = BigramTable(
        count_keys(encoded_df.select("ids"), count_bigrams), vocab_size
    )
    token_counts = bigram_table.totals
    pairs, rare_pairs = bigram_table.split(training.broadcast_pairs)

    classes = _cluster_tokens(bigram_table, model_config.classes)
    # Frequent tokens get their own embedding; all other tokens share their class's embedding.
    frequent_ids = np.argsort(-token_counts, kind="stable")[
        : model_config.embeddings - model_config.classes
    ]
    embedding_rows = classes.copy()
    embedding_rows[frequent_ids] = model_config.classes + np.arange(len(frequent_ids))
    priors = bigram_table.class_probabilities(classes, model_config.classes).astype(
        np.float32
    )
    outputs = OutputLayout.by_frequency(classes, token_counts)
    model_config = replace(model_config, outputs=len(outputs.prior))
    weights = AttentionWeights.initial(model_config)
    model = LanguageModel(
        model_config, weights, pairs, embedding_rows, classes, priors, outputs
    )
    if token_counts.any():
        model = _train(model, encoded_df, float(token_counts.sum()), training)
    return replace(model, pair_share=training.pair_share, rare_pairs=rare_pairs)


def with_scores(encoded_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``score``: the log10 probability of all ``ids``, including the EOS token.

    Rows are scored independently, so duplicate rows get the same score.
    """
    if model.pair_share and model.rare_pairs is not None:
        return _with_joined_scores(encoded_df, model)
    broadcast_model = encoded_df.sparkSession.sparkContext.broadcast(
        replace(model, rare_pairs=None)
    )
    id_dtype = _token_id_dtype(model.pairs.size)

    def score(texts: pa.Array) -> pa.Array:
        chunks = (
            from_binary(texts[rows], id_dtype) for rows in iter_chunk_slices(texts)
        )
        return pa.array(
            np.concatenate(
                [broadcast_model.value.log10_probabilities(*chunk) for chunk in chunks]
            )
        )

    return encoded_df.withColumn("score", F.arrow_udf(score, "double")("ids"))


def _with_joined_scores(encoded_df: DataFrame, model: LanguageModel) -> DataFrame:
    broadcast_model = encoded_df.sparkSession.sparkContext.broadcast(
        replace(model, rare_pairs=None)
    )
    id_dtype = _token_id_dtype(model.pairs.size)

    def score(texts: pa.Array) -> pa.Array:
        chunks = (
            from_binary(texts[rows], id_dtype) for rows in iter_chunk_slices(texts)
        )
        return pa.concat_arrays(
            [broadcast_model.value.partial_scores(*chunk) for chunk in chunks]
        )

    # Use a digest of the ids as the join key to avoid storing the ids a second time.
    digest = F.unhex(F.sha2("ids", 256))
    partial_score = F.arrow_udf(
        score, "score double, rare array<long>, shares array<double>"
    )("ids")
    partial_df = encoded_df.select(
        digest.alias("digest"), partial_score.alias("found")
    ).select("digest", "found.*")
    partial_df = checkpoint_and_release_shuffles(
        partial_df.withColumn("serial", F.monotonically_increasing_id())
    )
    gain = F.log10(1 + F.col("share") * (F.pow(10.0, "gain") - 1))
    gains = (
        partial_df.select(
            "serial", F.inline(F.arrays_zip("rare", "shares")).alias("key", "share")
        )
        .join(model.rare_pairs, "key")
        .groupBy("serial")
        .agg(F.sum(gain).alias("gain"))
    )
    join_key, score_col = (f"{name}_{uuid4().hex}" for name in ("digest", "score"))
    scores = checkpoint_and_release_shuffles(
        partial_df.join(gains, "serial", "left")
        .groupBy(F.col("digest").alias(join_key))
        .agg(F.max(F.col("score") + F.coalesce("gain", F.lit(0.0))).alias(score_col))
    )
    joined_df = encoded_df.withColumn(join_key, digest).join(scores, join_key, "left")
    return joined_df.withColumn("score", F.col(score_col)).drop(join_key, score_col)


def _token_id_dtype(size: int) -> np.dtype:
    return np.min_scalar_type(size - 1)


def _cluster_tokens(bigram_table: BigramTable, n_classes: int) -> np.ndarray:
    """Cluster tokens by a random projection of their left and right contexts."""
    classes = np.zeros(bigram_table.size, np.intp)
    seen_ids = np.flatnonzero(bigram_table.totals)
    if len(seen_ids):
        projection = np.random.default_rng(0).normal(
            size=(_PROJECTION_DIM, len(seen_ids))
        )
        token_vectors = np.zeros((bigram_table.size, _PROJECTION_DIM))
        token_vectors[seen_ids] = projection.T
        context_vectors = (
            sums[seen_ids] for sums in bigram_table.neighbour_sums(token_vectors)
        )
        # Include the token's own vector at a low weight so spare classes can split equal contexts.
        feature_blocks = [*map(unit_rows, context_vectors), projection.T / 100]
        features = unit_rows(np.hstack(feature_blocks))
        classes[seen_ids] = nearest_centroids(
            features, fit_centroids(features, n_classes)
        )
    return classes


def _train(
    model: LanguageModel,
    encoded_df: DataFrame,
    n_tokens: float,
    training: TrainingConfig,
) -> LanguageModel:
    epochs = math.ceil(training.rounds * training.min_tokens / n_tokens)
    epochs = min(max(epochs, 1), training.rounds)
    n_shards = max(
        round(epochs * n_tokens / training.rounds / training.shard_tokens), 1
    )
    # Include doc_id in the hash so that heavily duplicated texts don't skew a single shard.
    sharded_df = encoded_df.select("ids", F.xxhash64("doc_id", "ids").alias("draw"))
    sharded_df = sharded_df.withColumn(
        "shard", F.pmod(F.xxhash64("draw"), F.lit(n_shards))
    )
    first_round = F.pmod("draw", F.lit(training.rounds))
    for round_index in range(training.rounds):
        learning_rate = training.rate * (1 - round_index / training.rounds)
        in_round = F.pmod(round_index - first_round, F.lit(training.rounds)) < epochs
        model = _train_round(model, sharded_df.filter(in_round), learning_rate)
    return model


def _train_round(
    model: LanguageModel, round_df: DataFrame, learning_rate: float
) -> LanguageModel:
    """Train on each shard independently, then average the weights in proportion to shard size."""
    broadcast_model = round_df.sparkSession.sparkContext.broadcast(model)

    def train_shard(shard: pa.Table) -> pa.Table:
        initial_model = broadcast_model.value
        texts = shard.sort_by("draw")["ids"].combine_chunks()
        windows, target_mask, _ = initial_model.windows(
            *from_binary(texts, _token_id_dtype(initial_model.pairs.size))
        )
        order = np.random.default_rng(len(windows)).permutation(len(windows))
        batch_indices = np.array_split(order, -(-len(order) // _TRAINING_BATCH_SIZE))
        batches = (
            initial_model.batch(windows[rows], target_mask[rows])
            for rows in batch_indices
        )
        values = optimize_with_adam(
            initial_model.weights, batches, learning_rate
        ).flat()
        return _to_weight_blocks(values, len(windows))

    averaged_blocks = (
        distribute(round_df, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, "block long, values binary, size long")
        .repartition("block")
        .mapInArrow(_average_blocks, "block long, values binary")
        .toArrow()
    )
    broadcast_model.destroy()
    if averaged_blocks.num_rows == 0:
        return model
    values, _ = from_binary(
        averaged_blocks.sort_by("block")["values"].combine_chunks(), np.float32
    )
    return replace(model, weights=model.weights.with_values(values.copy()))


def _to_weight_blocks(values: np.ndarray, size: int) -> pa.Table:
    """Split a shard's weights into numbered blocks, which shuffle much faster than one row each."""
    blocks = to_binary(
        values, np.append(np.arange(0, len(values), _WEIGHTS_PER_BLOCK), len(values))
    )
    block_ids = np.arange(len(blocks))
    return pa.table(
        {"block": block_ids, "values": blocks, "size": np.full_like(block_ids, size)}
    )


def _average_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Average each block weighted by ``size``. Running sums keep memory independent of shard count."""
    sums, sizes = defaultdict(float), defaultdict(int)
    for batch in batches:
        for block, values, size in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            sums[block] += np.frombuffer(values, np.float32).astype(np.float64) * size
            sizes[block] += size
    if sums:
        means = [
            (sums[block] / sizes[block]).astype(np.float32).tobytes() for block in sums
        ]
        yield pa.record_batch({"block": list(sums), "values": means})
