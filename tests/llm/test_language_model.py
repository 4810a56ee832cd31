"""Tests for the attention model (causality, normalization, training) and the unigram baseline."""

import math
import tracemalloc
import zlib
from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from platecount.llm import jobs, language_model
from platecount.llm.attention import (
    WindowBatch,
    ForwardPass,
    ModelConfig,
    AttentionWeights,
    optimize_with_adam,
)
from platecount.llm.language_model import (
    TrainingConfig,
    fit_language_model,
    with_scores,
    with_token_ids,
)
from platecount.llm.token_softmax import OutputLayout
from platecount.llm.unigrams import with_unigram_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents_df,
    lowercase_ascii,
    random_text,
    read_rows,
    table,
    with_colliding_columns,
    split_on_whitespace,
)
from tests.support.compare import assert_rows_equal, collect_rows

BASELINE_COLUMNS = "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"


def reference_baseline(rows, train_rows):
    def tokenize(text):
        return [*split_on_whitespace(lowercase_ascii(text)), None]

    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    n_train_tokens = counts.total()
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        log_prob = math.fsum(
            math.log10((c + 0.5) / (n_train_tokens + 0.5 * (len(counts) + 1)))
            for c in token_counts
        )
        yield doc_id, len(token_counts), sum(
            map(bool, token_counts)
        ), n_train_tokens, log_prob


def generate_copy_task_text(seed: int) -> str:
    """Generate sentences whose last word is predictable with attention but not from bigrams."""
    pairs = [("cat", "milk"), ("dog", "bone"), ("bee", "honey"), ("cow", "grass")]
    sampled_pairs = Random(seed).choices(pairs, k=60)
    return " ".join(
        f"the {animal} really wants some {food} ." for animal, food in sampled_pairs
    )


@pytest.fixture(scope="module")
def model(spark, subwords):
    docs = make_documents_df(
        spark,
        [
            *((n, generate_copy_task_text(n)) for n in range(300)),
            *enumerate(EDGE_CASE_TEXTS[:3]),
        ],
    )
    return fit_language_model(with_token_ids(docs, subwords), subwords)


def score(model, ids) -> float:
    return model.log10_probabilities(np.array(ids), np.array([0, len(ids)]))[0]


def make_encoded_df(spark, subwords, sequences):
    """Build a DataFrame in the ``with_token_ids`` output format from lists of token IDs."""
    packed = (np.array([*ids, subwords.size], np.uint16).tobytes() for ids in sequences)
    return table(
        spark, pa.schema({"doc_id": pa.int64(), "ids": pa.binary()}), enumerate(packed)
    )


def test_gradients_match_finite_differences():
    config = ModelConfig(3, 2, 6, 4, 5, 3)
    rng = np.random.default_rng(1)
    initial_weights = AttentionWeights.initial(config)
    values = rng.normal(0, 0.5, len(initial_weights.flat()))
    batch = WindowBatch(
        inputs=rng.integers(6, size=(2, 5)),
        prior=rng.dirichlet(np.ones(3), 6),
        targets=rng.integers(3, size=6),
        scored=np.arange(6) < 5,
    )

    def loss(params: np.ndarray) -> float:
        return -ForwardPass(initial_weights.with_values(params), batch).gains().sum()

    steps = 1e-6 * np.eye(len(values))
    numerical_gradient = [
        (loss(values + step) - loss(values - step)) / 2e-6 for step in steps
    ]
    gradient = ForwardPass(initial_weights.with_values(values), batch).gradient()
    np.testing.assert_allclose(gradient.flat(), numerical_gradient, atol=1e-6)


def test_token_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    classes = np.arange(120) % 2
    counts = np.maximum(110 - np.arange(120), 0)
    outputs = OutputLayout.by_frequency(classes, counts)
    initial_weights = AttentionWeights.initial(
        ModelConfig(3, 2, 6, 4, 5, 2, len(outputs.prior))
    )
    values = rng.normal(0, 0.5, len(initial_weights.flat()))
    tokens = np.array(
        [0, 105, 115, 3, 100, 7]
    )  # Covers frequent, rare and unseen tokens
    inputs = rng.integers(6, size=(2, 5))
    prior = rng.dirichlet(np.ones(2), 6)
    batch = WindowBatch(
        inputs, prior, classes[tokens], np.arange(6) < 5, tokens, outputs
    )

    def loss(params: np.ndarray) -> float:
        return (
            -ForwardPass(initial_weights.with_values(params), batch)
            .log_probabilities()
            .sum()
        )

    steps = 1e-6 * np.eye(len(values))
    numerical_gradient = [
        (loss(values + step) - loss(values - step)) / 2e-6 for step in steps
    ]
    gradient = ForwardPass(initial_weights.with_values(values), batch).gradient()
    np.testing.assert_allclose(gradient.flat(), numerical_gradient, atol=1e-6)


def test_adam_matches_reference_with_bounded_peak_memory():
    initial_weights = AttentionWeights.initial(ModelConfig(3, 2, 100_000, 4, 5, 3))
    rng = np.random.default_rng(1)
    inputs = rng.integers(100_000, size=(2, 5))
    prior = np.full((6, 3), 1 / 3, np.float32)
    batch = WindowBatch(inputs, prior, rng.integers(3, size=6), np.arange(6) < 5)
    values = initial_weights.flat()
    first_moment = 0
    second_moment = 0
    for step in (1, 2, 3):
        gradient = (
            ForwardPass(initial_weights.with_values(values), batch).gradient().flat()
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        values -= (
            0.02
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-3)
        )

    tracemalloc.start()
    try:
        trained_weights = optimize_with_adam(initial_weights, [batch] * 3, 0.02)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    np.testing.assert_allclose(trained_weights.flat(), values, atol=1e-5)
    assert peak < 5.5 * values.nbytes


def test_adam_allocates_only_weights_gradient_and_two_moment_buffers():
    classes = np.arange(40_000) % 2
    rng = np.random.default_rng(1)
    outputs = OutputLayout.by_frequency(classes, np.ones(len(classes)))
    initial_weights = AttentionWeights.initial(
        ModelConfig(3, 2, 40_000, 16, 32, 2, len(outputs.prior))
    )
    inputs = rng.integers(40_000, size=(2, 5))
    tokens = rng.integers(40_000, size=6)
    prior = np.full((6, 2), 0.5, np.float32)
    batch = WindowBatch(
        inputs, prior, classes[tokens], np.arange(6) < 5, tokens, outputs
    )

    tracemalloc.start()
    try:
        optimize_with_adam(initial_weights, [batch] * 3, 0.02)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 4.2 * initial_weights.flat().nbytes


@pytest.mark.parametrize("width", [3, 4])
@pytest.mark.parametrize("with_tokens", [False, True])
def test_gradient_overwrites_entire_output_buffer(width, with_tokens):
    classes = np.arange(120) % 2
    rng = np.random.default_rng(1)
    outputs = OutputLayout.by_frequency(classes, np.maximum(110 - np.arange(120), 0))
    initial_weights = AttentionWeights.initial(
        ModelConfig(3, 2, 20, width, 5, 2, len(outputs.prior))
    )
    weights = initial_weights.with_values(
        rng.normal(0, 0.5, len(initial_weights.flat()))
    )
    tokens = np.array(
        [0, 5, 115, 3, 100, 105]
    )  # No token falls in the second class's frequency band
    inputs = rng.integers(6, size=(2, 5))
    prior = rng.dirichlet(np.ones(2), 6)
    batch = WindowBatch(inputs, prior, classes[tokens], np.arange(6) < 5)
    if with_tokens:
        batch = batch._replace(tokens=tokens, outputs=outputs)

    buffer = np.full(len(initial_weights.flat()), np.nan)
    ForwardPass(weights, batch).gradient(initial_weights.with_values(buffer))
    assert np.array_equal(buffer, ForwardPass(weights, batch).gradient().flat())


def test_weight_blocks_are_averaged_weighted_by_shard_size():
    values = np.random.default_rng(1).normal(size=(3, 2500)).astype(np.float32)
    shard_sizes = [1, 7, 300]
    blocks = pa.concat_tables(
        map(language_model._to_weight_blocks, values, shard_sizes)
    )
    assert blocks.num_rows == 9
    (averaged,) = language_model._average_blocks(blocks.to_batches(2))
    actual = np.frombuffer(
        b"".join(averaged.sort_by("block")["values"].to_pylist()), np.float32
    )
    np.testing.assert_allclose(
        actual, np.average(values, axis=0, weights=shard_sizes), rtol=1e-6
    )
    assert not list(language_model._average_blocks([]))


def test_windowed_scoring_is_causal_and_scores_each_token_once(model, subwords):
    ids, _ = subwords.encode(
        pa.array([generate_copy_task_text(1000)[:200]]), subwords.size
    )
    weights = model.weights
    stride = model.shape.stride
    overlap = model.shape.overlap
    history = [subwords.size] * (overlap + 1)
    expected = 0.0
    for position, token in enumerate(ids):
        embeddings = weights.embedding[
            model.embedding_rows[history[position - position % stride :]]
        ]
        position_bias = weights.distance[: len(embeddings)][::-1]
        attention = np.exp(
            embeddings @ (embeddings[-1] @ weights.query_key) + position_bias
        )
        context = attention @ embeddings / attention.sum()
        hidden = (
            context @ weights.value + embeddings[-1] @ weights.residual + weights.bias
        )
        class_odds = np.exp(np.clip(np.maximum(hidden, 0) @ weights.output, -30, 30))
        logits = np.clip(weights.token_output @ np.maximum(hidden, 0), -30, 30)
        softmax_groups = np.split(
            np.exp(logits) * model.outputs.prior, model.outputs.bounds[1:-1]
        )
        output_probs = np.concatenate(
            [*(group / group.sum() for group in softmax_groups), [1]]
        )
        token_probs = output_probs[model.outputs.paths].prod(axis=1) * np.exp(
            model.outputs.log_shares
        )
        token_probs *= (class_odds * model.class_priors[history[-1]])[model.classes]
        expected += math.log10(token_probs[token] / token_probs.sum())
        history.append(token)
    assert len(ids) > 2 * stride
    assert score(model, ids) == pytest.approx(expected, abs=1e-3)


def test_attention_learns_dependencies_beyond_bigrams(model, subwords):
    ids, _ = subwords.encode(pa.array([generate_copy_task_text(1000)]), subwords.size)
    untrained = replace(model, weights=AttentionWeights.initial(model.shape))
    assert score(model, ids) - score(untrained, ids) > 0.8 * 60 * math.log10(4)


def test_attention_distinguishes_tokens_within_a_class(spark, subwords):
    train_df = with_token_ids(
        make_documents_df(spark, [(n, generate_copy_task_text(n)) for n in range(300)]),
        subwords,
    )
    fitted = fit_language_model(train_df, subwords, ModelConfig(classes=1))

    def score_pair(animal: str, food: str) -> float:
        text = (
            f"the bee really wants some honey . the {animal} really wants some {food} ."
        )
        return score(fitted, subwords.encode(pa.array([text]), subwords.size)[0])

    assert score_pair("cat", "milk") > score_pair("cat", "bone") + 1
    assert score_pair("dog", "bone") > score_pair("dog", "milk") + 1


@pytest.mark.parametrize("min_tokens", [1000, 30_000])
def test_training_uses_every_document(spark, subwords, min_tokens):
    marker_tokens = np.arange(1000, 1100)
    sequences = np.random.default_rng(1).integers(50, size=(len(marker_tokens), 800))
    sequences[:, ::2] = marker_tokens[:, None]
    config = TrainingConfig(min_tokens=min_tokens, shard_tokens=10_000)
    fitted = fit_language_model(
        make_encoded_df(spark, subwords, sequences), subwords, training=config
    )
    is_updated = (
        fitted.weights.embedding != AttentionWeights.initial(fitted.shape).embedding
    ).any(axis=1)
    assert len(set(fitted.embedding_rows[marker_tokens])) == len(marker_tokens)
    assert is_updated[fitted.embedding_rows[marker_tokens]].sum() == len(marker_tokens)


def test_scores_are_exact_regardless_of_bigram_broadcast_limit(spark, subwords):
    rng = np.random.default_rng(2)
    eos_id = subwords.size
    train_sequences = [*(rng.zipf(1.5, (40, 60)) % 300).tolist(), [900, 901, 902], []]
    sequences = [*train_sequences, *train_sequences[-3:], [902, 900, 5000, 1, 1]]
    train_df = make_encoded_df(spark, subwords, train_sequences)
    eval_df = with_colliding_columns(
        make_encoded_df(spark, subwords, sequences), "score", "digest", "gain"
    )
    config = TrainingConfig(pair_share=0.5)
    full_broadcast = fit_language_model(train_df, subwords, training=config)
    partial_broadcast = fit_language_model(
        train_df, subwords, training=replace(config, broadcast_pairs=10)
    )

    counts = Counter(
        pair for ids in train_sequences for pair in zip([eos_id, *ids], [*ids, eos_id])
    )
    totals = Counter(first for first, _ in counts.elements())
    n_followers, n_contexts = map(Counter, zip(*counts))

    def kneser_ney_log10_prob(first: int, second: int) -> float:
        continuation_prob = (n_contexts[second] + 0.1) / (
            len(counts) + 0.1 * (eos_id + 1)
        )
        mass = (
            max(counts[first, second] - 0.75, 0)
            + 0.75 * n_followers[first] * continuation_prob
        )
        return math.log10(mass / totals[first] if totals[first] else continuation_prob)

    def collect_scores(fitted) -> list[float]:
        result = with_scores(eval_df, fitted).toArrow()
        assert result.column_names == eval_df.columns
        assert_colliding_columns_preserved(result)
        return result.sort_by("doc_id")["score"].to_pylist()

    bigram_scores = [
        sum(map(kneser_ney_log10_prob, [eos_id, *ids], [*ids, eos_id]))
        for ids in sequences
    ]
    bigram_only_model = replace(partial_broadcast, pair_share=1.0)
    np.testing.assert_allclose(
        collect_scores(bigram_only_model), bigram_scores, atol=1e-4
    )
    np.testing.assert_array_equal(partial_broadcast.classes, full_broadcast.classes)
    np.testing.assert_allclose(
        partial_broadcast.class_priors, full_broadcast.class_priors
    )
    in_memory_scores = [score(full_broadcast, [*ids, eos_id]) for ids in sequences]
    np.testing.assert_allclose(
        collect_scores(partial_broadcast), in_memory_scores, atol=1e-4
    )
    network_scores = [
        score(replace(full_broadcast, pair_share=0.0), [*ids, eos_id])
        for ids in sequences
    ]
    np.testing.assert_allclose(
        collect_scores(replace(partial_broadcast, pair_share=0.0)),
        network_scores,
        atol=1e-4,
    )
    with pytest.raises(ValueError, match="with_scores"):
        score(partial_broadcast, [eos_id])


def test_edge_case_rows_are_scored_independently_without_truncation(
    spark, subwords, plain_ids, model, small_batches
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_copy_task_text(1),
        random_text(1, 60_000),
    ]
    docs = with_colliding_columns(
        make_documents_df(spark, [(None, text) for text in texts]), "ids", "score"
    )
    result = with_scores(with_token_ids(docs, subwords), model).toArrow()
    assert result.num_rows == len(texts)
    assert_colliding_columns_preserved(result)
    for text, actual in collect_rows(result, "text", "score"):
        assert actual == pytest.approx(
            score(model, [*plain_ids(text), subwords.size]), rel=1e-4
        )


def test_empty_training_set_gives_uniform_distribution(spark, subwords):
    empty_df = with_token_ids(make_documents_df(spark, []), subwords)
    untrained = fit_language_model(empty_df, subwords)
    assert score(untrained, [7, subwords.size]) == pytest.approx(
        -2 * math.log10(subwords.size + 1)
    )
    assert with_scores(empty_df, untrained).isEmpty()


@pytest.mark.parametrize(
    ("n_training", "broadcast_words"), [(30, 1000), (30, 10), (0, 10)]
)
def test_baseline_is_exact_regardless_of_word_broadcast_limit(
    spark, n_training, broadcast_words
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "ONE É é"),
        (7, "one one"),
        (7, "one one"),
    ]
    rows += [(10 + n, random_text(n, 80, vocabulary=5 * n + 1)) for n in range(40)]
    docs = with_colliding_columns(make_documents_df(spark, rows), "n_known")
    result = with_unigram_scores(
        docs, make_documents_df(spark, rows[:n_training]), broadcast_words
    ).toArrow()
    assert_rows_equal(
        result.select(BASELINE_COLUMNS), reference_baseline(rows, rows[:n_training])
    )
    assert_colliding_columns_preserved(result)


def test_job_held_out_scores_are_comparable_to_unigram_baseline(
    spark, sample_dir, subwords
):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 5 != 1]
    result = jobs.language_model_scores(spark, sample_dir).toArrow()
    assert_rows_equal(
        result.select(BASELINE_COLUMNS), reference_baseline(rows, train_rows)
    )
    held_out = result.to_pandas().query("held_out")
    assert len(held_out) == len(rows) - len(train_rows)
    assert 0 > held_out.score.sum() > 1.02 * held_out.base_score.sum()
