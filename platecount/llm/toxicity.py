"""Toxicity scoring by the likelihood ratio of toxic and non-toxic Kneser-Ney language models.

Both models back off to the same continuation counts, so an expression that is rare in one class is
smoothed with data from both. They also share a vocabulary of cues: words and prefixes with a
significantly higher document frequency in the toxic class. All other words are predicted as one
out-of-vocabulary symbol. They are equally likely in either class, so they cancel in the ratio,
where they would only add noise and bias the score towards the language of most toxic examples. The
most frequent of them are still used as context.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platecount.execution import broadcast_if_small
from platecount.llm.arrays import iter_chunk_slices, offsets_to_row_indices, row_sums
from platecount.llm.bigrams import BigramModel, continuation_probs, encode_pair_keys
from platecount.llm.counting import count_by_key
from platecount.llm.execution import (
    checkpoint_and_release_shuffles,
    deterministic_sample,
)
from platecount.llm.words import EncodedWords

THRESHOLD = 0.7

# Prefix lengths in characters, from the most general to effectively the whole word.
_PREFIX_LENGTHS = 4, 5, 6, 40
_PUNCTUATION = string.punctuation + "‘’“”„«»¿¡…"

# Minimum ratio of a cue's relative document frequency in toxic versus non-toxic documents.
_MIN_LIFT = 6

# A word must occur in at least this many toxic documents to get its own context symbol.
_MIN_CONTEXT_DOCUMENTS = 200
_MAX_CONTEXT_WORDS = 200

# Added to a text's word count so that very short texts can't produce an extreme ratio.
_PRIOR_WORDS = 20

# Per-word log-likelihood ratios above this many nats are compressed logarithmically.
_RATIO_SCALE = 0.02

_L2_PENALTY = 0.01


@dataclass(frozen=True)
class Vocabulary:
    """Cues per prefix length, and context words. Symbol 0 is out-of-vocabulary, 1 start-of-text."""

    cues: tuple[pa.Array, ...]
    contexts: pa.Array

    @property
    def size(self) -> int:
        """The number of symbols."""
        return 2 + len(self.contexts) + sum(map(len, self.cues))

    def pairs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode texts as bigrams, returning previous symbols, current symbols and text offsets.

        Each word takes the symbol of its longest matching cue.
        """
        words = EncodedWords.of(texts)
        prefixes_by_length = _word_prefixes(words)
        cue_ids = np.zeros(len(words.vocabulary), np.int64)
        id_offset = 2 + len(self.contexts)
        for prefixes, cues in zip(prefixes_by_length, self.cues):
            indices = pc.index_in(prefixes, cues).fill_null(-1).to_numpy()
            cue_ids = np.where(indices >= 0, id_offset + indices, cue_ids)
            id_offset += len(cues)
        context_ids = (
            pc.index_in(prefixes_by_length[-1], self.contexts).fill_null(-2).to_numpy()
            + 2
        )
        symbols = cue_ids[words.codes]
        previous = np.roll(np.maximum(cue_ids, context_ids)[words.codes], 1)
        previous[words.bounds[:-1][words.counts > 0]] = 1
        return previous, symbols, words.bounds


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models and the Platt scaling that maps their ratio to a probability."""

    vocabulary: Vocabulary
    ordinary: BigramModel
    toxic: BigramModel
    slope: float = 0.0
    intercept: float = 0.0

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return each text's per-word log-likelihood ratio, floored at 0 and log-compressed."""
        ratios = []
        for rows in iter_chunk_slices(texts):
            *bigrams, offsets = self.vocabulary.pairs(texts[rows])
            log_ratios = np.log(
                self.toxic.probability(*bigrams) / self.ordinary.probability(*bigrams)
            )
            ratios.append(
                row_sums(log_ratios, offsets) / (np.diff(offsets) + _PRIOR_WORDS)
            )
        return np.log1p(np.maximum(np.concatenate(ratios), 0) / _RATIO_SCALE)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_examples: int = 200_000
) -> ToxicityModel:
    """Fit a model on documents ``(doc_id, text)`` and labels ``(doc_id, toxic)``.

    At most ``max_examples`` labels are sampled. Null labels are ignored, and a document with
    conflicting labels is treated as toxic. Near-duplicates are approximately deduplicated. Without
    examples of both classes the model gives every text the same score.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("toxic") == 1).alias("toxic")
    )
    sampled_labels = checkpoint_and_release_shuffles(
        deterministic_sample(
            checkpoint_and_release_shuffles(valid_labels), max_examples, "doc_id"
        )
    )
    labelled = documents.select("doc_id", "text").join(
        broadcast_if_small(sampled_labels), "doc_id"
    )
    minhash = F.arrow_udf(_min_shingle_hash, "long")("text").alias("family")
    examples = checkpoint_and_release_shuffles(
        labelled.select("doc_id", "text", "toxic", minhash)
        .groupBy("family", "toxic")
        .agg(F.min(F.struct("doc_id", "text")).text.alias("text"))
    )

    vocabulary = _select_vocabulary(examples)
    bigram_counts = _count_bigrams(examples, vocabulary).toArrow().sort_by("key")
    is_toxic, keys, counts = (
        bigram_counts[name].to_numpy() for name in ("toxic", "key", "count")
    )
    backoff_probs = continuation_probs(keys, vocabulary.size)
    class_models = (
        BigramModel(keys[mask], counts[mask], backoff_probs)
        for mask in (~is_toxic, is_toxic)
    )
    model = ToxicityModel(vocabulary, *class_models)

    scored = examples.select(
        _log_likelihood_ratio(examples, model).alias("evidence"), "toxic"
    ).toArrow()
    scored = scored.sort_by([("evidence", "ascending"), ("toxic", "ascending")])
    slope, intercept = _fit_platt_scaling(
        scored["evidence"].to_numpy(), scored["toxic"].to_numpy()
    )
    return replace(model, slope=slope, intercept=intercept)


def with_toxicity_score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, the probability that the whole ``text`` is toxic.

    The score depends only on the text. Null or empty texts are also scored, with a ratio of 0.
    """
    return documents.withColumn("score", _toxicity_probability(documents, model))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``, unchanged."""
    return documents.where(_toxicity_probability(documents, model) < threshold)


def _toxicity_probability(documents: DataFrame, model: ToxicityModel) -> Column:
    return 1 / (
        1
        + F.exp(
            -(_log_likelihood_ratio(documents, model) * model.slope + model.intercept)
        )
    )


def _log_likelihood_ratio(documents: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.evidence(texts))

    return F.arrow_udf(score_texts, "double")("text")


def _word_prefixes(words: EncodedWords) -> list[pa.Array]:
    normalized = pc.utf8_trim(pc.utf8_lower(words.vocabulary), _PUNCTUATION)
    return [
        pc.utf8_slice_codeunits(normalized, 0, length) for length in _PREFIX_LENGTHS
    ]


def _min_shingle_hash(texts: pa.Array) -> pa.Array:
    """Compute a single MinHash value per text, which most of its near-duplicates share."""
    min_hashes = np.zeros(len(texts), np.uint64)
    for rows in iter_chunk_slices(texts):
        words = EncodedWords.of(texts[rows])
        has_words = words.counts > 0
        min_hashes[rows][has_words] = np.minimum.reduceat(
            words.run_hashes(3), words.bounds[:-1][has_words]
        )
    return pa.array(min_hashes.view(np.int64))


def _select_vocabulary(examples: DataFrame) -> Vocabulary:
    toxic = F.col("toxic")
    n_toxic, n_non_toxic = examples.agg(F.count_if(toxic), F.count_if(~toxic)).first()
    if not (n_toxic and n_non_toxic):
        return Vocabulary((), _to_string_array([]))
    prefix_counts = checkpoint_and_release_shuffles(
        examples.mapInArrow(
            _count_prefixes, "length int, form string, toxic long, ordinary long"
        )
        .groupBy("length", "form")
        .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
        .where(toxic > 1)
    )

    # G-test on document counts. The threshold grows with the corpus to allow for multiple testing.
    non_toxic = F.col("ordinary")
    n_total = n_toxic + n_non_toxic
    pooled_rate = (toxic + non_toxic) / n_total
    g_statistic = 2 * (
        toxic * F.log(toxic / (pooled_rate * n_toxic))
        + non_toxic
        * F.log(F.greatest(non_toxic, F.lit(1)) / (pooled_rate * n_non_toxic))
    )
    has_min_lift = toxic / n_toxic >= _MIN_LIFT * non_toxic / n_non_toxic
    significant = prefix_counts.where(
        has_min_lift & (g_statistic >= 2 * math.log(n_total) + 4)
    )
    cues = significant.orderBy(g_statistic.desc(), "length", "form").collect()
    frequent_words = prefix_counts.where(
        (F.col("length") == _PREFIX_LENGTHS[-1]) & (toxic >= _MIN_CONTEXT_DOCUMENTS)
    )
    return Vocabulary(
        tuple(
            _to_string_array(cue.form for cue in cues if cue.length == n)
            for n in _PREFIX_LENGTHS
        ),
        _to_string_array(
            word.form
            for word in frequent_words.orderBy(toxic.desc(), "form").take(
                _MAX_CONTEXT_WORDS
            )
        ),
    )


def _to_string_array(values: Iterable[str]) -> pa.Array:
    return pa.array(list(values), pa.string())


def _count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the toxic and non-toxic documents that contain each prefix."""
    for chunk in (
        batch[rows] for batch in batches for rows in iter_chunk_slices(batch["text"])
    ):
        words = EncodedWords.of(chunk["text"])
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)
        for length, prefixes in zip(_PREFIX_LENGTHS, _word_prefixes(words)):
            encoded = prefixes.dictionary_encode()
            doc_prefix_keys = pd.unique(
                offsets_to_row_indices(words.bounds) << 32
                | encoded.indices.to_numpy()[words.codes]
            )
            prefix_ids = doc_prefix_keys & 0xFFFFFFFF
            in_toxic_doc = is_toxic[doc_prefix_keys >> 32]
            n_prefixes = len(encoded.dictionary)
            yield pa.record_batch(
                {
                    "length": np.full(n_prefixes, length, np.int32),
                    "form": encoded.dictionary,
                    "toxic": np.bincount(
                        prefix_ids[in_toxic_doc], minlength=n_prefixes
                    ),
                    "ordinary": np.bincount(
                        prefix_ids[~in_toxic_doc], minlength=n_prefixes
                    ),
                }
            )


def _count_bigrams(examples: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count bigrams as ``(toxic, key, count)``, at most ``vocabulary.size ** 2`` rows per class."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_chunk_slices(batch["text"])
        ):
            *bigrams, offsets = vocabulary.pairs(chunk["text"])
            is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[
                offsets_to_row_indices(offsets)
            ]
            keys, counts = count_by_key(
                2 * encode_pair_keys(*bigrams, vocabulary.size) + is_toxic
            )
            yield pa.record_batch(
                {"toxic": keys % 2 == 1, "key": keys // 2, "count": counts}
            )

    partial_counts = examples.mapInArrow(
        count_partition, "toxic boolean, key long, count long"
    )
    return partial_counts.groupBy("toxic", "key").agg(F.sum("count").alias("count"))


def _fit_platt_scaling(scores: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept using Newton's method with a line search.

    A small L2 penalty keeps them finite when the classes are perfectly separable.
    """
    n_toxic = is_toxic.sum()
    n_non_toxic = (~is_toxic).sum()
    if not (n_toxic and n_non_toxic):
        return 0.0, math.log((n_toxic + 1) / (n_non_toxic + 1))
    features = np.column_stack([scores, np.ones_like(scores)])

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.logaddexp(0, logits) - is_toxic * logits
        ).sum() + _L2_PENALTY / 2 * weights @ weights

    weights = np.zeros(2)
    while True:
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        hessian = features.T @ (
            features * (probs * (1 - probs))[:, None]
        ) + _L2_PENALTY * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (is_toxic - probs) - _L2_PENALTY * weights
        )
        new_weights = min(
            (weights + step / 2**halvings for halvings in range(8)), key=loss
        )
        if loss(weights) - loss(new_weights) < 1e-9:
            return float(weights[0]), float(weights[1])
        weights = new_weights
