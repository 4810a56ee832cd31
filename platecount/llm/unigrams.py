"""A smoothed word unigram model, used as the baseline for language model scores.

The vocabulary grows with the corpus, so it is kept as a DataFrame. Only the most frequent words are
broadcast, since they make up most of any text and would be hot keys in a join. The rest are joined.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platecount.llm.arrays import iter_chunk_slices, row_sums, to_list_array
from platecount.llm.counting import (
    KeyCounts,
    count_keys,
    collect_most_frequent,
    count_by_key,
)
from platecount.llm.execution import checkpoint_and_release_shuffles
from platecount.llm.words import hash_words

_PSEUDO_COUNT = 0.5


def with_unigram_scores(
    documents: DataFrame, training: DataFrame, broadcast_words: int = 1_000_000
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    Tokens are the ASCII-lowercased words followed by an end token; a null or empty text has only
    the end token. The score is the sum of log10((c + 0.5) / (N + 0.5 * (V + 1))) over the tokens,
    where c is the token's count in ``training``, N the total token count and V the vocabulary size.
    Duplicate rows are counted and returned once per occurrence. Other columns are preserved unless
    their names collide with the new ones.
    """
    word_counts = count_keys(training.select("text"), _count_words)
    n_end_tokens = training.count()
    n_distinct, n_words = word_counts.agg(F.count("*"), F.sum("count")).first()
    n_train_tokens = (n_words or 0) + n_end_tokens
    log_total = math.log10(
        n_train_tokens + _PSEUDO_COUNT * (n_distinct + bool(n_end_tokens) + 1)
    )

    keys, counts, min_frequent_count = collect_most_frequent(
        word_counts, broadcast_words
    )
    smoothed_log_counts = np.log10(np.append(counts, 0) + _PSEUDO_COUNT)
    broadcast_counts = documents.sparkSession.sparkContext.broadcast(
        (pd.Index(keys), smoothed_log_counts)
    )

    def score_frequent_words(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _look_up(texts[rows], *broadcast_counts.value)
                for rows in iter_chunk_slices(texts)
            ]
        )

    lookup_result = F.arrow_udf(
        score_frequent_words, "n_words long, log_counts double, rare array<long>"
    )("text")
    passthrough = F.struct("*").withField("text", F.lit("")).alias("row")
    partial_scores = documents.select(passthrough, lookup_result.alias("found")).select(
        "row", "found.*"
    )
    partial_scores = checkpoint_and_release_shuffles(
        partial_scores.withColumn("serial", F.monotonically_increasing_id())
    )

    rare_scores = (
        partial_scores.select("serial", F.explode("rare").alias("key"))
        .join(word_counts.where(F.col("count") < min_frequent_count), "key")
        .groupBy("serial")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") / _PSEUDO_COUNT + 1)).alias("rare_gain"),
        )
    )
    n_tokens = F.col("n_words") + 1
    n_known = n_tokens - int(not n_end_tokens) - F.col("n_rare") + F.col("rare_known")
    log_counts = (
        F.col("log_counts")
        + F.col("rare_gain")
        + math.log10(n_end_tokens + _PSEUDO_COUNT)
    )
    scored_row = (
        F.col("row")
        .withField("n_tokens", n_tokens)
        .withField("n_known", n_known)
        .withField("train_tokens", F.lit(n_train_tokens).cast("long"))
        .withField("base_score", log_counts - n_tokens * log_total)
    )
    return (
        partial_scores.withColumn("n_rare", F.size("rare"))
        .join(rare_scores, "serial", "left")
        .fillna(0, ["rare_known", "rare_gain"])
        .select(scored_row.dropFields("text").alias("row"))
        .select("row.*")
    )


def _count_words(texts: pa.Array) -> KeyCounts:
    hashes, _ = hash_words(pc.ascii_lower(texts))
    return count_by_key(hashes)


def _look_up(texts: pa.Array, keys: pd.Index, log_counts: np.ndarray) -> pa.StructArray:
    """Score texts as if only the frequent words were known, and list the other words' hashes.

    ``log_counts`` has one value per key, followed by the value for out-of-vocabulary words.
    """
    hashes, offsets = hash_words(pc.ascii_lower(texts))
    key_indices = keys.get_indexer(hashes)
    rare_indices = np.flatnonzero(key_indices < 0)
    return pa.StructArray.from_arrays(
        [
            np.diff(offsets),
            row_sums(log_counts[key_indices], offsets),
            to_list_array(hashes[rare_indices], np.searchsorted(rare_indices, offsets)),
        ],
        ["n_words", "log_counts", "rare"],
    )
