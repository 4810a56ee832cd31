"""Remove substrings that already appear in an earlier document, using seed-and-extend matching.

1. Shuffle just the anchor hash and document id of each winnowed seed to find shared anchors. Most
   anchors occur in a single document, so the words around them are never shuffled.
2. Partition the remaining seeds by anchor, along with their context words (``stretch``), and extend
   them in both directions.
3. Merge each document's overlapping matches into maximal repeats and remove them.

To avoid skew, the seeds of a hot anchor (``crowded``) are not sent to a single task. They are first
expanded into every possible extension, and the extensions are matched with a min aggregation and a
join, which Spark can split across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platecount.llm.arrays import (
    lengths_to_offsets,
    iter_chunk_slices,
    coalesce_arrays,
    concat_ranges,
    to_list_array,
    rebatch_by_key,
)
from platecount.llm.execution import checkpoint_and_release_shuffles
from platecount.llm.seeds import RepeatConfig, extend_seeds, winnow
from platecount.llm.words import EncodedWords
from platecount.operators.joins import aggregate_for_skew_join

# An anchor is hot if it has more than HOT_ANCHOR_THRESHOLD seeds in one batch, or more than
# CROWDED_IN_CORPUS seeds across all documents.
SEEDS_PER_BATCH = 1 << 19
HOT_ANCHOR_THRESHOLD = 16
CROWDED_IN_CORPUS = 20_000

_SEED_SCHEMA = "anchor long, crowded boolean, doc_id long, version int, start int, lead int, stretch string"
_MATCH_SCHEMA = "doc_id long, version int, start int, end int"
_REMOVAL_RESULT_SCHEMA = "text string, n_words long, n_removed long, repeats array<struct<start: int, end: int>>"


def remove_repeats_with_stats(
    documents: DataFrame, repeat: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Remove from ``text`` spans of at least ``min_words`` words found under a smaller ``doc_id``.

    Adds ``n_words`` (the word count before removal), ``n_removed`` and ``repeats`` (the maximal
    removed spans, as half-open word ranges from ``start`` to ``end``). Existing columns with those
    names are replaced and all others are preserved.

    The remaining text keeps its whitespace, and null texts and texts without repeats are unchanged.
    Rows with the same ``doc_id`` are not matched against each other. Rows with a null id are left
    unchanged and never cause removals from other rows.
    """
    return _merge_result_columns(
        _with_removal_results(documents, repeat),
        "text",
        "n_words",
        "n_removed",
        "repeats",
    )


def deduplicate_substrings(
    documents: DataFrame, repeat: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Remove repeated substrings and drop rows that lose all their words.

    Uses the same matching as :func:`remove_repeats_with_stats`, but adds no columns.
    """
    not_fully_removed = F.col("cut.n_removed") < F.greatest("cut.n_words", F.lit(1))
    return _merge_result_columns(
        _with_removal_results(documents, repeat).where(not_fully_removed), "text"
    )


def _merge_result_columns(results_df: DataFrame, *column_names: str) -> DataFrame:
    row = F.col("row")
    for name in column_names:
        row = row.withField(name, F.col("cut")[name])
    return results_df.select(row.alias("row")).select("row.*")


def _with_removal_results(documents: DataFrame, repeat: RepeatConfig) -> DataFrame:
    """Return two structs: ``row`` (the input with its text blanked) and ``cut`` (the result)."""
    texts = documents.select(F.col("doc_id").cast("long"), "text").dropna()
    anchors = checkpoint_and_release_shuffles(_find_shared_anchors(texts, repeat))
    candidate_docs = texts.join(anchors, "doc_id").withColumn(
        "version", _text_version()
    )
    seeds = checkpoint_and_release_shuffles(
        candidate_docs.mapInArrow(partial(_extract_seeds, repeat=repeat), _SEED_SCHEMA)
    )

    matches = checkpoint_and_release_shuffles(
        seeds.where(~F.col("crowded"))
        .drop("crowded")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(partial(_extend_seed_batches, repeat=repeat), _MATCH_SCHEMA)
        .unionByName(
            checkpoint_and_release_shuffles(
                _match_hot_seeds(seeds.where("crowded"), repeat)
            )
        )
        .groupBy("doc_id", "version")
        .agg(F.collect_set(F.struct("start", "end")).alias("matches"))
    )
    passthrough = F.struct("*").withField("text", F.lit("")).alias("row")
    versioned_docs = documents.select(
        passthrough, "doc_id", "text", _text_version().alias("version")
    )
    # Mark the UDF nondeterministic so Spark doesn't run it for a filter and again for the result.
    removal_result = F.arrow_udf(
        _remove_matches, _REMOVAL_RESULT_SCHEMA
    ).asNondeterministic()("text", "matches")
    return versioned_docs.join(matches, ["doc_id", "version"], "left").select(
        "row", removal_result.alias("cut")
    )


def _text_version() -> Column:
    """Return a text hash that distinguishes rows with the same ``doc_id``."""
    return F.hash("text")


def _find_shared_anchors(texts: DataFrame, repeat: RepeatConfig) -> DataFrame:
    """Collect each document's hot anchors (``crowded``) and its other ``shared`` anchors."""
    anchors_df = texts.mapInArrow(
        partial(_extract_anchors, repeat=repeat),
        "anchor long, doc_id long, crowded boolean",
    )
    # Salt seeds already known to be hot by doc_id to avoid skew. A marker row with a null id passes
    # the hot flag on to the anchor's remaining seeds.
    anchor_window = Window.partitionBy(
        "anchor", F.when(F.col("crowded"), F.col("doc_id"))
    )
    is_hot = F.max("crowded").over(anchor_window) | (
        F.count("*").over(anchor_window) > CROWDED_IN_CORPUS
    )
    is_shared = F.min("doc_id").over(anchor_window) < F.max("doc_id").over(
        anchor_window
    )
    return (
        anchors_df.select(
            "anchor", "doc_id", is_hot.alias("crowded"), is_shared.alias("shared")
        )
        .where(F.col("doc_id").isNotNull() & (F.col("shared") | F.col("crowded")))
        .groupBy("doc_id")
        .agg(
            F.collect_set(F.when(~F.col("crowded"), F.col("anchor"))).alias("shared"),
            F.collect_set(F.when(F.col("crowded"), F.col("anchor"))).alias("crowded"),
        )
    )


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], repeat: RepeatConfig
) -> Iterator[pa.RecordBatch]:
    def winnow_chunk(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        seeds = winnow(EncodedWords.of(chunk["text"]), repeat)
        return seeds.anchor, chunk["doc_id"].to_numpy()[seeds.row]

    chunk_anchors = (
        winnow_chunk(batch[rows])
        for batch in batches
        for rows in iter_chunk_slices(batch["text"])
    )
    for anchors, doc_ids in coalesce_arrays(chunk_anchors, SEEDS_PER_BATCH):
        codes, distinct_anchors = pd.factorize(anchors)
        is_hot = np.bincount(codes) > HOT_ANCHOR_THRESHOLD
        column_names = ["anchor", "doc_id", "crowded"]
        yield pa.record_batch(
            [distinct_anchors[codes], doc_ids, is_hot[codes]], column_names
        )
        null_ids = pa.nulls(int(is_hot.sum()), pa.int64())
        yield pa.record_batch(
            [distinct_anchors[is_hot], null_ids, is_hot[is_hot]], column_names
        )


def _extract_seeds(
    batches: Iterator[pa.RecordBatch], repeat: RepeatConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the seeds of shared and hot anchors, along with their context words."""
    for chunk in (
        batch[rows] for batch in batches for rows in iter_chunk_slices(batch["text"])
    ):
        words = EncodedWords.of(chunk["text"])
        seeds = winnow(words, repeat)
        is_shared, is_hot = (
            pc.is_in(seeds.anchor, chunk[column].flatten()).to_numpy(
                zero_copy_only=False
            )
            for column in ("shared", "crowded")
        )
        seeds, is_hot = seeds.take(is_shared | is_hot), is_hot[is_shared | is_hot]
        context_words = words.vocabulary.take(
            words.codes[concat_ranges(seeds.start, seeds.length)]
        )
        yield pa.record_batch(
            {
                "anchor": seeds.anchor,
                "crowded": is_hot,
                "doc_id": chunk["doc_id"].take(seeds.row),
                "version": chunk["version"].take(seeds.row),
                "start": (seeds.start - words.bounds[seeds.row]).astype(np.int32),
                "lead": seeds.lead.astype(np.int32),
                "stretch": pc.binary_join(
                    to_list_array(context_words, lengths_to_offsets(seeds.length)), " "
                ),
            }
        )


def _extend_seed_batches(
    batches: Iterator[pa.RecordBatch], repeat: RepeatConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the matched word span of each seed that extends to a repeat."""
    for seeds in rebatch_by_key(batches, "anchor"):
        anchor_offsets = seeds["lead"].to_numpy()
        left, right = extend_seeds(
            EncodedWords.of(seeds["stretch"]),
            anchor_offsets,
            seeds["doc_id"].to_numpy(),
            repeat,
        )
        anchor_pos = seeds["start"].to_numpy() + anchor_offsets
        yield pa.record_batch(
            {
                "doc_id": seeds["doc_id"],
                "version": seeds["version"],
                "start": (anchor_pos - left).astype(np.int32),
                "end": (anchor_pos + repeat.anchor_words + right).astype(np.int32),
            }
        ).filter(left >= 0)


def _match_hot_seeds(seeds: DataFrame, repeat: RepeatConfig) -> DataFrame:
    """Return the ``min_words``-word extensions of hot seeds found under a smaller ``doc_id``."""
    start = F.col("start") + F.col("shift")
    ngram = F.array_join(F.slice("words", F.col("shift") + 1, repeat.min_words), " ")
    extensions = (
        seeds.withColumn("words", F.split("stretch", " "))
        .withColumn(
            "shift", F.explode(F.sequence(F.lit(0), F.size("words") - repeat.min_words))
        )
        .select("doc_id", "version", start.alias("start"), ngram.alias("words"))
    )
    min_doc_ids = aggregate_for_skew_join(
        extensions, "words", F.min("doc_id").alias("earliest")
    )
    return (
        extensions.join(min_doc_ids, "words")
        .where(F.col("doc_id") > F.col("earliest"))
        .select(
            "doc_id",
            "version",
            "start",
            (F.col("start") + repeat.min_words).alias("end"),
        )
    )


def _remove_matches(texts: pa.Array, matches: pa.Array) -> pa.Array:
    starts, ends = (field.to_numpy() for field in matches.flatten().flatten())
    offsets = lengths_to_offsets(pc.list_value_length(matches).fill_null(0).to_numpy())
    results = (
        _remove_spans(text.as_py(), starts[low:high], ends[low:high])
        for text, low, high in zip(texts.cast(pa.binary()), offsets, offsets[1:])
    )
    cleaned_texts, n_words, removed_spans = zip(*results)
    repeats = pa.StructArray.from_arrays(
        np.concatenate(removed_spans).astype(np.int32).T, ["start", "end"]
    )
    fields = {
        "text": pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        "n_words": pa.array(n_words, pa.int64()),
        "n_removed": pa.array(
            [np.diff(spans).sum() for spans in removed_spans], pa.int64()
        ),
        "repeats": to_list_array(
            repeats, lengths_to_offsets([len(spans) for spans in removed_spans])
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _remove_spans(
    text: bytes | None, starts: np.ndarray, ends: np.ndarray
) -> tuple[bytes | None, int, np.ndarray]:
    """Remove word spans and return the remaining text, original word count and merged spans."""
    byte_values = np.frombuffer(b" " + (text or b""), np.uint8)
    is_whitespace = (byte_values == 0x20) | (
        (byte_values >= 0x09) & (byte_values <= 0x0D)
    )
    word_starts = np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:])
    n_words = len(word_starts)
    if len(starts) == 0:
        return text, n_words, np.empty((0, 2), np.int64)

    coverage_deltas = np.bincount(starts, minlength=n_words + 1) - np.bincount(
        ends, minlength=n_words + 1
    )
    span_bounds = np.flatnonzero(np.diff(np.cumsum(coverage_deltas) > 0, prepend=False))
    # Remove each repeat with its trailing whitespace, or its leading whitespace if it ends the text.
    byte_offsets = [
        0,
        *np.append(word_starts, len(text))[span_bounds].tolist(),
        len(text),
    ]
    cleaned_text = b"".join(
        text[low:high] for low, high in zip(byte_offsets[::2], byte_offsets[1::2])
    )
    return (
        cleaned_text.rstrip() if span_bounds[-1] == n_words else cleaned_text,
        n_words,
        span_bounds.reshape(-1, 2),
    )
