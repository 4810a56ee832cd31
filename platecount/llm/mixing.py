"""Mix sources to target weights using deterministic hash-based sampling.

Each source is repeated for as many full epochs as its target allows. The remainder is filled with
documents whose hash (``draw``) is below the source's threshold. The threshold comes from a histogram
of word counts by hash bucket, refining only the boundary bucket. Documents are never sorted, and
mixes are nested: the sample for a larger target is a superset of the sample for a smaller one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platecount.errors import JobRejectedError
from platecount.execution import broadcast_if_small
from platecount.llm.execution import checkpoint_and_release_shuffles
from platecount.llm.words import WORD_PATTERN, word_count

_SAMPLE_HASH_BITS = 60
_BUCKET_BITS = 10


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Return checkpointed ``(doc_id, source, size, draw)`` per document. Null text has size 0."""
    size = word_count(F.col("text")).alias("size")
    return checkpoint_and_release_shuffles(
        documents.select("doc_id", "source", size, _sample_hash().alias("draw"))
    )


def cyclic_weights(
    document_sizes: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Return ``(source, weight)``, assigning ``cycle`` round-robin in code point order, nulls last."""
    sort_order = F.col("source").asc_nulls_last()
    sources = document_sizes.select("source").distinct().repartitionByRange(sort_order)
    sources = checkpoint_and_release_shuffles(
        sources.withColumn("part", F.spark_partition_id())
    )
    partition_sizes = dict(sources.groupBy("part").count().collect())
    partition_offsets = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    local_rank = F.row_number().over(Window.partitionBy("part").orderBy(sort_order)) - 1
    cycle_index = (F.lit(list(partition_offsets))[F.col("part")] + local_rank) % len(
        cycle
    )
    return sources.select(
        "source", F.lit(list(map(float, cycle)))[cycle_index].alias("weight")
    )


def plan_mix(
    document_sizes: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = 3,
) -> DataFrame:
    """Return ``(source, source_size, target, epochs, threshold)`` for each source.

    ``document_sizes`` comes from :func:`compute_document_sizes`. A ``fraction`` of the total word
    count is allocated to sources by ``weights``, which is ``(source, weight)``. Targets are capped at
    ``max_epochs`` times the source size, and the excess is redistributed. Null is treated as a regular
    source. Sources without a positive weight get nothing; multiple weights for a source are summed.
    """
    if fraction < 0 or max_epochs < 1:
        raise JobRejectedError(
            "the share can't be negative, and max_epochs must be at least 1"
        )
    sources = checkpoint_and_release_shuffles(
        document_sizes.select("source", "size")
        .unionByName(weights.select("source", "weight"), allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            F.greatest(F.sum("weight").cast("double"), F.lit(0.0)).alias("weight"),
        )
        .dropna(subset="source_size")
    )
    cap = F.col("source_size") * max_epochs
    target = F.least(
        cap, F.col("weight") * _solve_words_per_weight(sources, cap, fraction)
    )
    target_words = F.round(target).cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    budgets = sources.select(
        "source",
        "source_size",
        target.alias("target"),
        F.call_function("div", target_words, epoch_size).alias("epochs"),
        (target_words % epoch_size).alias("missing"),
    )
    return checkpoint_and_release_shuffles(_with_thresholds(document_sizes, budgets))


def with_copy_counts(document_sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Add each document's number of ``copies`` in the mix, plus its source's size and target."""
    copies = F.when(F.col("size") > 0, _copy_count()).otherwise(0)
    return _join_plan(document_sizes, plan).select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
    )


def apply_mix_plan(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row as many times as the plan specifies, preserving all columns.

    Documents are never split, so a source misses its target by at most half a document. Documents
    without words are dropped. Rows with the same id and text share a hash and are sampled together.
    """
    non_empty_df = documents.filter(F.col("text").rlike(WORD_PATTERN))
    hashed_df = non_empty_df.select(
        F.struct("*").alias("row"), "source", _sample_hash().alias("draw")
    )
    exploded_copies = F.explode(F.array_repeat(F.lit(True), _copy_count().cast("int")))
    return _join_plan(hashed_df, plan).select("row", exploded_copies).select("row.*")


def _sample_hash() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - _SAMPLE_HASH_BITS)


def _copy_count() -> Column:
    return F.col("epochs") + (F.col("draw") < F.col("threshold")).cast("long")


def _join_plan(df: DataFrame, plan: DataFrame) -> DataFrame:
    plan = broadcast_if_small(plan.withColumnRenamed("source", "planned_source"))
    return df.join(plan, F.col("source").eqNullSafe(F.col("planned_source")))


def _solve_words_per_weight(sources: DataFrame, cap: Column, fraction: float) -> float:
    """Increase the words per unit of weight until no additional source reaches its cap."""
    words_per_weight = 0.0
    while True:
        is_capped = cap <= F.col("weight") * words_per_weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (
                next_estimate := (fraction * total_words - capped_words)
                / uncapped_weight
            )
            <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = next_estimate


def _with_thresholds(document_sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Replace ``missing`` with the hash threshold that samples about that many words per source."""
    plan_cols = ["source", "source_size", "target", "epochs"]
    missing, words = F.col("missing"), F.col("words")
    resolved_dfs = [
        budgets.filter(missing == 0).select(*plan_cols, F.lit(0).cast("long"))
    ]
    boundaries = budgets.filter(missing > 0).withColumn("boundary", F.lit(0))
    for shift in range(_SAMPLE_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        if boundaries.isEmpty():
            break
        histogram = (
            _join_plan(document_sizes, boundaries)
            .filter(F.shiftright("draw", shift + _BUCKET_BITS) == F.col("boundary"))
            .groupBy(*plan_cols, "missing", F.shiftright("draw", shift).alias("bucket"))
            .agg(
                F.sum("size").alias("words"),
                F.min("draw").alias("low"),
                F.max("draw").alias("high"),
            )
        )
        preceding_words = (
            F.sum(words).over(Window.partitionBy("source").orderBy("bucket")) - words
        )
        remaining_df = histogram.withColumn("missing", missing - preceding_words)
        boundary_buckets = checkpoint_and_release_shuffles(
            remaining_df.filter((missing >= 0) & (missing < words))
        )

        has_single_hash = F.col("low") == F.col("high")
        round_up = (2 * missing >= words).cast("long")
        resolved_dfs.append(
            boundary_buckets.filter(has_single_hash).select(
                *plan_cols, F.col("low") + round_up
            )
        )
        boundary = F.col("bucket").alias("boundary")
        boundaries = boundary_buckets.filter(~has_single_hash).select(
            *plan_cols, "missing", boundary
        )
    return reduce(DataFrame.union, resolved_dfs).toDF(*plan_cols, "threshold")
