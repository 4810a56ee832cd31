"""Split conversations into training windows that fit a token budget.

Window boundaries are chosen from prefix sums of the per-turn token counts and always fall between
turns. Subsequent windows start with the system turn and a few turns of history. These are context
only: each assistant message is included in the loss mask of exactly one window.

To avoid loading a whole conversation into one task, a window also ends wherever the turn number
crosses a multiple of ``segment_turns``. Context turns are replicated to the segments that need them.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from platecount.errors import JobRejectedError
from platecount.llm.arrays import iter_chunk_slices
from platecount.llm.chat_template import (
    START_MARKER,
    parse_turns,
    render_turn,
    unescape,
)
from platecount.llm.tokens import SubwordTokenizer

Row = dict[str, Any]

_WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "segment": pa.int64(),
        "window": pa.int32(),
        "text": pa.string(),
        "n_tokens": pa.int64(),
        "repeated_turns": pa.int32(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
    }
)
_ROWS_PER_BATCH = 256
_MAX_INT64 = (1 << 63) - 1


@dataclass(frozen=True)
class WindowConfig:
    """Window limits: up to ``max_tokens`` tokens, repeating up to ``history_turns`` turns if they fit."""

    max_tokens: int = 2048
    history_turns: int = 2
    segment_turns: int = 512

    def __post_init__(self):
        if self.max_tokens < 1 or not 0 <= self.history_turns < self.segment_turns:
            raise JobRejectedError(
                "the budget must be positive, and the history shorter than a segment"
            )


def format_conversations(
    turns_df: DataFrame,
    tokenizer: SubwordTokenizer,
    budget: WindowConfig = WindowConfig(),
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as windows, ordered by ``segment`` and ``window``.

    Each window has its formatted ``text``, ``n_tokens``, the number of leading ``repeated_turns``,
    and ``loss_spans``: the code point ranges of the assistant messages that are not repeated context.

    Turns are never split or truncated. A turn that doesn't fit alongside the system turn gets its
    own window, whose ``n_tokens`` exceeds the budget. A null role or text is treated as empty. Turns
    with the same number are ordered by role and text, duplicates are kept, and null turn numbers
    sort last. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """

    def count_tokens(roles: pa.Array, texts: pa.Array) -> pa.Array:
        counts = []
        for chunk in iter_chunk_slices(texts):
            parts = map(render_turn, roles[chunk].to_pylist(), texts[chunk].to_pylist())
            counts.append(
                np.diff(tokenizer.encode(pa.array(map("".join, parts), pa.string()))[1])
            )
        return pa.array(np.concatenate(counts))

    start_tokens = len(tokenizer.encode(pa.array([START_MARKER]))[0])
    window_spec = Window.partitionBy("conv_id", "segment").orderBy(
        "turn", "role", "text"
    )
    return (
        _assign_segments(turns_df, budget)
        .withColumn("tokens", F.arrow_udf(count_tokens, "long")("role", "text"))
        .withColumn(
            "end",
            F.sum("tokens").over(window_spec.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .sortWithinPartitions("conv_id", "segment", "end")
        .mapInArrow(
            partial(_build_windows, budget=budget, start_tokens=start_tokens),
            from_arrow_schema(_WINDOW_SCHEMA),
        )
    )


def compute_conversation_digests(windows_df: DataFrame) -> DataFrame:
    """Parse the windows and return counts and SHA-256 digests, one row per conversation.

    ``turns_sha256`` hashes the role, a newline, the text and a newline for each turn. ``loss_sha256``
    hashes the unescaped text in the loss mask. Partial digests can't be merged, so all windows of a
    conversation are streamed through a single task in small chunks.
    """

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_iter_rows(batches), itemgetter("conv_id"))
        return _to_record_batches(
            (_compute_digest(*conversation) for conversation in conversations),
            _DIGEST_SCHEMA,
        )

    sorted_df = windows_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment", "window"
    )
    return sorted_df.mapInArrow(digest_partition, from_arrow_schema(_DIGEST_SCHEMA))


def _assign_segments(turns_df: DataFrame, budget: WindowConfig) -> DataFrame:
    """Assign each turn a ``segment`` and copy it, flagged as ``context``, to later ones that need it."""
    segment_size = F.lit(budget.segment_turns)
    turn_number = F.greatest("turn", F.lit(0))
    segmented_df = turns_df.select(
        F.col("conv_id").cast("long"),
        F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_INT64)).alias("turn"),
        "role",
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("segment", F.call_function("div", turn_number, segment_size))

    is_system = F.col("role").eqNullSafe("system")
    first_system = F.min(F.struct("turn", "role", "text", "segment")).alias("system")
    system_turns_df = (
        segmented_df.where(is_system)
        .groupBy(F.col("conv_id").alias("owner"))
        .agg(first_system)
    )
    system_context_df = (
        segmented_df.where(F.col("segment") > 0)
        .select("conv_id", "segment")
        .distinct()
        .join(system_turns_df, F.col("conv_id").eqNullSafe(F.col("owner")))
        .where(F.col("segment") > F.col("system.segment"))
        .select("conv_id", "system.turn", "system.role", "system.text", "segment")
    )
    is_history = ~is_system & (
        turn_number % segment_size >= segment_size - budget.history_turns
    )
    context_flags = F.when(is_history, F.lit([False, True])).otherwise(F.lit([False]))
    return (
        segmented_df.withColumn("context", F.explode(context_flags))
        .withColumn("segment", F.col("segment") + F.col("context").cast("long"))
        .unionByName(system_context_df.withColumn("context", F.lit(True)))
        .fillna("", "role")
    )


def _build_windows(
    batches: Iterator[pa.RecordBatch], budget: WindowConfig, start_tokens: int
) -> Iterator[pa.RecordBatch]:
    available_tokens = budget.max_tokens - start_tokens
    windows = (
        {"conv_id": conv_id, "segment": segment, "window": index}
        | _render_window(*window_turns, start_tokens)
        for (conv_id, segment), turns in groupby(
            _iter_rows(batches), itemgetter("conv_id", "segment")
        )
        for index, window_turns in enumerate(
            _split_into_windows(turns, available_tokens, budget.history_turns)
        )
    )
    return _to_record_batches(windows, _WINDOW_SCHEMA)


def _split_into_windows(
    turns: Iterable[Row], available_tokens: int, history_turns: int
) -> Iterator[tuple[list[Row], list[Row]]]:
    """Yield ``(context_turns, new_turns)`` for each window in a segment."""
    system_turns = []
    history = deque(maxlen=history_turns)
    context_turns, new_turns, max_end = [], [], 0
    for turn in turns:
        if new_turns and turn["end"] > max_end:
            yield context_turns, new_turns
            new_turns = []
        if not turn["context"]:
            if not new_turns:
                context_turns = [*system_turns, *history]
                while (
                    len(context_turns) > len(system_turns)
                    and _tokens([*context_turns, turn]) > available_tokens
                ):
                    del context_turns[len(system_turns)]
                max_end = (
                    turn["end"] + available_tokens - _tokens([*context_turns, turn])
                )
            new_turns.append(turn)
        if turn["role"] == "system" and not system_turns:
            system_turns = [turn]
        else:
            history.append(turn)
    if new_turns:
        yield context_turns, new_turns


def _tokens(turns: list[Row]) -> int:
    return sum(turn["tokens"] for turn in turns)


def _render_window(
    context_turns: list[Row], new_turns: list[Row], start_tokens: int
) -> Row:
    parts = [START_MARKER]
    length = len(START_MARKER)
    loss_spans = []
    for index, turn in enumerate(context_turns + new_turns):
        opening, text, closing = render_turn(turn["role"], turn["text"])
        start = length + len(opening)
        if index >= len(context_turns) and turn["role"] == "assistant":
            loss_spans.append({"start": start, "end": start + len(text)})
        parts += opening, text, closing
        length = start + len(text) + len(closing)
    return {
        "text": "".join(parts),
        "n_tokens": start_tokens + _tokens(context_turns + new_turns),
        "repeated_turns": len(context_turns),
        "loss_spans": loss_spans,
    }


def _compute_digest(conv_id: int | None, windows: Iterable[Row]) -> Row:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars", "n_windows"], 0)
    for window in windows:
        for role, text in islice(
            parse_turns(window["text"]), window["repeated_turns"], None
        ):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in window["loss_spans"]:
            target = unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(target.encode())
            counts["loss_chars"] += len(target)
        counts["formatted_chars"] += len(window["text"])
        counts["n_windows"] += 1
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id} | counts | digests


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[Row]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            yield from batch[chunk].to_pylist()


def _to_record_batches(
    rows: Iterator[Row], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)
