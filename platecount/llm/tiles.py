"""All-pairs comparison within a group, split into tiles of bounded size.

A large group is split into blocks and each tile covers one pair of blocks, so no task ever holds a
whole group. Tiles do not emit all matching pairs: each emits at most one edge per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platecount.execution import distribute
from platecount.llm.arrays import offsets_to_row_indices, run_offsets, rebatch_by_key
from platecount.operators.joins import aggregate_for_skew_join

# A tile's rows are sorted by side. BOTH is compared with all later rows, and LEFT with all RIGHT.
BOTH, LEFT, RIGHT = range(3)


def assign_tiles(members: DataFrame, key: str, block_weight: int) -> DataFrame:
    """Replicate each member once per tile it belongs to, adding ``tile`` and ``side`` columns.

    ``members`` must have ``group``, ``weight``, a ``passive`` flag, and the ``key`` column, which
    is hashed to assign blocks. Each pair within a group is compared in exactly one tile, unless
    both members are passive.
    """
    passive = F.col("passive")
    total_weight = F.sum("weight")
    active_weight = F.sum(F.when(~passive, F.col("weight")))
    group_sizes = aggregate_for_skew_join(
        members,
        "group",
        (total_weight <= 2 * block_weight).alias("small"),
        F.ceil(active_weight / block_weight).alias("active_blocks"),
        F.ceil((total_weight - active_weight) / block_weight).alias("passive_blocks"),
    )
    is_small = F.col("small")
    n_active = F.col("active_blocks")
    n_passive = F.col("passive_blocks")
    key_hash = F.xxhash64(key)
    hashed_block = F.when(passive, n_active + F.pmod(key_hash, n_passive)).otherwise(
        F.pmod(key_hash, n_active)
    )
    n_tiles = (
        F.when(is_small, 1).when(passive, n_active).otherwise(n_active + n_passive)
    )
    block = F.when(is_small, 0).otherwise(hashed_block)
    other_block = F.col("other_block")
    side = (
        F.when(passive | (block > other_block), RIGHT)
        .when(block < other_block, LEFT)
        .otherwise(BOTH)
    )
    return (
        members.join(group_sizes.filter(n_active > 0), "group")
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .select(
            *members.columns,
            F.xxhash64(
                "group", F.least(block, other_block), F.greatest(block, other_block)
            ).alias("tile"),
            side.alias("side"),
        )
    )


def partition_by_tile(df: DataFrame) -> DataFrame:
    """Repartition by tile and sort each partition by tile and side, as the comparisons require."""
    return distribute(df, "tile").sortWithinPartitions("tile", "side")


def iter_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one record batch per tile from a partition produced by :func:`partition_by_tile`."""
    for batch in rebatch_by_key(batches, "tile"):
        offsets = run_offsets(batch["tile"].to_numpy()).tolist()
        yield from (batch[start:end] for start, end in zip(offsets, offsets[1:]))


def comparison_ranges(tiles: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``[start, end)`` range of rows to compare each row with, given complete tiles."""
    side = tiles["side"].to_numpy()
    offsets = run_offsets(tiles["tile"].to_numpy())
    tile_indices = offsets_to_row_indices(offsets)
    end = offsets[1:][tile_indices]
    first_right = (
        end
        - np.bincount(tile_indices[side == RIGHT], minlength=len(offsets))[tile_indices]
    )
    next_row = np.arange(1, len(side) + 1)
    return np.select([side == BOTH, side == LEFT], [next_row, first_right], end), end


class TileComponents:
    """Tracks the connected components of a tile's rows as edges are added."""

    def __init__(self, n_rows: int):
        self._labels = np.arange(n_rows)

    def apart(self, row: int, others: np.ndarray) -> np.ndarray:
        """Return the rows in ``others`` that are not yet in the same component as ``row``."""
        return others[self._labels[others] != self._labels[row]]

    def link(self, row: int, others: np.ndarray) -> None:
        """Merge the components of ``others`` into the component of ``row``."""
        if len(others := self.apart(row, others)):
            should_merge = np.zeros(len(self._labels), bool)
            should_merge[self._labels[others]] = True
            self._labels[should_merge[self._labels]] = self._labels[row]

    def lowest(self, ids: np.ndarray) -> np.ndarray:
        """Return, for each row, the minimum of ``ids`` over its component."""
        min_ids = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(min_ids, self._labels, ids)
        return min_ids[self._labels]
