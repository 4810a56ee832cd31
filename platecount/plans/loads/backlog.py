"""Track processed fetches so that each run loads only new ones.

A release table stores the body of every file ever fetched, so fetches are first filtered on its
metadata columns and only the matching bodies are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from platecount.operators.joins import semi_join_with_time_pushdown
from platecount.sinks.table import Table
from platecount.sinks.warehouse import Warehouse


def select_fetches(releases: DataFrame, fetch_keys: DataFrame) -> DataFrame:
    """Return the fetches, including bodies, whose ID and fetch time appear in ``fetch_keys``."""
    return semi_join_with_time_pushdown(
        releases, fetch_keys, "release_id", "fetched_at"
    )


def filter_unlogged_fetches(log: Table, releases: DataFrame) -> DataFrame:
    """Return the fetches whose ``release_id`` is not yet in the log."""
    if not log.exists():
        return releases
    return select_fetches(
        releases, releases.join(log.read(), "release_id", "left_anti")
    )


@contextmanager
def handling_once(
    releases: DataFrame, warehouse: Warehouse, task: str
) -> Iterator[DataFrame]:
    """Yield the fetches ``task`` has not yet processed, and mark them as processed on success."""
    processed_log = warehouse.log(f"handled/{task}")
    new_fetches = filter_unlogged_fetches(processed_log, releases)
    yield new_fetches
    processed_log.append(new_fetches.select("release_id"))
