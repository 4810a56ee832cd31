"""Archive raw source files exactly as they were fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platecount.plans.loads.backlog import select_fetches, handling_once
from platecount.sinks.table import Table
from platecount.sinks.warehouse import Warehouse
from platecount.sources.outcomes import was_fetched

_FILE_VERSION_KEYS = ("country", "file_path", "sha256")


def archive_table(warehouse: Warehouse, feed: str) -> Table:
    """Return a feed's archive table, which holds the raw ``content`` of every file version."""
    return warehouse.table(f"archive/{feed}_files")


def quarantine_table(warehouse: Warehouse, feed: str) -> Table:
    """Return a feed's quarantine table, which holds unreadable fetches and their bodies."""
    return warehouse.table(f"quarantine/{feed}_files", key=None)


def archive_raw(releases: DataFrame, feed: str, warehouse: Warehouse) -> None:
    """Archive fetched files, valid or not, deduplicated by country, path and content hash."""
    with handling_once(releases, warehouse, f"{feed}_archive") as new_fetches:
        versions = _with_content_hash(new_fetches).select(
            *_FILE_VERSION_KEYS, "n_bytes", "content"
        )
        archive_table(warehouse, feed).append_new(versions, _FILE_VERSION_KEYS)


def record_fetches(releases: DataFrame, feed: str, warehouse: Warehouse) -> DataFrame:
    """Log each fetch's file version and return the first fetch time and fetch count per version."""
    table = warehouse.log(f"{feed}_fetches")
    with handling_once(releases, warehouse, f"{feed}_fetches") as new_fetches:
        fetches = _with_content_hash(new_fetches).select(
            "release_id", *_FILE_VERSION_KEYS, "n_bytes", "fetched_at"
        )
        table.append_new(fetches, ["release_id"])
    return (
        table.read()
        .groupBy(F.lit(feed).alias("feed"), *_FILE_VERSION_KEYS, "n_bytes")
        .agg(
            F.min("fetched_at").alias("first_fetched_at"),
            F.count("*").alias("n_fetches"),
        )
    )


def quarantine_files(
    releases: DataFrame, invalid_files: DataFrame, feed: str, warehouse: Warehouse
) -> None:
    """Quarantine the files listed in ``invalid_files`` for inspection, keyed by release ID."""
    table = quarantine_table(warehouse, feed)
    if table.exists():
        invalid_files = invalid_files.join(table.read(), "release_id", "left_anti")
    table.append(select_fetches(releases, invalid_files))


def _with_content_hash(releases: DataFrame) -> DataFrame:
    content = F.col("body").cast("binary")
    return releases.filter(was_fetched()).withColumns(
        {
            "content": content,
            "sha256": F.sha2(content, 256),
            "n_bytes": F.octet_length(content).cast("bigint"),
        }
    )
