"""The root folder for all job output."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

from platecount.session import new_shared_path
from platecount.sinks.table import Table

logger = logging.getLogger(__name__)


class Warehouse:
    """Provides access to the tables under ``root``.

    Jobs that use the same root share state. If no root is given, the run writes to a new folder
    inside the session's shared folder.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_shared_path(spark, "warehouse")).rstrip("/")
        if not root:
            logger.info("no out_dir was given, so this run writes to %s", self.root)

    def path(self, name: str) -> str:
        """Return the path of the table or folder ``name``."""
        return f"{self.root}/{name}"

    def table(self, name: str, key: str | None = "country") -> Table:
        """Return a Parquet table bucketed by ``key`` for efficient single-key reads."""
        return Table(self.spark, self.path(name), key)

    def monthly(self, name: str) -> Table:
        """Return a table bucketed by market and partitioned by month, for monthly updates."""
        return Table(self.spark, self.path(name), by_month=True)

    def log(self, name: str) -> Table:
        """Return a narrow run log table under ``logs``, unbucketed as it is always read in full."""
        return self.table(f"logs/{name}", key=None)

    def dataset(
        self, name: str, country: str | None = None, compression: str | None = None
    ) -> Table:
        """Return a CSV table with headers under ``datasets``.

        Single-market datasets have their own path, so they never overwrite the all-market one.
        """
        folder = (
            "datasets" if country is None else f"datasets/markets/{country.lower()}"
        )
        path = self.path(f"{folder}/{name}")
        return Table(self.spark, path, None, "csv", compression=compression)

    def exports(self, name: str) -> Table:
        """Return a gzipped CSV table with headers under ``exports``, bucketed by request ID."""
        path = self.path(f"exports/{name}")
        return Table(self.spark, path, "request_id", "csv", compression="gzip")
