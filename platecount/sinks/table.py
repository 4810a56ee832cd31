"""Versioned tables with atomic commits, so an interrupted run cannot corrupt them.

Spark's native overwrite deletes the old files before the new ones are in place, and a failed append
can leave partial data. Each write therefore goes to a new folder and becomes visible only once a
small version file lists that folder. Files are never modified or deleted. A table supports one
writer at a time; a concurrent writer fails instead of losing rows.

Rows are bucketed by a key, usually the market. Partitioning by market would create millions of tiny
files, so the key is hashed into a fixed number of bucket folders and files are sorted by it.
Reading one market scans one bucket, and Parquet statistics skip the other markets in it. Tables
updated a month at a time are also partitioned by month, so an update leaves other months untouched.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platecount.execution import estimate_num_partitions
from platecount.operators.joins import null_safe_anti_join, semi_join
from platecount.sinks.files import Folder
from platecount.sinks.versions import NO_BATCH, Version, VersionLog

# Bucket count for new, overwritten or compacted tables. Aim for a few GB per bucket.
BUCKETS_SETTING = "spark.platecount.buckets"
_DEFAULT_BUCKETS = 8

# A monthly table already has about this many month partitions, so it needs fewer buckets.
_TYPICAL_MONTH_COUNT = 128

# Extra shuffle partitions make collisions between buckets unlikely. Empty ones cost nothing.
_MIN_WRITE_PARTITIONS = 128

# Column holding the partition ID assigned by :func:`repartition_by_bucket`.
PARTITION_COLUMN = "_part"

# Standard CSV that preserves whitespace, quotes and newlines, and keeps "" distinct from null.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {"parquet": {}, "csv": CSV_OPTIONS}
_FAST_GZIP_OPTIONS = {"zlib.compress.level": "THREE"}
_READ_OPTIONS = {
    "parquet": {},
    "csv": CSV_OPTIONS | {"multiLine": "true", "nullValue": "\0null\0"},
}


class Table:
    """A versioned Parquet or CSV table stored under ``path``.

    ``key``, ``file_format``, ``by_month`` and ``compression`` set the layout of a new or fully
    overwritten table; an existing table keeps its stored layout. Writes skip the shuffle if there
    is no key, or if ``dealt`` marks the input as pre-partitioned by :func:`repartition_by_bucket`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str | None = "country",
        file_format: str = "parquet",
        by_month: bool = False,
        compression: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self._key = key
        self._file_format = file_format
        self._by_month = by_month
        self._compression = compression
        self._versions = VersionLog(spark, path)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._versions.latest_number() > 0

    def last_batch(self) -> int:
        """Return the highest committed ``batch_id``."""
        return self._versions.current().batch_id if self.exists() else NO_BATCH

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, so its replay must be skipped."""
        return self.exists() and batch_id <= self.last_batch()

    def folders(self) -> list[str]:
        """Return the current version's data folders, for tools that read the files directly."""
        return [f"{self.path}/{name}" for name in self._versions.current().folders]

    def unused_folders(self) -> list[str]:
        """Return folders orphaned by superseded or failed writes.

        They are safe to delete while no job is running.
        """
        version = self._versions.current()
        data_folder = Folder(self.spark, f"{self.path}/data")
        used = set(version.folders)
        partly_used = {"/".join(name.split("/")[:2]) for name in used} - used
        written = []
        for name in (f"data/{write_dir}" for write_dir in data_folder.names()):
            written += self._parts(version, name) if name in partly_used else [name]
        return [f"{self.path}/{name}" for name in written if name not in used]

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes don't affect the returned DataFrame."""
        version = self._versions.current()
        return self._load(version, version.folders)

    def lookup(self, value: str | int) -> DataFrame:
        """Return the rows for one key value, scanning only its bucket."""
        version = self._versions.current()
        if version.key is None:
            raise ValueError(f"{self.path} is not laid out by a key")
        key_value = F.lit(value).cast(version.row_type[version.key].dataType)
        key_df = self.spark.range(1).select(key_value.alias(version.key))
        df = self._load(version, self._folders_holding(version, key_df))
        return df.filter(F.col(version.key) == key_value)

    def read_groups(self, groups_df: DataFrame) -> DataFrame:
        """Return the rows that match ``groups_df`` on all of its columns."""
        version = self._versions.current()
        return semi_join(
            self._load(version, self._folders_holding(version, groups_df)), groups_df
        )

    def overwrite(self, df: DataFrame, dealt: bool = False) -> DataFrame:
        """Overwrite the whole table and return it as read back from storage."""
        version = replace(
            self._blank(df),
            number=self._versions.latest_number(),
            batch_id=self.last_batch(),
        )
        new_folders = self._save(version, df, dealt)
        self._versions.commit(version, new_folders)
        return self._load(version, new_folders)

    def create_if_absent(self, df: DataFrame) -> None:
        """Create the table from ``df`` unless it already exists."""
        if not self.exists():
            self.overwrite(df)

    def append(
        self, df: DataFrame, batch_id: int = NO_BATCH, dealt: bool = False
    ) -> DataFrame:
        """Append ``df`` and return the new rows as read back from storage."""
        version = self._current_or_blank(df)
        new_folders = self._save(version, df, dealt)
        self._versions.commit(version, version.folders + new_folders, batch_id)
        return self._load(version, new_folders)

    def append_new(
        self, df: DataFrame, keys: Sequence[str], within: DataFrame | None = None
    ) -> DataFrame:
        """Deduplicate on ``keys``, then append and return the rows whose keys aren't stored yet.

        Key comparison is null-safe. ``within`` may list groups that cover all of ``df``, such as
        its months. Existing rows in other groups are then neither compared nor shuffled.
        """
        df = df.dropDuplicates(list(keys))
        if self.exists():
            existing_df = self.read() if within is None else self.read_groups(within)
            df = null_safe_anti_join(df, existing_df.select(*keys).distinct())
        return self.append(df)

    def replace_groups(
        self, df: DataFrame, groups_df: DataFrame, batch_id: int = NO_BATCH
    ) -> None:
        """Replace all rows that match ``groups_df`` on its columns with ``df``.

        Every row of ``df`` must belong to one of the groups; a group with no new rows is deleted.
        Only the affected bucket and month partitions are rewritten.
        """
        version = self._current_or_blank(df)
        affected = self._folders_holding(version, groups_df)
        if affected:
            df = null_safe_anti_join(
                self._load(version, affected), groups_df
            ).unionByName(df)
        unaffected = sorted(set(version.folders) - set(affected))
        self._versions.commit(version, unaffected + self._save(version, df), batch_id)

    def compact(self) -> None:
        """Rewrite the table to merge small files and apply the configured bucket count."""
        version = self._versions.current()
        resized = replace(version, buckets=self._buckets(version.by_month))
        self._versions.commit(
            resized, self._save(resized, self._load(version, version.folders))
        )

    def _current_or_blank(self, df: DataFrame) -> Version:
        return self._versions.current() if self.exists() else self._blank(df)

    def _blank(self, df: DataFrame) -> Version:
        layout = (
            self._key,
            self._buckets(self._by_month),
            self._by_month,
            self._compression,
        )
        return Version(df.schema.jsonValue(), self._file_format, *layout)

    def _buckets(self, by_month: bool) -> int:
        num_buckets = _get_num_buckets(self.spark)
        return -(-num_buckets // _TYPICAL_MONTH_COUNT) if by_month else num_buckets

    def _folders_holding(self, version: Version, groups_df: DataFrame) -> list[str]:
        partition_cols = _partition_columns(version, groups_df.columns)
        if not version.folders or not partition_cols:
            return version.folders
        # Collects at most one row per month and bucket, regardless of the number of groups.
        segments = (
            F.concat(F.lit(f"{name}="), value) for name, value in partition_cols.items()
        )
        target_specs = set(map(tuple, groups_df.select(*segments).distinct().collect()))

        def get_partition_spec(folder: str) -> tuple[str, ...]:
            return tuple(
                seg
                for seg in folder.split("/")
                if seg.partition("=")[0] in partition_cols
            )

        return [
            folder
            for folder in version.folders
            if get_partition_spec(folder) in target_specs
        ]

    def _load(self, version: Version, folders: list[str]) -> DataFrame:
        if not folders:
            # limit(0) lets the optimizer treat this as an empty relation and skip execution.
            return self.spark.createDataFrame([], version.row_type).limit(0)
        paths = [f"{self.path}/{name}" for name in folders]
        options = _READ_OPTIONS[version.file_format]
        return self.spark.read.load(
            paths, version.file_format, version.row_type, **options
        )

    def _save(self, version: Version, df: DataFrame, dealt: bool = False) -> list[str]:
        """Write ``df`` to a new folder and return that folder or its bucket subfolders."""
        schema = version.row_type
        if dict(df.dtypes) != {
            field.name: field.dataType.simpleString() for field in schema
        }:
            raise ValueError(
                f"{self.path} holds {schema.simpleString()}, not {df.schema.simpleString()}"
            )
        name = f"data/{version.number + 1:010d}-{uuid4().hex[:8]}"
        path = f"{self.path}/{name}"
        options = _WRITE_OPTIONS[version.file_format]
        if version.compression:
            options = (
                options | _FAST_GZIP_OPTIONS | {"compression": version.compression}
            )
        if version.key is None:
            df.select(*schema.names).write.save(path, version.file_format, **options)
            return [name]
        partition_cols = _partition_columns(version, schema.names)
        df = df.select(*schema.names).withColumns(partition_cols)
        if not dealt:
            # Rebalancing writes few files per bucket while splitting a skewed key across tasks.
            num_partitions = max(version.buckets, _MIN_WRITE_PARTITIONS)
            df = df.hint("rebalance", num_partitions, *partition_cols)
        sorted_df = df.sortWithinPartitions(*partition_cols, version.key)
        sorted_df.write.save(
            path, version.file_format, partitionBy=list(partition_cols), **options
        )
        return self._parts(version, name)

    def _parts(self, version: Version, name: str) -> list[str]:
        pattern = "month=*/bucket=*" if version.by_month else "bucket=*"
        partition_dirs = Folder(self.spark, f"{self.path}/{name}").matching(pattern)
        return [f"{name}/{partition_dir}" for partition_dir in partition_dirs]


def repartition_by_bucket(
    df: DataFrame, key: str, num_rows: int, *within: str
) -> DataFrame:
    """Repartition so that each task gets a slice of one bucket, small enough to sort in memory.

    ``num_rows`` is the estimated output row count. Rows with equal ``key`` and ``within`` values
    are co-located, so ``within`` lets a skewed key be split. Before being written with
    ``dealt=True``, the result can be exploded, or grouped by keys that include
    :data:`PARTITION_COLUMN`, without another shuffle.
    """
    num_buckets = _get_num_buckets(df.sparkSession)
    num_slices = -(-estimate_num_partitions(df.sparkSession, num_rows) // num_buckets)
    partition_id = _bucket_id(key, num_buckets) * num_slices + F.pmod(
        F.hash(key, *within), F.lit(num_slices)
    )
    return df.withColumn(PARTITION_COLUMN, partition_id.cast("int")).repartitionById(
        num_buckets * num_slices, PARTITION_COLUMN
    )


def _get_num_buckets(spark: SparkSession) -> int:
    return int(spark.conf.get(BUCKETS_SETTING, str(_DEFAULT_BUCKETS)))


def _bucket_id(key: str, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_buckets))


def _partition_columns(version: Version, columns: Sequence[str]) -> dict[str, Column]:
    """Return the table's partition columns that can be derived from ``columns``."""
    partition_cols = {}
    if version.by_month and "reg_month" in columns:
        partition_cols["month"] = F.coalesce(
            F.date_format("reg_month", "yyyy-MM"), F.lit("none")
        )
    if version.key in columns:
        partition_cols["bucket"] = _bucket_id(version.key, version.buckets).cast(
            "string"
        )
    return partition_cols
