"""Read landing files with the release table schema, so the same load jobs can process both.

Each market's files may be nested at any depth under ``<landing_dir>/<country>/``. Publishers
overwrite their files, so a fetch is identified by its path, modification time and size.
"""

from __future__ import annotations

import re
from http import HTTPStatus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platecount.operators.joins import semi_join_with_time_pushdown
from platecount.sinks.files import Folder
from platecount.sinks.warehouse import Warehouse

_FILE_GLOBS = {"wide": "*.csv", "workbook": "*.xlsx"}
_BODY_TYPES = {"wide": "string", "workbook": "binary"}
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_landing_files(spark: SparkSession, landing_dir: str, feed: str) -> DataFrame:
    """Read the current files of the ``wide`` or ``workbook`` feed as releases."""
    return _files_to_releases(_scan_binary_files(spark, landing_dir, feed), feed)


def ingest_landing_files(warehouse: Warehouse, landing_dir: str, feed: str) -> str:
    """Append new versions of a feed's files to a release table in the warehouse.

    Returns the folder containing that table, which is append-only and can therefore be streamed.
    The table itself tracks what was ingested, so an interrupted run never loses or duplicates a
    fetch.
    """
    spark = warehouse.spark
    folder = warehouse.path("landed")
    path = f"{folder}/{feed}_releases.parquet"
    files_df = _scan_binary_files(spark, landing_dir, feed)
    if Folder(spark, path).names():
        ingested_df = spark.read.schema("release_id bigint").parquet(path)
        new_df = files_df.join(ingested_df, "release_id", "left_anti")
        files_df = semi_join_with_time_pushdown(
            files_df, new_df, "release_id", "modificationTime"
        )
        if files_df.isEmpty():
            return folder
    # With the default committer, the next commit would also publish files staged by a killed run.
    committer_options = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
    _files_to_releases(files_df, feed).write.options(**committer_options).parquet(
        path, mode="append"
    )
    return folder


def _scan_binary_files(spark: SparkSession, landing_dir: str, feed: str) -> DataFrame:
    options = {"recursiveFileLookup": "true", "pathGlobFilter": _FILE_GLOBS[feed]}
    root = Folder(spark, landing_dir).qualified_path()
    return (
        spark.read.load(landing_dir, "binaryFile", _FILE_SCHEMA, **options)
        .withColumn("file_path", F.regexp_replace("path", f"^{re.escape(root)}/", ""))
        .withColumn("release_id", F.xxhash64("file_path", "modificationTime", "length"))
    )


def _files_to_releases(files_df: DataFrame, feed: str) -> DataFrame:
    """Map files to the release schema, using the modification time as ``fetched_at``."""
    return files_df.select(
        "release_id",
        F.lower(F.substring_index("file_path", "/", 1)).alias("country"),
        "file_path",
        F.convert_timezone(None, F.lit("UTC"), "modificationTime").alias("fetched_at"),
        F.lit(HTTPStatus.OK.value).alias("http_status"),
        F.col("content").cast(_BODY_TYPES[feed]).alias("body"),
    )
