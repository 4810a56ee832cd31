"""Read inputs as streams and run streaming queries until all available data is processed."""

from __future__ import annotations

import json
from collections.abc import Callable
from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame

from platecount.errors import JobRejectedError
from platecount.schemas import INPUT_TABLES, to_ddl
from platecount.sinks.files import Folder
from platecount.sinks.table import Table
from platecount.sinks.versions import NO_BATCH
from platecount.sinks.warehouse import Warehouse
from platecount.sources.landing import ingest_landing_files
from platecount.sources.tables import read_table, table_path

# Number of micro-batches a backlog is split into; a restart replays at most one of them.
DEFAULT_NUM_BATCHES = 3

# Maximum input bytes per core in one micro-batch, regardless of backlog size.
BATCH_BYTES_PER_CORE = 256 << 20


def stream_table(
    warehouse: Warehouse, data_dir: str, name: str, batches: int
) -> DataFrame:
    """Stream an input table, delivering its current files in about ``batches`` micro-batches.

    A table stored as a folder is streamed in place, so later runs pick up newly added files.
    """
    spark = warehouse.spark
    path = table_path(data_dir, name)
    if not Folder(spark, path).is_folder():
        path = _split_file(warehouse, data_dir, name, batches)
    max_batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    options = {
        "maxBytesPerTrigger": min(
            Folder(spark, path).size() // batches + 1, max_batch_bytes
        ),
        # By default, Spark skips late files with a timestamp over a week older than the newest.
        "maxFileAge": "36500d",
    }
    return (
        spark.readStream.schema(to_ddl(INPUT_TABLES[name]))
        .options(**options)
        .parquet(path)
    )


def stream_releases(
    warehouse: Warehouse,
    data_dir: str,
    feed: str,
    landing_dir: str | None,
    batches: int,
) -> DataFrame:
    """Stream ``wide`` or ``workbook`` releases from the input table, or ``landing_dir`` if set."""
    if landing_dir is not None:
        data_dir = ingest_landing_files(warehouse, landing_dir, feed)
    return stream_table(warehouse, data_dir, f"{feed}_releases", batches)


def run_available_now(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    target: Table,
    output_mode: str = "append",
) -> DataFrame:
    """Pass all data that arrived since the last run to ``process_batch``, then read ``target``.

    ``process_batch`` updates that table. It must be idempotent, because Spark replays an unfinished
    batch after a restart. If no data has ever arrived, it gets an empty batch to create the table.
    """
    (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{target.path}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    if not target.exists():
        process_batch(target.spark.createDataFrame([], stream_df.schema), NO_BATCH)
    return target.read()


def _split_file(warehouse: Warehouse, data_dir: str, name: str, num_files: int) -> str:
    """Split a single-file table into a folder once, as Spark streams whole files from folders.

    New rows in a rewritten file can't be identified, so any later change to the source is rejected.
    """
    spark = warehouse.spark
    root = warehouse.path(f"stream_inputs/{name}")
    source_file = Folder(spark, table_path(data_dir, name))
    split_folder = Folder(spark, root)
    fingerprint = [
        source_file.qualified_path(),
        source_file.size(),
        source_file.modified_at(),
    ]
    if "complete" not in split_folder.names():
        df = read_table(spark, data_dir, name)
        attempt_id = uuid4().hex
        writer = df.write.option("maxRecordsPerFile", ceil(df.count() / num_files))
        writer.parquet(f"{root}/{attempt_id}")
        split_folder.create_text(
            "complete", json.dumps({"folder": attempt_id, "source": fingerprint})
        )
    manifest = json.loads(split_folder.read_text("complete"))
    if manifest["source"] != fingerprint:
        raise JobRejectedError(
            f"{name} has changed; a table that grows must be a folder that gains files"
        )
    return f"{root}/{manifest['folder']}"
