"""Serve the results of export requests as named CSV downloads."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platecount.errors import JobRejectedError
from platecount.operators.joins import union_by_name
from platecount.plans.dashboard.exports import (
    Dataset,
    requested_markets,
    rejection_reason,
)
from platecount.sinks.table import CSV_OPTIONS, Table
from platecount.sinks.warehouse import Warehouse

READY = "ready"


def download_table(warehouse: Warehouse) -> Table:
    """Return the table that stores the output of :func:`list_downloads`, keyed by request ID."""
    return warehouse.table("exports/downloads", key="request_id")


def list_downloads(queue: DataFrame, *results: DataFrame) -> DataFrame:
    """Return each request's ``outcome``, plus its ``file_name`` and ``n_rows`` if ``ready``."""
    result_request_ids = union_by_name(*(df.select("request_id") for df in results))
    is_ready = rejection_reason().isNull()
    return (
        queue.dropDuplicates(["request_id"])
        .join(result_request_ids.groupBy("request_id").count(), "request_id", "left")
        .select(
            "request_id",
            "dataset",
            F.coalesce(rejection_reason(), F.lit(READY)).alias("outcome"),
            F.when(is_ready, _file_name()).alias("file_name"),
            F.when(is_ready, F.coalesce("count", F.lit(0))).alias("n_rows"),
        )
    )


def fetch_download(warehouse: Warehouse, request_id: int) -> tuple[str, Iterator[str]]:
    """Return a request's file name and an iterator over its CSV header and sorted rows."""
    entry = download_table(warehouse).lookup(request_id).first()
    if entry is None or entry.outcome != READY:
        raise JobRejectedError(
            f"request {request_id} has no file: {entry.outcome if entry else 'unknown'}"
        )
    export_df = warehouse.exports(Dataset(entry.dataset).name.lower()).lookup(
        request_id
    )
    records = export_df.orderBy(*export_df.columns).select(
        F.to_csv(F.struct("*"), CSV_OPTIONS)
    )

    def iter_lines() -> Iterator[str]:
        yield ",".join(export_df.columns) + "\n"
        yield from (f"{record}\n" for (record,) in records.toLocalIterator())

    return entry.file_name, iter_lines()


def _file_name() -> Column:
    first_market = F.get(requested_markets(), 0)
    all_markets = F.array_join(requested_markets(), "_")
    stem_parts = {
        Dataset.FUEL_MIX: (first_market, F.lit("national_car_sales")),
        Dataset.MAKER_SHARE: (F.lower("maker"), "fuel_type", all_markets),
        Dataset.ADOPTION_CURVE: (all_markets, F.lit("s_curve_like_adoption")),
        Dataset.LEADING_MAKES: (first_market, F.lit("top_BEV_manufacturers")),
    }
    window_label = F.coalesce(F.col("rolling_window").cast("string"), F.lit("None"))
    stems = (
        F.when(F.col("dataset") == dataset.value, F.concat_ws("_", *parts))
        for dataset, parts in stem_parts.items()
    )
    return F.concat(F.coalesce(*stems), F.lit("_rw"), window_label, F.lit(".csv"))
