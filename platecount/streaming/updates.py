"""Micro-batch handlers for the streaming jobs. Each is idempotent when a batch is replayed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platecount.defaults import SERIES_START
from platecount.execution import materialize, ensure_scan_parallelism
from platecount.functions.numbers import percent
from platecount.operators import blocks
from platecount.operators.aggregates import adoption_aggregates, sum_sales_by_make
from platecount.operators.blocks import SHEET_RELEASE_KEY
from platecount.operators.joins import semi_join
from platecount.operators.periods import (
    filter_latest_month,
    filter_released_periods,
    filter_from_month,
)
from platecount.operators.ranking import rank_by_sales
from platecount.plans.loads import histories, sheets, workbooks
from platecount.sinks.warehouse import Warehouse

ADOPTION_TABLE = "live/adoption_series"
LEADERBOARD_TABLE = "live/leader_board"
SHEET_ROWS_TABLE = "live/sheet_rows"
FUEL_FIGURES_TABLE = "live/fuel_figures"


def ingest_workbooks(
    releases: DataFrame, fuel_labels: DataFrame, warehouse: Warehouse
) -> None:
    """Append the batch's new make and fuel figures, and log rejected workbooks."""
    workbooks.load_workbooks(
        ensure_scan_parallelism(releases, "release_id"), fuel_labels, warehouse
    )


def refresh_histories(releases: DataFrame, warehouse: Warehouse) -> None:
    """Log the validation status of the batch's CSV files and load any that are a market's latest."""
    releases = ensure_scan_parallelism(releases, "release_id")
    histories.refresh_histories(
        releases, histories.log_releases(releases, warehouse), warehouse
    )


def aggregate_adoption_stream(facts: DataFrame) -> DataFrame:
    """Compute the adoption series as a streaming aggregate, with one state row per market and month."""
    load_metrics = [
        F.count("*").alias("n_rows"),
        F.max("loaded_at").alias("last_loaded_at"),
    ]
    return (
        filter_from_month(facts, SERIES_START)
        .groupBy("country", "reg_month")
        .agg(*adoption_aggregates(), *load_metrics)
        .filter("has_bev")
        .fillna(0.0, ["bev", "total"])
        .withColumn("share", percent("bev", "total"))
        .select(
            "country", "reg_month", "bev", "total", "share", "n_rows", "last_loaded_at"
        )
    )


def upsert_adoption(updates: DataFrame, warehouse: Warehouse) -> None:
    """Upsert the changed months by country and month. Each row holds the full running totals."""
    rows = materialize(updates)
    warehouse.monthly(ADOPTION_TABLE).replace_groups(
        rows, rows.select("country", "reg_month")
    )


def update_leaderboard(facts: DataFrame, batch_id: int, warehouse: Warehouse) -> None:
    """Merge a batch into the leaderboard for each market's latest month and re-rank the makes.

    Every make is retained, because a correction can move any of them into the top ranks. Older
    months are dropped, so the table doesn't grow over time.
    """
    leaderboard = warehouse.table(LEADERBOARD_TABLE)
    if leaderboard.has_batch(batch_id):
        return
    sales = sum_sales_by_make(facts.filter(F.isnotnull("make")), "reg_month")
    latest_sales = materialize(filter_latest_month(sales))
    markets = latest_sales.select("country").distinct()
    if leaderboard.exists():
        latest_sales = latest_sales.unionByName(
            leaderboard.read_groups(markets).drop("place")
        )
    rankings = (
        filter_latest_month(latest_sales)
        .groupBy("country", "reg_month", "make")
        .agg(F.sum("bev_sales").alias("bev_sales"))
        .withColumn("place", rank_by_sales(["country"]))
        .select("country", "reg_month", "place", "make", "bev_sales")
    )
    leaderboard.replace_groups(rankings, markets, batch_id)


def assemble_sheets(
    sheet_rows: DataFrame, batch_id: int, fuel_labels: DataFrame, warehouse: Warehouse
) -> None:
    """Append a batch to the stored sheet rows and recompute fuel figures for the affected months.

    Sheets have no completion signal, and a late row can move a sheet's marker or invalidate its
    block. Every row's label and count are therefore retained, so the result can fall back to an
    older release.
    """
    sheet_rows = filter_released_periods(sheet_rows, F.col("fetched_at"))
    rows_table = warehouse.monthly(SHEET_ROWS_TABLE)
    if not rows_table.has_batch(batch_id):
        rows_table.append(
            blocks.extract_labelled_rows(sheet_rows, SHEET_RELEASE_KEY).distinct(),
            batch_id,
        )

    months = materialize(sheet_rows.select("country", "reg_month").distinct())
    affected_rows = (
        rows_table.read_groups(months).repartition(*SHEET_RELEASE_KEY).distinct()
    )
    valid_rows = materialize(
        blocks.filter_valid_fuel_rows(
            blocks.annotate_blocks(affected_rows, SHEET_RELEASE_KEY)
        )
    )
    latest_rows = semi_join(valid_rows, sheets.filter_latest_release(valid_rows))
    figures = blocks.clean_fuel_block(latest_rows, SHEET_RELEASE_KEY, fuel_labels)
    warehouse.monthly(FUEL_FIGURES_TABLE).replace_groups(
        figures.select(
            "country", "reg_month", "fuel_type", "fetched_at", "registrations"
        ),
        months,
    )
