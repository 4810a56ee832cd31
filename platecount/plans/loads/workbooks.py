"""Append figures from monthly workbooks to the make and fuel tables."""

from __future__ import annotations

import logging
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platecount.errors import JobRejectedError
from platecount.execution import run_concurrently, materialize
from platecount.functions.months import is_released, release_period
from platecount.operators import blocks
from platecount.plans.loads.archive import quarantine_files
from platecount.plans.loads.backlog import filter_unlogged_fetches
from platecount.schemas import INPUT_TABLES, conform_schema
from platecount.sinks.table import Table
from platecount.sinks.warehouse import Warehouse
from platecount.sources.outcomes import Outcome, was_fetched
from platecount.sources.tables import read_table
from platecount.sources.workbooks import read_workbooks

logger = logging.getLogger(__name__)

RELEASE_COLUMNS = ("release_id", "country", "file_path", "reg_month", "fetched_at")
MAKE_TOTALS, FUEL_TOTALS = TOTALS = ("make_totals", "fuel_totals")


def run_log(warehouse: Warehouse) -> Table:
    """Return the log that records the make and fuel block outcomes of every fetch."""
    return warehouse.log("workbook_runs")


def fuel_releases_table(warehouse: Warehouse) -> Table:
    """Return the table of fuel figures for every valid release, including unchanged figures."""
    return warehouse.table("fuel_releases", key=None)


def parse_workbooks(releases: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Parse releases into sheet rows annotated with block membership and block outcomes.

    The month in the file name must have ended by ``as_of``, which defaults to the fetch time.
    Files that fail the metadata checks are not decoded.
    """
    reg_month = F.col("reg_month")
    as_of = F.col("fetched_at") if as_of is None else as_of
    unreadable_reason = F.when(~F.col("readable"), Outcome.UNREADABLE)
    reject_reason = (
        F.when(reg_month.isNull(), Outcome.BAD_NAME)
        .when(~is_released(reg_month, as_of), Outcome.NOT_RELEASED)
        .when(~was_fetched(), Outcome.FETCH_FAILED)
    )
    sheet_rows = (
        releases.withColumn("reg_month", release_period(F.col("file_path")))
        .withColumn("refusal", reject_reason)
        .withColumn("body", F.when(F.isnull("refusal"), F.col("body")))
        .transform(read_workbooks)
        .withColumn("refusal", F.coalesce("refusal", unreadable_reason))
    )
    marked = blocks.annotate_blocks(
        blocks.extract_labelled_rows(sheet_rows, [*RELEASE_COLUMNS, "refusal"]),
        ["release_id"],
    )
    return blocks.reject_releases(marked, F.col("refusal")).drop("refusal")


def start_totals(data_dir: str, warehouse: Warehouse, *names: str) -> None:
    """Seed the named totals tables from the input tables, unless they are already seeded.

    The seed is tracked as its own batch because the stream may have created a table without it.
    """

    def seed_table(name: str) -> None:
        table = warehouse.monthly(name)
        if not table.has_batch(0):
            table.append(read_table(warehouse.spark, data_dir, name), batch_id=0)

    run_concurrently(warehouse.spark, *(partial(seed_table, name) for name in names))


def append_makes(marked: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append the make figures that aren't stored yet, and return them."""
    return _append_figures(
        blocks.clean_make_block(marked, RELEASE_COLUMNS), MAKE_TOTALS, warehouse
    )


def append_fuels(
    marked: DataFrame, fuel_labels: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Append the figures by fuel class that aren't stored yet, and return them."""
    figures = materialize(
        blocks.clean_fuel_block(marked, RELEASE_COLUMNS, fuel_labels).drop("file_path")
    )
    appended_rows, _ = run_concurrently(
        warehouse.spark,
        partial(_append_figures, figures, FUEL_TOTALS, warehouse),
        partial(
            fuel_releases_table(warehouse).append_new,
            figures,
            ["release_id", "fuel_type"],
        ),
    )
    return appended_rows


def _append_figures(figures: DataFrame, table: str, warehouse: Warehouse) -> DataFrame:
    """Deduplicate the figures, append those not yet in ``table``, and return the appended rows.

    The value is part of the deduplication key, so a refetch adds nothing and a revision adds a row.
    """
    schema = INPUT_TABLES[table]
    key_cols = [name for name in schema if name != "loaded_at"]
    deduplicated = figures.groupBy(*key_cols).agg(
        F.min("fetched_at").alias("loaded_at")
    )
    # File names have four-digit years, so there are at most 120,000 months to broadcast.
    months = F.broadcast(figures.select("reg_month").distinct())
    return warehouse.monthly(table).append_new(
        conform_schema(deduplicated, schema), key_cols, within=months
    )


def report_rejects(marked: DataFrame, warehouse: Warehouse) -> None:
    """Log the path and rejection reasons of each file with at least one rejected block."""
    outcomes = blocks.summarize_block_outcomes(marked, RELEASE_COLUMNS)
    rejects = outcomes.filter(
        ~(blocks.is_valid_block("make") & blocks.is_valid_block("fuel"))
    )
    warehouse.log("workbook_rejects").append_new(rejects, rejects.columns)


def log_outcomes(marked: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Log the make and fuel block outcomes of each parsed workbook, and return the full log."""
    log = run_log(warehouse)
    log.append_new(
        blocks.summarize_block_outcomes(marked, RELEASE_COLUMNS), ["release_id"]
    )
    return log.read()


def log_releases(releases: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Parse unlogged fetches, append their outcomes to the run log, and return the full log."""
    return log_outcomes(
        parse_workbooks(filter_unlogged_fetches(run_log(warehouse), releases)),
        warehouse,
    )


def quarantine_unreadable(
    releases: DataFrame, log: DataFrame, warehouse: Warehouse
) -> None:
    """Quarantine the files marked as unreadable in the run log."""
    unreadable = log.filter(F.col("make_outcome") == Outcome.UNREADABLE)
    quarantine_files(releases, unreadable, "workbook", warehouse)


def load_blocks(
    marked: DataFrame, fuel_labels: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Append both blocks of materialized workbooks, log the rejects, and return the new rows."""
    makes, fuels, _ = run_concurrently(
        warehouse.spark,
        partial(append_makes, marked, warehouse),
        partial(append_fuels, marked, fuel_labels, warehouse),
        partial(report_rejects, marked, warehouse),
    )
    return union_blocks(makes, fuels)


def load_workbooks(
    releases: DataFrame,
    fuel_labels: DataFrame,
    warehouse: Warehouse,
    as_of: Column | None = None,
) -> DataFrame:
    """Decode each file once, load its make and fuel blocks, and return the new rows."""
    return load_blocks(
        materialize(parse_workbooks(releases, as_of)), fuel_labels, warehouse
    )


def union_blocks(makes: DataFrame, fuels: DataFrame) -> DataFrame:
    """Union make and fuel rows into a common schema, with ``block`` identifying the source."""

    def to_common_schema(df: DataFrame, block: str, label_col: str) -> DataFrame:
        return df.select(
            F.lit(block).alias("block"),
            "country",
            "reg_month",
            F.col(label_col).alias("label"),
            "registrations",
        )

    return to_common_schema(makes, "make", "make").union(
        to_common_schema(fuels, "fuel", "fuel_type")
    )


def previous_month(day: date) -> date:
    """Return the first day of the month preceding the month of ``day``."""
    return (day.replace(day=1) - timedelta(days=1)).replace(day=1)


def resolve_load_month(year: int | None, month: int | None, run_date: date) -> date:
    """Return the month to load; ``year`` and ``month`` default to the month before ``run_date``."""
    last_month = previous_month(run_date)
    month = last_month.month if month is None else month
    if not 1 <= month <= 12:
        raise JobRejectedError(f"month must be 01 to 12, not {month}")
    return date(last_month.year if year is None else year, month, 1)


def filter_releases_by_month(
    releases: DataFrame, month: date, run_date: date
) -> DataFrame:
    """Keep the workbooks whose file name matches ``month``.

    Logs a warning and returns no rows if the month has not ended by ``run_date``.
    """
    if month > previous_month(run_date):
        logger.warning(
            "%s has not been released yet; nothing is loaded", f"{month:%Y-%m}"
        )
        return releases.filter(F.lit(False))
    return releases.filter(release_period(F.col("file_path")) == F.lit(month))
