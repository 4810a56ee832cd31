"""Entry points that validate, archive and load the feeds.

Jobs read fetched files from the release tables in ``data_dir``, or from ``landing_dir`` if it is
given. Subsequent runs with the same ``out_dir`` are incremental and only open files they have not
processed yet.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platecount.defaults import RUN_DATE
from platecount.execution import run_concurrently, materialize
from platecount.functions.labels import fuel_class
from platecount.functions.numbers import sum_or_zero
from platecount.operators import blocks
from platecount.operators.coverage import get_covered_countries
from platecount.operators.joins import union_by_name, semi_join
from platecount.plans.loads import archive, histories, serving, sheets, workbooks
from platecount.plans.loads.backlog import handling_once
from platecount.schemas import FACTS
from platecount.sinks.warehouse import Warehouse
from platecount.sources.outcomes import was_fetched
from platecount.sources.tables import read_table, ingest_releases, scan_registrations
from platecount.sources.workbooks import read_workbooks


def raw_release_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Archive each distinct version of every fetched file, and list the archive's contents.

    Publishers overwrite their files, so this is the only record of what they published. Raw bytes
    are stored unmodified, valid or not. New content at an existing path is added as a new version.
    """
    warehouse = Warehouse(spark, out_dir)

    def archive_feed(feed: str) -> DataFrame:
        releases = ingest_releases(warehouse, data_dir, feed, landing_dir)
        archive.archive_raw(releases, feed, warehouse)
        return archive.record_fetches(releases, feed, warehouse)

    return union_by_name(
        *run_concurrently(
            spark, partial(archive_feed, "wide"), partial(archive_feed, "workbook")
        )
    )


def wide_csv_run_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Log the validation outcome of each fetched CSV history and quarantine malformed files.

    The ``outcome`` is the first match among ``fetch_failed``, ``malformed``, ``not_released``
    (the file doesn't end with the month before its fetch) and ``updated``. Only ``updated`` files
    are eligible to refresh their market.
    """
    warehouse = Warehouse(spark, out_dir)
    releases = ingest_releases(warehouse, data_dir, "wide", landing_dir)
    log = histories.log_releases(releases, warehouse)
    histories.quarantine_malformed(releases, log, warehouse)
    return log.drop("file_path", "fetched_at")


def wide_csv_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Replace each market's stored history with its latest well-formed, fresh CSV file.

    These publishers revise past months, so each history is fully refreshed. All fetched files are
    archived, and rejection reasons are logged in ``logs/wide_runs``. Returns the stored histories:
    one row per non-zero make cell, with labels as published.
    """
    warehouse = Warehouse(spark, out_dir)
    releases = ingest_releases(warehouse, data_dir, "wide", landing_dir)
    log, _ = run_concurrently(
        spark,
        partial(histories.log_releases, releases, warehouse),
        partial(archive.archive_raw, releases, "wide", warehouse),
    )
    histories.refresh_histories(releases, log, warehouse)
    return histories.read_current_histories(warehouse).select(*FACTS)


def wide_csv_vintages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Store the figures of every well-formed CSV history, fresh or not, in one long-format table.

    This supports point-in-time analysis. Each file is parsed using its own header, and each figure
    keeps its ``release_id`` and ``line_no``. Zeros are dropped and empty cells become null.
    """
    warehouse = Warehouse(spark, out_dir)
    figures = histories.parse_all_vintages(
        ingest_releases(warehouse, data_dir, "wide", landing_dir)
    )
    return warehouse.table("wide_vintages", key=None).overwrite(figures)


def workbook_sheet_decode(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Store the last sheet of every workbook as indexed rows, and log the unreadable files.

    Use the output to debug a sheet that a load rejected. ``row_idx`` counts from the first row
    below the header, and ``cells`` holds the cell text starting at column A, with null for blanks.
    """
    warehouse = Warehouse(spark, out_dir)
    fetched = ingest_releases(warehouse, data_dir, "workbook", landing_dir).filter(
        was_fetched()
    )
    decoded = materialize(read_workbooks(fetched))
    sheet_rows = decoded.filter(F.isnotnull("cells")).select(
        "release_id", "country", "row_idx", "cells"
    )
    unreadable = decoded.filter(~F.col("readable")).select(
        "release_id", "country", "file_path"
    )
    stored_rows, _ = run_concurrently(
        spark,
        partial(warehouse.table("workbook_rows", key=None).overwrite, sheet_rows),
        partial(warehouse.log("unreadable_workbooks").overwrite, unreadable),
    )
    return stored_rows


def workbook_run_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Log the make and fuel block outcomes of each workbook and quarantine unreadable files.

    Each outcome is the first match among ``bad_name``, ``not_released``, ``fetch_failed``,
    ``unreadable``, ``no_marker``, ``bad_count`` and ``updated``. Blocks can fail independently.
    """
    warehouse = Warehouse(spark, out_dir)
    releases = ingest_releases(warehouse, data_dir, "workbook", landing_dir)
    log = workbooks.log_releases(releases, warehouse)
    workbooks.quarantine_unreadable(releases, log, warehouse)
    return log.drop("file_path", "fetched_at")


def workbook_make_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Archive the workbooks, append their new make figures, and return the make table.

    Duplicate fetches add no rows, and a revised figure is appended alongside the original. Invalid
    files and those fetched before their month ended are skipped and logged in
    ``logs/workbook_rejects``.
    """
    warehouse = Warehouse(spark, out_dir)
    releases = ingest_releases(warehouse, data_dir, "workbook", landing_dir)
    with handling_once(releases, warehouse, "workbook_makes") as new_releases:
        annotated_rows, *_ = run_concurrently(
            spark,
            partial(materialize, workbooks.parse_workbooks(new_releases)),
            partial(archive.archive_raw, new_releases, "workbook", warehouse),
            partial(workbooks.start_totals, data_dir, warehouse, workbooks.MAKE_TOTALS),
        )
        run_concurrently(
            spark,
            partial(workbooks.append_makes, annotated_rows, warehouse),
            partial(workbooks.report_rejects, annotated_rows, warehouse),
        )
    return warehouse.monthly(workbooks.MAKE_TOTALS).read().drop("loaded_at")


def workbook_fuel_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Append the workbooks' new figures by fuel class, and return the fuel table.

    Labels are mapped through ``fuel_labels`` and summed by class; unmapped labels are dropped. As
    with makes, a revision adds a row, and skipped files are logged in ``logs/workbook_rejects``.
    """
    warehouse = Warehouse(spark, out_dir)
    releases = ingest_releases(warehouse, data_dir, "workbook", landing_dir)
    fuel_labels = read_table(spark, data_dir, "fuel_labels")
    with handling_once(releases, warehouse, "workbook_fuels") as new_releases:
        annotated_rows, _ = run_concurrently(
            spark,
            partial(materialize, workbooks.parse_workbooks(new_releases)),
            partial(workbooks.start_totals, data_dir, warehouse, workbooks.FUEL_TOTALS),
        )
        run_concurrently(
            spark,
            partial(workbooks.append_fuels, annotated_rows, fuel_labels, warehouse),
            partial(workbooks.report_rejects, annotated_rows, warehouse),
        )
    return warehouse.monthly(workbooks.FUEL_TOTALS).read().drop("loaded_at")


def workbook_month_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    year: int | None = None,
    month: int | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Load one month's workbooks into both tables, by default the month before the run date.

    Pass an earlier ``year`` and ``month`` to backfill late-arriving and revised workbooks. All
    fetches for that month are included, regardless of fetch time. Returns the appended rows.
    """
    target_month = workbooks.resolve_load_month(year, month, run_date)
    warehouse = Warehouse(spark, out_dir)
    workbooks.start_totals(data_dir, warehouse, *workbooks.TOTALS)
    releases = ingest_releases(warehouse, data_dir, "workbook", landing_dir)
    return workbooks.load_workbooks(
        workbooks.filter_releases_by_month(releases, target_month, run_date),
        read_table(spark, data_dir, "fuel_labels"),
        warehouse,
        as_of=F.lit(run_date),
    )


def sheet_make_block(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the make figures from every sheet in ``sheet_rows``, and log the rejected sheets.

    Superseded releases are included. A sheet yields its non-empty rows above the first ``Total``,
    or no rows if that marker is missing or a count above it is non-numeric.
    """
    annotated_rows = materialize(
        blocks.annotate_sheets(read_table(spark, data_dir, "sheet_rows"))
    )
    sheets.write_rejects(annotated_rows, "make", Warehouse(spark, out_dir))
    return blocks.clean_make_block(annotated_rows, blocks.SHEET_RELEASE_KEY)


def sheet_fuel_block(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sum the fuel rows of every sheet in ``sheet_rows`` by class, and log the rejected sheets.

    Superseded releases are included. The block spans eight sheet rows starting at the first
    ``Benzin``. A sheet yields no rows if that marker is missing or the block has a non-numeric count.
    """
    annotated_rows = materialize(
        blocks.annotate_sheets(read_table(spark, data_dir, "sheet_rows"))
    )
    sheets.write_rejects(annotated_rows, "fuel", Warehouse(spark, out_dir))
    fuel_labels = read_table(spark, data_dir, "fuel_labels")
    return blocks.clean_fuel_block(
        annotated_rows, blocks.SHEET_RELEASE_KEY, fuel_labels
    )


def make_totals_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert revised sheets into a table with one current figure per market, month and make.

    A month's latest valid sheet replaces all its rows, so makes it no longer lists are deleted.
    Returns the full table, where ``origin`` distinguishes ``release`` from ``stored`` figures.
    """
    return sheets.upsert_makes(
        read_table(spark, data_dir, "sheet_rows"),
        read_table(spark, data_dir, "make_totals"),
        Warehouse(spark, out_dir),
    )


def fuel_totals_first_figure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain an insert-only table of fuel figures as first published, ignoring later revisions.

    This keeps published reports reproducible. Returns the full table, where ``origin``
    distinguishes appended ``release`` figures from pre-existing ``stored`` ones.
    """
    return sheets.insert_missing_fuel_figures(
        read_table(spark, data_dir, "sheet_rows"),
        read_table(spark, data_dir, "fuel_labels"),
        read_table(spark, data_dir, "fuel_totals"),
        Warehouse(spark, out_dir),
    )


def make_figure_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the SCD Type 2 history of every published make figure, with validity intervals.

    A version starts when a make appears, reappears or changes its figure, and ``valid_to`` is null
    for the current version. Filter on ``valid_from`` and ``valid_to`` for a point-in-time view.
    """
    versions = sheets.build_make_figure_history(
        read_table(spark, data_dir, "sheet_rows")
    )
    return Warehouse(spark, out_dir).table("make_figure_versions").overwrite(versions)


def served_table_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Rebuild the served fact table from both feeds, and aggregate it by market, month and fuel.

    A valid CSV history replaces its entire market; in other markets, fuel totals replace their
    month. ``origin`` is ``wide`` or ``workbook`` for feed rows and ``kept`` for existing facts. New
    CSV files are loaded first, and figures written to ``out_dir`` by workbook loads are included.
    """
    warehouse = Warehouse(spark, out_dir)
    releases = ingest_releases(warehouse, data_dir, "wide", landing_dir)
    histories.refresh_histories(
        releases, histories.log_releases(releases, warehouse), warehouse
    )
    served_facts = serving.refresh_served_table(data_dir, warehouse)
    return served_facts.groupBy("country", "reg_month", fuel_class(), "origin").agg(
        F.count("*").alias("n_rows"),
        sum_or_zero("registrations").alias("registrations"),
    )


def registrations_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the facts into a table partitioned by market; return the markets with make reports.

    Rows with the same market, month, make and fuel are aggregated, which preserves all totals, and
    ``n_rows`` holds the source row count. A rerun overwrites the table.
    """
    compacted = serving.compact(scan_registrations(spark, data_dir))
    table = Warehouse(spark, out_dir).table("compact_registrations")
    stored_facts = table.overwrite(compacted, dealt=True)
    coverage = read_table(spark, data_dir, "market_coverage")
    return semi_join(stored_facts, get_covered_countries(coverage, need_makes=True))
