"""Entry points for the data quality checks on facts and feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from platecount.defaults import RUN_DATE
from platecount.operators.coverage import get_covered_countries
from platecount.operators.joins import semi_join
from platecount.plans.audits import facts, feeds, revisions
from platecount.plans.loads import histories, workbooks
from platecount.sinks.warehouse import Warehouse
from platecount.sources.tables import (
    read_releases,
    read_table,
    ingest_releases,
    scan_registrations,
)
from platecount.sources.wide_csv import find_validation_errors


def market_freshness(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """List all markets with their name, coverage, latest month and freshness.

    A market is fresh only if its latest month is the one before the run date. ``months_behind`` is
    negative if a market reports a month that hasn't ended yet.
    """
    coverage = read_table(spark, data_dir, "market_coverage")
    return facts.market_freshness(
        scan_registrations(spark, data_dir), coverage, run_date
    )


def missing_month_gaps(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """List the ranges of missing months for each covered market, for planning backfills.

    Data is expected from a market's first month to the month before the run date. ``is_trailing``
    marks a gap with no later data, which means that the feed has stopped or is late.
    """
    gaps = facts.find_missing_months(scan_registrations(spark, data_dir), run_date)
    return semi_join(
        gaps, get_covered_countries(read_table(spark, data_dir, "market_coverage"))
    )


def registration_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, zeros, corrections, late rows and duplicates for every market and year.

    Reports silently aggregate all such rows, so a change here is the first sign of a faulty feed.
    A row is late if it arrived two or more months after its registration month.
    """
    return facts.quality_profile(scan_registrations(spark, data_dir))


def late_row_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much later loads changed each monthly total from its first reported value.

    Treat the latest figures of a market with a large ``revision_pct`` as provisional.
    """
    return facts.late_row_impact(scan_registrations(spark, data_dir))


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag monthly totals that are at least twice or at most half the market's baseline.

    These are mostly duplicate loads, unit errors and empty months. The baseline is the median of
    the previous twelve reported months, so it is robust to a single outlier.
    """
    return facts.detect_volume_anomalies(scan_registrations(spark, data_dir))


def feed_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Report each publisher's latest fetch outcome and when it last delivered a valid file.

    Use this table for alerting. A workbook is valid only if both its blocks are, and
    ``latest_month`` is the latest month in any valid file. Results come from the run logs in
    ``out_dir``, so only files that have not been logged yet are parsed.
    """
    warehouse = Warehouse(spark, out_dir)
    wide_releases = ingest_releases(warehouse, data_dir, "wide", landing_dir)
    workbook_releases = ingest_releases(warehouse, data_dir, "workbook", landing_dir)
    return feeds.feed_health(
        histories.log_releases(wide_releases, warehouse),
        workbooks.log_releases(workbook_releases, warehouse),
    )


def make_fuel_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the make table with the fuel table for every market and month.

    Both count the same vehicles. Only the latest value for each label is summed; the ``verdict``
    is ``equal``, ``differs``, ``no_makes`` or ``no_fuels``.
    """
    return feeds.reconcile_totals(
        read_table(spark, data_dir, "make_totals"),
        read_table(spark, data_dir, "fuel_totals"),
    )


def sheet_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check both blocks of each sheet against its printed total to detect dropped registrations.

    A sum is null if its block cannot be loaded, and the fuel sum excludes rows with unmapped
    labels. A sheet is ``balanced`` if all three figures are equal.
    """
    return feeds.check_sheet_totals(
        read_table(spark, data_dir, "sheet_rows"),
        read_table(spark, data_dir, "fuel_labels"),
    )


def unmapped_fuel_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List fuel labels missing from the lookup table, with the registrations a load would drop.

    Checks the latest valid CSV history of each market and the latest valid sheet of each month.
    Labels are matched exactly, as they are in the loads.
    """
    return feeds.find_unmapped_labels(
        read_releases(spark, data_dir, "wide"),
        read_table(spark, data_dir, "sheet_rows"),
        read_table(spark, data_dir, "fuel_labels"),
    )


def wide_csv_faults(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Write the location of every validation error in the CSV histories, so they can be fixed.

    An error applies to the whole ``file`` (at line 0), a line's ``field_count``, or one ``cell``.
    Cell errors include the column and the raw text.
    """
    errors = find_validation_errors(read_releases(spark, data_dir, "wide", landing_dir))
    return (
        Warehouse(spark, out_dir)
        .table("quarantine/wide_faults", key=None)
        .overwrite(errors)
    )


def wide_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the past values that each CSV history revised since the market's previous snapshot.

    A full refresh would hide such revisions. Empty and missing cells count as 0; new months and
    reordered columns are not reported as changes.
    """
    return revisions.diff_snapshots(read_releases(spark, data_dir, "wide"))


def wide_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the make columns added to or removed from each market's CSV histories.

    A renamed make shows as one ``removed`` and one ``added`` column, and needs a new alias.
    ``registrations`` is the sum of the column.
    """
    return revisions.detect_header_drift(read_releases(spark, data_dir, "wide"))
