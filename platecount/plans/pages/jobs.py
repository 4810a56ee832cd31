"""Entry points that publish the web reports.

Each report job runs for all eligible markets in the coverage table, or only for ``country``, which
is rejected if it is not eligible. It writes one JSON document per market and returns the rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platecount.defaults import RUN_DATE
from platecount.execution import materialize
from platecount.operators.aggregates import sum_registrations_by
from platecount.plans.adoption import series
from platecount.plans.makes import summary
from platecount.plans.makes.merging import SummaryMerge
from platecount.plans.pages import publishing
from platecount.plans.pages.summaries import publish_summary_reports
from platecount.sinks.warehouse import Warehouse
from platecount.sources.tables import (
    normalize_market_code,
    read_table,
    scan_market,
    scan_registrations,
)


def fuel_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    country: str | None = None,
) -> DataFrame:
    """Publish zero-filled monthly registrations by fuel, with the month of the last update.

    The history starts in 2018 and covers only the months and fuels that each market reported. The
    document has one column per fuel.
    """
    return _run_publish_job(publishing.FUEL_HISTORY, spark, data_dir, out_dir, country)


def trailing_year_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    country: str | None = None,
) -> DataFrame:
    """Publish each fuel's total, growth and share over the latest twelve reported months.

    Comparing full years removes seasonality. Growth is relative to the preceding reported months,
    up to twelve. Only fuels with rows in both periods are included, sorted by descending total.
    """
    return _run_publish_job(publishing.TRAILING_YEAR, spark, data_dir, out_dir, country)


def latest_month_yoy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    country: str | None = None,
) -> DataFrame:
    """Publish each fuel's total, year-over-year growth and share in the latest month.

    The baseline is the same month of the prior year; a market missing that month produces no rows.
    Only fuels with rows in both months are included, sorted by descending total.
    """
    return _run_publish_job(publishing.LATEST_MONTH, spark, data_dir, out_dir, country)


def latest_top_makers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    country: str | None = None,
) -> DataFrame:
    """Publish each make's battery-electric (BEV) sales and share in the latest month.

    The latest month is the market's most recent one with a BEV row of a known make. Vehicles with
    a null make count toward the denominator of ``bev_percentage``. Metrics are read from the make
    summary in ``out_dir``, or computed from the facts if that table does not exist.
    """
    return _run_publish_job(publishing.TOP_MAKERS, spark, data_dir, out_dir, country)


def top_make_fuel_mix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    country: str | None = None,
) -> DataFrame:
    """Publish the fuel mix of the latest month's five best-selling makes.

    This shows how electrified the top sellers are. Makes are ranked across all fuels, and
    ``market_share`` is a fuel's percentage of the make's own sales, rounded to one decimal place.
    """
    return _run_publish_job(publishing.MAKE_FUEL_MIX, spark, data_dir, out_dir, country)


def fuel_history_payloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each covered market's fuel history as one JSON document, with month and fuel counts.

    The ``payload`` contains ``date``, ``lastUpdate`` and one array per fuel aligned with ``date``,
    so a web page can chart it without reshaping.
    """
    payloads = publishing.history_payloads(
        scan_registrations(spark, data_dir),
        read_table(spark, data_dir, "market_coverage"),
    )
    return Warehouse(spark, out_dir).table("fuel_history_payloads").overwrite(payloads)


def country_pages_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all five reports for all markets and return the manifest, with rejection reasons.

    A market is rejected as ``not_listed`` if it is missing from the coverage table. The two make
    reports can also reject it as ``no_makes``. Each published (market, report) pair has exactly
    one current document.
    """
    facts = scan_registrations(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    return publishing.publish_all_pages(
        facts,
        materialize(sum_registrations_by(facts, "country", "reg_month", "fuel_type")),
        summary.read_or_compute_summary(facts, warehouse),
        read_table(spark, data_dir, "market_coverage"),
        warehouse,
    )


def summary_reports_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Merge new facts into both summary tables and publish the reports derived from them.

    The reports are ``top_makers``, ``monthly_leaders`` and ``world_curve``. Returns their pre- and
    post-merge rows, with ``stage`` set to 'before' or 'after', to show what the new facts changed.
    """
    facts = scan_registrations(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    coverage = read_table(spark, data_dir, "market_coverage")
    make_merge = summary.create_summary_merge(facts, warehouse, run_date)
    world_merge = SummaryMerge(
        facts, series.world_adoption, series.world_table(warehouse), run_date
    )
    before_table = warehouse.table(f"pages/summary_reports_before/{run_date}", key=None)
    if not before_table.exists():
        before_table.overwrite(publish_summary_reports(coverage, warehouse))

    make_merge.run(["country", "reg_month"])
    world_merge.run(["reg_month"])
    after_df = publish_summary_reports(coverage, warehouse).select(
        F.lit("after").alias("stage"), "*"
    )
    return (
        before_table.read().select(F.lit("before").alias("stage"), "*").union(after_df)
    )


def _run_publish_job(
    page: publishing.Page,
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    country: str | None,
) -> DataFrame:
    source = scan_market(spark, data_dir, country)
    warehouse = Warehouse(spark, out_dir)
    country = country and normalize_market_code(country)
    if page is publishing.TOP_MAKERS:
        source = summary.read_or_compute_summary(source, warehouse, country)
    coverage = read_table(spark, data_dir, "market_coverage")
    return publishing.publish_page(page, source, coverage, warehouse, country)
