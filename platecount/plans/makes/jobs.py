"""Entry points for make summaries, rankings and spelling normalization."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from platecount.defaults import RUN_DATE, TOP_MAKES
from platecount.operators.aggregates import sum_sales_by_make
from platecount.operators.ranking import monthly_rank
from platecount.plans.makes import league, spellings, summary
from platecount.sinks.warehouse import Warehouse
from platecount.sources.tables import read_table, scan_registrations


def maker_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the stored summary of battery-electric sales and share by market, month and make.

    ``bev_percentage`` is the make's share of its market's battery-electric sales in that month.
    The denominator includes sales with an unknown make.
    """
    return summary.rebuild_summary(
        scan_registrations(spark, data_dir), Warehouse(spark, out_dir)
    )


def maker_summary_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    new_since: date | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Incrementally update the make summary for the market-months affected by newly loaded rows.

    Each run resumes from the previous run with the same ``out_dir``. The first run treats rows
    loaded from ``new_since`` onward as new, by default the first day of the run date's month.
    Returns the rows of all affected months, regardless of age, alongside their sales excluding the
    new rows.
    """
    facts = scan_registrations(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    return summary.update_summary(
        summary.create_summary_merge(facts, warehouse, run_date, new_since)
    )


def monthly_make_rank(
    spark: SparkSession, data_dir: str, k: int = TOP_MAKES
) -> DataFrame:
    """Rank the top ``k`` makes by battery-electric sales for each market and month.

    Unknown makes are excluded, and ties are broken by name, so ranks are unique.
    """
    sales = sum_sales_by_make(scan_registrations(spark, data_dir), "reg_month")
    return monthly_rank(sales, k).select(
        "country", "reg_month", "place", "make", "bev_sales"
    )


def world_maker_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank manufacturers by worldwide yearly battery-electric sales, across all their aliases.

    ``bev_mix`` is the battery-electric share of a manufacturer's own sales, and ``world_bev_share``
    is its share of all battery-electric sales with a known make.
    """
    aliases = read_table(spark, data_dir, "make_aliases")
    return league.world_maker_league(scan_registrations(spark, data_dir), aliases)


def approx_active_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct makes and market-make pairs that sell each fuel, per year and overall.

    This measures the range of choice for buyers. The counts come from HyperLogLog sketches with a
    standard error below one percent; the row with a null year covers all years.
    """
    return league.estimate_active_makes(scan_registrations(spark, data_dir))


def approx_heavy_bev_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the spellings with at least one percent of a year's worldwide battery-electric sales.

    These heavy hitters are the top candidates for the alias list. Only rows with positive
    registrations are counted. An estimate would be sufficient, but ``est_sales`` is exact.
    """
    return league.find_bev_heavy_hitters(scan_registrations(spark, data_dir))


def alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest aliases for unlisted makes within an edit distance of two from a listed spelling.

    Matching ignores case and surrounding whitespace. Each suggestion includes the markets and
    registrations that the manufacturer reports would miss without it.
    """
    aliases = read_table(spark, data_dir, "make_aliases")
    return spellings.alias_suggestions(scan_registrations(spark, data_dir), aliases)


def make_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each manufacturer's spellings by transitively linking aliases, variants and typos.

    Each cluster is labelled with its best-selling spelling, so the result can serve as a draft of a
    complete alias list.
    """
    aliases = read_table(spark, data_dir, "make_aliases")
    return spellings.cluster_spellings(scan_registrations(spark, data_dir), aliases)
