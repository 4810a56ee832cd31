"""Entry points for the dashboard datasets and the export queue.

Datasets cover all markets by default. If ``country`` is given, only that market's rows are read.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from platecount.defaults import BEV, RUN_DATE, TOP_MAKES, WINDOW
from platecount.execution import run_concurrently
from platecount.plans.dashboard import downloads, exports, fuels, makers, market
from platecount.plans.dashboard.exports import Dataset
from platecount.plans.makes.summary import read_or_compute_summary
from platecount.sinks.warehouse import Warehouse
from platecount.sources.tables import (
    normalize_market_code,
    read_table,
    scan_market,
    scan_registrations,
)


def market_dashboard(
    spark: SparkSession,
    data_dir: str,
    country: str = "uk",
    window: int = WINDOW,
    fuel: str = BEV,
    months_back: Sequence[int] = (0,),
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Return the data for one market's four charts, limited to those the coverage list allows.

    ``dataset`` 1 is the fuel mix, 2 the manufacturers' shares of ``fuel``, 3 the adoption curve for
    each cutoff, labelled with its month, and 4 the leading makes. Excluded charts are logged.
    """
    selection = market.ChartSelection(
        normalize_market_code(country), window, fuel, months_back
    )
    return market.build_market_charts(
        scan_market(spark, data_dir, country),
        read_table(spark, data_dir, "make_aliases"),
        market.get_allowed_charts(
            read_table(spark, data_dir, "market_coverage"), selection.country
        ),
        selection,
        run_date,
    )


def fuel_mix_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    window: int = WINDOW,
    country: str | None = None,
) -> DataFrame:
    """Export each fuel's smoothed monthly volume and market share as CSV.

    A fuel missing from a reported month is filled with 0. Volumes are rolling means over ``window``
    reported months since 2018, and each month's shares sum to 100.
    """
    rows = fuels.fuel_mix_series(scan_market(spark, data_dir, country), window)
    return Warehouse(spark, out_dir).dataset("fuel_mix_series", country).overwrite(rows)


def fuel_pivot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    country: str | None = None,
) -> DataFrame:
    """Export one row per market and month, with a column for each fuel, as CSV.

    This wide format is intended for spreadsheets. Unknown and rare fuels are grouped into
    ``other_fuels``, so the columns sum to the monthly total.
    """
    rows = fuels.pivot_fuels(scan_market(spark, data_dir, country))
    return Warehouse(spark, out_dir).dataset("fuel_pivot", country).overwrite(rows)


def peak_volume(
    spark: SparkSession, data_dir: str, country: str | None = None
) -> DataFrame:
    """Find each market's peak month, overall and for a single fuel.

    These are the y-axis maxima for stacked and unstacked charts of its volumes since 2018.
    """
    return fuels.peak_volume(scan_market(spark, data_dir, country))


def maker_market_share(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fuel: str = BEV,
    window: int = WINDOW,
    country: str | None = None,
) -> DataFrame:
    """Export every manufacturer's smoothed share of each market's sales of one fuel as CSV.

    Makes are mapped to manufacturers via ``make_aliases``. Each series starts in 2019 and includes
    only months in which the manufacturer has a row. The share is a ratio of means, so high-volume
    months carry more weight.
    """
    aliases = read_table(spark, data_dir, "make_aliases")
    rows = makers.maker_market_share(
        scan_market(spark, data_dir, country), aliases, fuel, window
    )
    return (
        Warehouse(spark, out_dir).dataset("maker_market_share", country).overwrite(rows)
    )


def all_time_leaders(
    spark: SparkSession, data_dir: str, k: int = TOP_MAKES, country: str | None = None
) -> DataFrame:
    """Select the battery-electric fact rows for each market's all-time top ``k`` makes.

    Rows are returned unchanged, with the chart line ``width`` set to 'thick'.
    """
    return makers.all_time_leaders(scan_market(spark, data_dir, country), k)


def ever_monthly_leaders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = TOP_MAKES,
    country: str | None = None,
) -> DataFrame:
    """Select the battery-electric fact rows for makes that ranked in the top ``k`` in any month.

    This includes new entrants and former leaders that the all-time ranking misses. Their rows for
    all months are returned unchanged, with ``width`` set to 'thin'. The ranking uses the make
    summary in ``out_dir`` if one exists.
    """
    facts = scan_market(spark, data_dir, country)
    market_code = country and normalize_market_code(country)
    summary = (
        read_or_compute_summary(facts, Warehouse(spark, out_dir), market_code)
        if out_dir
        else None
    )
    return makers.ever_monthly_leaders(facts, k, summary)


def leader_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = TOP_MAKES,
    window: int = WINDOW,
    country: str | None = None,
) -> DataFrame:
    """Export the smoothed battery-electric sales of each market's leading makes as CSV.

    ``width`` is 'thick' for all-time leaders and 'thin' for other monthly leaders. Each series
    covers all of its market's reported months, with months without sales filled with 0.
    """
    rows = makers.leader_series(scan_market(spark, data_dir, country), k, window)
    return Warehouse(spark, out_dir).dataset("leader_series", country).overwrite(rows)


def export_fuel_mix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process queued fuel-mix requests, each with its own market, window and unit.

    Like all export jobs, this writes CSV rows that can be looked up by request, deduplicates
    retried requests, and returns all rows exported so far. Only a request's first market is used.
    """
    queue = read_table(spark, data_dir, "export_requests")
    return _export_dataset(Dataset.FUEL_MIX, queue, data_dir, Warehouse(spark, out_dir))


def export_maker_share(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process queued manufacturer comparisons, each with its own markets, fuel and window.

    Markets in which the manufacturer doesn't sell that fuel produce no rows; see
    ``export_missing_markets``.
    """
    queue = read_table(spark, data_dir, "export_requests")
    return _export_dataset(
        Dataset.MAKER_SHARE, queue, data_dir, Warehouse(spark, out_dir)
    )


def export_scurves(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process queued adoption-curve requests, each with its own markets, window and cutoffs.

    ``world`` is accepted as a market. Each curve has a row per month from its first data point to
    ten years after its last, with the ``observed`` share where available.
    """
    queue = read_table(spark, data_dir, "export_requests")
    return _export_dataset(
        Dataset.ADOPTION_CURVE, queue, data_dir, Warehouse(spark, out_dir)
    )


def export_leaders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process queued requests for leading makes, each with its own market and window.

    The output matches ``leader_series`` for the request's first market.
    """
    queue = read_table(spark, data_dir, "export_requests")
    return _export_dataset(
        Dataset.LEADING_MAKES, queue, data_dir, Warehouse(spark, out_dir)
    )


def export_missing_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List, per manufacturer comparison, the markets where that maker doesn't sell that fuel.

    This tells the user why a requested market is absent from the export. A market counts as present
    if it has any matching row since 2019, even a zero; unknown markets and makers count as missing.
    """
    return exports.find_missing_markets(
        read_table(spark, data_dir, "export_requests"),
        scan_registrations(spark, data_dir),
        read_table(spark, data_dir, "make_aliases"),
    )


def export_downloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process queued requests for all four datasets and list each one's download or rejection.

    The ``outcome`` is ``ready``, ``no_country`` or ``bad_options``. The ``download`` command writes
    the CSV file for a ready request.
    """
    queue = read_table(spark, data_dir, "export_requests")
    warehouse = Warehouse(spark, out_dir)
    export_jobs = (
        partial(_export_dataset, dataset, queue, data_dir, warehouse)
        for dataset in Dataset
    )
    listing = downloads.list_downloads(queue, *run_concurrently(spark, *export_jobs))
    return downloads.download_table(warehouse).overwrite(listing)


def _export_dataset(
    dataset: Dataset, queue: DataFrame, data_dir: str, warehouse: Warehouse
) -> DataFrame:
    aliases = read_table(warehouse.spark, data_dir, "make_aliases")
    row_builders = {
        Dataset.FUEL_MIX: exports.fuel_mix_rows,
        Dataset.MAKER_SHARE: partial(exports.maker_share_rows, aliases=aliases),
        Dataset.ADOPTION_CURVE: exports.adoption_curve_rows,
        Dataset.LEADING_MAKES: exports.leader_rows,
    }
    facts = scan_registrations(warehouse.spark, data_dir)
    return exports.export_pending(
        queue, facts, dataset, row_builders[dataset], warehouse
    )
