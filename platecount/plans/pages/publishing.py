"""Turning the web reports into stored JSON documents, one per report and market."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platecount.errors import MarketNotCovered
from platecount.execution import run_concurrently
from platecount.operators.coverage import get_covered_countries, rejection_reason
from platecount.operators.joins import semi_join, semi_join_if_broadcastable
from platecount.operators.periods import last_update
from platecount.plans.pages import reports
from platecount.sinks.documents import (
    collect_market_rows,
    scatter_rows,
    to_columnar_json,
    to_history_json,
)
from platecount.sinks.table import Table
from platecount.sinks.warehouse import Warehouse


@dataclass(frozen=True)
class Page:
    """One web report. Its table holds each market's ``payload`` beside the typed figures in it.

    ``contents`` turns its source, the facts or the make summary, into one row per market.
    ``to_json`` adds the payload to such rows, and ``to_rows`` turns them back into a flat report.
    """

    name: str
    contents: Callable[[DataFrame], DataFrame]
    to_json: Callable[[DataFrame], DataFrame]
    to_rows: Callable[[DataFrame], DataFrame]
    need_makes: bool = False

    def table(self, warehouse: Warehouse) -> Table:
        """Where the report's documents are kept."""
        return warehouse.table(f"pages/{self.name}")


def _columnar_page(
    report: Callable[[DataFrame], DataFrame],
    order_by: Sequence[str],
    need_makes: bool = False,
) -> Page:
    def contents(facts: DataFrame) -> DataFrame:
        return collect_market_rows(report(facts), order_by)

    return Page(report.__name__, contents, to_columnar_json, scatter_rows, need_makes)


FUEL_HISTORY = Page(
    "fuel_history",
    reports.fuel_history_grids,
    to_history_json,
    reports.fuel_history_rows,
)
TRAILING_YEAR = _columnar_page(reports.trailing_year_comparison, ["sort_order"])
LATEST_MONTH = _columnar_page(reports.latest_month_yoy, ["sort_order"])
TOP_MAKERS = _columnar_page(reports.latest_top_makers, ["make"], need_makes=True)
MAKE_FUEL_MIX = _columnar_page(
    reports.top_make_fuel_mix, ["make", "fuel"], need_makes=True
)
PAGES = (FUEL_HISTORY, TRAILING_YEAR, LATEST_MONTH, TOP_MAKERS, MAKE_FUEL_MIX)


def manifest_table(warehouse: Warehouse) -> Table:
    """Which market was served or refused which report by the last full run."""
    return warehouse.table("pages/manifest", key=None)


def publish_page(
    page: Page,
    source: DataFrame,
    coverage: DataFrame,
    warehouse: Warehouse,
    country: str | None = None,
) -> DataFrame:
    """Store a document for each admitted market, empty if it has no rows; return the rows.

    A run for all markets replaces all documents; a run for one market replaces only its own.
    """
    served = get_covered_countries(coverage, page.need_makes, country)
    if page.need_makes:
        source = semi_join_if_broadcastable(source, served)
    documents = page.to_json(served.join(page.contents(source), "country", "left"))
    table = page.table(warehouse)
    if country is None:
        return page.to_rows(table.overwrite(documents))
    table.replace_groups(documents, served)
    return page.to_rows(table.read_groups(served))


def publish_all_pages(
    facts: DataFrame,
    fuel_sums: DataFrame,
    make_summary: DataFrame,
    coverage: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Store every report's documents, then the manifest of what was served, and return that.

    The reports that ignore makes share ``fuel_sums``, the facts summed by market, month and fuel.
    """
    sources = {TOP_MAKERS: make_summary, MAKE_FUEL_MIX: facts}

    def publish(page: Page) -> None:
        publish_page(page, sources.get(page, fuel_sums), coverage, warehouse)

    run_concurrently(warehouse.spark, *(partial(publish, page) for page in PAGES))
    return manifest_table(warehouse).overwrite(_build_manifest(fuel_sums, coverage))


def history_payloads(facts: DataFrame, coverage: DataFrame) -> DataFrame:
    """The fuel history document of each listed market that has one, with its dimensions."""
    grids = semi_join(
        reports.fuel_history_grids(facts), get_covered_countries(coverage)
    )
    return to_history_json(grids).select(
        "country",
        F.size("months").alias("n_months"),
        F.size("fuels").alias("n_fuels"),
        F.array_max("months").alias("last_update"),
        "payload",
    )


def fetch_document(page: Page, warehouse: Warehouse, country: str) -> str:
    """The current JSON text of one report and market."""
    found = page.table(warehouse).lookup(country).select("payload").first()
    if found is None:
        raise MarketNotCovered(f"no {page.name} has been published for {country!r}")
    return found.payload


def _build_manifest(facts: DataFrame, coverage: DataFrame) -> DataFrame:
    verdicts = [
        F.struct(
            F.lit(page.name).alias("report"),
            rejection_reason(page.need_makes).alias("refusal"),
        )
        for page in PAGES
    ]
    return (
        coverage.join(last_update(facts), "country", "full")
        .select("country", "latest_month", F.inline(F.array(*verdicts)))
        .withColumn("served", F.isnull("refusal"))
        .select("country", "report", "served", "refusal", "latest_month")
    )
