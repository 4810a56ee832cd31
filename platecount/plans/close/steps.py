"""The steps of the monthly close and their dependency order."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platecount.execution import run_concurrently, distribute, materialize
from platecount.operators.joins import union_by_name
from platecount.operators.periods import filter_arrived_by
from platecount.plans.adoption import curves, series
from platecount.plans.audits.facts import market_freshness
from platecount.plans.audits.feeds import reconcile_totals
from platecount.plans.dashboard import fuels, makers
from platecount.plans.loads import archive, histories, serving, workbooks
from platecount.plans.loads.backlog import handling_once
from platecount.plans.makes import summary
from platecount.plans.pages import publishing
from platecount.sinks.table import PARTITION_COLUMN, Table, repartition_by_bucket
from platecount.sinks.warehouse import Warehouse
from platecount.sources.tables import SERVED_TABLE, read_table, ingest_releases

logger = logging.getLogger(__name__)


class MonthlyClose:
    """A monthly pipeline run over the data that had arrived by ``run_date``.

    Each step returns the tables it wrote, and their stored row counts mark it as complete. A
    restart with the same run date skips completed steps; the others are idempotent. Files
    processed by an earlier month's run are not read again.
    """

    def __init__(
        self,
        data_dir: str,
        warehouse: Warehouse,
        run_date: date,
        landing_dir: str | None = None,
    ):
        self.spark = warehouse.spark
        self.data_dir = data_dir
        self.warehouse = warehouse
        self.run_date = run_date
        self.landing_dir = landing_dir

    def run(self) -> DataFrame:
        """Run the pending steps and return the row counts of every step's output tables."""
        stages = [
            [self.load_wide_feed, self.load_workbook_feed],
            [self.refresh_served_table],
            [self.rebuild_summaries, self.publish_datasets, self.audit],
            [self.publish_pages],
        ]
        reports = []
        for steps in stages:
            reports += run_concurrently(
                self.spark, *(partial(self._run_step, step) for step in steps)
            )
        return union_by_name(*reports)

    def load_wide_feed(self) -> list[Table]:
        """Archive and validate new CSV histories, and refresh the markets with a valid file."""
        warehouse = self.warehouse
        releases = self._releases("wide")
        if histories.load_log_table(warehouse).exists():
            histories.drop_superseded(warehouse)
        run_log = filter_arrived_by(
            histories.log_releases(releases, warehouse), "fetched_at", self.run_date
        )
        run_concurrently(
            self.spark,
            partial(archive.archive_raw, releases, "wide", warehouse),
            partial(histories.quarantine_malformed, releases, run_log, warehouse),
            partial(histories.refresh_histories, releases, run_log, warehouse),
        )
        loaded_tables = [
            histories.run_log_table(warehouse),
            histories.history_table(warehouse),
        ]
        return self._file_tables("wide") + loaded_tables

    def load_workbook_feed(self) -> list[Table]:
        """Archive and validate new workbooks, and append their rows to both totals tables."""
        warehouse = self.warehouse
        with handling_once(
            self._releases("workbook"), warehouse, "workbook_close"
        ) as releases:
            annotated_rows, *_ = run_concurrently(
                self.spark,
                partial(materialize, workbooks.parse_workbooks(releases)),
                partial(archive.archive_raw, releases, "workbook", warehouse),
                partial(
                    workbooks.start_totals, self.data_dir, warehouse, *workbooks.TOTALS
                ),
            )
            run_log, _ = run_concurrently(
                self.spark,
                partial(workbooks.log_outcomes, annotated_rows, warehouse),
                partial(
                    workbooks.load_blocks,
                    annotated_rows,
                    self._input("fuel_labels"),
                    warehouse,
                ),
            )
            workbooks.quarantine_unreadable(releases, run_log, warehouse)
        loaded_tables = [
            workbooks.run_log(warehouse),
            *map(warehouse.monthly, workbooks.TOTALS),
        ]
        return self._file_tables("workbook") + loaded_tables

    def refresh_served_table(self) -> list[Table]:
        """Merge both feeds into the fact table and pre-aggregate it once for all reports."""
        merged = serving.refresh_served_table(
            self.data_dir, self.warehouse, self.run_date
        )
        condensed_table = self.warehouse.table(serving.CONDENSED_TABLE)
        aggregated = repartition_by_bucket(
            serving.condense_facts(merged), "country", merged.count()
        )
        condensed_table.overwrite(aggregated.drop(PARTITION_COLUMN), dealt=True)
        return [self.warehouse.table(SERVED_TABLE), condensed_table]

    def rebuild_summaries(self) -> list[Table]:
        """Overwrite the make summary, the world series and the fitted curves."""
        facts = self._stored(serving.CONDENSED_TABLE)
        return self._write(
            {
                summary.summary_table(self.warehouse): summary.maker_summary(facts),
                series.world_table(self.warehouse): series.world_adoption(facts),
                curves.fit_table(self.warehouse): curves.scurve_fit(facts),
            }
        )

    def publish_pages(self) -> list[Table]:
        """Overwrite the documents of the five web reports and their manifest."""
        publishing.publish_all_pages(
            self._stored(SERVED_TABLE),
            self._sums_by_market(),
            summary.summary_table(self.warehouse).read(),
            self._input("market_coverage"),
            self.warehouse,
        )
        page_tables = [page.table(self.warehouse) for page in publishing.PAGES]
        return [*page_tables, publishing.manifest_table(self.warehouse)]

    def publish_datasets(self) -> list[Table]:
        """Overwrite the gzipped downloads of the dashboard's four views."""
        facts = self._stored(serving.CONDENSED_TABLE)
        aliases = self._input("make_aliases")
        datasets = {
            "fuel_mix_series": fuels.fuel_mix_series(self._sums_by_market()),
            "maker_market_share": makers.maker_market_share(facts, aliases),
            "scurve_projection": curves.scurve_projection(facts),
            "leader_series": makers.leader_series(self._sums_by_market(), dealt=True),
        }
        gzip_table = partial(self.warehouse.dataset, compression="gzip")
        return self._write({gzip_table(name): df for name, df in datasets.items()})

    def audit(self) -> list[Table]:
        """Write the market freshness check and the reconciliation of make and fuel totals."""
        facts = self._stored(serving.CONDENSED_TABLE)
        coverage = self._input("market_coverage")
        stored_totals = map(self._stored, workbooks.TOTALS)
        totals = (
            filter_arrived_by(df, "loaded_at", self.run_date) for df in stored_totals
        )
        checks = {
            "market_freshness": market_freshness(facts, coverage, self.run_date),
            "make_fuel_reconciliation": reconcile_totals(*totals),
        }
        return self._write(
            {self.warehouse.log(name): df for name, df in checks.items()}
        )

    def _run_step(self, step: Callable[[], list[Table]]) -> DataFrame:
        step_name = step.__name__
        report_table = self.warehouse.log(f"closes/{self.run_date}/{step_name}")
        if report_table.exists():
            logger.info("%s was already completed for %s", step_name, self.run_date)
            return report_table.read()
        row_counts = [
            table.read().agg(
                F.lit(step_name).alias("step"),
                F.lit(table.path.removeprefix(f"{self.warehouse.root}/")).alias(
                    "table_name"
                ),
                F.count("*").alias("n_rows"),
            )
            for table in step()
        ]
        logger.info(
            "%s has written %d tables for %s", step_name, len(row_counts), self.run_date
        )
        return report_table.overwrite(union_by_name(*row_counts))

    def _write(self, results: Mapping[Table, DataFrame]) -> list[Table]:
        writes = (partial(table.overwrite, df) for table, df in results.items())
        run_concurrently(self.spark, *writes)
        return list(results)

    def _releases(self, feed: str) -> DataFrame:
        releases = ingest_releases(
            self.warehouse, self.data_dir, feed, self.landing_dir
        )
        return filter_arrived_by(releases, "fetched_at", self.run_date)

    def _file_tables(self, feed: str) -> list[Table]:
        return [
            archive.archive_table(self.warehouse, feed),
            archive.quarantine_table(self.warehouse, feed),
        ]

    def _input(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def _sums_by_market(self) -> DataFrame:
        """Return the condensed facts repartitioned by country.

        Further aggregation barely reduces them, so one shuffle up front serves a whole report.
        """
        return distribute(self._stored(serving.CONDENSED_TABLE), "country")

    def _stored(self, name: str) -> DataFrame:
        return self.warehouse.table(name).read()
