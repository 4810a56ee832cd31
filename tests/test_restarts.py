"""Tests that incremental jobs recover correctly when restarted after a crash at any write."""

from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from platecount.catalog import JOBS
from platecount.plans.makes.summary import summary_table
from platecount.sinks.table import Table
from platecount.sinks.versions import VersionLog
from platecount.sinks.warehouse import Warehouse
from tests.support.compare import assert_results_equal

INCREMENTAL_JOBS = [
    "monthly_close",
    "stream_workbook_ingest",
    "stream_wide_refresh",
    "stream_sheet_assembly",
    "stream_adoption_series",
    "stream_latest_leaders",
    "raw_release_archive",
    "wide_csv_run_log",
    "wide_csv_refresh",
    "workbook_run_log",
    "workbook_make_load",
    "workbook_fuel_load",
    "make_totals_upsert",
    "fuel_totals_first_figure",
    "export_fuel_mix",
    "served_table_refresh",
    "summary_reports_refresh",
]


class Stopped(Exception):
    """Simulates a crash of the entire Spark application."""


def run_with_stops(
    spark, name: str, data_dir: str, out_dir: Path
) -> tuple[pa.Table, int]:
    """Retry the job until it succeeds; return its result and the number of simulated crashes."""
    for crash_count in range(50):
        try:
            return JOBS[name](spark, data_dir, str(out_dir)).toArrow(), crash_count
        except (Stopped, StreamingQueryException) as error:
            if not isinstance(error, Stopped) and Stopped.__name__ not in str(error):
                raise
    raise AssertionError(f"{name} makes no progress")


@pytest.fixture(scope="module")
def restarted(spark, messy_dir, tmp_path_factory) -> tuple[Path, dict[str, Future]]:
    """Run the jobs, injecting a crash right after the first commit to each table.

    Anything that would follow that commit, such as other writes or a streaming checkpoint, is lost.
    """
    root = tmp_path_factory.mktemp("restarts")
    committed_paths = set()
    original_commit = VersionLog.commit

    def commit_and_crash(log: VersionLog, *args) -> None:
        original_commit(log, *args)
        if log.table_path not in committed_paths:
            committed_paths.add(log.table_path)
            raise Stopped(log.table_path)

    with patch.object(VersionLog, "commit", commit_and_crash), ThreadPoolExecutor(
        4
    ) as pool:
        return root, {
            name: pool.submit(run_with_stops, spark, name, messy_dir, root / name)
            for name in [*INCREMENTAL_JOBS, "maker_summary_incremental"]
        }


@pytest.mark.parametrize("name", INCREMENTAL_JOBS)
def test_restarts_do_not_lose_or_duplicate_rows(restarted, messy_results, name):
    messy_results.run(INCREMENTAL_JOBS)
    _, futures = restarted
    result, crash_count = futures[name].result()
    assert crash_count > 0
    assert_results_equal(result, messy_results[name])


def test_incremental_summary_matches_full_rebuild(spark, restarted, messy_results):
    root, futures = restarted
    results = messy_results
    out_dir = str(root / "maker_summary_incremental")
    assert_results_equal(
        futures["maker_summary_incremental"].result()[0],
        results["maker_summary_incremental"],
    )
    for _ in range(2):
        assert_results_equal(
            summary_table(Warehouse(spark, out_dir)).read(), results["maker_summary"]
        )
        rerun_df = JOBS["maker_summary_incremental"](spark, results.data_dir, out_dir)
        assert_results_equal(rerun_df, results["maker_summary_incremental"])


@pytest.mark.parametrize(
    ("job", "log"),
    [
        ("stream_workbook_ingest", "workbook_rejects"),
        ("stream_wide_refresh", "wide_runs"),
    ],
)
def test_replayed_batch_logs_each_file_once(spark, restarted, job, log):
    root, _ = restarted
    release_ids_df = (
        Table(spark, f"{root}/{job}/logs/{log}").read().select("release_id")
    )
    assert 0 < release_ids_df.count() == release_ids_df.distinct().count()
