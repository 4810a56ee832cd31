"""Tests for incremental runs: correct results with minimal reads and rewrites."""

import re
from datetime import date, datetime
from unittest.mock import patch

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from platecount.catalog import JOBS
from platecount.errors import JobRejectedError
from platecount.plans.adoption import saturation
from platecount.plans.close.steps import MonthlyClose
from platecount.plans.estimates import allocation
from platecount.plans.loads import histories, serving
from platecount.plans.loads import jobs as loads
from platecount.plans.loads.backlog import filter_unlogged_fetches
from platecount.plans.makes.jobs import maker_summary_incremental
from platecount.plans.makes.summary import summary_table
from platecount.plans.pages import reports
from platecount.plans.pages.jobs import latest_top_makers
from platecount.sinks.warehouse import Warehouse
from platecount.sources.tables import (
    SERVED_TABLE,
    read_releases,
    read_table,
    table_path,
)
from platecount.streaming import jobs as streams
from platecount.streaming import runner
from tests.support.builders import (
    FUEL_LABELS,
    add_input_file,
    build_arrow_table,
    to_sheet_rows,
    make_fact_row,
    fetch,
    month,
    build_sheet,
)
from tests.support.compare import assert_results_equal, collect_rows
from tests.test_arrivals import (
    make_history_csv,
    write_landing_file,
    make_small_workbook,
)


@pytest.fixture
def plan_without_broadcasts(setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.maxMetadataStringLength", "1000")
    return lambda df: df._jdf.queryExecution().executedPlan().toString()


def test_file_streams_reload_overwritten_files(spark, tables, tmp_path, out_dir):
    landing_dir = tmp_path / "landing"
    data_dir = tables(fuel_labels=FUEL_LABELS)
    for month_name, count, fetched_at in (
        ("February", 1, "2023-03-05"),
        ("March", 2, "2023-04-05"),
    ):
        write_landing_file(
            landing_dir / "aa" / "all.csv",
            make_history_csv(month_name, count).encode(),
            fetched_at,
        )
        write_landing_file(
            landing_dir / "bb" / "2023-02.xlsx", make_small_workbook(count), fetched_at
        )
        wide_df = streams.stream_wide_refresh(
            spark, data_dir, out_dir, str(landing_dir)
        )
        workbook_df = streams.stream_workbook_ingest(
            spark, data_dir, out_dir, str(landing_dir)
        )
    assert collect_rows(wide_df, "reg_month", "registrations") == [
        (month("2023-03"), 2)
    ]
    assert collect_rows(workbook_df.where("block = 'make'"), "registrations") == [
        (1,),
        (2,),
    ]


def test_stream_rejects_modified_single_file_with_same_size(spark, tables, out_dir):
    table_name = "monthly_registrations"
    data_dir = tables(**{table_name: [make_fact_row("aa", "2023-01", "A", "BEV", 1)]})
    streams.stream_latest_leaders(spark, data_dir, out_dir)
    modified_table = build_arrow_table(
        table_name, [make_fact_row("aa", "2023-01", "A", "BEV", 50)]
    )
    pq.write_table(modified_table, table_path(data_dir, table_name))
    with pytest.raises(JobRejectedError, match="has changed"):
        streams.stream_latest_leaders(spark, data_dir, out_dir)


def test_batch_size_is_bounded_regardless_of_backlog(spark, tmp_path, out_dir):
    for row in [make_fact_row("aa", "2023-01", "A", "BEV", 1)] * 3:
        data_dir = add_input_file(tmp_path, "monthly_registrations", [row])
    with patch.object(runner, "BATCH_BYTES_PER_CORE", 1):
        streams.stream_latest_leaders(spark, data_dir, out_dir, batches=1)
    assert Warehouse(spark, out_dir).table("live/leader_board").last_batch() == 2


def test_rows_loaded_between_runs_update_summary_and_page(spark, tmp_path, out_dir):
    def add_facts(count: int, loaded_at: str) -> str:
        rows = [make_fact_row("aa", "2024-12", "A", "BEV", count, loaded_at)]
        add_input_file(tmp_path, "monthly_registrations", rows)
        pq.write_table(
            build_arrow_table("market_coverage", [("aa", True)]), coverage_path
        )
        return str(tmp_path)

    def get_page_sales() -> list[tuple]:
        return collect_rows(latest_top_makers(spark, data_dir, out_dir), "bev_sales")

    coverage_path = table_path(str(tmp_path), "market_coverage")
    maker_summary_incremental(
        spark, add_facts(1, "2025-01-10"), out_dir, run_date=date(2025, 1, 15)
    )
    data_dir = add_facts(100, "2025-01-20")
    assert get_page_sales() == [(1,)]
    first_rows, rerun_rows = (
        collect_rows(
            maker_summary_incremental(
                spark, data_dir, out_dir, run_date=date(2025, 2, 15)
            )
        )
        for _ in range(2)
    )
    assert first_rows == rerun_rows == [("aa", month("2024-12"), "A", 1, 101, 100)]
    assert collect_rows(
        summary_table(Warehouse(spark, out_dir)).read(), "bev_sales"
    ) == [(101,)]
    assert get_page_sales() == [(101,)]


def test_incremental_merge_resumes_after_full_rebuild(spark, tmp_path, out_dir):
    def add_facts(reg_month: str, loaded_at: str) -> str:
        rows = [make_fact_row("aa", reg_month, "A", "BEV", 1, loaded_at)]
        return add_input_file(tmp_path, "monthly_registrations", rows)

    JOBS["maker_summary"](spark, add_facts("2023-01", "2023-02-01"), out_dir)
    merged_df = maker_summary_incremental(
        spark, add_facts("2023-02", "2023-03-01"), out_dir
    )
    assert collect_rows(merged_df) == [("aa", month("2023-02"), "A", None, 1, 100)]


@pytest.mark.parametrize(
    ("job", "source", "target"),
    [
        ("maker_summary_incremental", "monthly_registrations", "maker_summary"),
        ("stream_adoption_series", "monthly_registrations", "live/adoption_series"),
        ("make_totals_upsert", "sheet_rows", "current_make_totals"),
        ("stream_sheet_assembly", "sheet_rows", "live/fuel_figures"),
    ],
)
def test_month_update_rewrites_only_its_partition(
    spark, tmp_path, out_dir, job, source, target
):
    def make_rows(market: str, reg_month: str, load_date: str) -> list[tuple]:
        if source == "monthly_registrations":
            return [make_fact_row(market, reg_month, "A", "BEV", 1, load_date)]
        return to_sheet_rows(
            build_sheet(("A", 1), ("Total", 1), ("Benzin", 1)),
            reg_month,
            load_date,
            market,
        )

    def load_and_list_files(load_date: str, *months: str) -> set[str]:
        new_rows = [
            row
            for market in "abc"
            for reg_month in months
            for row in make_rows(market, reg_month, load_date)
        ]
        JOBS[job](spark, add_input_file(tmp_path, source, new_rows), out_dir)
        return set(Warehouse(spark, out_dir).table(target).read().inputFiles())

    initial_files = load_and_list_files("2023-05-01", "2023-01", "2023-02", "2023-03")
    unchanged_files = initial_files & load_and_list_files("2025-01-10", "2023-02")
    assert (
        unchanged_files
        == {path for path in initial_files if "month=2023-02" not in path}
        != initial_files
    )


def test_market_refresh_does_not_rewrite_other_markets(spark, tmp_path, out_dir):
    def refresh(*releases: tuple) -> list[tuple]:
        data_dir = add_input_file(tmp_path, "wide_releases", releases)
        return collect_rows(
            loads.wide_csv_refresh(spark, data_dir, out_dir), "country", "registrations"
        )

    warehouse = Warehouse(spark, out_dir)
    history_table = histories.history_table(warehouse)
    refresh(
        fetch(1, make_history_csv("February", 1)),
        fetch(2, make_history_csv("February", 9), country="bb"),
    )
    initial_files = set(history_table.read().inputFiles())
    for count in (3, 4, 5):
        assert refresh(fetch(count, make_history_csv("February", count))) == [
            ("aa", count),
            ("bb", 9),
        ]
    assert initial_files < set(history_table.read().inputFiles())
    histories.drop_superseded(warehouse)
    assert (
        collect_rows(history_table.read(), "country", "registrations")
        == refresh()
        == [("aa", 5), ("bb", 9)]
    )


@pytest.mark.parametrize(
    "job",
    [
        "wide_csv_refresh",
        "served_table_refresh",
        "raw_release_archive",
        "workbook_make_load",
        "workbook_fuel_load",
        "feed_health",
    ],
)
def test_second_run_reads_only_new_files(spark, tables, out_dir, job):
    def write_inputs(*counts: int | str) -> str:
        fetches = list(zip(range(2), counts, ("aa", "bb")))
        return tables(
            wide_releases=[
                fetch(n, make_history_csv("February", c), country=m)
                for n, c, m in fetches
            ],
            workbook_releases=[
                fetch(n, make_small_workbook(c), country=m, path="2023-02.xlsx")
                for n, c, m in fetches
            ],
            fuel_labels=FUEL_LABELS,
        )

    JOBS[job](spark, write_inputs(1), out_dir)
    # Change the already processed file's body so that re-reading it would alter the result.
    modified_dir = write_inputs("n/a" if job == "feed_health" else 7, 2)
    assert_results_equal(
        JOBS[job](spark, modified_dir, out_dir), JOBS[job](spark, write_inputs(1, 2))
    )


def test_processed_file_bodies_are_not_scanned_or_shuffled(
    spark, tmp_path, out_dir, plan_without_broadcasts
):
    data_dir = add_input_file(
        tmp_path, "wide_releases", [fetch(1, make_history_csv("February", 1))]
    )
    loads.wide_csv_run_log(spark, data_dir, out_dir)
    run_log = histories.run_log_table(Warehouse(spark, out_dir))
    empty_backlog_df = filter_unlogged_fetches(
        run_log, read_releases(spark, data_dir, "wide")
    )
    assert "FileScan" not in plan_without_broadcasts(empty_backlog_df)

    add_input_file(
        tmp_path,
        "wide_releases",
        [fetch(2, make_history_csv("March", 2), "2023-04-10")],
    )
    plan = plan_without_broadcasts(
        filter_unlogged_fetches(run_log, read_table(spark, data_dir, "wide_releases"))
    )
    assert "GreaterThanOrEqual(fetched_at,2023-04-10" in plan
    assert "hashpartitioning" not in plan


def test_facts_are_never_shuffled_by_market_alone(
    spark, messy_dir, plan_without_broadcasts
):
    facts_df, totals_df, labels_df = (
        read_table(spark, messy_dir, name)
        for name in ("monthly_registrations", "fuel_totals", "fuel_labels")
    )
    merged_df = serving.merge_sources(
        facts_df, facts_df, totals_df, totals_df, labels_df
    )
    plan = plan_without_broadcasts(merged_df.where("origin = 'kept'"))
    assert set(re.findall(r"hashpartitioning\(country#\d+, (\w+)", plan)) == {
        "reg_month"
    }

    plan = plan_without_broadcasts(reports.top_make_fuel_mix(facts_df))
    assert plan.count("FileScan") == 1
    assert re.search("WindowGroupLimit.*Partial", plan.rpartition("Exchange")[2])


@pytest.mark.parametrize("months", [[5], [3, 4, 5, 4]])
def test_monthly_close_serves_latest_release_for_any_schedule(
    spark, tables, out_dir, months
):
    counts_by_month = {3: 3, 4: 4, 5: 3}
    data_dir = tables(
        workbook_releases=[
            fetch(n, make_small_workbook(count), f"2023-0{n}-10", "bb", "2023-02.xlsx")
            for n, count in counts_by_month.items()
        ],
        fuel_totals=[("cc", month("2023-01"), "BEV", 7, datetime(2024, 7, 5))],
        fuel_labels=FUEL_LABELS,
    )
    warehouse = Warehouse(spark, out_dir)
    MonthlyClose(data_dir, warehouse, date(2023, 1, 1)).load_wide_feed()
    for month_number in months:
        close = MonthlyClose(data_dir, warehouse, date(2023, month_number, 28))
        close.load_workbook_feed()
        close.refresh_served_table()
        served_df = warehouse.table(SERVED_TABLE).read()
        assert collect_rows(served_df, "country", "registrations") == [
            ("bb", counts_by_month[month_number])
        ]


def test_served_table_keeps_last_valid_history_and_adds_workbook_figures(
    spark, tables, tmp_path, out_dir
):
    landing_dir = tmp_path / "landing"
    data_dir = tables(fuel_labels=FUEL_LABELS)
    write_landing_file(
        landing_dir / "aa" / "all.csv",
        make_history_csv("February", 1).encode(),
        "2023-03-05",
    )
    loads.served_table_refresh(spark, data_dir, out_dir, str(landing_dir))
    write_landing_file(
        landing_dir / "aa" / "all.csv", b"<html>Not found</html>", "2023-04-05"
    )
    write_landing_file(
        landing_dir / "bb" / "2023-02.xlsx", make_small_workbook(5), "2023-04-05"
    )
    loads.workbook_fuel_load(spark, data_dir, out_dir, str(landing_dir))
    served_df = loads.served_table_refresh(spark, data_dir, out_dir, str(landing_dir))
    assert collect_rows(served_df, "origin", "registrations") == [
        ("wide", 1),
        ("workbook", 5),
    ]


def test_fits_raise_when_max_iterations_exceeded():
    shares = 80 / (1 + np.exp(-0.11 * (np.arange(40) - 21.3)))
    with patch.object(saturation, "_MOST_STEPS", 1), pytest.raises(ArithmeticError):
        saturation.best_curves(pd.Series([np.arange(40)]), pd.Series([shares]))
    with patch.object(allocation, "_MOST_SWEEPS", 1), pytest.raises(ArithmeticError):
        allocation.balance(
            np.array([9.0, 1, 1, 9]), np.array([1.0, 9]), np.array([9.0, 1])
        )
