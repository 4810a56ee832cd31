"""Tests for the command-line interface."""

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from platecount.cli import EXIT_REJECTED, build_parser, main
from platecount.sources.tables import SERVED_FROM_SETTING
from tests.support.builders import make_fact_row, month
from tests.support.compare import collect_rows


@pytest.fixture
def data_dir(spark, tables) -> str:
    return tables(
        monthly_registrations=[make_fact_row("aa", "2023-01", "A", "BEV", 3)],
        market_coverage=[("aa", True)],
        fuel_totals=[("aa", month("2023-02"), "BEV", 5, datetime(2023, 3, 1))],
    )


def test_options_match_job_parameters():
    parse_args = build_parser().parse_args
    backtest_args = parse_args(
        ["scurve_backtest", "in", "--months-back", "0", "12", "--window", "6"]
    )
    assert (backtest_args.months_back, backtest_args.window, backtest_args.horizon) == (
        [0, 12],
        6,
        120,
    )
    backfill_args = parse_args(
        ["workbook_month_backfill", "in", "--year", "2023", "--month", "03"]
    )
    assert (backfill_args.year, backfill_args.month, backfill_args.run_date) == (
        2023,
        3,
        date.today(),
    )


def test_save_option_writes_result_as_parquet(data_dir, tmp_path):
    path = str(tmp_path / "gaps")
    assert (
        main(
            ["missing_month_gaps", data_dir, "--run-date", "2023-04-10", "--save", path]
        )
        == 0
    )
    assert collect_rows(pq.read_table(path)) == [
        ("aa", month("2023-02"), month("2023-03"), 2, True)
    ]


def test_page_command_prints_published_page(data_dir, out_dir, capsys):
    assert main(["page", out_dir, "latest_top_makers", "aa"]) == EXIT_REJECTED
    assert main(["latest_top_makers", data_dir, "--out-dir", out_dir]) == 0
    assert "bev_percentage" in capsys.readouterr().out
    assert main(["page", out_dir, "latest_top_makers", "aa"]) == 0
    assert json.loads(capsys.readouterr().out)["bev_sales"] == [3]


def test_served_from_option_reads_served_table(data_dir, out_dir, tmp_path, setting):
    setting(SERVED_FROM_SETTING, "")
    path = str(tmp_path / "impact")
    main(["served_table_refresh", data_dir, "--out-dir", out_dir])
    main(["late_row_impact", data_dir, "--served-from", out_dir, "--save", path])
    assert collect_rows(pq.read_table(path), "final_total") == [(3,), (5,)]


def test_compaction_leaves_old_data_directory_unreferenced(data_dir, out_dir, capsys):
    main(["world_adoption", data_dir, "--out-dir", out_dir])
    table_path = f"{out_dir}/world_adoption"
    [original_dir] = Path(table_path, "data").iterdir()
    capsys.readouterr()
    assert main(["compact", table_path]) == main(["unused", table_path]) == 0
    assert capsys.readouterr().out == f"{original_dir}\n"


@pytest.mark.parametrize(
    "command",
    [
        "fuel_history --country zz",
        "workbook_month_backfill --month 13",
        "leader_series --window 0",
        "leader_series --country ../aa",
        "market_dashboard --window 13",
        "market_dashboard --months-back 37 --country aa",
    ],
)
def test_rejected_job_prints_error_and_sets_exit_code(data_dir, capsys, command):
    assert main([*command.split(), data_dir]) == EXIT_REJECTED
    assert capsys.readouterr().err.startswith("refused: ")
