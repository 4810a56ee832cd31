"""Tests for incremental runs as new rows, files and requests arrive."""

import os
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from platecount.errors import JobRejectedError
from platecount.plans.close.jobs import monthly_close
from platecount.plans.dashboard import jobs as dashboard
from platecount.plans.loads import archive
from platecount.plans.loads import jobs as loads
from platecount.sinks.warehouse import Warehouse
from platecount.sources.tables import SERVED_TABLE
from platecount.streaming import jobs as streams
from tests.support.builders import (
    FUEL_LABELS,
    add_input_file,
    to_sheet_rows,
    make_fact_row,
    fetch,
    month,
    build_sheet,
    build_workbook,
)
from tests.support.compare import assert_rows_equal, collect_rows


def make_history_csv(month_name: str, count: int) -> str:
    return f"Month,Year,Driving power,Alpha\n{month_name},2023,Electric,{count}\n"


def make_small_workbook(count: int) -> bytes:
    return build_workbook(
        build_sheet(("Alpha", count), ("Total", count), ("Benzin", count))
    )


def write_landing_file(path: Path, content: bytes, fetched_at: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    mtime = datetime.fromisoformat(fetched_at).replace(tzinfo=UTC).timestamp()
    os.utime(path, (mtime, mtime))


def test_leaderboard_reranks_on_correction_and_resets_on_new_month(
    spark, tmp_path, out_dir
):
    def append_and_run(*rows: tuple) -> list[tuple]:
        data_dir = add_input_file(tmp_path, "monthly_registrations", rows)
        leaders_df = streams.stream_latest_leaders(spark, data_dir, out_dir, k=1)
        return collect_rows(leaders_df, "make", "bev_sales")

    def make_bev_row(reg_month: str, make: str, count: int) -> tuple:
        return make_fact_row("aa", reg_month, make, "BEV", count)

    assert append_and_run(
        make_bev_row("2023-02", "A", 9), make_bev_row("2023-02", "B", 5)
    ) == [("A", 9)]
    assert append_and_run(
        make_bev_row("2023-02", "A", -8), make_bev_row("2023-01", "C", 99)
    ) == [("B", 5)]
    assert append_and_run(make_bev_row("2023-03", "C", 1)) == [("C", 1)]


def test_total_includes_rows_received_before_first_bev_row(spark, tmp_path, out_dir):
    data_dir = add_input_file(
        tmp_path,
        "monthly_registrations",
        [make_fact_row("aa", "2019-01", "A", "ICE", 3)],
    )
    assert streams.stream_adoption_series(spark, data_dir, out_dir).isEmpty()
    add_input_file(
        tmp_path,
        "monthly_registrations",
        [make_fact_row("aa", "2019-01", "A", "BEV", 1)],
    )
    series_df = streams.stream_adoption_series(spark, data_dir, out_dir)
    assert collect_rows(series_df, "bev", "total", "share", "n_rows") == [(1, 4, 25, 2)]


def test_late_row_can_complete_or_invalidate_sheet(spark, tmp_path, out_dir):
    def append_and_run(*rows: tuple) -> list[tuple]:
        data_dir = add_input_file(tmp_path, "sheet_rows", rows)
        totals_df = streams.stream_sheet_assembly(spark, data_dir, out_dir)
        return collect_rows(totals_df, "fuel_type", "registrations")

    older_rows = to_sheet_rows(
        build_sheet(("Benzin", 1), ("Gas", 1)), "2023-03", "2023-04-01"
    )
    newer_sheet = build_sheet(("Benzin", 2), ("Electric", 3), ("Diesel", "n/a"))
    marker_row, electric_row, invalid_row = to_sheet_rows(
        newer_sheet, "2023-03", "2023-04-02"
    )
    assert append_and_run(*older_rows, electric_row) == [("other", 1), ("petrol", 1)]
    assert append_and_run(marker_row, electric_row) == [("BEV", 3), ("petrol", 2)]
    assert append_and_run(invalid_row) == [("other", 1), ("petrol", 1)]


def test_backlog_is_processed_in_multiple_micro_batches(spark, tables, out_dir):
    data_dir = tables(
        monthly_registrations=[make_fact_row("aa", "2023-01", "A", "BEV", 1)] * 6
    )
    leaders_df = streams.stream_latest_leaders(spark, data_dir, out_dir, batches=2)
    assert collect_rows(leaders_df, "bev_sales") == [(6,)]
    assert Warehouse(spark, out_dir).table("live/leader_board").last_batch() == 1


def test_stream_rejects_modified_single_file_source(spark, tables, out_dir):
    rows = [make_fact_row("aa", "2023-01", "A", "BEV", 1)]
    streams.stream_latest_leaders(spark, tables(monthly_registrations=rows), out_dir)
    with pytest.raises(JobRejectedError, match="folder"):
        streams.stream_latest_leaders(
            spark, tables(monthly_registrations=rows * 2), out_dir
        )


def test_landing_files_are_loaded_and_archived_unchanged(
    spark, tables, tmp_path, out_dir
):
    landing_dir = tmp_path / "landing zone"
    data_dir = tables(fuel_labels=FUEL_LABELS)
    contents = {
        "wide": make_history_csv("February", 4)
        .replace("Alpha", "Älpha")
        .encode("utf-8-sig"),
        "workbook": make_small_workbook(5),
    }
    write_landing_file(
        landing_dir / "aa" / "all data.csv", contents["wide"], "2023-03-01T00:30"
    )
    write_landing_file(
        landing_dir / "bb" / "2023" / "03" / "CARS2023_2.xlsx",
        contents["workbook"],
        "2023-03-05",
    )

    listing_df = loads.raw_release_archive(spark, data_dir, out_dir, str(landing_dir))
    assert collect_rows(listing_df, "country", "file_path", "first_fetched_at") == [
        ("aa", "aa/all data.csv", datetime(2023, 3, 1, 0, 30)),
        ("bb", "bb/2023/03/CARS2023_2.xlsx", datetime(2023, 3, 5)),
    ]
    for feed, content in contents.items():
        archived_df = archive.archive_table(Warehouse(spark, out_dir), feed).read()
        assert collect_rows(archived_df, "content") == [(content,)]
    assert_rows_equal(
        loads.wide_csv_refresh(spark, data_dir, out_dir, str(landing_dir)),
        [("aa", month("2023-02"), "Älpha", "Electric", 4)],
    )


def test_stream_ingests_new_workbooks_incrementally(spark, tables, tmp_path, out_dir):
    landing_dir = tmp_path / "landing"
    data_dir = tables(fuel_labels=FUEL_LABELS)
    landing_dir.mkdir()
    assert streams.stream_workbook_ingest(
        spark, data_dir, out_dir, str(landing_dir)
    ).isEmpty()
    for period, count in (("2023-02", 5), ("2019-07", 6)):
        write_landing_file(
            landing_dir / "bb" / f"{period}.xlsx",
            make_small_workbook(count),
            "2023-03-05",
        )
        stored_df = streams.stream_workbook_ingest(
            spark, data_dir, out_dir, str(landing_dir)
        )
    assert collect_rows(
        stored_df.filter("block = 'make'"), "reg_month", "registrations"
    ) == [
        (month("2019-07"), 6),
        (month("2023-02"), 5),
    ]


def test_existing_totals_are_seeded_even_if_stream_ran_first(spark, tables, out_dir):
    data_dir = tables(
        make_totals=[("bb", month("2020-01"), "Alpha", 1, datetime(2020, 2, 1))]
    )
    streams.stream_workbook_ingest(spark, data_dir, out_dir)
    assert loads.workbook_make_load(spark, data_dir, out_dir).count() == 1


def test_late_arriving_older_snapshot_does_not_overwrite_newer(
    spark, tables, tmp_path, out_dir
):
    landing_dir = tmp_path / "landing"
    data_dir = tables()
    for name, count, fetched_at in (
        ("March", 2, "2023-04-01"),
        ("February", 1, "2023-03-01"),
    ):
        write_landing_file(
            landing_dir / "aa" / f"{name}.csv",
            make_history_csv(name, count).encode(),
            fetched_at,
        )
        stored_df = streams.stream_wide_refresh(
            spark, data_dir, out_dir, str(landing_dir)
        )
    assert collect_rows(stored_df, "reg_month", "registrations") == [
        (month("2023-03"), 2)
    ]
    assert Warehouse(spark, out_dir).log("wide_runs").read().count() == 2


def test_export_request_is_processed_once_and_retrievable_by_id(spark, tables, out_dir):
    def run_export(count: int, *request_ids: int):
        request_fields = datetime(2024, 1, 1), 1, ["AA"], None, False, None, None, None
        data_dir = tables(
            export_requests=[
                (request_id, *request_fields) for request_id in request_ids
            ],
            monthly_registrations=[make_fact_row("aa", "2023-01", "A", "BEV", count)],
        )
        return collect_rows(
            dashboard.export_fuel_mix(spark, data_dir, out_dir), "request_id", "amount"
        )

    assert run_export(10, 1, 1) == [(1, 10)]
    assert run_export(20, 1, 2) == [(1, 10), (2, 20)]
    assert collect_rows(
        Warehouse(spark, out_dir).exports("fuel_mix").lookup(2), "amount"
    ) == [(20,)]


def test_invalid_request_does_not_block_queue(spark, tables):
    data_dir = tables(
        export_requests=[
            (window, datetime(2024, 1, 1), 1, ["aa"], window, True, None, None, None)
            for window in (-1, 0, 1)
        ],
        monthly_registrations=[make_fact_row("aa", "2023-01", "A", "BEV", 1)],
    )
    assert collect_rows(dashboard.export_fuel_mix(spark, data_dir), "request_id") == [
        (1,)
    ]


def test_monthly_close_serves_data_as_of_run_date(spark, tables, out_dir):
    data_dir = tables(
        monthly_registrations=[
            make_fact_row(market, reg_month, "Old", "BEV", 9, "2023-03-01")
            for market in ("aa", "bb")
            for reg_month in ("2023-01", "2023-02")
        ],
        wide_releases=[
            fetch(1, make_history_csv("February", 1), "2023-03-10"),
            fetch(2, make_history_csv("March", 2), "2023-04-10"),
        ],
        workbook_releases=[
            fetch(1, make_small_workbook(3), "2023-03-10", "bb", "2023-02.xlsx"),
            fetch(2, make_small_workbook(4), "2023-04-10", "bb", "2023-02.xlsx"),
        ],
        fuel_labels=FUEL_LABELS,
    )
    served_table = Warehouse(spark, out_dir).table(SERVED_TABLE)
    for run_date, wide_row, petrol_count in (
        (date(2023, 3, 31), (month("2023-02"), "Alpha", "BEV", 1), 3),
        (date(2023, 4, 30), (month("2023-03"), "Alpha", "BEV", 2), 4),
    ):
        report = collect_rows(
            monthly_close(spark, data_dir, out_dir, run_date=run_date)
        )
        assert collect_rows(served_table.read().drop("loaded_at")) == [
            ("aa", *wide_row, "wide"),
            ("bb", month("2023-01"), "Old", "BEV", 9, "kept"),
            ("bb", month("2023-02"), None, "petrol", petrol_count, "workbook"),
        ]

    files_before_rerun = set(Path(out_dir).rglob("*"))
    assert (
        collect_rows(monthly_close(spark, data_dir, out_dir, run_date=run_date))
        == report
    )
    assert set(Path(out_dir).rglob("*")) == files_before_rerun
