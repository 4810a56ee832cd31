"""Tests for decoding and loading workbooks. The corrupt files are synthetic."""

import tracemalloc
from datetime import date
from io import BytesIO
from random import Random
from zipfile import ZIP_LZMA, ZipFile

import pyarrow as pa
import pytest

from platecount.defaults import RUN_DATE
from platecount.errors import JobRejectedError
from platecount.plans.loads import archive, jobs, workbooks
from platecount.sinks.warehouse import Warehouse
from platecount.sources.xlsx import read_last_sheet, last_sheets
from tests.support import plain
from tests.support.builders import (
    FUEL_LABELS,
    fetch,
    month,
    build_sheet,
    build_workbook,
    build_workbook_from_xml,
)
from tests.support.compare import assert_rows_equal, collect_rows

BLOCKS = {"make": ("make_totals", "make"), "fuel": ("fuel_totals", "fuel_type")}
OCTOBER = month("2023-10")


def make_october_release(
    release_id: int, alpha: int | str = 120, electric: int | str = 50
) -> tuple:
    rows = build_sheet(
        ("Alpha", alpha),
        ("Gamma", 0),
        (None, 4),
        ("Total", 124),
        None,
        ("Benzin", 70),
        ("Electric", electric),
        ("Steam", 1),
        None,
        ("Gas", 2),
        ("Others", 1),
        ("Hybrid", None),
        (" Diesel", 0),
        ("Diesel", 999),
    )
    return fetch(
        release_id, build_workbook(rows), "2023-11-03", path="2023/11/CARS2023_10.xlsx"
    )


def get_stored_figures(results, block: str) -> list[tuple]:
    table_name, label_col = BLOCKS[block]
    columns = "country", "reg_month", label_col, "registrations"
    return [tuple(row[name] for name in columns) for row in results.input(table_name)]


def get_published_figures(results, block: str, as_of: date | None = None) -> set[tuple]:
    releases = results.input("workbook_releases")
    fuel_labels = results.input("fuel_labels")
    return plain.extract_workbook_figures(releases, block, fuel_labels, as_of)


@pytest.mark.parametrize("shared_strings", [True, False])
def test_read_last_sheet_preserves_cell_text_and_position(shared_strings):
    rows = [[" A & <B> ", None, None, 1.5], [], [None, None, "Ünï"]]
    assert read_last_sheet(build_workbook(rows, shared_strings=shared_strings)) == [
        (9, ["Marken / marques", "Count"]),
        (10, [" A & <B> ", None, None, "1.5"]),
        (12, [None, None, "Ünï"]),
    ]


def test_decodes_uncommon_cell_representations():
    rows_xml = (
        '<row><c t="s"><v>0</v></c><c s="1"/><c t="str"><f>A1</f><v>a_x000A_b</v></c></row>'
        '<row r="4"><c r="A4" s="2"/></row>'
        '<row><c r="AB5"><v>7</v></c></row>'
    )
    shared_strings_xml = (
        "<si><t>tab_x0009_ _x005F_x0009_</t><rPh><t>sound</t></rPh></si>"
    )
    assert read_last_sheet(build_workbook_from_xml(rows_xml, shared_strings_xml)) == [
        (1, ["tab\t _x0009_", None, "a\nb"]),
        (5, [None] * 27 + ["7"]),
    ]


def test_decoder_does_not_raise_on_corrupt_input():
    rng = Random(5)
    body = build_workbook(build_sheet(("Alpha", 1)))
    assert (
        read_last_sheet(body[:-30])
        is read_last_sheet(b"")
        is read_last_sheet(None)
        is None
    )
    assert (
        read_last_sheet(build_workbook_from_xml('<row><c t="s"><v>9</v></c></row>'))
        is None
    )
    for _ in range(5000):
        corrupt_body = bytearray(body)
        corrupt_body[rng.randrange(len(body))] = rng.randrange(256)
        assert read_last_sheet(bytes(corrupt_body)) in (None, read_last_sheet(body))


def test_decoded_rows_match_reference_implementation(results):
    expected = [
        (
            release["release_id"],
            release["country"],
            row_no - 10,
            [*map(row.get, range(max(row) + 1))],
        )
        for release in results.input("workbook_releases")
        for row_no, row in (plain.read_grid(release) or {}).items()
        if row_no > 9
    ]
    assert_rows_equal(results["workbook_sheet_decode"], expected)


def test_run_log_matches_reference_implementation(results):
    expected = [
        (
            release["release_id"],
            release["country"],
            plain.parse_month_from_path(release["file_path"]),
            *(plain.validate_block(release, block)[0] for block in BLOCKS),
        )
        for release in results.input("workbook_releases")
    ]
    assert len({outcome for row in expected for outcome in row[3:]}) == 7
    assert_rows_equal(results["workbook_run_log"], expected)


@pytest.mark.parametrize("block", BLOCKS)
def test_load_preserves_existing_rows_and_appends_new_rows_once(results, block):
    existing_rows = get_stored_figures(results, block)
    new_rows = get_published_figures(results, block) - set(existing_rows)
    assert_rows_equal(results[f"workbook_{block}_load"], [*existing_rows, *new_rows])


@pytest.mark.parametrize(
    ("named", "loaded"), [({}, "2024-12"), ({"year": 2024, "month": 10}, "2024-10")]
)
def test_month_backfill_returns_inserted_rows(results, named, loaded):
    expected = [
        (block, *row)
        for block in BLOCKS
        for row in get_published_figures(results, block, RUN_DATE)
        - set(get_stored_figures(results, block))
        if row[1] == month(loaded)
    ]
    assert expected
    assert_rows_equal(
        jobs.workbook_month_backfill(results.spark, results.data_dir, **named), expected
    )


def test_streaming_ingest_deduplicates_rows(results):
    expected = [
        (block, *row)
        for block in BLOCKS
        for row in get_published_figures(results, block)
    ]
    assert_rows_equal(results["stream_workbook_ingest"], expected)


def test_backfill_inserts_both_blocks_then_only_revised_rows(spark, tables, out_dir):
    def run_backfill(*releases: tuple):
        data_dir = tables(workbook_releases=releases, fuel_labels=FUEL_LABELS)
        inserted_df = jobs.workbook_month_backfill(
            spark, data_dir, out_dir, year=2023, month=10
        )
        return inserted_df.select("block", "label", "registrations")

    make_rows = [("make", "Alpha", 120), ("make", "Gamma", 0), ("make", None, 4)]
    fuel_rows = [
        ("fuel", "petrol", 70),
        ("fuel", "BEV", 50),
        ("fuel", "other", 3),
        ("fuel", "FHEV", 0),
    ]
    assert_rows_equal(
        run_backfill(make_october_release(1), make_october_release(2)),
        make_rows + fuel_rows,
    )
    revisions = (
        make_october_release(1),
        make_october_release(3, 121, electric="n/a"),
        make_october_release(4, "n/a", electric=51),
    )
    assert_rows_equal(
        run_backfill(*revisions), [("make", "Alpha", 121), ("fuel", "BEV", 51)]
    )

    rejects_df = Warehouse(spark, out_dir).log("workbook_rejects").read()
    assert collect_rows(
        rejects_df, "release_id", "file_path", "make_outcome", "fuel_outcome"
    ) == [
        (3, "2023/11/CARS2023_10.xlsx", "updated", "bad_count"),
        (4, "2023/11/CARS2023_10.xlsx", "bad_count", "updated"),
    ]


def test_backfill_skips_month_that_has_not_ended(spark, tables, caplog):
    data_dir = tables(
        workbook_releases=[make_october_release(1)], fuel_labels=FUEL_LABELS
    )
    inserted_df = jobs.workbook_month_backfill(
        spark, data_dir, month=10, run_date=date(2023, 10, 31)
    )
    assert inserted_df.isEmpty()
    assert "2023-10 has not been released yet" in caplog.text


def test_load_month_defaults_to_month_before_run_date():
    assert workbooks.resolve_load_month(None, None, date(2024, 1, 31)) == month(
        "2023-12"
    )
    assert workbooks.resolve_load_month(2023, 10, date(2024, 1, 31)) == OCTOBER


@pytest.mark.parametrize("number", [0, 13])
def test_out_of_range_month_is_rejected(number):
    with pytest.raises(JobRejectedError, match="01 to 12"):
        workbooks.resolve_load_month(2023, number, RUN_DATE)


def test_unreadable_files_are_quarantined_and_logged(spark, tables, out_dir):
    truncated_release = fetch(2, b"PK\x03\x04", "2023-11-03", path="2023-10.xlsx")
    data_dir = tables(workbook_releases=[make_october_release(1), truncated_release])
    jobs.workbook_run_log(spark, data_dir, out_dir)
    jobs.workbook_sheet_decode(spark, data_dir, out_dir)
    warehouse = Warehouse(spark, out_dir)
    assert collect_rows(archive.quarantine_table(warehouse, "workbook").read()) == [
        truncated_release
    ]
    assert collect_rows(warehouse.log("unreadable_workbooks").read()) == [
        (2, "aa", "2023-10.xlsx")
    ]


def test_corrupt_lzma_zip_member_does_not_fail_job(spark, tables):
    # Synthetic input: an LZMA-compressed ZIP member whose data is deliberately corrupted.
    member_name = "xl/_rels/workbook.xml.rels"
    buffer = BytesIO()
    with ZipFile(buffer, "w", ZIP_LZMA) as zip_file:
        zip_file.writestr(member_name, bytes(range(256)))
    data_start = 30 + len(member_name) + 9
    buffer.getbuffer()[data_start : data_start + 20] = b"\xff" * 20
    corrupt_release = fetch(2, buffer.getvalue(), "2023-11-03", path="2023-10.xlsx")
    run_log_df = jobs.workbook_run_log(
        spark, tables(workbook_releases=[make_october_release(1), corrupt_release])
    )
    assert collect_rows(run_log_df, "release_id", "make_outcome") == [
        (1, "updated"),
        (2, "unreadable"),
    ]


def test_peak_python_memory_does_not_scale_with_batch_size():
    body = build_workbook([[f"make {n}", None, None, n] for n in range(20)])

    def measure_peak_memory(n_files: int) -> int:
        bodies = pa.array([body] * n_files + [None])
        tracemalloc.start()
        try:
            sheets = last_sheets(bodies)
            peak_bytes = tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()
        expected_rows = [
            {"row_no": row_no, "cells": cells}
            for row_no, cells in read_last_sheet(body)
        ]
        assert sheets.to_pylist() == [expected_rows] * n_files + [None]
        return peak_bytes

    assert measure_peak_memory(500) < 2 * measure_peak_memory(50)
