"""Tests for loading sheet rows and storing revisions: upsert, first-write-wins and SCD Type 2."""

from datetime import datetime

from platecount.plans.loads import jobs
from platecount.sinks.warehouse import Warehouse
from tests.support.builders import FUEL_LABELS, to_sheet_rows, month, build_sheet
from tests.support.compare import assert_rows_equal, collect_rows

STORED_AT = datetime(2023, 4, 1)


def make_march_sheet_rows(day: int, *lines) -> list[tuple]:
    """Build the rows of a March 2023 sheet fetched on the given day in April."""
    return to_sheet_rows(build_sheet(*lines), "2023-03", f"2023-04-{day:02d}")


def make_march_rows_from_counts(day: int, **counts) -> list[tuple]:
    return make_march_sheet_rows(day, *counts.items(), ("Total", 0))


def test_rejected_sheets_are_logged_with_reason(spark, tables, out_dir):
    rows = [
        *make_march_sheet_rows(1, ("A", 1), ("Total", "n/a"), ("Benzin", "n/a")),
        *make_march_sheet_rows(
            2, ("A", 1), ("TOTAL", 1), ("Benzin", 1), *[None] * 7, ("Diesel", "n/a")
        ),
        *make_march_sheet_rows(3, ("A", "1 "), ("Total", 1)),
    ]
    data_dir = tables(sheet_rows=rows * 2, fuel_labels=FUEL_LABELS)
    assert collect_rows(jobs.sheet_make_block(spark, data_dir, out_dir), "make") == [
        ("A",)
    ]
    assert collect_rows(
        jobs.sheet_fuel_block(spark, data_dir, out_dir), "registrations"
    ) == [(1,)]

    def read_rejects(block: str) -> list[tuple]:
        rejects_df = Warehouse(spark, out_dir).log(f"sheet_{block}_rejects").read()
        return [
            (fetched_at.day, reason)
            for fetched_at, reason in collect_rows(rejects_df, "fetched_at", "reason")
        ]

    assert read_rejects("make") == [(2, "no_marker"), (3, "bad_count")]
    assert read_rejects("fuel") == [(1, "bad_count"), (3, "no_marker")]


def test_latest_valid_sheet_replaces_month_regardless_of_load_order(
    spark, tables, out_dir
):
    stored_rows = [
        ("aa", month(reg_month), "Old", 1, STORED_AT)
        for reg_month in ("2023-02", "2023-03")
    ]
    premature_rows = to_sheet_rows(
        build_sheet(("A", 9), ("Total", 9)), "2023-02", "2023-02-27"
    )
    for rows in (
        make_march_rows_from_counts(5, A=2, New=3),
        make_march_rows_from_counts(2, A=1, Gone=1)
        + make_march_rows_from_counts(9, A="n/a")
        + premature_rows,
    ):
        result_df = jobs.make_totals_upsert(
            spark, tables(sheet_rows=rows, make_totals=stored_rows), out_dir
        )
    assert_rows_equal(
        result_df.drop("country"),
        [
            (month("2023-02"), "Old", 1, "stored"),
            (month("2023-03"), "A", 2, "release"),
            (month("2023-03"), "New", 3, "release"),
        ],
    )


def test_first_published_fuel_figure_is_not_overwritten(spark, tables):
    data_dir = tables(
        sheet_rows=make_march_sheet_rows(2, ("Benzin", 5), ("Gas", 1))
        + make_march_sheet_rows(3, ("Benzin", 6), ("Gas", 2), ("Electric", 3)),
        fuel_totals=[("aa", month("2023-03"), "petrol", 4, STORED_AT)],
        fuel_labels=FUEL_LABELS,
    )
    assert_rows_equal(
        jobs.fuel_totals_first_figure(spark, data_dir).drop("country", "reg_month"),
        [("petrol", 4, "stored"), ("other", 1, "release"), ("BEV", 3, "release")],
    )


def test_new_version_starts_when_figure_appears_changes_or_reappears(spark, tables):
    rows = (
        make_march_rows_from_counts(1, A=1, B=None)
        + make_march_rows_from_counts(2, A=1, B=None)
        + make_march_rows_from_counts(3, A=2)
        + make_march_rows_from_counts(4)
        + make_march_rows_from_counts(5, A=2)
    )
    versions = collect_rows(jobs.make_figure_versions(spark, tables(sheet_rows=rows)))
    assert [(*row[2:5], row[5].day, row[6] and row[6].day) for row in versions] == [
        ("A", 1, 1, 1, 3),
        ("A", 2, 2, 3, 4),
        ("A", 3, 2, 5, None),
        ("B", 1, None, 1, 3),
    ]
