"""Tests for parsing, validating and loading wide CSV histories. The malformed files are synthetic."""

import calendar
import csv
import re
from datetime import date
from io import StringIO
from random import Random

from platecount.plans.audits import jobs as audits
from platecount.plans.loads import archive, histories, jobs
from platecount.sinks.warehouse import Warehouse
from platecount.sources.wide_csv import (
    clean_wide_registrations,
    find_validation_errors,
    validate_releases,
)
from tests.support.builders import FUEL_LABELS, fetch, create_input_df, month
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.messy import generate_messy_history_csv

HEADER = "Month,Year,Driving power,Alpha\n"
HISTORY = """\
Month,Year,Driving power,Alpha,Beta Motors,e.Gamma
January,2023,Electric,12,-,3
January,2023,Petrol,0,40,
February,2023,Electric,15,-2,-
"""


def make_single_row_csv(count: str, month_name: str = "February") -> str:
    return f"{HEADER}{month_name},2023,Electric,{count}"


def parse_with_stdlib_csv(body: str) -> list[tuple] | None:
    """Parse a file into registration records with Python's csv module, or return None if it is malformed."""
    month_names = [name.lower() for name in calendar.month_name]
    buffer = StringIO(body.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    header, *lines = [fields for fields in csv.reader(buffer) if fields] or [[]]
    makes = set(header) - {"Month", "Year", "Driving power", ""}
    if (
        body.count('"') % 2
        or len(makes) + 3 != len(header)
        or len(set(header)) != len(header)
    ):
        return None
    if "" in header or any(len(fields) != len(header) for fields in lines):
        return None
    records = []
    for line_no, fields in enumerate(lines, 1):
        row = dict(zip(header, fields))
        if row["Month"].lower() not in month_names[1:] or not re.fullmatch(
            "[0-9]{4}", row["Year"]
        ):
            return None
        reg_month = date(int(row["Year"]), month_names.index(row["Month"].lower()), 1)
        for make in makes:
            if not re.fullmatch(r"|-|-?[0-9]+(\.[0-9]+)?", row[make]):
                return None
            count = (
                {"": None, "-": 0}[row[make]]
                if row[make] in ("", "-")
                else float(row[make])
            )
            if count != 0:
                records.append(
                    (line_no, reg_month, row["Driving power"] or None, make, count)
                )
    return records


def test_drops_zero_counts_but_keeps_nulls_and_negative_corrections(spark):
    cleaned_df = clean_wide_registrations(
        create_input_df(spark, "wide_releases", [fetch(1, HISTORY)])
    )
    assert_rows_equal(
        cleaned_df.select("reg_month", "fuel_type", "make", "registrations"),
        [
            (month("2023-01"), "Electric", "Alpha", 12),
            (month("2023-01"), "Electric", "e.Gamma", 3),
            (month("2023-01"), "Petrol", "Beta Motors", 40),
            (month("2023-01"), "Petrol", "e.Gamma", None),
            (month("2023-02"), "Electric", "Alpha", 15),
            (month("2023-02"), "Electric", "Beta Motors", -2),
        ],
    )


def test_parser_matches_stdlib_csv_on_random_files(spark):
    rng = Random(3)
    bodies = [generate_messy_history_csv(rng, 61) for _ in range(600)]
    releases_df = create_input_df(
        spark, "wide_releases", map(fetch, range(600), bodies)
    )
    expected = [parse_with_stdlib_csv(body) for body in bodies]
    assert 100 < expected.count(None) < 300
    assert_rows_equal(
        validate_releases(releases_df).select("release_id", "n_rows"),
        [
            (release_id, None if rows is None else len(rows))
            for release_id, rows in enumerate(expected)
        ],
    )
    assert_rows_equal(
        histories.parse_all_vintages(releases_df).drop("country"),
        [
            (release_id, *row)
            for release_id, rows in enumerate(expected)
            for row in rows or []
        ],
    )


def test_very_wide_rows_and_long_labels_are_not_truncated(spark):
    makes = ",".join(f"m{n}" for n in range(5000))
    label = 'a "b", ' * 20_000
    escaped_label = label.replace('"', '""')
    body = f'{makes},Year,Month,Driving power\n{"1," * 5000}2023,February,"{escaped_label}"'
    cleaned_df = clean_wide_registrations(
        create_input_df(spark, "wide_releases", [fetch(1, body)])
    )
    assert_rows_equal(
        cleaned_df.groupBy("fuel_type").sum("registrations"), [(label, 5000)]
    )


def test_each_release_is_validated_independently(spark):
    expected_outcomes = {
        fetch(1, HISTORY): "updated",
        fetch(2, HISTORY, "2023-02-28"): "not_released",
        fetch(3, HISTORY, "2023-04-01"): "not_released",
        fetch(4, HEADER): "not_released",
        fetch(5, HISTORY, status=503): "fetch_failed",
        fetch(6, None): "fetch_failed",
        fetch(7, ""): "malformed",
        fetch(8, make_single_row_csv("n/a")): "malformed",
    }
    validated_df = validate_releases(
        create_input_df(spark, "wide_releases", expected_outcomes)
    )
    assert collect_rows(validated_df, "release_id", "outcome") == list(
        enumerate(expected_outcomes.values(), 1)
    )


def test_validation_errors_report_their_location(spark):
    bodies = [
        HISTORY,
        make_single_row_csv('"1'),
        "Month,Year,Driving power,A,A\n",
        "Month,Year,Driving power,\n",
        "Month,Year,Alpha\n",
        f'{HEADER}\r\nMay,2023,Gas\n\nMai,23,Gas,"1,0"\n',
    ]
    assert_rows_equal(
        find_validation_errors(
            create_input_df(spark, "wide_releases", map(fetch, range(6), bodies))
        ),
        [
            *((release_id, 0, "file", None, None) for release_id in (1, 2, 3, 4)),
            (5, 1, "field_count", None, None),
            (5, 2, "cell", "Month", "Mai"),
            (5, 2, "cell", "Year", "23"),
            (5, 2, "cell", "Alpha", "1,0"),
        ],
    )


def test_refresh_replaces_only_markets_with_newer_valid_release(spark, tables, out_dir):
    markets = ["newer", "older", "broken", "emptied", "absent"]
    first_batch = [
        fetch(release_id, make_single_row_csv("1"), country=market)
        for release_id, market in enumerate(markets)
    ]
    second_batch = [
        fetch(10, make_single_row_csv("2", "March"), "2023-04-02", "newer"),
        fetch(11, make_single_row_csv("3"), "2023-03-01", "older"),
        fetch(12, make_single_row_csv("x", "March"), "2023-04-02", "broken"),
        fetch(13, make_single_row_csv("-", "March"), "2023-04-02", "emptied"),
    ]
    jobs.wide_csv_refresh(spark, tables(wide_releases=first_batch), out_dir)
    stored_df = jobs.wide_csv_refresh(
        spark, tables(wide_releases=second_batch), out_dir
    )
    assert_rows_equal(
        stored_df.select("country", "registrations"),
        [("newer", 2), ("older", 1), ("broken", 1), ("absent", 1)],
    )
    warehouse = Warehouse(spark, out_dir)
    outcomes = collect_rows(
        histories.run_log_table(warehouse).read(), "release_id", "outcome"
    )
    assert (12, "malformed") in outcomes
    assert archive.archive_table(warehouse, "wide").read().count() == 9


def test_malformed_files_are_quarantined(spark, tables, out_dir):
    releases = [fetch(1, HISTORY), fetch(2, "<html>"), fetch(3, "<html>", status=500)]
    jobs.wide_csv_run_log(spark, tables(wide_releases=releases), out_dir)
    quarantined_df = archive.quarantine_table(Warehouse(spark, out_dir), "wide").read()
    assert collect_rows(quarantined_df, "release_id", "body") == [(2, "<html>")]


def test_unmapped_fuel_label_is_reported_even_with_zero_volume(spark, tables):
    csv_without_makes = "Year,Month,Driving power\n2020,May,Steam"
    releases = [fetch(1, HISTORY), fetch(2, csv_without_makes, country="bb")]
    assert_rows_equal(
        audits.unmapped_fuel_labels(
            spark, tables(wide_releases=releases, fuel_labels=FUEL_LABELS)
        ),
        [
            ("wide", "Petrol", 1, month("2023-01"), month("2023-01"), 40),
            ("wide", "Steam", 1, month("2020-05"), month("2020-05"), 0),
        ],
    )


def test_reordered_columns_and_new_months_are_not_reported_as_changes(spark, tables):
    revised_csv = """\
e.Gamma,Year,Month,Driving power,Alpha,Beta
3,2023,January,Electric,13,-
,2023,January,Petrol,,40
-,2023,February,Electric,15,-2
9,2023,March,Electric,9,9
"""
    data_dir = tables(
        wide_releases=[fetch(7, HISTORY), fetch(3, revised_csv, "2023-04-01")]
    )
    diff_df = audits.wide_snapshot_diff(spark, data_dir).filter("make NOT LIKE 'Beta%'")
    assert_rows_equal(
        diff_df, [(3, 7, "aa", month("2023-01"), "Electric", "Alpha", 12, 13)]
    )
    assert_rows_equal(
        audits.wide_header_drift(spark, data_dir),
        [(3, 7, "aa", "Beta", "added", 47), (3, 7, "aa", "Beta Motors", "removed", 38)],
    )
