"""Tests for the month, number and label column expressions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from platecount.functions import labels, months, numbers
from tests.support.builders import create_df, month


@pytest.fixture
def check(spark):
    """Return a function that asserts a column expression maps each input to its expected value."""

    def assert_cases(column_fn, cases: dict) -> None:
        arguments = [case if isinstance(case, tuple) else (case,) for case in cases]
        columns = {
            f"c{position}": values for position, values in enumerate(zip(*arguments))
        }
        actual_rows = (
            create_df(spark, **columns)
            .select(column_fn(*map(F.col, columns)))
            .collect()
        )
        assert dict(zip(cases, (row[0] for row in actual_rows))) == cases

    return assert_cases


def test_month_from_name_parses_full_english_names_case_insensitively(check):
    valid = {
        ("2023", "March"): month("2023-03"),
        ("1999", "dECEMBER"): month("1999-12"),
    }
    invalid_names = [("2023", name) for name in ["Mar", " March", "", "may,june", None]]
    invalid_years = [
        (year, "March") for year in ["23", "2023\n", "2023.0", "２０２３", None]
    ]
    check(months.month_from_name, valid | dict.fromkeys(invalid_names + invalid_years))


def test_release_period_parses_basename_and_ignores_directory(check):
    valid = {
        "2023/04/2023-03.xlsx": month("2023-03"),
        "CARS2023_3.xlsx": month("2023-03"),
        "2024/01/cars2023_12.xlsx": month("2023-12"),
    }
    invalid = [
        "2023-3.xlsx",
        "2023-13.xlsx",
        "x2023-03.xlsx",
        "CARS2023_03.xlsx",
        "CARS2023_13.xlsx",
        "2023_3.xlsx",
        "2023-03.xlsx.bak",
        "2023-03.xlsx/latest.xlsx",
    ]
    check(months.release_period, valid | dict.fromkeys(invalid))


def test_is_fresh_only_for_previous_month(check):
    latest_month = month("2022-12")
    check(
        months.is_fresh,
        {
            (latest_month, date(2022, 12, 31)): False,
            (latest_month, date(2023, 1, 1)): True,
            (latest_month, date(2023, 1, 31)): True,
            (latest_month, date(2023, 2, 1)): False,
            (None, date(2023, 1, 15)): False,
        },
    )


def test_month_index_counts_from_2018_and_round_trips(check):
    indexes = {month("2017-12"): -1, month("2018-01"): 0, month("2020-03"): 26}
    check(months.month_index, indexes)
    check(
        months.month_at, {index: month_start for month_start, index in indexes.items()}
    )


def test_parse_number_is_strict(check):
    valid = {"12": 12.0, "-3": -3.0, "007": 7.0, "2.50": 2.5}
    invalid = [
        "",
        "-",
        "+1",
        " 1",
        "1\n",
        "1e3",
        "1.",
        ".5",
        "1,000",
        "NaN",
        "1d",
        "١",
        None,
    ]
    check(numbers.parse_number, valid | dict.fromkeys(invalid))


def test_parse_count_maps_dash_to_zero_and_empty_string_to_null(check):
    check(numbers.parse_count, {"-": 0.0, "": None, "-2": -2.0})


def test_percent_rounds_half_away_from_zero(check):
    check(
        lambda part, total: numbers.percent(part, total, digits=1),
        {(23.0, 80.0): 28.8, (-23.0, 80.0): -28.8, (1.0, 3.0): 33.3, (1.0, 0.0): None},
    )


def test_pct_change_is_null_for_zero_or_null_baseline(check):
    check(numbers.pct_change, {(15.0, 10.0): 50.0, (5.0, 0.0): None, (5.0, None): None})


def test_country_labels(check):
    check(
        labels.country_label,
        {
            "nz": "New Zealand",
            "uk": "UK",
            "norway": "Norway",
            "a-land--isles": "A-Land--Isles",
        },
    )


@pytest.mark.parametrize(
    ("fuel", "matches"),
    [("BEV", ["BEV", "bEv"]), ("petrol", ["Petrol"]), ("E85", ["e85"])],
)
def test_is_fuel_matches_case_insensitively_without_trimming(spark, fuel, matches):
    df = create_df(spark, fuel_type=["BEV", "bEv", "BEV ", "Petrol", "e85", None])
    assert [
        row.fuel_type for row in df.filter(labels.is_fuel(fuel)).collect()
    ] == matches
