"""Tests for export, ranking, trend and reconciliation jobs against hand-computed results."""

import csv
from datetime import datetime

import pytest

from platecount.catalog import JOBS
from platecount.cli import EXIT_REJECTED, main
from platecount.sinks.warehouse import Warehouse
from tests.support.builders import (
    FUEL_LABELS,
    to_sheet_rows,
    make_fact_row,
    month,
    month_at,
    build_sheet,
)
from tests.support.compare import assert_rows_equal, collect_rows

JAN, FEB, MAR, APR, MAY = (month(f"2023-0{number}") for number in range(1, 6))
ALIASES = [
    ("A", "Alpha"),
    ("A", "Alpha"),
    ("A2", "Alpha"),
    ("A2", "Beta"),
    ("B", "Beta"),
]


@pytest.fixture
def run(spark, tables):
    """Return a function that runs a job on the given fact rows and other input tables."""
    return lambda job_name, facts=(), **other_tables: JOBS[job_name](
        spark, tables(monthly_registrations=facts, **other_tables)
    )


def make_request_row(
    request_id, dataset, countries, window=None, fuel=None, maker=None, months_back=None
):
    return (
        request_id,
        datetime(2024, 1, 1),
        dataset,
        countries,
        window,
        None,
        fuel,
        maker,
        months_back,
    )


def make_sales_rows(country, reg_month, *rows: tuple) -> list[tuple]:
    return [make_fact_row(country, reg_month, *row) for row in rows]


def make_fuel_mix_rows(country, reg_month, **counts_by_fuel) -> list[tuple]:
    return make_sales_rows(
        country,
        reg_month,
        *((None, fuel, count) for fuel, count in counts_by_fuel.items()),
    )


def test_export_maker_share(run):
    facts = [
        *make_sales_rows("aa", "2018-12", ("A", "BEV", 99)),
        *make_sales_rows(
            "aa",
            JAN,
            ("A", "BEV", 1),
            ("A2", "bev", 1),
            (None, "BEV", 8),
            ("A", "ICE", 50),
        ),
        *make_sales_rows("aa", FEB, ("B", "BEV", 70)),
        *make_sales_rows("aa", MAR, ("A", "BEV", 3), ("B", "BEV", -3)),
        *make_sales_rows("aa", APR, ("A", "BEV", None), ("B", "BEV", 5)),
    ]
    request = make_request_row(1, 2, ["AA", "aa", "zz"], None, "Bev", "Alpha")
    requests = [
        request,
        request,
        make_request_row(2, 2, ["aa"], 2, "BEV", "Alpha"),
        make_request_row(3, 2, ["aa"], 1),
    ]
    assert_rows_equal(
        run(
            "export_maker_share", facts, export_requests=requests, make_aliases=ALIASES
        ),
        [(1, "aa", JAN, 20.0), (1, "aa", MAR, None), (2, "aa", MAR, 50.0)],
    )


def test_export_scurves(run):
    # The odds of a BEV sale double each month; the last month is held out of the fit.
    counts = {JAN: (1, 2), FEB: (1, 1), MAR: (0, 0), APR: (4, 1), MAY: (1, 99)}
    facts = [
        row
        for reg_month, (bev, ice) in counts.items()
        for row in make_fuel_mix_rows("aa", reg_month, BEV=bev, ICE=ice)
    ]
    requests = [
        make_request_row(1, 3, ["AA", "World", "aa"], months_back=[1, 1, 2]),
        make_request_row(2, 3, ["aa"]),
    ]
    expected_shares = [100 * 2 ** (t - 1) / (1 + 2 ** (t - 1)) for t in range(124)]
    assert_rows_equal(
        run("export_scurves", facts, export_requests=requests),
        [
            (1, country, 1, month_at(60 + t), share if t in (0, 1, 3) else None, share)
            for country in ("aa", "world")
            for t, share in enumerate(expected_shares)
        ],
    )


def test_export_leaders(run):
    facts = make_sales_rows(
        "aa", JAN, (None, "BEV", 99), *((make, "BEV", 4) for make in "ABCDEF")
    )
    facts += make_sales_rows(
        "aa", MAR, ("G", "BEV", None), ("A", "BEV", 2)
    ) + make_fuel_mix_rows("aa", APR, ICE=1)
    requests = [make_request_row(1, 4, ["AA", "bb"], 2), make_request_row(2, 4, [], 1)]
    line_widths = dict.fromkeys("ABCD", "thick") | dict.fromkeys("EG", "thin")
    means = dict.fromkeys("BCDE", (2, 0)) | {"A": (3, 1), "G": (0, 0)}
    assert_rows_equal(
        run("export_leaders", facts, export_requests=requests),
        [
            (1, "aa", make, reg_month, line_widths[make], mean)
            for make in means
            for reg_month, mean in zip((MAR, APR), means[make])
        ],
    )


def test_export_missing_markets(run):
    facts = [
        make_fact_row("aa", JAN, "A2", "bev", None),
        make_fact_row("nz", "2018-12", "A", "BEV", 1),
    ]
    facts += make_sales_rows("uk", JAN, ("A", "ICE", 1), ("a", "BEV", 1))
    request = make_request_row(
        1, 2, ["AA", "NZ", "nz", "uk", "new-land"], 12, "Bev", "Alpha"
    )
    requests = [
        request,
        request,
        make_request_row(2, 2, ["aa"], 1, "BEV", "Nobody"),
        make_request_row(3, 2, ["zz"]),
    ]
    assert_rows_equal(
        run(
            "export_missing_markets",
            facts,
            export_requests=requests,
            make_aliases=ALIASES,
        ),
        [
            (1, "nz", "New Zealand", "Alpha", "Bev"),
            (1, "uk", "UK", "Alpha", "Bev"),
            (1, "new-land", "New-Land", "Alpha", "Bev"),
            (2, "aa", "Aa", "Nobody", "BEV"),
        ],
    )


def test_export_downloads(spark, tables, tmp_path, out_dir, capsys):
    make = ' "É", x '
    requests = [
        make_request_row(1, 4, ["AA", "bb"]),
        make_request_row(2, 2, ["b", "A", "B"], 3, "Bev", "Al/pha"),
    ]
    requests += [
        make_request_row(3, 3, ["aa"], 1),
        make_request_row(4, 1, ["aa"], 1),
        make_request_row(5, 9, []),
    ]
    requests += [
        make_request_row(6, 4, ["aa"], 0),
        make_request_row(7, 2, ["aa"]),
        make_request_row(8, 9, ["aa"]),
    ]
    facts = [make_fact_row("aa", JAN, make, "BEV", 2)]
    data_dir = tables(export_requests=requests * 2, monthly_registrations=facts)
    JOBS["export_leaders"](spark, data_dir, out_dir)
    assert collect_rows(JOBS["export_downloads"](spark, data_dir, out_dir)) == [
        (1, 4, "ready", "aa_top_BEV_manufacturers_rwNone.csv", 1),
        (2, 2, "ready", "al/pha_Bev_b_a_rw3.csv", 0),
        (3, 3, "ready", "aa_s_curve_like_adoption_rw1.csv", 0),
        (4, 1, "ready", "aa_national_car_sales_rw1.csv", 1),
        (5, 9, "no_country", None, None),
        *(
            (request_id, dataset, "bad_options", None, None)
            for request_id, dataset in ((6, 4), (7, 2), (8, 9))
        ),
    ]
    rejects_df = Warehouse(spark, out_dir).log("leading_makes_rejects").read()
    assert collect_rows(rejects_df) == [(6, "bad_options")]

    def download_csv(request_id: str) -> list[list[str]]:
        assert main(["download", out_dir, request_id, str(tmp_path / request_id)]) == 0
        return list(
            csv.reader((tmp_path / request_id).read_text(encoding="utf-8").splitlines())
        )

    assert download_csv("1")[1:] == [["1", "aa", make, "2023-01-01", "thick", "2.0"]]
    assert capsys.readouterr().out == "aa_top_BEV_manufacturers_rwNone.csv\n"
    assert download_csv("2") == [["request_id", "country", "reg_month", "market_share"]]
    assert main(["download", out_dir, "6", str(tmp_path / "6")]) == EXIT_REJECTED


def test_registrations_store(run):
    facts = make_sales_rows(
        "aa",
        JAN,
        ("A", "BEV", 2),
        ("A", "bev", -2),
        ("a", None, None),
        (None, "ICE", 1),
    )
    facts += make_fuel_mix_rows("bb", JAN, BEV=1)
    assert_rows_equal(
        run(
            "registrations_store", facts, market_coverage=[("aa", True), ("bb", False)]
        ),
        [
            ("aa", JAN, "A", "BEV", 0, 2),
            ("aa", JAN, "a", None, None, 1),
            ("aa", JAN, None, "ICE", 1, 1),
        ],
    )


def test_fuel_pivot(run):
    facts = make_fuel_mix_rows(
        "aa", JAN, bev=1, BEV=2, Petrol=4, LPG=8
    ) + make_fuel_mix_rows("aa", "2017-12", BEV=1)
    facts += make_sales_rows(
        "aa", JAN, ("A", None, 16), ("A", "BEV ", 32)
    ) + make_fuel_mix_rows("aa", MAR, ICE=None)
    assert_rows_equal(
        run("fuel_pivot", facts),
        [("aa", JAN, 4, 0, 3, 0, 0, 0, 0, 56), ("aa", MAR, *[0] * 8)],
    )


def test_peak_volume(run):
    facts = make_fuel_mix_rows("aa", "2017-12", BEV=99) + make_fuel_mix_rows(
        "aa", JAN, ICE=3, HEV=3, LPG=4
    )
    facts += make_fuel_mix_rows("aa", FEB, ICE=5, bev=5) + make_fuel_mix_rows(
        "aa", MAR, AIR=5
    )
    facts += make_sales_rows("bb", JAN, ("A", None, None))
    assert_rows_equal(
        run("peak_volume", facts),
        [("aa", 10, JAN, 5, FEB, "BEV"), ("bb", 0, JAN, None, None, None)],
    )


def test_rolling_window_sweep(run):
    facts = (
        make_fuel_mix_rows("aa", JAN, BEV=1, ICE=3)
        + make_fuel_mix_rows("aa", FEB, ICE=9)
        + make_fuel_mix_rows("aa", MAR, BEV=2, ICE=-2)
    )
    facts += make_fuel_mix_rows("aa", APR, BEV=None, ICE=1)
    assert_rows_equal(
        run("rolling_window_sweep", facts),
        [
            ("aa", 1, JAN, 1, 4, 25),
            ("aa", 1, MAR, 2, 0, None),
            ("aa", 2, MAR, 1.5, 2, 75),
        ],
    )


def test_market_adoption_league(run):
    def make_year_rows(
        country: str, start_index: int, num_months: int = 12, **counts_by_fuel
    ) -> list[tuple]:
        return [
            row
            for t in range(num_months)
            for row in make_fuel_mix_rows(
                country, month_at(start_index + t), **counts_by_fuel
            )
        ]

    facts = (
        make_year_rows("aa", 0, ICE=1)
        + make_year_rows("bb", 0, BEV=1)
        + make_year_rows("aa", 12, BEV=1, ICE=3)
    )
    facts += make_year_rows("bb", 12, ICE=1) + make_year_rows("cc", 12, BEV=2, ICE=6)
    facts += make_year_rows("short", 12, 11, BEV=1) + make_year_rows("zero", 12, BEV=0)
    assert collect_rows(run("market_adoption_league", facts)) == [
        (2018, "aa", 0, 2, None),
        (2018, "bb", 100, 1, None),
        (2019, "aa", 25, 1, 1),
        (2019, "bb", 0, 3, -2),
        (2019, "cc", 25, 1, None),
    ]


def test_monthly_make_rank(run):
    counts = [
        (None, 9),
        ("a", 2),
        ("B", 1),
        ("B", 1),
        ("C", None),
        ("D", -1),
        ("E", -2),
        ("F", -2),
    ]
    facts = make_sales_rows(
        "aa", JAN, *((make, "bev", n) for make, n in counts), ("G", "ICE", 9)
    )
    expected_ranks = [(1, "B", 2), (2, "a", 2), (3, "C", 0), (4, "D", -1), (5, "E", -2)]
    assert_rows_equal(
        run("monthly_make_rank", facts), [("aa", JAN, *row) for row in expected_ranks]
    )


def test_world_maker_league(run):
    facts = make_sales_rows(
        "aa", JAN, ("A2", "BEV", 2), ("Unlisted", "BEV", 6), (None, "BEV", 99)
    )
    facts += make_sales_rows("bb", MAR, ("A", "ICE", 8)) + make_sales_rows(
        "aa", "2022-01", ("B", "ICE", None)
    )
    assert collect_rows(run("world_maker_league", facts, make_aliases=ALIASES)) == [
        (2022, "Beta", 1, 0, 0, 1, None, None),
        (2023, "Alpha", 1, 2, 10, 2, 20, 25),
        (2023, "Beta", 2, 2, 2, 1, 100, 25),
    ]


def test_approx_heavy_bev_makes(run):
    facts = make_sales_rows(
        "aa", JAN, ("A", "BEV", 982), ("B", "bev", 5), ("C", "BEV", 8), ("B", "BEV", -5)
    )
    facts += make_sales_rows(
        "bb", MAR, ("B", "BEV", 5), (None, "BEV", 500), ("C", "ICE", 500)
    )
    heavy_hitters_df = run("approx_heavy_bev_makes", facts)
    assert_rows_equal(heavy_hitters_df, [(2023, "A", 982, 1000), (2023, "B", 10, 1000)])


def test_yoy_history(run):
    facts = make_fuel_mix_rows("aa", "2022-01", BEV=4, ICE=None) + make_fuel_mix_rows(
        "aa", JAN, bev=5, ICE=2, HEV=1
    )
    facts += make_sales_rows("aa", JAN, ("A", None, 2)) + make_fuel_mix_rows(
        "aa", FEB, BEV=1
    )
    assert_rows_equal(
        run("yoy_history", facts),
        [("aa", JAN, "BEV", 5, 4, 25, 50), ("aa", JAN, "ICE", 2, 0, 0, 20)],
    )


def test_trailing_year_history(run):
    facts = [
        row
        for t in range(14)
        for row in make_fuel_mix_rows("aa", month_at(2 * t), BEV=1)
    ]
    facts += make_fuel_mix_rows("aa", month_at(0), ICE=0) + make_fuel_mix_rows(
        "aa", month_at(2), ICE=4
    )
    assert collect_rows(run("trailing_year_history", facts)) == [
        ("aa", month_at(24), "BEV", 12, 1, 1100, 75),
        ("aa", month_at(24), "ICE", 4, 0, 0, 25),
        ("aa", month_at(26), "BEV", 12, 2, 500, 100),
    ]


def test_world_like_for_like_growth(run):
    facts = (
        make_fuel_mix_rows("aa", "2022-01", ICE=4)
        + make_fuel_mix_rows("aa", JAN, BEV=1, ICE=2)
        + make_fuel_mix_rows("cc", JAN, BEV=99)
    )
    facts += (
        make_fuel_mix_rows("bb", "2022-01", BEV=None)
        + make_fuel_mix_rows("bb", JAN, bev=2)
        + make_fuel_mix_rows("bb", FEB, BEV=1)
    )
    assert_rows_equal(
        run("world_like_for_like_growth", facts), [(JAN, 2, 5, 4, 3, 0, 25, None)]
    )


def test_fuel_year_rollup(run):
    facts = (
        make_fuel_mix_rows("aa", JAN, bev=1)
        + make_sales_rows("aa", FEB, ("A", None, 3))
        + make_fuel_mix_rows("bb", MAR, BEV=None)
    )
    assert collect_rows(run("fuel_year_rollup", facts)) == [
        (2023, "aa", None, 3, 1, 75),
        (2023, "aa", "BEV", 1, 1, 25),
        (2023, "aa", "all", 4, 2, 100),
        (2023, "bb", "BEV", 0, 1, None),
        (2023, "bb", "all", 0, 1, None),
        (2023, "world", None, 3, 1, 75),
        (2023, "world", "BEV", 1, 2, 25),
        (2023, "world", "all", 4, 3, 100),
    ]


def test_make_fuel_reconciliation(run):
    def total_row(reg_month, label, count, day=1) -> tuple:
        return "aa", reg_month, label, count, datetime(2024, 1, day)

    makes = [
        total_row(JAN, "A", 9),
        total_row(JAN, "A", 2, 2),
        total_row(JAN, "A", None, 2),
    ]
    makes += [total_row(JAN, None, 1)] * 2 + [
        total_row(FEB, "A", None),
        total_row(MAR, "A", 1),
    ]
    fuels = [
        total_row(JAN, "BEV", 3),
        total_row(FEB, "BEV", 2),
        total_row(APR, "BEV", 0),
    ]
    assert collect_rows(
        run("make_fuel_reconciliation", make_totals=makes, fuel_totals=fuels)
    ) == [
        ("aa", JAN, 3, 3, 0, "equal"),
        ("aa", FEB, 0, 2, -2, "differs"),
        ("aa", MAR, 1, None, None, "no_fuels"),
        ("aa", APR, None, 0, None, "no_makes"),
    ]


def test_sheet_total_check(run):
    sheets = {
        "aa": build_sheet(
            ("A", 2), (None, 1), ("Total", 3), ("Benzin", 3), ("Steam", 5), ("Total", 9)
        ),
        "bb": build_sheet(("Total", "n/a"), ("Benzin", None)),
        "cc": build_sheet(("A", "n/a"), ("Total", 1)),
    }
    rows = [
        row
        for market, sheet in sheets.items()
        for row in to_sheet_rows(sheet, "2023-01", "2023-02-01", market)
    ]
    checks_df = run("sheet_total_check", sheet_rows=rows * 2, fuel_labels=FUEL_LABELS)
    assert collect_rows(checks_df.drop("reg_month", "fetched_at")) == [
        ("aa", 3, 3, 3, True),
        ("bb", None, 0, 0, False),
        ("cc", 1, None, None, False),
    ]
