"""Tests that single-market views and summary-based reports match results from the full fact table."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from platecount.catalog import JOBS
from platecount.plans.adoption import curves
from platecount.plans.dashboard.jobs import market_dashboard
from platecount.plans.makes.summary import maker_summary
from platecount.sinks.warehouse import Warehouse
from platecount.sources.tables import scan_registrations
from tests.support.compare import assert_rows_equal, collect_rows


def get_market_rows(results, job: str, market: str, *columns: str) -> list[tuple]:
    return [
        row[1:]
        for row in collect_rows(results[job], "country", *columns)
        if row[0] == market
    ]


def get_markets_by_coverage(results, has_makes: bool) -> set[str]:
    coverage = results.input("market_coverage")
    return {row["country"] for row in coverage if row["has_makes"] == has_makes}


@pytest.fixture(scope="module")
def market(messy_results) -> str:
    jobs = "maker_market_share", "scurve_backtest"
    markets_per_job = (messy_results[job]["country"].to_pylist() for job in jobs)
    return min(
        get_markets_by_coverage(messy_results, True).intersection(*markets_per_job)
    )


@pytest.mark.parametrize(
    "job",
    ["fuel_mix_series", "ever_monthly_leaders", "adoption_series", "scurve_projection"],
)
def test_single_market_run_matches_filtered_full_run(spark, messy_results, market, job):
    expected = [row for row in collect_rows(messy_results[job]) if row[0] == market]
    assert expected
    assert_rows_equal(
        JOBS[job](spark, messy_results.data_dir, country=market.upper()), expected
    )


def test_single_market_run_does_not_overwrite_full_dataset(
    spark, messy_dir, out_dir, market
):
    all_rows = collect_rows(JOBS["fuel_pivot"](spark, messy_dir, out_dir))
    JOBS["fuel_pivot"](spark, messy_dir, out_dir, country=market)
    assert (
        collect_rows(Warehouse(spark, out_dir).dataset("fuel_pivot").read()) == all_rows
    )


def test_world_projection_requires_only_stored_series(
    spark, messy_results, tables, out_dir
):
    JOBS["world_adoption"](spark, messy_results.data_dir, out_dir)
    expected = [
        row
        for row in collect_rows(messy_results["scurve_projection"])
        if row[0] == "world"
    ]
    assert_rows_equal(
        JOBS["scurve_projection"](spark, tables(), out_dir, country="world"), expected
    )


def test_dashboard_includes_all_four_charts(spark, messy_results, market):
    def get_chart_rows(job: str, *columns: str) -> list[tuple]:
        return get_market_rows(messy_results, job, market, *columns)

    fuel_rows = get_chart_rows("fuel_mix_series", "fuel", "reg_month", "share")
    maker_rows = get_chart_rows(
        "maker_market_share", "maker", "reg_month", "market_share"
    )
    backtest_rows = get_chart_rows(
        "scurve_backtest", "kind", "months_back", "reg_month", "share"
    )
    leader_rows = get_chart_rows(
        "leader_series", "make", "reg_month", "registrations", "width"
    )
    labels = {0: None, 12: "Dec 2023"}
    assert_rows_equal(
        market_dashboard(
            spark, messy_results.data_dir, market.title(), months_back=[0, 12]
        ),
        [
            *(
                (market, 1, fuel, None, *point, None, None)
                for fuel, *point in fuel_rows
            ),
            *(
                (market, 2, maker, None, *point, None, None)
                for maker, *point in maker_rows
            ),
            *(
                (market, 3, *row, None, labels[row[1]])
                for row in backtest_rows
                if row[1] in labels
            ),
            *((market, 4, make, None, *point, None) for make, *point in leader_rows),
        ],
    )


def test_dashboard_logs_charts_skipped_for_missing_coverage(
    spark, messy_results, caplog
):
    fuel_only_market = min(get_markets_by_coverage(messy_results, False))
    charts_df = market_dashboard(spark, messy_results.data_dir, fuel_only_market)
    assert set(collect_rows(charts_df, "dataset")) <= {(1,), (3,)}
    assert "refuses maker_share, leading_makes for" in caplog.text


def test_summary_based_reports_match_fact_based_reports(spark, messy_results):
    facts_df = scan_registrations(spark, messy_results.data_dir)
    expected = []
    earlier_df = facts_df.where(F.to_date("loaded_at") < date(2025, 1, 1))
    for stage, snapshot_df in (("before", earlier_df), ("after", facts_df)):
        summary = maker_summary(snapshot_df).fillna(0.0).toPandas()
        summary = summary[
            summary.country.isin(get_markets_by_coverage(messy_results, True))
        ]
        latest = summary[
            summary.reg_month == summary.groupby("country").reg_month.transform("max")
        ]
        ranked = summary.sort_values(["bev_sales", "make"], ascending=[False, True])
        monthly_top = (
            ranked.groupby(["country", "reg_month"]).head(5).sort_values("reg_month")
        )
        leaders = monthly_top.groupby(["country", "make"]).tail(1)
        for report, rows in (("top_makers", latest), ("monthly_leaders", leaders)):
            expected += [(stage, report, *row) for row in rows.itertuples(index=False)]

        bev_by_month = (
            snapshot_df.where("upper(fuel_type) = 'BEV'")
            .fillna(0.0)
            .groupBy("reg_month")
        )
        sales_by_month = dict(collect_rows(bev_by_month.sum("registrations")))
        curve_df = curves.scurve_projection(snapshot_df).where(
            "country = 'world' AND kind <> 'observed'"
        )
        for reg_month, share in collect_rows(curve_df, "reg_month", "share"):
            expected.append(
                (
                    stage,
                    "world_curve",
                    "world",
                    reg_month,
                    None,
                    sales_by_month.get(reg_month),
                    share,
                )
            )
    assert_rows_equal(messy_results["summary_reports_refresh"], expected)
