"""Tests for the web reports and dashboard views, using datasets small enough to verify by hand."""

import json
from collections import defaultdict
from datetime import date

import pytest

from platecount.errors import MarketNotCovered
from platecount.plans.adoption import series
from platecount.plans.dashboard import fuels, makers
from platecount.plans.makes.summary import maker_summary
from platecount.plans.pages import jobs, publishing, reports
from platecount.sinks.warehouse import Warehouse
from tests.support.builders import make_fact_row, create_facts_df, create_df, month
from tests.support.compare import assert_rows_equal, sort_rows, collect_rows

FACTS = [
    make_fact_row("aa", "2017-12", "A", "BEV", 100),
    make_fact_row("aa", "2022-03", "A", "BEV", 10),
    make_fact_row("aa", "2022-03", "A", "petrol", 40),
    make_fact_row("aa", "2022-03", "B", "diesel", 0),
    make_fact_row("aa", "2022-03", "B", "other", 5),
    make_fact_row("aa", "2023-01", "A", "Petrol", 30),
    make_fact_row("aa", "2023-02", "A", "BEV", 10),
    make_fact_row("aa", "2023-02", "B", "bev", 30),
    make_fact_row("aa", "2023-03", "A", "BEV", 15),
    make_fact_row("aa", "2023-03", "B", "BEV", 35),
    make_fact_row("aa", "2023-03", "A", "petrol", 30),
    make_fact_row("aa", "2023-03", "B", "diesel", 8),
    make_fact_row("aa", "2023-03", "B", "PHEV", 12),
    make_fact_row("bb", "2023-02", "A", "BEV", 7),
]
COVERAGE = [("aa", True), ("bb", False), ("cc", True)]


@pytest.fixture
def facts(spark):
    return create_facts_df(spark, FACTS)


def test_comparison_uses_reported_months_and_zero_growth_for_zero_baseline(facts):
    assert_rows_equal(
        reports.trailing_year_comparison(facts, months=2),
        [
            ("aa", "BEV", 90, 800, 9000 / 140, 1),
            ("aa", "PETROL", 30, -4000 / 70, 3000 / 140, 2),
            ("aa", "DIESEL", 8, 0, 800 / 140, 3),
        ],
    )


def test_comparison_excludes_markets_without_prior_period(facts):
    assert reports.trailing_year_comparison(facts).isEmpty()


def test_yoy_drops_fuels_missing_in_prior_year_but_counts_them_in_shares(facts):
    latest_key = "aa", month("2023-03")
    assert_rows_equal(
        reports.latest_month_yoy(facts),
        [
            (*latest_key, "BEV", 50, 400, 50, 1),
            (*latest_key, "PETROL", 30, -25, 30, 2),
            (*latest_key, "DIESEL", 8, 0, 8, 3),
        ],
    )


def test_fuel_mix_is_share_of_make_total_in_latest_month_per_market(facts):
    assert_rows_equal(
        reports.top_make_fuel_mix(facts, k=1),
        [
            ("aa", "B", "BEV", 63.6),
            ("aa", "B", "PHEV", 21.8),
            ("aa", "B", "DIESEL", 14.5),
            ("bb", "A", "BEV", 100),
        ],
    )


def test_null_make_counts_toward_rank_and_share_but_is_excluded_from_output(spark):
    rows = [
        make_fact_row("aa", "2023-03", None, "BEV", 9),
        make_fact_row("aa", "2023-03", "A", "BEV", 1),
    ]
    facts_df = create_facts_df(spark, rows)
    assert reports.top_make_fuel_mix(facts_df, k=1).isEmpty()
    assert makers.all_time_leaders(facts_df, k=1).isEmpty()
    assert collect_rows(makers.ever_monthly_leaders(facts_df, k=1), "make") == [("A",)]
    extended_df = create_facts_df(
        spark, [*rows, make_fact_row("aa", "2023-04", None, "BEV", 5)]
    )
    top_makers_df = reports.latest_top_makers(maker_summary(extended_df))
    assert_rows_equal(top_makers_df, [("aa", month("2023-03"), "A", 1, 10)])


def test_adoption_series_starts_in_2018_and_skips_months_without_a_bev_row(facts):
    assert_rows_equal(
        series.adoption_series(facts),
        [
            ("aa", month("2022-03"), 10, 55),
            ("aa", month("2023-02"), 40, 40),
            ("aa", month("2023-03"), 50, 100),
            ("bb", month("2023-02"), 7, 7),
        ],
    )


def test_maker_share_is_a_ratio_of_means(spark, facts):
    aliases_df = create_df(spark, spelling=["A"], maker=["Alpha"])
    assert_rows_equal(
        makers.maker_market_share(facts, aliases_df, window=2),
        [
            ("aa", "Alpha", month("2023-02"), 40),
            ("aa", "Alpha", month("2023-03"), 2500 / 90),
        ],
    )


def test_leaders_have_no_start_date_filter(facts):
    market_df = facts.filter("country = 'aa'")
    assert collect_rows(makers.all_time_leaders(market_df, k=1), "make") == [("A",)] * 4
    assert (
        collect_rows(makers.ever_monthly_leaders(market_df, k=1), "make")
        == [("A",)] * 4 + [("B",)] * 2
    )


def test_leader_series_spans_all_reported_months(facts):
    assert_rows_equal(
        makers.leader_series(facts, k=1, window=4),
        [
            ("aa", "A", month("2023-02"), "thick", 30),
            ("aa", "A", month("2023-03"), "thick", 8.75),
            ("aa", "B", month("2023-02"), "thin", 7.5),
            ("aa", "B", month("2023-03"), "thin", 16.25),
        ],
    )


def test_monthly_fuel_shares_sum_to_100(facts):
    assert_rows_equal(
        fuels.fuel_mix_series(facts).groupBy("country", "reg_month").sum("share"),
        [("aa", month("2023-02"), 100.0), ("aa", month("2023-03"), 100.0)],
    )


def test_history_payloads_match_fuel_history(results):
    expected = defaultdict(lambda: defaultdict(list))
    for country, reg_month, fuel, count, last_update in collect_rows(
        results["fuel_history"]
    ):
        document = expected[country]
        document["date"] = sorted({*document["date"], str(reg_month)})
        document["lastUpdate"] = str(last_update)
        document[fuel].append(count)

    payloads = collect_rows(results["fuel_history_payloads"])
    assert {row[0]: json.loads(row[-1]) for row in payloads} == expected
    for country, n_months, n_fuels, last_update, _ in payloads:
        document = expected[country]
        assert (n_months, n_fuels) == (len(document["date"]), len(document) - 2)
        assert str(last_update) == document["lastUpdate"]


def test_publishes_one_matching_document_per_served_report_and_market(
    spark, messy_results, out_dir
):
    results = messy_results
    manifest_df = jobs.country_pages_publish(spark, results.data_dir, out_dir)
    served_pairs = collect_rows(manifest_df.filter("served"), "report", "country")
    for page in publishing.PAGES:
        documents = collect_rows(
            page.table(Warehouse(spark, out_dir)).read(), "country", "payload"
        )
        assert [row[0] for row in documents] == [
            row[1] for row in served_pairs if row[0] == page.name
        ]
        if page is publishing.FUEL_HISTORY:
            non_empty_payloads = collect_rows(
                results["fuel_history_payloads"], "country", "payload"
            )
            assert documents == sort_rows(
                [*non_empty_payloads, ("silent", '{"date":[],"lastUpdate":null}')]
            )
            continue
        rows = []
        for country, payload in documents:
            columns = json.loads(payload)
            assert ["country", *columns] == results[page.name].column_names
            if "reg_month" in columns:
                columns["reg_month"] = map(date.fromisoformat, columns["reg_month"])
            rows += [(country, *row) for row in zip(*columns.values(), strict=True)]
        assert_rows_equal(results[page.name], rows)


def test_single_market_run_replaces_only_its_document(spark, tables, out_dir):
    def read_history(country: str) -> dict:
        warehouse = Warehouse(spark, out_dir)
        return json.loads(
            publishing.fetch_document(publishing.FUEL_HISTORY, warehouse, country)
        )

    jobs.fuel_history(
        spark, tables(monthly_registrations=FACTS, market_coverage=COVERAGE), out_dir
    )
    doubled_data_dir = tables(monthly_registrations=FACTS * 2, market_coverage=COVERAGE)
    result_df = jobs.fuel_history(spark, doubled_data_dir, out_dir, country="bb")
    assert_rows_equal(
        result_df, [("bb", month("2023-02"), "BEV", 14, month("2023-02"))]
    )
    assert read_history("bb") == {
        "date": ["2023-02-01"],
        "lastUpdate": "2023-02-01",
        "BEV": [14],
    }
    assert read_history("aa")["BEV"] == [10, 0, 40, 50]
    with pytest.raises(MarketNotCovered):
        read_history("zz")


@pytest.mark.parametrize("page", publishing.PAGES, ids=lambda page: page.name)
def test_market_without_required_coverage_is_rejected(spark, tables, page):
    data_dir = tables(monthly_registrations=FACTS, market_coverage=COVERAGE)
    with pytest.raises(MarketNotCovered):
        getattr(jobs, page.name)(
            spark, data_dir, country="bb" if page.need_makes else "zz"
        )
