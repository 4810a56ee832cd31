"""Edge-case tests for the data quality audits."""

from collections import defaultdict
from datetime import date, datetime

from platecount.plans.audits import facts as audits
from tests.support import plain
from tests.support.builders import (
    make_fact_row,
    create_facts_df,
    create_df,
    month,
    month_at,
)
from tests.support.compare import assert_rows_equal, collect_rows

RUN_DATE = date(2023, 7, 20)


def test_market_ahead_of_expected_month_is_not_fresh(spark):
    latest_months = {"behind": "2023-04", "nz": "2023-06", "ahead": "2023-07"}
    facts = create_facts_df(
        spark,
        [
            make_fact_row(market, period, None, None, None)
            for market, period in latest_months.items()
        ],
    )
    coverage = create_df(spark, country=["nz", "silent"], has_makes=[True, False])
    assert_rows_equal(
        audits.market_freshness(facts, coverage, RUN_DATE).drop(
            "country", "latest_month"
        ),
        [
            ("Behind", "none", 2, False),
            ("New Zealand", "makes", 0, True),
            ("Ahead", "none", -1, False),
            ("Silent", "fuels", None, False),
        ],
    )


def test_gap_before_future_month_is_not_trailing(spark):
    reported = {"stopped": ["2023-03"], "ahead": ["2023-03", "2023-09"]}
    rows = [
        make_fact_row(market, period, None, None, 0)
        for market in reported
        for period in reported[market]
    ]
    gap = month("2023-04"), month("2023-06"), 3
    assert_rows_equal(
        audits.find_missing_months(create_facts_df(spark, rows), RUN_DATE),
        [("stopped", *gap, True), ("ahead", *gap, False)],
    )


def test_anomaly_thresholds_are_inclusive_at_twice_and_half_median(spark):
    totals = [999, *[100] * 11, 199, 200, 51, 50]
    rows = [
        make_fact_row("aa", month_at(2 * n), None, None, total)
        for n, total in enumerate(totals)
    ]
    anomalies_df = audits.detect_volume_anomalies(create_facts_df(spark, rows))
    assert_rows_equal(
        anomalies_df.drop("country", "reg_month"),
        [(200, 100, "high"), (50, 100, "low")],
    )


def test_late_rows_are_measured_against_first_load(spark):
    loads = [
        (40, "2023-02-01"),
        (40, "2023-02-01"),
        (None, "2023-02-28"),
        (-20, "2023-03-01"),
    ]
    facts = create_facts_df(
        spark, [make_fact_row("aa", "2023-01", None, "BEV", *load) for load in loads]
    )
    assert_rows_equal(
        audits.late_row_impact(facts).drop("country", "reg_month"),
        [(datetime(2023, 2, 1), datetime(2023, 3, 1), 3, 80, 60, -25)],
    )
    assert collect_rows(
        audits.quality_profile(facts), "late_rows", "repeated_rows"
    ) == [(1, 1)]


def test_feed_health_aggregates_per_fetch_outcomes(results):
    run_log_by_id = {
        row["release_id"]: row for row in results["wide_csv_run_log"].to_pylist()
    }

    def get_wide_outcome(release: dict) -> tuple[str, date | None]:
        log_entry = run_log_by_id[release["release_id"]]
        return log_entry["outcome"], log_entry["latest_month"]

    def get_workbook_outcome(release: dict) -> tuple[str, date | None]:
        make_outcome, fuel_outcome = (
            plain.validate_block(release, block)[0] for block in ("make", "fuel")
        )
        return (
            fuel_outcome if make_outcome == "updated" else make_outcome
        ), plain.parse_month_from_path(release["file_path"])

    fetches_by_source = defaultdict(list)
    for feed, get_outcome in (
        ("wide", get_wide_outcome),
        ("workbook", get_workbook_outcome),
    ):
        releases = results.input(f"{feed}_releases")
        for release in sorted(
            releases, key=lambda row: (row["fetched_at"], row["release_id"])
        ):
            fetches_by_source[feed, release["country"]].append(
                (release["fetched_at"], *get_outcome(release))
            )

    expected = []
    for source, fetches in fetches_by_source.items():
        successful = [fetch for fetch in fetches if fetch[1] == "updated"]
        latest_values = (
            max((fetch[field] for fetch in successful), default=None)
            for field in (0, 2)
        )
        counts = len(fetches), len(fetches) - len(successful)
        expected.append((*source, *counts, *fetches[-1][:2], *latest_values))
    assert_rows_equal(results["feed_health"], expected)
