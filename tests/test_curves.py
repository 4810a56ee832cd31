"""Tests that adoption curve fits recover known parameters and never use holdout months."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from platecount.plans.adoption import curves, saturation, series
from platecount.statements import load_sql
from tests.support.builders import make_fact_row, create_facts_df, month_at
from tests.support.compare import assert_rows_equal, query, collect_rows


def logistic(t, level=100.0, slope=0.08, midpoint=62.5):
    return level / (1 + np.exp(-slope * (t - midpoint)))


def make_bev_share_facts(shares, country: str = "aa") -> list[tuple]:
    """Build fact rows with the given monthly BEV percentages, starting in January 2018."""
    return [
        make_fact_row(country, month_at(t), None, fuel, float(count))
        for t, share in enumerate(shares)
        for fuel, count in (("BEV", share), ("petrol", 100 - share))
    ]


def grid_search_min_rmse(t: np.ndarray, shares: np.ndarray) -> float:
    """Return the minimum RMSE over a fine slope/midpoint grid, using each pair's optimal level."""
    min_mse = np.inf
    for slope in np.concatenate(
        [np.linspace(0, 0.02, 21), np.linspace(0.025, 0.5, 96)]
    ):
        unit_curves = logistic(t, 1.0, slope, np.linspace(-60, 300, 721)[:, None])
        levels = np.clip(unit_curves @ shares / (unit_curves**2).sum(axis=1), 0, 100)
        min_mse = min(
            min_mse, ((levels[:, None] * unit_curves - shares) ** 2).mean(axis=1).min()
        )
    return min_mse**0.5


def assert_is_best_fit(curve: tuple, t: np.ndarray, shares: np.ndarray) -> None:
    *parameters, rmse = curve
    for value, (lower, upper) in zip(parameters, saturation.PARAM_BOUNDS.values()):
        assert lower <= value <= upper
    recomputed_rmse = np.mean((logistic(t, *parameters) - shares) ** 2) ** 0.5
    assert rmse == pytest.approx(recomputed_rmse, abs=1e-9)
    assert rmse <= 1.001 * grid_search_min_rmse(t, shares) + 0.001


def test_fit_recovers_exact_curve_for_market_and_world(spark):
    facts = create_facts_df(spark, make_bev_share_facts(logistic(np.arange(72))))
    assert_rows_equal(
        curves.scurve_fit(facts, window=1),
        [("aa", 72, 0.08, -5.0, 1.0), ("world", 72, 0.08, -5.0, 1.0)],
    )


def test_crossings_are_limited_to_rising_curves_within_horizon(spark):
    rising_shares = logistic(np.arange(60))
    facts = create_facts_df(
        spark,
        make_bev_share_facts(rising_shares)
        + make_bev_share_facts(100 - rising_shares, "falling"),
    )
    crossings_df = curves.scurve_crossings(
        facts, [25, 50, 90, 100], window=1, horizon=12
    )
    assert_rows_equal(
        crossings_df.where("country != 'world'"),
        [("aa", 25, month_at(49), False), ("aa", 50, month_at(63), True)],
    )


def test_shares_of_0_and_100_are_reported_but_excluded_from_fit(spark):
    facts = create_facts_df(
        spark,
        make_bev_share_facts([0, 20, 20, 20, 100])
        + make_bev_share_facts([0, 5, 9, 100], "short"),
    )
    assert_rows_equal(
        curves.scurve_fit(facts, 1).where("country != 'world'").select("r2"), [(1,)]
    )
    assert_rows_equal(
        curves.scurve_projection(facts, window=1, horizon=2).where(
            "country != 'world'"
        ),
        [
            *(
                ("aa", "observed", month_at(t), p)
                for t, p in enumerate([0, 20, 20, 20, 100])
            ),
            *(
                ("aa", "fit" if t < 5 else "projection", month_at(t), 20.0)
                for t in range(7)
            ),
        ],
    )


def test_holdout_months_do_not_leak_into_backtest(spark):
    train_shares = logistic(np.arange(30))
    facts = create_facts_df(spark, make_bev_share_facts([*train_shares, *[99] * 6]))
    backtest_df = curves.scurve_backtest(facts, [6])
    projection_df = curves.scurve_projection(
        create_facts_df(spark, make_bev_share_facts(train_shares))
    ).where("country = 'aa'")
    assert set(collect_rows(backtest_df, "cutoff")) == {(month_at(29),)}
    assert_rows_equal(
        backtest_df.drop("months_back", "cutoff"), collect_rows(projection_df)
    )


def test_backtest_errors_compare_curve_with_naive_baseline(spark):
    shares = logistic(np.arange(5), slope=0.5, midpoint=3)
    points_df = series.market_shares(
        create_facts_df(spark, make_bev_share_facts(shares)), window=1
    )
    errors_df = curves.compute_backtest_errors(points_df)
    assert max(collect_rows(errors_df, "mae")) < (1e-9,)
    assert_rows_equal(
        errors_df.drop("mae"),
        [
            ("aa", 1, month_at(3), 1, shares[4] - shares[3]),
            ("aa", 2, month_at(2), 2, shares[3:].mean() - shares[2]),
        ],
    )


def test_milestone_is_sustained_from_last_upward_crossing(spark):
    points_df = series.market_shares(
        create_facts_df(spark, make_bev_share_facts([5, 30, 9, 10, 12])), window=1
    )
    assert_rows_equal(
        series.find_milestones(points_df),
        [
            ("aa", 5, month_at(0), 5, month_at(0)),
            ("aa", 10, month_at(1), 30, month_at(3)),
            ("aa", 25, month_at(1), 30, None),
        ],
    )


def test_fit_recovers_saturation_level_below_100(spark):
    shares = logistic(np.arange(80), level=42, slope=0.15, midpoint=37)
    facts = create_facts_df(
        spark, make_bev_share_facts(shares) + make_bev_share_facts(shares[:11], "short")
    )
    [curve] = collect_rows(
        saturation.fit_saturation(series.market_shares(facts, window=1))
    )
    assert curve == pytest.approx(("aa", 80, 42, 0.15, 37, 0), abs=1e-6)


def test_solver_is_no_worse_than_grid_search_on_non_logistic_series():
    rng = np.random.default_rng(2)
    t = np.arange(2, 85)
    shapes = [
        t * 0,
        t * 0 + 100,
        90 - t,
        t - 200,
        t * 4,
        (t > 80) * 70,
        (t == 40) * 900,
        t % 2,
    ]
    months = [
        np.sort(rng.choice(t, n, replace=False)) for n in (12, 30, 83) for _ in shapes
    ]
    shares = [
        shape[sample_months - 2]
        + rng.normal(0, rng.choice([0, 1, 30]), len(sample_months))
        for sample_months, shape in zip(months, shapes * 3)
    ]
    fits = saturation.best_curves(pd.Series(months), pd.Series(shares))
    for curve, sample_months, sample_shares in zip(
        fits.itertuples(index=False), months, shares
    ):
        assert_is_best_fit(curve, sample_months, sample_shares)


def test_every_market_with_at_least_12_points_gets_best_fit(results):
    points_by_country = defaultdict(list)
    smoothed = query(
        results.data_dir, f"FROM ({load_sql('smoothed_shares')}) WHERE divisor > 0"
    )
    for country, t, share in collect_rows(smoothed, "country", "t", "p"):
        if share is not None and country != "world":
            points_by_country[country].append((t, share))

    fits = collect_rows(results["scurve_free_ceiling_fit"])
    assert [fit[:2] for fit in fits] == [
        (c, len(p)) for c, p in points_by_country.items() if len(p) >= 12
    ]
    for country, _, *curve in fits:
        assert_is_best_fit(curve, *np.array(points_by_country[country]).T)
