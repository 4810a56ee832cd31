"""Entry points for adoption series, curves and market comparisons.

Jobs that accept a ``country`` read and return only that market's rows when it is given.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platecount.defaults import BEV, HORIZON, RUN_DATE, WINDOW, WORLD
from platecount.plans.adoption import curves, markets, saturation, series
from platecount.sinks.warehouse import Warehouse
from platecount.sources.tables import (
    normalize_market_code,
    scan_market,
    scan_registrations,
)

_BACKTEST_MONTHS = (0, 6, 12, 24, 36)
_CROSSING_THRESHOLDS = (25, 50, 75, 90)


def adoption_series(
    spark: SparkSession, data_dir: str, fuel: str = BEV, country: str | None = None
) -> DataFrame:
    """Sum each market's battery-electric and total registrations by month.

    This is the input to all adoption curves. It starts in 2018, and months with no row for the fuel
    are omitted rather than filled with 0.
    """
    return series.adoption_series(scan_market(spark, data_dir, country), fuel)


def world_adoption(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the stored worldwide series of battery-electric and total registrations.

    A market is included only in months where it has a battery-electric row. ``n_countries`` counts
    the included markets, since late-reporting markets are missing from the latest months.
    """
    world_df = series.world_adoption(scan_registrations(spark, data_dir))
    return series.world_table(Warehouse(spark, out_dir)).overwrite(world_df)


def rolling_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth every market's adoption series with each window size that the dashboard offers.

    All twelve sizes are precomputed, so switching windows needs no recomputation. Incomplete
    windows are omitted.
    """
    return series.window_sweep(scan_registrations(spark, data_dir))


def adoption_milestones(
    spark: SparkSession, data_dir: str, window: int = WINDOW
) -> DataFrame:
    """Find when each market first reached, and since when it has held, 5, 10, 25 and 50 percent.

    Shares are smoothed. ``held_since`` is null if the latest share is back below the threshold.
    """
    return series.find_milestones(_load_market_shares(spark, data_dir, window))


def scurve_fit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    window: int = WINDOW,
    country: str | None = None,
) -> DataFrame:
    """Fit an S-curve to every market and to the world total, and store the parameters.

    The log-odds of the smoothed battery-electric share are regressed on months since January 2018,
    so ``slope`` is the speed of adoption. A fit requires at least three shares strictly between 0
    and 100. If ``country`` is given, the fit is returned but not stored.
    """
    fits_df = curves.scurve_fit(_scan_curve_facts(spark, data_dir, country), window)
    if country is not None:
        return _filter_to_market(fits_df, country)
    return curves.fit_table(Warehouse(spark, out_dir)).overwrite(fits_df)


def scurve_projection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    window: int = WINDOW,
    horizon: int = HORIZON,
    country: str | None = None,
) -> DataFrame:
    """Export the observed, fitted and projected share of every market and the world as CSV.

    ``kind`` is 'observed' for the smoothed shares, 'fit' for the curve over the observed range, and
    'projection' for the following ``horizon`` months. If only ``world`` is requested, its stored
    series is used when one exists in ``out_dir``.
    """
    warehouse = Warehouse(spark, out_dir)
    world_table = series.world_table(warehouse)
    if _is_world(country) and world_table.exists():
        projection_df = curves.world_projection(world_table.read(), window, horizon)
    else:
        projection_df = curves.scurve_projection(
            _scan_curve_facts(spark, data_dir, country), window, horizon
        )
    return warehouse.dataset("scurve_projection", country).overwrite(
        _filter_to_market(projection_df, country)
    )


def scurve_crossings(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[int] = _CROSSING_THRESHOLDS,
    window: int = WINDOW,
    horizon: int = HORIZON,
    country: str | None = None,
) -> DataFrame:
    """Find when the curve of each market and of the world reaches 25, 50, 75 and 90 percent.

    These are the dates users look for in the projection. No row is returned if the curve is not
    rising or does not reach the threshold within ``horizon`` months of its last observation.
    """
    facts = _scan_curve_facts(spark, data_dir, country)
    return _filter_to_market(
        curves.scurve_crossings(facts, thresholds, window, horizon), country
    )


def scurve_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months_back: Sequence[int] = _BACKTEST_MONTHS,
    window: int = WINDOW,
    horizon: int = HORIZON,
    country: str | None = None,
) -> DataFrame:
    """Export projections fitted with the latest observations held out, as CSV.

    Overlaying them shows how stable a market's projection has been. ``cutoff`` is the last month
    used to fit each curve.
    """
    facts = scan_market(spark, data_dir, country)
    backtest_df = curves.scurve_backtest(facts, months_back, window, horizon)
    return (
        Warehouse(spark, out_dir)
        .dataset("scurve_backtest", country)
        .overwrite(backtest_df)
    )


def scurve_backtest_errors(
    spark: SparkSession, data_dir: str, window: int = WINDOW
) -> DataFrame:
    """Evaluate every market's curve on held-out months, for each cutoff up to three years back.

    ``mae`` is the curve's mean absolute error in percentage points. A curve is useful when this is
    below ``naive_mae``, the error of a baseline that carries the last share forward.
    """
    return curves.compute_backtest_errors(_load_market_shares(spark, data_dir, window))


def scurve_free_ceiling_fit(
    spark: SparkSession, data_dir: str, window: int = WINDOW
) -> DataFrame:
    """Fit each market's S-curve together with its saturation level.

    Unlike ``scurve_fit``, this does not assume that every market saturates at 100 percent, and it
    minimises the error on the shares directly. A market needs at least twelve smoothed shares.
    """
    return saturation.fit_saturation(_load_market_shares(spark, data_dir, window))


def market_adoption_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all markets by yearly battery-electric share, with the year-over-year rank change.

    Only years with all twelve months reported are ranked. Equal shares get the same rank.
    """
    return markets.rank_markets_by_adoption(scan_registrations(spark, data_dir))


def approx_bev_share_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's 10th, 50th and 90th percentile of share across markets.

    Markets are weighted equally, which shows the spread that a world total hides. Each value is an
    actual market's share, with a relative rank error of at most 0.001.
    """
    return markets.share_quantiles(scan_registrations(spark, data_dir))


def adoption_peer_groups(
    spark: SparkSession,
    data_dir: str,
    n_years: int = 4,
    groups: int = 5,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Cluster markets with similar yearly battery-electric share trajectories.

    The features are the shares of the last ``n_years`` full years; markets with no sales in any one
    of them are excluded. Groups are k-means clusters, numbered from the lowest share to the highest.
    """
    years = range(run_date.year - n_years, run_date.year)
    return markets.cluster_peer_groups(
        scan_registrations(spark, data_dir), years, groups
    )


def _load_market_shares(spark: SparkSession, data_dir: str, window: int) -> DataFrame:
    return series.market_shares(scan_registrations(spark, data_dir), window)


def _is_world(country: str | None) -> bool:
    return country is not None and normalize_market_code(country) == WORLD


def _scan_curve_facts(
    spark: SparkSession, data_dir: str, country: str | None
) -> DataFrame:
    return scan_market(spark, data_dir, None if _is_world(country) else country)


def _filter_to_market(df: DataFrame, country: str | None) -> DataFrame:
    """Filter to ``country`` if given.

    This drops the world total derived from a single market's facts or, when the world is
    requested, the individual markets.
    """
    return (
        df
        if country is None
        else df.filter(F.col("country") == normalize_market_code(country))
    )
