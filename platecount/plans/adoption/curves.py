"""S-curve fitting by logistic substitution (Fisher and Pry, 1971).

If a share ``p`` follows an S-curve towards 100 percent, its log-odds ``ln(p / (100 - p))`` grow
linearly with time. Fitting is therefore a grouped regression and needs no solver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platecount.defaults import HORIZON, MAX_BACKTEST_MONTHS, WINDOW
from platecount.functions.months import month_at, month_index
from platecount.operators.periods import period_offset
from platecount.operators.series import drop_last_periods
from platecount.plans.adoption.series import (
    MEASURES,
    build_observations,
    pack_observations,
    smoothed_shares,
    with_world_total,
)
from platecount.sinks.table import Table
from platecount.sinks.warehouse import Warehouse

MIN_POINTS = 3


def fit_table(warehouse: Warehouse) -> Table:
    """Return the table that stores the output of :func:`scurve_fit`."""
    return warehouse.table("scurve_fit", key=None)


def scurve_fit(facts: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return the fitted curve parameters for each market and the world total."""
    return _fit_all_curves(facts, window).select(
        "country", "n_points", "slope", "intercept", "r2"
    )


def scurve_projection(
    facts: DataFrame, window: int = WINDOW, horizon: int = HORIZON
) -> DataFrame:
    """Return the observed, fitted and projected shares for each market and the world total."""
    return build_chart_series(_fit_all_curves(facts, window), ["country"], horizon)


def world_projection(
    world_df: DataFrame, window: int = WINDOW, horizon: int = HORIZON
) -> DataFrame:
    """Compute the world rows of :func:`scurve_projection` from the stored world series."""
    fits_df = fit_logistic_curves(smoothed_shares(pack_observations(world_df), window))
    return build_chart_series(fits_df, ["country"], horizon)


def scurve_backtest(
    facts: DataFrame,
    months_back: Sequence[int],
    window: int = WINDOW,
    horizon: int = HORIZON,
) -> DataFrame:
    """Return each market's projections with its last ``months_back`` observations held out."""
    holdout_sizes = F.explode(F.lit(sorted(set(months_back))))
    backtests_df = pack_observations(build_observations(facts)).withColumn(
        "months_back", holdout_sizes
    )
    fits_df = fit_backtests(backtests_df, ["country", "months_back"], window)
    return build_chart_series(fits_df, ["country", "months_back", "cutoff"], horizon)


def scurve_crossings(
    facts: DataFrame,
    thresholds: Sequence[int],
    window: int = WINDOW,
    horizon: int = HORIZON,
) -> DataFrame:
    """Find the first month each rising curve from :func:`project_curves` reaches each threshold."""
    threshold = F.col("threshold")
    months = F.map_keys("shares")
    exact_t = F.try_divide(_log_odds(threshold) - F.col("intercept"), F.col("slope"))
    t = F.ceil(F.greatest(exact_t, F.array_min(months))).cast("int")
    return (
        _fit_all_curves(facts, window)
        .withColumn("threshold", F.explode(F.lit(sorted(set(thresholds)))))
        .filter((F.col("slope") > 0) & (exact_t <= F.array_max(months) + horizon))
        .withColumns(
            {"reg_month": month_at(t), "is_projected": t > F.array_max(months)}
        )
        .select("country", "threshold", "reg_month", "is_projected")
    )


def fit_logistic_curves(
    shares_df: DataFrame, keys: Sequence[str] = ("country",)
) -> DataFrame:
    """Fit a curve to each series with at least ``MIN_POINTS`` smoothed shares in (0, 100).

    Besides the parameters, the result has ``cutoff``, the last month used, and ``shares``, a map of
    month index to observed share. Spark prunes any columns the caller does not read.
    """
    share = F.col("share")
    t = F.col("t")
    y = F.col("log_odds")
    observed_points = F.collect_list(F.when(share.isNotNull(), F.struct(t, share)))
    r_squared = F.try_divide(F.regr_sxy(y, t) * F.regr_slope(y, t), F.regr_syy(y, t))
    return (
        _with_regression_terms(shares_df)
        .groupBy(*keys)
        .agg(
            F.count(y).cast("int").alias("n_points"),
            F.regr_slope(y, t).alias("slope"),
            F.regr_intercept(y, t).alias("intercept"),
            F.when(F.min(y) == F.max(y), 1.0).otherwise(r_squared).alias("r2"),
            F.max("reg_month").alias("cutoff"),
            F.map_from_entries(observed_points).alias("shares"),
        )
        .filter(F.col("n_points") >= MIN_POINTS)
    )


def fit_backtests(
    backtests_df: DataFrame, keys: Sequence[str], window: int | Column
) -> DataFrame:
    """Fit a curve to each packed series after dropping its last ``months_back`` observations."""
    train_df = drop_last_periods(backtests_df, MEASURES, F.col("months_back"))
    return fit_logistic_curves(smoothed_shares(train_df, window), keys)


def project_curves(fits_df: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Evaluate each curve monthly, from its first observation to ``horizon`` months past its last."""
    t, months = F.col("t"), F.map_keys("shares")
    return (
        fits_df.withColumn("last_t", F.array_max(months))
        .withColumn(
            "t", F.explode(F.sequence(F.array_min(months), F.col("last_t") + horizon))
        )
        .withColumns(
            {
                "reg_month": month_at(t),
                "projected": t > F.col("last_t"),
                "observed": F.when(t <= F.col("last_t"), F.try_element_at("shares", t)),
                "fitted": _predict_share(t),
            }
        )
    )


def build_chart_series(
    fits_df: DataFrame, keys: Sequence[str], horizon: int = HORIZON
) -> DataFrame:
    """Unpivot :func:`project_curves` to one ``share`` per ``kind``: observed, fit or projection."""
    curve_kind = F.when(F.col("projected"), "projection").otherwise("fit")
    unpivoted = F.stack(F.lit(2), F.lit("observed"), "observed", curve_kind, "fitted")
    return (
        project_curves(fits_df, horizon)
        .select(*keys, "reg_month", unpivoted.alias("kind", "share"))
        .filter(F.col("share").isNotNull())
        .select(*keys, "kind", "reg_month", "share")
    )


def compute_backtest_errors(
    shares_df: DataFrame, max_months_back: int = MAX_BACKTEST_MONTHS
) -> DataFrame:
    """Compute the holdout MAE of the curve and of a naive last-value baseline for each cutoff.

    An expanding-window regression fits all cutoffs in a single pass over the series.
    """
    month_window = Window.partitionBy("country").orderBy("reg_month")
    train_window = month_window.rowsBetween(Window.unboundedPreceding, 0)
    share = F.col("share")
    t = F.col("t")
    y = F.col("log_odds")
    point = F.when(share.isNotNull(), F.struct(t, share))
    fits_df = _with_regression_terms(shares_df).withColumns(
        {
            "n_points": F.count(y).over(train_window),
            "slope": F.regr_slope(y, t).over(train_window),
            "intercept": F.regr_intercept(y, t).over(train_window),
            "last_share": F.last(share, ignorenulls=True).over(train_window),
            "months_back": period_offset(),
        }
    )
    return (
        fits_df.filter(F.col("months_back") <= max_months_back)
        .withColumn(
            "withheld",
            F.collect_list(point).over(month_window.rowsBetween(1, max_months_back)),
        )
        .filter(F.col("n_points") >= MIN_POINTS)
        .drop("t", "share")
        .select("*", F.inline("withheld"))
        .groupBy("country", "months_back", F.col("reg_month").alias("cutoff"))
        .agg(
            F.count("*").cast("int").alias("n_withheld"),
            F.avg(F.abs(share - _predict_share(t))).alias("mae"),
            F.avg(F.abs(share - F.col("last_share"))).alias("naive_mae"),
        )
    )


def _fit_all_curves(facts: DataFrame, window: int) -> DataFrame:
    return fit_logistic_curves(
        smoothed_shares(
            pack_observations(with_world_total(build_observations(facts))), window
        )
    )


def _with_regression_terms(shares_df: DataFrame) -> DataFrame:
    terms = {"t": month_index("reg_month"), "log_odds": _log_odds(F.col("share"))}
    return shares_df.withColumns(terms)


def _log_odds(share: Column) -> Column:
    return F.when((share > 0) & (share < 100), F.ln(F.try_divide(share, 100 - share)))


def _predict_share(t: Column) -> Column:
    return 100 / (1 + F.exp(-(F.col("intercept") + F.col("slope") * t)))
