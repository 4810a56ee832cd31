"""Predict monthly totals from each market's seasonality and growth rate.

The log of the total is modelled as a month-of-year level plus a linear trend. A robust median fit
first detects outliers such as duplicate loads, unit errors and shutdowns; the final weighted least
squares fit excludes them. Both use window functions and aggregates over a market's monthly totals.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platecount.execution import materialize
from platecount.functions.months import latest_expected_month, month_index, shift_month
from platecount.functions.numbers import coalesce_zero
from platecount.operators.aggregates import sum_by_market_month

# A month is an outlier if its absolute residual from the robust fit exceeds both this multiple of
# the median absolute residual and the minimum threshold (on the log scale).
_OUTLIER_RESIDUAL_FACTOR = 5.0
_MIN_OUTLIER_RESIDUAL = 0.1

# Half-life, in months, of the exponentially decaying observation weights.
_HALF_LIFE = 48.0

# Shrinks growth towards 0 for short histories; weighs about as much as two years of totals.
_GROWTH_PRIOR = 800.0

# A market counts as late rather than inactive if it reported within this many preceding months.
_RECENT_MONTHS = 3


def fit_seasonal_model(totals: DataFrame) -> DataFrame:
    """Fit each market's monthly ``growth`` and month-of-year ``levels`` on the log scale."""
    t = F.col("t")
    y = F.col("y")
    weight = F.col("weight")

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    def comoment_with_time(value: Column) -> Column:
        return F.sum(weight * t * value) - F.sum(weight * t) * weighted_mean(value)

    market_window = Window.partitionBy("country")
    season_stats = (
        _remove_outlier_months(totals)
        .withColumn(
            "weight", F.pow(0.5, (F.max(t).over(market_window) - t) / _HALF_LIFE)
        )
        .groupBy("country", "season")
        .agg(
            weighted_mean(t).alias("t"),
            weighted_mean(y).alias("y"),
            comoment_with_time(y).alias("ty"),
            comoment_with_time(t).alias("tt"),
        )
        .withColumn(
            "growth",
            F.sum("ty").over(market_window)
            / (F.sum("tt").over(market_window) + _GROWTH_PRIOR),
        )
        .withColumn("level", y - F.col("growth") * t)
    )
    return season_stats.groupBy("country", "growth").agg(
        F.map_from_entries(F.collect_list(F.struct("season", "level"))).alias("levels"),
        F.median("level").alias("typical_level"),
    )


def _remove_outlier_months(totals: DataFrame) -> DataFrame:
    market_window = Window.partitionBy("country")
    season_window = Window.partitionBy("country", "season")
    t, y = F.col("t"), F.col("y")
    slope = (y - F.lag(y).over(season_window.orderBy(t))) / (
        t - F.lag(t).over(season_window.orderBy(t))
    )
    threshold = F.greatest(
        F.median("miss").over(market_window) * _OUTLIER_RESIDUAL_FACTOR,
        F.lit(_MIN_OUTLIER_RESIDUAL),
    )
    return (
        totals.filter(F.col("total") > 0)
        .select(
            "country",
            F.month("reg_month").alias("season"),
            month_index("reg_month").alias("t"),
            F.ln("total").alias("y"),
        )
        .repartition("country")
        .withColumn("step", slope)
        .withColumn("flat", y - coalesce_zero(F.median("step").over(market_window)) * t)
        .withColumn("miss", F.abs(F.col("flat") - F.median("flat").over(season_window)))
        .withColumn("limit", threshold)
        .filter(F.col("miss") <= F.col("limit"))
    )


def _predicted_total() -> Column:
    """Predict the total for ``reg_month`` from the output columns of :func:`fit_seasonal_model`."""
    level = F.coalesce(
        F.try_element_at("levels", F.month("reg_month")), "typical_level"
    )
    return F.exp(level + F.col("growth") * month_index("reg_month"))


def forecast_year(facts: DataFrame, year: int) -> DataFrame:
    """Forecast each month of ``year`` using only data from earlier years.

    Only markets with a positive total in each of the preceding 24 months are included.
    ``baseline`` is the same month a year earlier, and ``actual`` is the total later reported.
    """
    totals = materialize(sum_by_market_month(facts))
    history = totals.filter(F.col("reg_month") < F.lit(date(year, 1, 1)))
    baselines = (
        history.filter((F.year("reg_month") >= year - 2) & (F.col("total") > 0))
        .withColumn("n_months", F.count("*").over(Window.partitionBy("country")))
        .filter((F.col("n_months") == 24) & (F.year("reg_month") == year - 1))
        .withColumn("reg_month", shift_month(F.col("reg_month"), 12))
        .withColumnRenamed("total", "baseline")
    )
    return (
        baselines.join(fit_seasonal_model(history), "country")
        .join(
            totals.withColumnRenamed("total", "actual"),
            ["country", "reg_month"],
            "left",
        )
        .withColumn("forecast", F.round(_predicted_total(), 2))
        .select("country", "reg_month", "forecast", "baseline", "actual")
    )


def nowcast(facts: DataFrame, as_of_date: date) -> DataFrame:
    """Estimate last month's total for markets that had not reported it by ``as_of_date``.

    The ``estimate`` uses only rows loaded before that date. Each market's prediction is scaled by
    the reported-to-predicted ratio of the markets that did report, to account for global shocks.
    ``baseline`` is the market's last known total, and ``actual`` is the total later reported.
    """
    month = F.col("reg_month")
    target_month = latest_expected_month(F.lit(as_of_date))
    is_loaded = F.col("loaded_at") < F.lit(as_of_date).cast("timestamp_ntz")
    totals = materialize(
        facts.filter(month <= target_month)
        .groupBy("country", "reg_month")
        .agg(
            F.sum(F.when(is_loaded, coalesce_zero("registrations"))).alias("total"),
            F.sum(coalesce_zero("registrations")).alias("actual"),
        )
    )
    recent_by_market = totals.filter(
        month >= shift_month(target_month, -_RECENT_MONTHS)
    ).groupBy("country")
    markets = materialize(
        recent_by_market.agg(
            F.max(F.when(month == target_month, F.col("total"))).alias("reported"),
            F.max_by("total", F.when(F.col("total") > 0, month)).alias("baseline"),
            F.max(F.when(month == target_month, F.col("actual"))).alias("actual"),
        )
        .join(fit_seasonal_model(totals.filter(month < target_month)), "country")
        .withColumn("reg_month", target_month)
    )
    estimate = F.round(_predicted_total() * _estimate_adjustment_factor(markets), 2)
    late_markets = markets.filter(F.isnull("reported") & F.isnotnull("baseline"))
    return late_markets.select(
        "country", estimate.alias("estimate"), "baseline", "actual"
    )


def _estimate_adjustment_factor(markets: DataFrame) -> float:
    """Return the median reported-to-predicted ratio, shrunk towards 1 when few markets reported."""
    # Round to three decimals so the exact median only tracks a few thousand distinct values.
    log_ratio = F.round(F.ln(F.col("reported") / _predicted_total()), 3)
    shrinkage_factor = F.count("*") / (F.count("*") + 5)
    reporting_markets = markets.filter(F.col("reported") > 0)
    return reporting_markets.agg(
        F.exp(coalesce_zero(F.median(log_ratio)) * shrinkage_factor)
    ).first()[0]
