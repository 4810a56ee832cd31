"""Time series of battery-electric (BEV) and total registrations, and the smoothed BEV share."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platecount.defaults import BEV, MAX_WINDOW, SERIES_START, WINDOW, WORLD
from platecount.functions.numbers import percent
from platecount.operators.aggregates import adoption_aggregates
from platecount.operators.periods import filter_from_month
from platecount.operators.series import pack_series
from platecount.operators.smoothing import rolling_mean, rolling_sum
from platecount.sinks.table import Table
from platecount.sinks.warehouse import Warehouse

MEASURES = ("bev", "total")
MILESTONE_THRESHOLDS = (5, 10, 25, 50)


def adoption_series(
    facts: DataFrame, fuel: str = BEV, start: date = SERIES_START
) -> DataFrame:
    """Aggregate ``bev`` and ``total`` by market and month.

    Months with no rows for ``fuel`` are dropped, as the market may not have reported it separately.
    """
    monthly = (
        filter_from_month(facts, start)
        .groupBy("country", "reg_month")
        .agg(*adoption_aggregates(fuel))
    )
    return monthly.filter("has_bev").drop("has_bev")


def build_observations(facts: DataFrame) -> DataFrame:
    """Return the adoption series with null sums filled with 0, as input for curve fitting."""
    return adoption_series(facts).fillna(0.0, ["bev", "total"])


def world_table(warehouse: Warehouse) -> Table:
    """Return the table that stores the output of :func:`world_adoption`."""
    return warehouse.table("world_adoption", key=None)


def world_adoption(facts: DataFrame) -> DataFrame:
    """Sum the observations across markets and count the contributing markets for each month."""
    sums = (F.sum(name).alias(name) for name in MEASURES)
    monthly = (
        build_observations(facts)
        .groupBy("reg_month")
        .agg(*sums, F.count("*").alias("n_countries"))
    )
    return monthly.select(F.lit(WORLD).alias("country"), "*")


def with_world_total(observations: DataFrame) -> DataFrame:
    """Add the world total as an extra market, in a single pass over the observations."""
    return (
        observations.withColumn("country", F.explode(F.array("country", F.lit(WORLD))))
        .groupBy("country", "reg_month")
        .agg(*(F.sum(name).alias(name) for name in MEASURES))
    )


def pack_observations(observations: DataFrame) -> DataFrame:
    """Pack the observations into one series per market."""
    return pack_series(observations, ["country"], MEASURES)


def smoothed_shares(series: DataFrame, window: int | Column = WINDOW) -> DataFrame:
    """Compute the rolling sums and their ratio, ``share``, per complete window of a packed series.

    The share is null where the window's total is 0.
    """
    return rolling_sum(series, MEASURES, window).withColumn(
        "share", percent("bev", "total")
    )


def market_shares(facts: DataFrame, window: int = WINDOW) -> DataFrame:
    """Compute the smoothed BEV shares for every market."""
    return smoothed_shares(pack_observations(build_observations(facts)), window)


def window_sweep(facts: DataFrame, largest: int = MAX_WINDOW) -> DataFrame:
    """Compute the smoothed adoption series for every window size from 1 to ``largest``."""
    window_sizes = F.explode(F.sequence(F.lit(1), F.lit(largest)))
    series = pack_observations(adoption_series(facts)).withColumn(
        "window_size", window_sizes
    )
    smoothed = rolling_mean(series, MEASURES, F.col("window_size"))
    return smoothed.withColumn("share", percent("bev", "total"))


def find_milestones(
    points: DataFrame, thresholds: Sequence[int] = MILESTONE_THRESHOLDS
) -> DataFrame:
    """Find when each market first reached each share threshold, and since when it has held it."""
    month = F.col("reg_month")
    month_reached = F.when(F.col("share") >= F.col("threshold"), month)
    month_below = F.when(F.col("share") < F.col("threshold"), month)
    month_after_last_below = F.when(
        F.count(month_below) > 0, F.max_by("next_month", month_below)
    )
    return (
        points.filter(F.col("total") > 0)
        .withColumn(
            "next_month",
            F.lead(month).over(Window.partitionBy("country").orderBy(month)),
        )
        .withColumn("threshold", F.explode(F.lit(list(thresholds))))
        .groupBy("country", "threshold")
        .agg(
            F.min(month_reached).alias("first_month"),
            F.min_by("share", month_reached).alias("share"),
            month_after_last_below.otherwise(F.min(month)).alias("held_since"),
        )
        .filter(F.col("first_month").isNotNull())
    )
