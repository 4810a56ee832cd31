"""Registrations by fuel over time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platecount.defaults import SERIES_START, WINDOW
from platecount.functions.numbers import percent, sum_or_zero
from platecount.operators.aggregates import sum_by_fuel_month
from platecount.operators.periods import filter_from_month
from platecount.operators.series import (
    sum_aligned_arrays,
    build_fuel_grids,
    explode_fuel_grids,
)
from platecount.operators.smoothing import rolling_mean

# Fuel types available in the dashboard.
FUELS = ("petrol", "diesel", "bev", "hev", "phev", "fhev", "ice")


def fuel_series(facts: DataFrame, start: date = SERIES_START) -> DataFrame:
    """Build a packed series per market and fuel over the market's reported months.

    Each row includes the market's ``total``. Unknown fuel gets its own series, so the fuels always
    sum to the total.
    """
    grids = build_fuel_grids(sum_by_fuel_month(filter_from_month(facts, start)))
    return explode_fuel_grids(
        grids.withColumn("total", sum_aligned_arrays("fuels.registrations"))
    )


def smooth_fuel_mix(series: DataFrame, window: int | Column) -> DataFrame:
    """Smooth :func:`fuel_series` and add each fuel's ``share`` of the smoothed total."""
    smoothed = rolling_mean(series, ["registrations", "total"], window)
    return smoothed.withColumn("share", percent("registrations", "total"))


def fuel_mix_series(facts: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return each fuel's smoothed volume and share for the dashboard."""
    mix = smooth_fuel_mix(fuel_series(facts), window)
    return mix.select("country", "reg_month", "fuel", "registrations", "share")


def pivot_fuels(
    facts: DataFrame, fuels: Sequence[str] = FUELS, start: date = SERIES_START
) -> DataFrame:
    """Pivot to one row per market and month, with a column per listed fuel plus ``other_fuels``."""
    fuel = F.col("fuel")
    registrations = F.col("registrations")
    is_other = fuel.isNull() | ~fuel.isin([name.upper() for name in fuels])
    return (
        filter_from_month(facts, start)
        .withColumn("fuel", F.upper("fuel_type"))
        .groupBy("country", "reg_month")
        .agg(
            *(
                sum_or_zero(F.when(fuel == name.upper(), registrations)).alias(name)
                for name in fuels
            ),
            sum_or_zero(F.when(is_other, registrations)).alias("other_fuels"),
        )
    )


def peak_volume(facts: DataFrame, start: date = SERIES_START) -> DataFrame:
    """Find each market's peak month, overall and for a single known fuel.

    Ties resolve to the earliest month.
    """

    def build_rank_struct(volume_col: str, *extra_cols: str) -> Column:
        return F.struct(
            (-F.col(volume_col)).alias("rank"), volume_col, "reg_month", *extra_cols
        )

    fuel_rank_struct = F.when(
        F.col("fuel").isNotNull(), build_rank_struct("registrations", "fuel")
    )
    return (
        sum_by_fuel_month(filter_from_month(facts, start))
        .repartition("country")
        .groupBy("country", "reg_month")
        .agg(
            F.sum("registrations").alias("total"),
            F.min(fuel_rank_struct).alias("of_fuel"),
        )
        .groupBy("country")
        .agg(
            F.min(build_rank_struct("total")).alias("overall"),
            F.min("of_fuel").alias("of_fuel"),
        )
        .select(
            "country",
            F.col("overall.total").alias("peak_total"),
            F.col("overall.reg_month").alias("peak_month"),
            F.col("of_fuel.registrations").alias("peak_fuel_total"),
            F.col("of_fuel.reg_month").alias("peak_fuel_month"),
            F.col("of_fuel.fuel").alias("peak_fuel"),
        )
    )
