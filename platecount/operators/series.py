"""Packing of monthly time series into array columns, and gap filling.

A packed series is one row: its keys, an ascending ``months`` array, and an aligned array for each
measure. It is built from monthly aggregates, so its length is bounded by the number of months
regardless of the fact row count. This lets a series be shuffled, joined and replicated as one
small record.

Arrays are unpacked with outer generators. For non-outer generators, Spark infers a filter on the
array size and would evaluate the whole array a second time for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platecount.execution import distribute


def pack_series(
    monthly_df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Pack aggregates into series. Expects one row per key and month, and few keys per market."""
    points = F.sort_array(F.collect_list(F.struct("reg_month", *measures)))
    packed_df = (
        distribute(monthly_df, "country").groupBy(*keys).agg(points.alias("points"))
    )
    return packed_df.select(
        *keys,
        F.col("points.reg_month").alias("months"),
        *(f"points.{name}" for name in measures),
    )


def unpack_series(series: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Explode packed series into one row per key and month, reversing :func:`pack_series`."""
    months = F.posexplode_outer("months").alias("position", "reg_month")
    exploded_df = series.select("*", months).filter(F.isnotnull("position"))
    values = (F.get(name, "position").alias(name) for name in measures)
    return exploded_df.select(*get_key_columns(series, measures), "reg_month", *values)


def get_key_columns(series: DataFrame, measures: Sequence[str]) -> list[str]:
    """Return the names of the columns that hold one value per packed series."""
    return [name for name in series.columns if name not in ("months", *measures)]


def drop_last_periods(
    series: DataFrame, measures: Sequence[str], n: Column
) -> DataFrame:
    """Drop the last ``n`` observations from each packed series."""
    new_length = F.greatest(F.size("months") - n, F.lit(0))
    return series.withColumns(
        {name: F.slice(name, 1, new_length) for name in ("months", *measures)}
    )


def sum_aligned_arrays(arrays: Column | str) -> Column:
    """Sum an array of measure arrays aligned with ``months`` element-wise, propagating nulls."""
    # The cast makes the elements nullable. Otherwise Spark would treat null sums as zeros.
    zeros = F.array_repeat(F.lit(0.0), F.size("months")).cast("array<double>")
    return F.aggregate(
        arrays, zeros, lambda acc, values: F.zip_with(acc, values, lambda a, b: a + b)
    )


def collect_monthly_points(measure: str) -> Column:
    """Aggregate a series into ``(reg_month, value)`` structs for :func:`align_to_months`."""
    return F.collect_list(F.struct("reg_month", F.col(measure).alias("value")))


def align_to_months(points: Column, missing: float | None = 0.0) -> Column:
    """Align :func:`collect_monthly_points` values with ``months``, filling gaps with ``missing``."""

    def build_fill_point(month: Column) -> Column:
        return F.struct(
            month.alias("reg_month"), F.lit(missing).cast("double").alias("value")
        )

    missing_months = F.array_except("months", points["reg_month"])
    return F.sort_array(
        F.concat(points, F.transform(missing_months, build_fill_point))
    )["value"]


def build_fuel_grids(monthly_df: DataFrame, missing: float | None = 0.0) -> DataFrame:
    """Pack sums by market, month and fuel into one grid per market, of its reported months and fuels.

    Each element of ``fuels`` has a ``fuel`` and its ``registrations``, aligned with ``months``.
    """

    def align_fuel_series(series: Column) -> Column:
        values = align_to_months(series["points"], missing)
        return F.struct(series["fuel"].alias("fuel"), values.alias("registrations"))

    months_per_fuel = F.transform("fuels", lambda series: series["points"]["reg_month"])
    return (
        distribute(monthly_df, "country")
        .groupBy("country", "fuel")
        .agg(collect_monthly_points("registrations").alias("points"))
        .groupBy("country")
        .agg(F.sort_array(F.collect_list(F.struct("fuel", "points"))).alias("fuels"))
        .withColumn(
            "months", F.sort_array(F.array_distinct(F.flatten(months_per_fuel)))
        )
        .select(
            "country", "months", F.transform("fuels", align_fuel_series).alias("fuels")
        )
    )


def explode_fuel_grids(grids: DataFrame) -> DataFrame:
    """Explode :func:`build_fuel_grids` into a packed ``registrations`` series per market and fuel."""
    series = grids.select("*", F.inline_outer("fuels")).drop("fuels")
    return series.filter(F.isnotnull("registrations"))
