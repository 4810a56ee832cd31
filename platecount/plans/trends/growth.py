"""Year-over-year comparisons for every month, and yearly rollups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platecount.defaults import WORLD
from platecount.execution import estimate_num_partitions
from platecount.functions.labels import fuel_class
from platecount.functions.months import month_bit, month_index
from platecount.functions.numbers import coalesce_zero, pct_change, percent, sum_or_zero
from platecount.operators.aggregates import (
    adoption_aggregates,
    sum_by_fuel_month,
    group_total,
    share_of_total,
)
from platecount.operators.series import (
    build_fuel_grids,
    explode_fuel_grids,
    unpack_series,
)

# Actual fuel names are uppercase, so this subtotal label cannot collide with one.
ALL_FUELS = "all"


def yoy_history(facts: DataFrame) -> DataFrame:
    """Compare each fuel's monthly total with the same month of the prior year."""
    num_partitions = estimate_num_partitions(facts.sparkSession, facts.count())
    monthly = sum_by_fuel_month(facts).repartition(num_partitions, "country")
    totals = monthly.withColumnRenamed("registrations", "total")
    return _compute_growth(
        totals.withColumn(
            "previous_total", _prior_year_value("total", "country", "fuel")
        )
    )


def trailing_year_history(facts: DataFrame, months: int = 12) -> DataFrame:
    """Compare each fuel's rolling total over ``months`` reported months with the prior period."""
    series_window = Window.partitionBy("country", "fuel").orderBy("reg_month")
    return _compute_growth(
        explode_fuel_grids(build_fuel_grids(sum_by_fuel_month(facts), missing=None))
        .transform(unpack_series, ["registrations"])
        .withColumn(
            "total",
            F.sum("registrations").over(series_window.rowsBetween(1 - months, 0)),
        )
        .withColumn("previous_total", F.lag("total", months).over(series_window))
    )


def _compute_growth(period_totals: DataFrame) -> DataFrame:
    """Compute growth and share for non-null fuels with both totals. A null total means no rows."""
    return period_totals.select(
        "country",
        "reg_month",
        "fuel",
        "total",
        "previous_total",
        coalesce_zero(pct_change("total", "previous_total")).alias("perc_change"),
        coalesce_zero(share_of_total("total", ["country", "reg_month"])).alias("share"),
    ).dropna(subset=["fuel", "total", "previous_total"])


def like_for_like_growth(facts: DataFrame) -> DataFrame:
    """Compute worldwide growth per month, using only markets that also reported a year earlier."""
    sum_cols = ["total", "previous_total", "bev", "previous_bev"]
    return (
        facts.groupBy("country", "reg_month")
        .agg(*adoption_aggregates())
        .fillna(0.0, ["total", "bev"])
        .withColumn("previous_total", _prior_year_value("total", "country"))
        .withColumn("previous_bev", _prior_year_value("bev", "country"))
        .filter(F.col("previous_total").isNotNull())
        .groupBy("reg_month")
        .agg(
            F.count("*").alias("n_countries"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .withColumn("total_growth", pct_change("total", "previous_total"))
        .withColumn("bev_growth", pct_change("bev", "previous_bev"))
    )


def year_rollup(facts: DataFrame) -> DataFrame:
    """Compute yearly totals and shares by market and fuel, with subtotals across each dimension.

    The four grouping sets run on pre-aggregated yearly totals to avoid replicating fact rows.
    """
    year = "reg_year"
    country = "country"
    fuel = "fuel"
    grouping_sets = [[year, country, fuel], [year, country], [year, fuel], [year]]
    subtotals = (
        facts.groupBy(F.year("reg_month").alias(year), country, fuel_class())
        .agg(
            sum_or_zero("registrations").alias("sum"),
            F.bit_or(month_bit("reg_month")).alias("months"),
        )
        .groupingSets(grouping_sets, year, country, fuel)
        .agg(
            F.sum("sum").alias("registrations"),
            F.bit_count(F.bit_or("months")).cast("bigint").alias("n_months"),
            (F.grouping(fuel) == 1).alias("all_fuels"),
        )
    )
    all_fuels_total = group_total(
        F.when(F.col("all_fuels"), F.col("registrations")), [year, country]
    )
    return subtotals.select(
        year,
        F.coalesce(country, F.lit(WORLD)).alias(country),
        F.when(F.col("all_fuels"), ALL_FUELS).otherwise(F.col(fuel)).alias(fuel),
        "registrations",
        "n_months",
        percent("registrations", all_fuels_total).alias("share"),
    )


def _prior_year_value(value_col: str, *partition_cols: str) -> Column:
    """Return the value exactly twelve calendar months earlier, or null if that month is missing."""
    month_window = Window.partitionBy(*partition_cols).orderBy(month_index("reg_month"))
    return F.max(value_col).over(month_window.rangeBetween(-12, -12))
