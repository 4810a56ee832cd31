"""Transformations for the five web reports, computed for all input markets at once.

The reports only sum registrations, so raw and pre-aggregated facts give the same result as long as
the grouping columns are retained. The top makers report reads from the make summary instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platecount.defaults import SERIES_START, TOP_MAKES
from platecount.functions.labels import fuel_class
from platecount.functions.months import shift_month
from platecount.functions.numbers import coalesce_zero, pct_change, percent
from platecount.operators.aggregates import (
    sum_by_fuel_month,
    share_of_total,
    sum_registrations_by,
)
from platecount.operators.periods import (
    filter_latest_month,
    get_latest_snapshot,
    filter_recent_periods,
    filter_from_month,
)
from platecount.operators.ranking import top_makes
from platecount.operators.series import (
    build_fuel_grids,
    explode_fuel_grids,
    unpack_series,
)


def fuel_history_grids(facts: DataFrame, start: date = SERIES_START) -> DataFrame:
    """Build each market's month-by-fuel grid from rows with a non-null fuel type and count."""
    valid_facts = filter_from_month(facts, start).filter(
        F.isnotnull("fuel_type") & F.isnotnull("registrations")
    )
    return build_fuel_grids(sum_by_fuel_month(valid_facts))


def fuel_history_rows(grids: DataFrame) -> DataFrame:
    """Explode grids to zero-filled rows per market, fuel and reported month, with ``last_update``."""
    series = explode_fuel_grids(grids.withColumn("last_update", F.array_max("months")))
    monthly = unpack_series(series, ["registrations"])
    return monthly.select(
        "country", "reg_month", "fuel", "registrations", "last_update"
    )


def trailing_year_comparison(facts: DataFrame, months: int = 12) -> DataFrame:
    """Compare each market's latest ``months`` reported months with the prior period, by fuel."""
    recent = filter_recent_periods(
        sum_registrations_by(facts, "country", "reg_month", fuel_class()), 2 * months
    )
    return _compare_periods(recent, F.col("periods_back") < months, ["country"])


def latest_month_yoy(facts: DataFrame) -> DataFrame:
    """Compare each market's latest month with the same month of the prior year, by fuel."""
    month = F.col("reg_month")
    latest_month = F.col("latest_month")
    yoy_months = (
        sum_registrations_by(facts, "country", "reg_month", fuel_class())
        .withColumn("latest_month", F.max(month).over(Window.partitionBy("country")))
        .filter(month.isin(latest_month, shift_month(latest_month, -12)))
    )
    comparison = _compare_periods(
        yoy_months, month == latest_month, ["country", "latest_month"]
    )
    return comparison.withColumnRenamed("latest_month", "reg_month")


def _compare_periods(
    monthly: DataFrame, is_current: Column, keys: Sequence[str]
) -> DataFrame:
    """Compute total, growth and share for non-null fuels in both periods, ranked by total.

    Shares are computed before other fuels are filtered out, so they can sum to less than 100.
    Undefined metrics, such as growth from a zero baseline, default to 0.
    """
    registrations = F.col("registrations")
    fuel_totals = monthly.groupBy(*keys, "fuel").agg(
        F.sum(F.when(is_current, registrations)).alias("current"),
        F.sum(F.when(~is_current, registrations)).alias("previous"),
        (F.bool_or(is_current) & F.bool_or(~is_current)).alias("in_both"),
    )
    rank_window = Window.partitionBy("country").orderBy(F.desc("total"), "fuel")
    return (
        fuel_totals.withColumn("share", share_of_total("current", ["country"]))
        .filter(F.col("in_both") & F.col("fuel").isNotNull())
        .select(
            *keys,
            "fuel",
            coalesce_zero("current").alias("total"),
            coalesce_zero(pct_change("current", "previous")).alias("perc_change"),
            coalesce_zero("share").alias("share"),
        )
        .withColumn("sort_order", F.row_number().over(rank_window))
    )


def latest_top_makers(summary: DataFrame) -> DataFrame:
    """Return each make's BEV sales and share for each market's latest month in the make summary."""
    return filter_latest_month(summary).fillna(0.0, "bev_percentage")


def top_make_fuel_mix(facts: DataFrame, k: int = TOP_MAKES) -> DataFrame:
    """Compute each fuel's percentage of a make's sales for the latest month's top ``k`` makes.

    The null make is ranked like any other and can take a slot, but is excluded from the output.
    """
    make_totals = (
        get_latest_snapshot(facts, "make", fuel_class())
        .fillna(0.0, "registrations")
        .groupBy("country", "make")
        .agg(
            F.sum("registrations").alias("total"),
            F.collect_list(F.struct("fuel", "registrations")).alias("fuels"),
        )
    )
    return (
        top_makes(make_totals, ["country"], by="total", k=k)
        .filter(F.col("make").isNotNull())
        .select("country", "make", "total", F.inline("fuels"))
        .select(
            "country",
            "make",
            "fuel",
            coalesce_zero(percent("registrations", "total", digits=1)).alias(
                "market_share"
            ),
        )
    )
