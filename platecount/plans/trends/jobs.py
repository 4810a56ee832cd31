"""Entry points for growth tables over the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platecount.plans.trends import growth
from platecount.sources.tables import scan_registrations


def yoy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every month with the same month of the prior year, by market and fuel.

    Extends ``latest_month_yoy`` to the full history. A fuel must have rows in both months.
    """
    return growth.yoy_history(scan_registrations(spark, data_dir))


def trailing_year_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every month, compare each fuel's trailing twelve reported months with the prior twelve.

    Extends ``trailing_year_comparison`` to the full history. A fuel must have rows in both periods.
    """
    return growth.trailing_year_history(scan_registrations(spark, data_dir))


def world_like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute worldwide growth without distortion from new or late-reporting markets.

    Each month is compared with the prior year using only the markets that reported both months.
    """
    return growth.like_for_like_growth(scan_registrations(spark, data_dir))


def fuel_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum registrations by year, market and fuel, with all-fuel and worldwide subtotals.

    Subtotal rows have fuel 'all' or country 'world'. ``n_months`` identifies incomplete years.
    """
    return growth.year_rollup(scan_registrations(spark, data_dir))
