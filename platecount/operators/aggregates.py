"""Aggregations that reduce the fact table before any further processing.

Each uses map-side partial aggregation. However many rows a market has, the input to any downstream
window is bounded by its number of periods times its number of fuels or makes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platecount.defaults import BEV
from platecount.functions.labels import fuel_class, is_fuel
from platecount.functions.numbers import percent, sum_or_zero


def sum_registrations_by(facts: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum ``registrations`` per key. The sum is null if all of a key's values are null."""
    return facts.groupBy(*keys).agg(F.sum("registrations").alias("registrations"))


def sum_by_fuel_month(facts: DataFrame) -> DataFrame:
    """Sum ``registrations`` per market, month and ``fuel``, treating nulls as 0."""
    return sum_registrations_by(facts, "country", "reg_month", fuel_class()).fillna(
        0.0, "registrations"
    )


def sum_by_market_month(facts: DataFrame) -> DataFrame:
    """Compute the ``total`` registrations per market and month, treating nulls as 0."""
    return facts.groupBy("country", "reg_month").agg(
        sum_or_zero("registrations").alias("total")
    )


def sum_sales_by_make(facts: DataFrame, *keys: str, fuel: str = BEV) -> DataFrame:
    """Compute ``bev_sales`` per market, additional ``keys`` and make, including null makes."""
    grouped = facts.filter(is_fuel(fuel)).groupBy("country", *keys, "make")
    return grouped.agg(sum_or_zero("registrations").alias("bev_sales"))


def adoption_aggregates(fuel: str = BEV) -> list[Column]:
    """Return aggregate expressions that compute ``bev``, ``total`` and ``has_bev`` in one pass.

    ``has_bev`` distinguishes a group with no rows for the fuel from one whose values are null or
    sum to 0.
    """
    return [
        F.sum(F.when(is_fuel(fuel), F.col("registrations"))).alias("bev"),
        F.sum("registrations").alias("total"),
        F.bool_or(is_fuel(fuel)).alias("has_bev"),
    ]


def group_total(value: Column | str, partition_cols: Sequence[str]) -> Column:
    """Return the window sum of ``value`` over ``partition_cols``, for use on aggregated rows."""
    return F.sum(value).over(Window.partitionBy(*partition_cols))


def share_of_total(value: str, partition_cols: Sequence[str]) -> Column:
    """Return ``value`` as a percentage of its group's total, or null if the total is 0."""
    return percent(value, group_total(value, partition_cols))


def max_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the lexicographic maximum of ``order_cols`` per key, with nulls ordered lowest."""
    max_df = df.groupBy(*keys).agg(F.max(F.struct(*order_cols)).alias("greatest"))
    return max_df.select(*keys, "greatest.*")


def get_latest_totals(totals: DataFrame, label_col: str) -> DataFrame:
    """Return the last loaded total per market, month and label, taking the largest on ties."""
    return max_per_key(
        totals, ["country", "reg_month", label_col], ["loaded_at", "registrations"]
    )
