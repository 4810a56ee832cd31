"""Market coverage checks for the web reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platecount.errors import MarketNotCovered


def get_covered_countries(
    coverage: DataFrame, need_makes: bool = False, country: str | None = None
) -> DataFrame:
    """Return all covered markets, or only ``country`` if given, raising if it is not covered."""
    covered_df = (coverage.filter("has_makes") if need_makes else coverage).select(
        "country"
    )
    if country is None:
        return covered_df
    country_df = covered_df.filter(F.col("country") == country)
    if country_df.isEmpty():
        raise MarketNotCovered(
            f"no {'make' if need_makes else 'fuel'} reports for {country!r}"
        )
    return country_df


def rejection_reason(need_makes: bool) -> Column:
    """Return the rejection reason for a market joined to the coverage table, or null if covered."""
    not_listed = F.when(F.col("has_makes").isNull(), "not_listed")
    return (
        not_listed.when(~F.col("has_makes"), "no_makes") if need_makes else not_listed
    )
