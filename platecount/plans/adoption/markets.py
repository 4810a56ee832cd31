"""Cross-market comparisons of battery-electric share."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platecount.defaults import SERIES_START
from platecount.execution import materialize
from platecount.functions.months import month_bit
from platecount.functions.numbers import coalesce_zero, percent
from platecount.operators.aggregates import adoption_aggregates
from platecount.operators.clustering import assign_kmeans_clusters
from platecount.operators.periods import filter_from_month
from platecount.operators.ranking import rank_by_share

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# The relative rank error of the approximate quantiles is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000


def yearly_shares(facts: DataFrame) -> DataFrame:
    """Compute ``bev_share`` and ``n_months`` for each market and year with a positive total."""
    n_months = F.bit_count(F.bit_or(month_bit("reg_month"))).alias("n_months")
    by_market_year = facts.groupBy("country", F.year("reg_month").alias("reg_year"))
    return _with_bev_share(by_market_year.agg(*adoption_aggregates(), n_months))


def rank_markets_by_adoption(facts: DataFrame) -> DataFrame:
    """Rank each year's fully reported markets by share, with the year-over-year rank change."""
    full_years_df = yearly_shares(filter_from_month(facts, SERIES_START)).filter(
        F.col("n_months") == 12
    )
    shares_df = materialize(full_years_df.select("reg_year", "country", "bev_share"))
    prev_year_window = (
        Window.partitionBy("country").orderBy("reg_year").rangeBetween(-1, -1)
    )
    rank_change = F.max("place").over(prev_year_window) - F.col("place")
    return rank_by_share(shares_df, "reg_year", "bev_share").select(
        "reg_year", "country", "bev_share", "place", rank_change.alias("places_gained")
    )


def share_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentile of share across markets for each month."""
    monthly_df = (
        filter_from_month(facts, SERIES_START)
        .groupBy("country", "reg_month")
        .agg(*adoption_aggregates())
    )
    percentiles = F.percentile_approx(
        "bev_share", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        _with_bev_share(monthly_df)
        .groupBy("reg_month")
        .agg(
            F.count("*").alias("n_countries"),
            *(
                percentiles[position].alias(name)
                for position, name in enumerate(QUANTILES)
            ),
        )
    )


def cluster_peer_groups(
    facts: DataFrame, years: Sequence[int], n_groups: int
) -> DataFrame:
    """Cluster the markets with sales in all ``years`` by their yearly shares.

    ``peer_group`` 1 has the lowest mean share in the last year.
    """
    share_cols = {str(year): f"share_{year}" for year in years}
    features_df = (
        yearly_shares(filter_from_month(facts, date(min(years), 1, 1)))
        .groupBy("country")
        .pivot("reg_year", list(years))
        .max("bev_share")
        .withColumnsRenamed(share_cols)
        .dropna()
    )
    clustered_df = assign_kmeans_clusters(
        materialize(features_df), "country", list(share_cols.values()), n_groups
    )
    return clustered_df.withColumnRenamed("cluster", "peer_group")


def _with_bev_share(totals_df: DataFrame) -> DataFrame:
    return totals_df.filter(F.col("total") > 0).withColumn(
        "bev_share", percent(coalesce_zero("bev"), "total")
    )
