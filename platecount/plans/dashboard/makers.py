"""Manufacturer market shares and leading battery-electric makes per market."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platecount.defaults import BEV, MAKER_SHARE_START, TOP_MAKES, WINDOW
from platecount.execution import (
    distribute,
    estimate_num_partitions,
    materialize_for_size_stats,
)
from platecount.functions.labels import fuel_class, is_fuel
from platecount.functions.numbers import percent
from platecount.operators.aggregates import (
    group_total,
    sum_sales_by_make,
    sum_registrations_by,
)
from platecount.operators.joins import explode_by_maker, semi_join
from platecount.operators.periods import filter_from_month
from platecount.operators.ranking import monthly_rank, rank_by_sales, top_makes
from platecount.operators.series import (
    align_to_months,
    collect_monthly_points,
    pack_series,
)
from platecount.operators.smoothing import rolling_mean
from platecount.schemas import FACTS

# Chart line widths for all-time leaders and for makes that only appear in a monthly ranking.
ALL_TIME_WIDTH = "thick"
MONTHLY_WIDTH = "thin"


def aggregate_maker_months(
    facts: DataFrame, aliases: DataFrame, start: date = MAKER_SHARE_START
) -> DataFrame:
    """Sum registrations by market, fuel, month and maker. A null maker marks the market total."""
    maker_facts = explode_by_maker(filter_from_month(facts, start), aliases)
    return sum_registrations_by(
        maker_facts, "country", fuel_class(), "reg_month", "maker"
    )


def maker_series(monthly_totals: DataFrame) -> DataFrame:
    """Pack maker sales (``partial``) and the market ``total`` for months the maker has rows in."""
    market_total = F.when(F.isnull("maker"), F.col("partial"))
    makers = (
        distribute(monthly_totals, "country")
        .withColumnRenamed("registrations", "partial")
        .withColumn(
            "total", group_total(market_total, ["country", "fuel", "reg_month"])
        )
        .filter(F.col("maker").isNotNull())
    )
    return pack_series(makers, ["country", "fuel", "maker"], ["partial", "total"])


def smooth_maker_share(series: DataFrame, window: int | Column) -> DataFrame:
    """Compute ``market_share`` from :func:`maker_series`, smoothing both sums before dividing."""
    smoothed = rolling_mean(series, ["partial", "total"], window)
    return smoothed.withColumn("market_share", percent("partial", "total"))


def maker_market_share(
    facts: DataFrame, aliases: DataFrame, fuel: str = BEV, window: int = WINDOW
) -> DataFrame:
    """Return each manufacturer's smoothed share of one fuel for the dashboard."""
    series = maker_series(aggregate_maker_months(facts.filter(is_fuel(fuel)), aliases))
    shares = smooth_maker_share(series, window)
    return shares.select("country", "maker", "reg_month", "market_share")


def all_time_leaders(facts: DataFrame, k: int = TOP_MAKES) -> DataFrame:
    """Return the battery-electric fact rows for each market's all-time top ``k`` makes.

    Vehicles of unknown make are ranked like any other make but excluded from the output.
    """
    return _select_leader_rows(
        top_makes(sum_sales_by_make(facts), ["country"], k=k), facts, ALL_TIME_WIDTH
    )


def ever_monthly_leaders(
    facts: DataFrame, k: int = TOP_MAKES, summary: DataFrame | None = None
) -> DataFrame:
    """Return the battery-electric fact rows for makes that ranked in the top ``k`` in any month.

    If a make ``summary`` is given, it is used for the ranking, which saves a scan of the facts.
    """
    sales = sum_sales_by_make(facts, "reg_month") if summary is None else summary
    return _select_leader_rows(monthly_rank(sales, k), facts, MONTHLY_WIDTH)


def _select_leader_rows(leaders: DataFrame, facts: DataFrame, width: str) -> DataFrame:
    makes = materialize_for_size_stats(leaders.select("country", "make").distinct())
    rows = semi_join(facts.filter(is_fuel()), makes)
    return rows.select(*FACTS, F.lit(width).alias("width"))


def pack_leader_sales(
    facts: DataFrame, k: int = TOP_MAKES, dealt: bool = False
) -> DataFrame:
    """Pack all-time and monthly leaders' sales, with their ``width``, over all reported months.

    The partition count for ranking and packing scales with the input size so that sorts fit in
    memory. Set ``dealt`` to skip this repartitioning if the facts are already partitioned by market
    into suitably sized partitions.
    """
    num_partitions = (
        None if dealt else estimate_num_partitions(facts.sparkSession, facts.count())
    )

    def repartition_if_needed(df: DataFrame, key: str) -> DataFrame:
        return df if dealt else df.repartition(num_partitions, "country", key)

    sales = sum_sales_by_make(repartition_if_needed(facts, "reg_month"), "reg_month")
    rank_in_month = rank_by_sales(["country", "reg_month", F.isnull("make")])
    makes = (
        repartition_if_needed(sales.withColumn("leads", rank_in_month <= k), "make")
        .groupBy("country", "make")
        .agg(
            collect_monthly_points("bev_sales").alias("points"),
            F.sum("bev_sales").alias("bev_sales"),
            F.when(F.bool_or("leads"), F.col("make")).alias("monthly_leader"),
        )
    )
    # Each monthly leader forms its own group, so the top-k limit only filters the other makes.
    # The limit applies before the shuffle, leaving few series however many makes a market has.
    candidates = top_makes(makes, ["country", "monthly_leader"], k=k)
    width = F.when(rank_by_sales(["country"]) <= k, ALL_TIME_WIDTH).when(
        F.isnotnull("monthly_leader"), MONTHLY_WIDTH
    )
    reported_months = pack_series(
        facts.select("country", "reg_month").distinct(), ["country"], []
    )
    return (
        distribute(candidates, "country")
        .select("country", "make", width.alias("width"), "points")
        .dropna(subset=["make", "width"])
        .join(reported_months, "country")
        .withColumn("registrations", align_to_months(F.col("points")))
        .drop("points")
    )


def leader_series(
    facts: DataFrame, k: int = TOP_MAKES, window: int = WINDOW, dealt: bool = False
) -> DataFrame:
    """Return the leading makes' smoothed battery-electric sales for the dashboard."""
    smoothed = rolling_mean(
        pack_leader_sales(facts, k, dealt), ["registrations"], window
    )
    return smoothed.select("country", "make", "reg_month", "width", "registrations")
