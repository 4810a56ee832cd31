"""Rankings and statistics for makes and manufacturers across all markets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platecount.functions.labels import fuel_class, is_fuel
from platecount.functions.numbers import percent, sum_or_zero
from platecount.operators.aggregates import adoption_aggregates, group_total
from platecount.operators.joins import explode_by_maker

# 2**14 registers give a standard error of 0.8 percent in sketches of at most 16 KB.
_HLL_PRECISION = 14


def world_maker_league(facts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Rank the manufacturers in ``aliases`` by yearly battery-electric sales across all spellings.

    ``bev_mix`` is the battery-electric share of the maker's own sales, and ``world_bev_share`` is
    its share of all battery-electric sales with a known make.
    """
    known_make_facts = facts.filter(F.col("make").isNotNull()).withColumn(
        "reg_year", F.year("reg_month")
    )
    maker_totals = (
        explode_by_maker(known_make_facts, aliases)
        .groupBy("reg_year", "maker", "country")
        .agg(*adoption_aggregates())
        .groupBy("reg_year", "maker")
        .agg(
            sum_or_zero("bev").alias("bev"),
            sum_or_zero("total").alias("total"),
            F.count("*").alias("n_countries"),
        )
    )
    # With one row per year and listed maker, window partitions stay small for any number of markets.
    world_bev = group_total(F.when(F.isnull("maker"), F.col("bev")), ["reg_year"])
    rank_window = Window.partitionBy("reg_year").orderBy(F.desc("bev"), "maker")
    return (
        maker_totals.withColumn("world_bev", world_bev)
        .filter(F.col("maker").isNotNull())
        .select(
            "reg_year",
            "maker",
            F.row_number().over(rank_window).alias("place"),
            "bev",
            "total",
            "n_countries",
            percent("bev", "total").alias("bev_mix"),
            percent("bev", "world_bev").alias("world_bev_share"),
        )
    )


def estimate_active_makes(facts: DataFrame) -> DataFrame:
    """Estimate the number of distinct makes and market-make pairs that sell each fuel, per year.

    The row with a null year covers all years. It merges the yearly HyperLogLog sketches, so the
    facts are scanned once and only sketches are shuffled.
    """
    yearly_sketches = (
        _sales_of_known_makes(facts.filter(F.col("fuel_type").isNotNull()))
        .groupBy(fuel_class(), "reg_year")
        .agg(
            F.hll_sketch_agg(F.xxhash64("make"), _HLL_PRECISION).alias("makes"),
            F.hll_sketch_agg(F.xxhash64("country", "make"), _HLL_PRECISION).alias(
                "pairs"
            ),
        )
    )
    return yearly_sketches.groupingSets(
        [["fuel", "reg_year"], ["fuel"]], "fuel", "reg_year"
    ).agg(
        F.hll_sketch_estimate(F.hll_union_agg("makes")).alias("n_makes"),
        F.hll_sketch_estimate(F.hll_union_agg("pairs")).alias("n_market_makes"),
    )


def find_bev_heavy_hitters(facts: DataFrame, min_percent: float = 1.0) -> DataFrame:
    """Return the make spellings with at least ``min_percent`` of a year's battery-electric sales.

    Spellings have low cardinality relative to the row count, so partial aggregation reduces the
    data as much as a sketch would while keeping the results exact.
    """
    make_sales = (
        _sales_of_known_makes(facts.filter(is_fuel()))
        .filter(F.col("reg_year").isNotNull())
        .groupBy("reg_year", "make")
        .agg(F.sum("registrations").alias("est_sales"))
    )
    yearly_totals = make_sales.groupBy("reg_year").agg(
        F.sum("est_sales").alias("year_total")
    )
    return make_sales.join(yearly_totals, "reg_year").filter(
        percent("est_sales", "year_total") >= min_percent
    )


def _sales_of_known_makes(facts: DataFrame) -> DataFrame:
    positive_sales = facts.filter(
        F.col("make").isNotNull() & (F.col("registrations") > 0)
    )
    return positive_sales.withColumn("reg_year", F.year("reg_month"))
