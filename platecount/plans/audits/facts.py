"""Completeness and plausibility checks on the fact table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platecount.execution import estimate_num_partitions
from platecount.functions.labels import country_label
from platecount.functions.months import (
    latest_expected_month,
    is_fresh,
    month_bit,
    month_index,
    shift_month,
)
from platecount.functions.numbers import pct_change, sum_or_zero
from platecount.operators.aggregates import sum_by_market_month
from platecount.operators.periods import last_update

# Rows normally arrive one month after their registration month; this lag or more counts as late.
LATE_THRESHOLD_MONTHS = 2


def market_freshness(
    facts: DataFrame, coverage: DataFrame, run_date: date
) -> DataFrame:
    """Compare each known market's latest month with the month before ``run_date``."""
    has_makes = F.col("has_makes")
    as_of = F.lit(run_date)
    return coverage.join(last_update(facts), "country", "full").select(
        "country",
        country_label(F.col("country")).alias("country_label"),
        F.when(has_makes, "makes")
        .when(~has_makes, "fuels")
        .otherwise("none")
        .alias("coverage"),
        "latest_month",
        (month_index(latest_expected_month(as_of)) - month_index("latest_month")).alias(
            "months_behind"
        ),
        is_fresh(F.col("latest_month"), as_of).alias("is_fresh"),
    )


def find_missing_months(facts: DataFrame, run_date: date) -> DataFrame:
    """Find ranges of missing months, from a market's first month to the one before ``run_date``."""
    month = F.col("reg_month")
    next_month = F.col("next_month")
    last_expected = latest_expected_month(F.lit(run_date))
    return (
        facts.select("country", "reg_month")
        .distinct()
        .withColumn(
            "next_month",
            F.lead(month).over(Window.partitionBy("country").orderBy(month)),
        )
        .withColumn("gap_start", shift_month(month, 1))
        .withColumn("gap_end", F.least(shift_month(next_month, -1), last_expected))
        .withColumn("n_months", month_index("gap_end") - month_index("gap_start") + 1)
        .withColumn("is_trailing", next_month.isNull())
        .filter(F.col("n_months") > 0)
        .drop("reg_month", "next_month")
    )


def quality_profile(facts: DataFrame) -> DataFrame:
    """Count incomplete, zero, negative, late and duplicate rows per market and year."""
    registrations = F.col("registrations")
    checks = {
        "null_makes": F.isnull("make"),
        "null_fuels": F.isnull("fuel_type"),
        "null_counts": registrations.isNull(),
        "zero_counts": registrations == 0,
        "negative_counts": registrations < 0,
        "late_rows": month_index("loaded_at") - month_index("reg_month")
        >= LATE_THRESHOLD_MONTHS,
    }

    def count_matching(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    # Repartition first: nearly all rows are distinct, so map-side aggregation would only spill.
    # Partitioning by month keeps similar rows together, so the shuffle data compresses well.
    return (
        facts.repartition(
            estimate_num_partitions(facts.sparkSession, facts.count()),
            "country",
            "reg_month",
        )
        .groupBy(*facts.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy("country", F.year("reg_month").alias("reg_year"))
        .agg(
            F.sum("copies").alias("n_rows"),
            F.bit_count(F.bit_or(month_bit("reg_month")))
            .cast("bigint")
            .alias("n_months"),
            *(
                count_matching(condition).alias(name)
                for name, condition in checks.items()
            ),
            F.sum(F.col("copies") - 1).alias("repeated_rows"),
        )
    )


def late_row_impact(facts: DataFrame) -> DataFrame:
    """Return each month's total after the first load and after all loads, with percent change."""
    return (
        facts.groupBy("country", "reg_month", "loaded_at")
        .agg(sum_or_zero("registrations").alias("loaded"))
        .groupBy("country", "reg_month")
        .agg(
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.count("*").alias("n_loads"),
            F.min_by("loaded", "loaded_at").alias("first_total"),
            F.sum("loaded").alias("final_total"),
        )
        .withColumn("revision_pct", pct_change("final_total", "first_total"))
    )


def detect_volume_anomalies(
    facts: DataFrame, months: int = 12, factor: float = 2.0
) -> DataFrame:
    """Flag totals that deviate from the preceding ``months``' median by at least ``factor``."""
    trailing_window = (
        Window.partitionBy("country").orderBy("reg_month").rowsBetween(-months, -1)
    )
    total = F.col("total")
    baseline = F.col("baseline")
    middle_pair_sum = F.get("recent", (months - 1) // 2) + F.get("recent", months // 2)
    direction = F.when(total >= baseline * factor, "high").when(
        total * factor <= baseline, "low"
    )
    return (
        sum_by_market_month(facts)
        .withColumn("recent", F.sort_array(F.collect_list(total).over(trailing_window)))
        .withColumn("baseline", F.when(F.size("recent") == months, middle_pair_sum / 2))
        .select("country", "reg_month", total, baseline, direction.alias("direction"))
        .filter((baseline > 0) & F.isnotnull("direction"))
    )
