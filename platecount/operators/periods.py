"""Reporting period filters. Markets report on different schedules, so "latest" is per market."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from platecount.functions.months import is_released
from platecount.operators.aggregates import sum_registrations_by

# Maximum number of tasks that the fact rows of one market's latest month are spread across.
_NUM_SALTS = 16


def filter_from_month(df: DataFrame, start_month: date) -> DataFrame:
    """Keep rows in or after ``start_month``."""
    return df.filter(F.col("reg_month") >= F.lit(start_month))


def filter_released_periods(df: DataFrame, as_of: Column) -> DataFrame:
    """Keep rows whose month had ended by ``as_of``. Figures published earlier are provisional."""
    return df.filter(is_released(F.col("reg_month"), as_of))


def filter_arrived_by(
    df: DataFrame, time_col: str, cutoff_date: date | None
) -> DataFrame:
    """Keep rows whose ``time_col`` is on or before ``cutoff_date``, or all rows if it is None."""
    return (
        df
        if cutoff_date is None
        else df.filter(F.to_date(time_col) <= F.lit(cutoff_date))
    )


def last_update(df: DataFrame) -> DataFrame:
    """Return the ``latest_month`` of each market."""
    return df.groupBy("country").agg(F.max("reg_month").alias("latest_month"))


def get_latest_snapshot(facts: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum ``registrations`` by ``keys`` for each market's latest month, in a single scan.

    Each task shuffles only the rows of the latest month it has seen for each market.
    """
    candidates_df = filter_latest_month(
        facts, F.pmod(F.xxhash64("make"), F.lit(_NUM_SALTS))
    )
    return filter_latest_month(
        sum_registrations_by(candidates_df, "country", "reg_month", *keys)
    )


def filter_latest_month(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
    """Keep the rows of the latest month per market and any additional ``partition_cols``.

    Spark drops earlier months within each task, before the shuffle.
    """
    ranked_df = df.withColumn(
        "recency", F.rank().over(_latest_first_window(*partition_cols))
    )
    return ranked_df.filter(F.col("recency") == 1).drop("recency")


def period_offset() -> Column:
    """Count the later months a market has reported (0 for its latest). Use on monthly aggregates."""
    return F.dense_rank().over(_latest_first_window()) - 1


def filter_recent_periods(monthly_df: DataFrame, n: int) -> DataFrame:
    """Keep the aggregates of each market's ``n`` latest reported months and add ``periods_back``."""
    return monthly_df.withColumn("periods_back", period_offset()).filter(
        F.col("periods_back") < n
    )


def _latest_first_window(*partition_cols: Column | str) -> WindowSpec:
    return Window.partitionBy("country", *partition_cols).orderBy(F.desc("reg_month"))
