"""Build the served fact table that all reports read."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platecount.execution import materialize_for_size_stats
from platecount.functions.labels import fuel_class, is_fuel
from platecount.operators.aggregates import (
    get_latest_totals,
    max_per_key,
    sum_registrations_by,
)
from platecount.operators.joins import union_by_name, semi_join, map_fuel_labels
from platecount.operators.periods import filter_arrived_by
from platecount.plans.loads import histories, workbooks
from platecount.schemas import INPUT_TABLES, MARKET_MONTH, conform_schema
from platecount.sinks.table import PARTITION_COLUMN, repartition_by_bucket
from platecount.sinks.warehouse import Warehouse
from platecount.sources.tables import SERVED_TABLE, read_table

CONDENSED_TABLE = "condensed_registrations"

_SERVED_SCHEMA = {**INPUT_TABLES["monthly_registrations"], "origin": "string"}
_COMPACT_SCHEMA = {
    **MARKET_MONTH,
    "make": "string",
    "fuel": "string",
    "registrations": "double",
    "n_rows": "bigint",
}


def refresh_served_table(
    data_dir: str, warehouse: Warehouse, as_of: date | None = None
) -> DataFrame:
    """Merge the loaded data from both feeds into the facts, then write and return the result.

    If ``as_of`` is given, only data that had arrived by that date is included.
    """
    spark = warehouse.spark
    loads = filter_arrived_by(
        histories.load_log_table(warehouse).read(), "fetched_at", as_of
    )
    fuel_totals = read_table(spark, data_dir, workbooks.FUEL_TOTALS)
    if (totals_table := warehouse.monthly(workbooks.FUEL_TOTALS)).exists():
        fuel_totals = fuel_totals.unionByName(totals_table.read())
    fuel_totals = filter_arrived_by(fuel_totals, "loaded_at", as_of)
    if (releases_table := workbooks.fuel_releases_table(warehouse)).exists():
        fuel_totals = apply_latest_releases(
            fuel_totals, filter_arrived_by(releases_table.read(), "fetched_at", as_of)
        )
    facts = read_table(spark, data_dir, "monthly_registrations")
    wide_rows = histories.read_current_histories(warehouse, loads)
    merged = merge_sources(
        filter_arrived_by(facts, "loaded_at", as_of),
        wide_rows,
        loads,
        fuel_totals,
        read_table(spark, data_dir, "fuel_labels"),
    )
    repartitioned = repartition_by_bucket(
        merged, "country", facts.count() + wide_rows.count(), "reg_month"
    )
    return warehouse.table(SERVED_TABLE).overwrite(
        repartitioned.drop(PARTITION_COLUMN), dealt=True
    )


def apply_latest_releases(fuel_totals: DataFrame, releases: DataFrame) -> DataFrame:
    """Replace the totals loaded up to each month's latest release with that release's figures.

    The totals are deduplicated by value, so they can't show a figure reverting to an earlier value.
    """
    latest_releases = max_per_key(
        releases, list(MARKET_MONTH), ["fetched_at", "release_id"]
    )
    is_newer = F.isnull("fetched_at") | (F.col("loaded_at") > F.col("fetched_at"))
    newer_totals = fuel_totals.join(latest_releases, list(MARKET_MONTH), "left").filter(
        is_newer
    )
    release_figures = semi_join(releases, latest_releases).withColumnRenamed(
        "fetched_at", "loaded_at"
    )
    return union_by_name(newer_totals, release_figures).select(*fuel_totals.columns)


def merge_sources(
    facts: DataFrame,
    wide_rows: DataFrame,
    wide_loads: DataFrame,
    fuel_totals: DataFrame,
    fuel_labels: DataFrame,
) -> DataFrame:
    """Merge both feeds into the facts, tagging each row with its ``origin``.

    Markets in ``wide_loads`` are fully replaced by the ``wide_rows`` of their CSV histories. In
    other markets, a month's latest ``fuel_totals`` replace that month. Make totals are excluded
    because they would double-count the vehicles in the fuel totals.
    """
    wide_markets = wide_loads.select("country")
    join_keys = list(MARKET_MONTH)
    fuel_figures = get_latest_totals(fuel_totals, "fuel_type").join(
        wide_markets, "country", "left_anti"
    )

    # Expand replaced markets to market-month keys so the largest market can't skew a shuffle join.
    wide_months = (
        facts.select(*join_keys).distinct().join(wide_markets.distinct(), "country")
    )
    replaced_months = materialize_for_size_stats(
        wide_months.unionByName(fuel_figures.select(*join_keys).distinct())
    )
    history_rows = wide_rows.withColumnRenamed("fetched_at", "loaded_at")
    rows_by_origin = {
        "kept": facts.join(replaced_months, join_keys, "left_anti"),
        "wide": map_fuel_labels(history_rows, "fuel_type", fuel_labels),
        "workbook": fuel_figures.withColumn("make", F.lit(None)),
    }
    return union_by_name(
        *(
            conform_schema(df.withColumn("origin", F.lit(origin)), _SERVED_SCHEMA)
            for origin, df in rows_by_origin.items()
        )
    )


def condense_facts(facts: DataFrame) -> DataFrame:
    """Pre-aggregate the facts by market, month and fuel, keeping makes only for battery-electric.

    Every report except the fuel mix by make gives the same result on this much smaller dataset.
    """
    bev_make = F.when(is_fuel(), F.col("make")).alias("make")
    return sum_registrations_by(facts, "country", "reg_month", bev_make, "fuel_type")


def compact(facts: DataFrame) -> DataFrame:
    """Aggregate to one row per market, month, make and fuel, repartitioned for writing.

    Groups that sum to zero or null are kept because reports check whether a row exists.
    """
    # Repartition first: few rows share a key, so map-side aggregation would only add memory
    # pressure to the scan tasks.
    repartitioned = repartition_by_bucket(facts, "country", facts.count(), "reg_month")
    aggregated = repartitioned.groupBy(
        PARTITION_COLUMN, "country", "reg_month", "make", fuel_class()
    ).agg(F.sum("registrations").alias("registrations"), F.count("*").alias("n_rows"))
    return conform_schema(aggregated, _COMPACT_SCHEMA)
