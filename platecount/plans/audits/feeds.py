"""Feed audits: delivery health, reconciliation of totals, and data that a load would drop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platecount.execution import materialize, materialize_for_size_stats
from platecount.functions.numbers import sum_or_zero
from platecount.operators import blocks
from platecount.operators.aggregates import get_latest_totals
from platecount.operators.joins import union_by_name, semi_join, map_fuel_labels
from platecount.plans.loads import histories, sheets
from platecount.sources import wide_csv
from platecount.sources.outcomes import Outcome


def feed_health(wide_runs: DataFrame, workbook_runs: DataFrame) -> DataFrame:
    """Summarize fetch counts and the latest outcome per feed and market from both run logs."""
    is_success = F.col("outcome") == Outcome.UPDATED
    fuel_outcome_if_makes_valid = F.when(
        blocks.is_valid_block("make"), F.col("fuel_outcome")
    )
    workbook_columns = {
        "feed": F.lit("workbook"),
        "outcome": fuel_outcome_if_makes_valid.otherwise(F.col("make_outcome")),
        "latest_month": F.col("reg_month"),
    }
    all_runs = union_by_name(
        wide_runs.withColumn("feed", F.lit("wide")),
        workbook_runs.withColumns(workbook_columns),
    )
    return all_runs.groupBy("feed", "country").agg(
        F.count("*").alias("n_fetches"),
        F.count_if(~is_success).alias("n_refused"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max_by("outcome", F.struct("fetched_at", "release_id")).alias("last_outcome"),
        F.max(F.when(is_success, F.col("fetched_at"))).alias("last_updated_at"),
        F.max(F.when(is_success, F.col("latest_month"))).alias("latest_month"),
    )


def reconcile_totals(make_totals: DataFrame, fuel_totals: DataFrame) -> DataFrame:
    """Check that the latest make totals and fuel totals match for each market and month."""

    def sum_by_month(totals: DataFrame, label_col: str, output_col: str) -> DataFrame:
        grouped = get_latest_totals(totals, label_col).groupBy("country", "reg_month")
        return grouped.agg(sum_or_zero("registrations").alias(output_col))

    status = (
        F.when(F.isnull("make_total"), "no_makes")
        .when(F.isnull("fuel_total"), "no_fuels")
        .when(F.col("difference") == 0, "equal")
        .otherwise("differs")
    )
    by_make = sum_by_month(make_totals, "make", "make_total")
    by_fuel = sum_by_month(fuel_totals, "fuel_type", "fuel_total")
    return (
        by_make.join(by_fuel, ["country", "reg_month"], "full")
        .withColumn("difference", F.col("make_total") - F.col("fuel_total"))
        .withColumn("verdict", status)
    )


def check_sheet_totals(sheet_rows: DataFrame, fuel_labels: DataFrame) -> DataFrame:
    """Compare each sheet's printed total with the sums of its loadable make and fuel rows."""
    registrations = F.col("registrations")
    printed_total = F.col("printed_total")

    def sum_block(block: str, is_loadable: Column) -> Column:
        return F.when(
            F.bool_or(blocks.is_valid_block(block)),
            sum_or_zero(F.when(is_loadable, registrations)),
        )

    totals_match = (F.col("make_sum") == printed_total) & (
        F.col("fuel_sum") == printed_total
    )
    return (
        map_fuel_labels(blocks.annotate_sheets(sheet_rows), "label", fuel_labels)
        .groupBy(*blocks.SHEET_RELEASE_KEY)
        .agg(
            F.max(F.when(F.col("is_total"), registrations)).alias("printed_total"),
            sum_block("make", F.col("in_makes")).alias("make_sum"),
            sum_block("fuel", F.col("in_fuels") & F.isnotnull("fuel_type")).alias(
                "fuel_sum"
            ),
        )
        .withColumn("balanced", totals_match.eqNullSafe(True))
    )


def find_unmapped_labels(
    releases: DataFrame, sheet_rows: DataFrame, fuel_labels: DataFrame
) -> DataFrame:
    """Find the labels in each feed's latest valid releases that are not in ``fuel_labels``."""
    columns = ["feed", "source_label", "country", "reg_month", "registrations"]

    def filter_unmapped(df: DataFrame, feed: str, label_col: str) -> DataFrame:
        labelled = df.withColumns(
            {"feed": F.lit(feed), "source_label": F.col(label_col)}
        )
        return labelled.filter(F.col(label_col) != "").join(
            fuel_labels, "source_label", "left_anti"
        )

    latest_fetches = histories.get_latest_fetches(
        histories.filter_well_formed(wide_csv.validate_releases(releases))
    )
    latest_release_ids = materialize_for_size_stats(latest_fetches.select("release_id"))
    lines = wide_csv.explode_lines(
        wide_csv.parse_files(semi_join(releases, latest_release_ids))
    )
    unmapped_wide = wide_csv.unpivot_makes(filter_unmapped(lines, "wide", "fuel_type"))

    fuel_rows = materialize(
        blocks.filter_valid_fuel_rows(blocks.annotate_sheets(sheet_rows))
    )
    unmapped_sheet = semi_join(
        filter_unmapped(fuel_rows, "sheet", "label"),
        sheets.filter_latest_release(fuel_rows),
    )
    return (
        union_by_name(unmapped_wide.select(*columns), unmapped_sheet.select(*columns))
        .groupBy("feed", "source_label")
        .agg(
            F.count_distinct("country").alias("n_countries"),
            F.min("reg_month").alias("first_month"),
            F.max("reg_month").alias("last_month"),
            sum_or_zero("registrations").alias("registrations"),
        )
    )
