"""Summary table of battery-electric (BEV) sales by market, month and make."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platecount.functions.labels import is_fuel
from platecount.operators.aggregates import sum_sales_by_make, share_of_total
from platecount.plans.makes.merging import SummaryMerge, full_refresh
from platecount.sinks.table import Table
from platecount.sinks.warehouse import Warehouse


def summary_table(warehouse: Warehouse) -> Table:
    """Return the table that stores :func:`maker_summary`, organized by month and market."""
    return warehouse.monthly("maker_summary")


def maker_summary(facts: DataFrame) -> DataFrame:
    """Compute each make's ``bev_sales`` and its ``bev_percentage`` of the market's monthly total.

    Vehicles with a null make count toward the monthly total but are excluded from the output.
    """
    return (
        sum_sales_by_make(facts, "reg_month")
        .withColumn(
            "bev_percentage", share_of_total("bev_sales", ["country", "reg_month"])
        )
        .filter(F.col("make").isNotNull())
    )


def read_or_compute_summary(
    facts: DataFrame, warehouse: Warehouse, country: str | None = None
) -> DataFrame:
    """Read the stored summary for one or all markets, or compute it from ``facts`` if missing."""
    table = summary_table(warehouse)
    if not table.exists():
        return maker_summary(facts)
    return table.read() if country is None else table.lookup(country)


def rebuild_summary(facts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Fully refresh the stored summary and return it."""
    return full_refresh(
        facts.filter(is_fuel()), maker_summary, summary_table(warehouse)
    )


def create_summary_merge(
    facts: DataFrame,
    warehouse: Warehouse,
    run_date: date,
    new_since: date | None = None,
) -> SummaryMerge:
    """Create an incremental merge for the stored summary, which depends only on BEV rows."""
    table = summary_table(warehouse)
    return SummaryMerge(
        facts.filter(is_fuel()), maker_summary, table, run_date, new_since
    )


def update_summary(merge: SummaryMerge) -> DataFrame:
    """Merge new rows and return the affected market-months with pre-merge ``old_bev_sales``."""
    affected_facts = merge.run(["country", "reg_month"])
    join_keys = ["country", "reg_month", "make"]
    previous_sales = sum_sales_by_make(merge.older(affected_facts), "reg_month").toDF(
        *join_keys, "old_bev_sales"
    )
    updated = maker_summary(affected_facts).join(previous_sales, join_keys, "left")
    return updated.select(*join_keys, "old_bev_sales", "bev_sales", "bev_percentage")
