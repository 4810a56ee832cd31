"""Reports derived from the two summary tables, without scanning the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platecount.operators.coverage import get_covered_countries
from platecount.operators.joins import union_by_name, semi_join
from platecount.operators.periods import filter_latest_month
from platecount.operators.ranking import monthly_rank
from platecount.plans.adoption import curves, series
from platecount.plans.makes.summary import summary_table
from platecount.plans.pages import publishing
from platecount.sinks.warehouse import Warehouse

_REPORT_COLUMNS = "report", "country", "reg_month", "make", "bev_sales", "share"


def publish_summary_reports(coverage: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Republish the top makers pages, then write and return the union of all three reports."""
    make_summary = summary_table(warehouse).read()
    world_summary = series.world_table(warehouse).read()
    leaders = filter_latest_month(monthly_rank(make_summary), "make").fillna(
        0.0, "bev_percentage"
    )
    curve = curves.world_projection(world_summary).filter(F.col("kind") != "observed")
    reports = {
        "top_makers": publishing.publish_page(
            publishing.TOP_MAKERS, make_summary, coverage, warehouse
        ),
        "monthly_leaders": semi_join(
            leaders, get_covered_countries(coverage, need_makes=True)
        ),
        "world_curve": curve.join(world_summary, ["country", "reg_month"], "left"),
    }
    column_mapping = {"bev_percentage": "share", "bev": "bev_sales"}
    labeled_reports = (
        df.withColumnsRenamed(column_mapping).withColumn("report", F.lit(report_name))
        for report_name, df in reports.items()
    )
    table = warehouse.table("pages/summary_reports")
    return table.overwrite(union_by_name(*labeled_reports).select(*_REPORT_COLUMNS))
