"""Entry point for the monthly close pipeline."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from platecount.defaults import RUN_DATE
from platecount.plans.close.steps import MonthlyClose
from platecount.sinks.warehouse import Warehouse


def monthly_close(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Archive, validate and load both feeds, rebuild the served table, and publish all reports.

    Returns the ``step``, ``table_name`` and ``n_rows`` of every table written. A rerun with the
    same ``out_dir`` and ``run_date`` skips the steps that have already completed.
    """
    return MonthlyClose(
        data_dir, Warehouse(spark, out_dir), run_date, landing_dir
    ).run()
