"""Entry points for the streaming jobs.

Each job processes the data that arrived since its last run with the same ``out_dir``, then stops
and returns the stored result. Run them on a schedule; the next run resumes an interrupted one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platecount.defaults import TOP_MAKES
from platecount.functions.numbers import sum_or_zero
from platecount.plans.loads import histories, workbooks
from platecount.sinks.warehouse import Warehouse
from platecount.sources.tables import read_table
from platecount.streaming import updates
from platecount.streaming.runner import (
    DEFAULT_NUM_BATCHES,
    run_available_now,
    stream_releases,
    stream_table,
)


def stream_workbook_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Load each new workbook into the make and fuel tables, however old its month is.

    Duplicate fetches add no rows, and revised figures are appended alongside the old ones. Rejected
    files are logged to ``logs/workbook_rejects``. Returns the union of both tables, distinguished
    by ``block``.
    """
    warehouse = Warehouse(spark, out_dir)
    fuel_labels_df = read_table(spark, data_dir, "fuel_labels")
    makes_df = run_available_now(
        stream_releases(warehouse, data_dir, "workbook", landing_dir, batches),
        lambda batch_df, _: updates.ingest_workbooks(
            batch_df, fuel_labels_df, warehouse
        ),
        warehouse.monthly(workbooks.MAKE_TOTALS),
    )
    return workbooks.union_blocks(
        makes_df, warehouse.monthly(workbooks.FUEL_TOTALS).read()
    )


def stream_wide_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Refresh the stored histories from new CSV files and return totals by market and month.

    An earlier fetch never replaces a later one, regardless of arrival order. Every file's outcome,
    including rejections, is logged to ``logs/wide_runs``.
    """
    warehouse = Warehouse(spark, out_dir)
    run_available_now(
        stream_releases(warehouse, data_dir, "wide", landing_dir, batches),
        lambda batch_df, _: updates.refresh_histories(batch_df, warehouse),
        histories.load_log_table(warehouse),
    )
    histories_df = histories.read_current_histories(warehouse)
    return histories_df.groupBy("country", "reg_month", "release_id").agg(
        F.count("*").alias("n_rows"),
        sum_or_zero("registrations").alias("registrations"),
    )


def stream_sheet_assembly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Reassemble sheets from out-of-order rows and maintain each month's latest figures by fuel.

    Each sheet is validated against all of its rows received so far. Figures come from the most
    recently fetched sheet whose month had ended and whose fuel block is valid.
    """
    warehouse = Warehouse(spark, out_dir)
    fuel_labels_df = read_table(spark, data_dir, "fuel_labels")
    return run_available_now(
        stream_table(warehouse, data_dir, "sheet_rows", batches),
        lambda batch_df, batch_id: updates.assemble_sheets(
            batch_df, batch_id, fuel_labels_df, warehouse
        ),
        warehouse.monthly(updates.FUEL_FIGURES_TABLE),
    )


def stream_adoption_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Maintain monthly battery-electric and total registrations for every market.

    A month appears once its first battery-electric row arrives; its total includes earlier rows.
    """
    warehouse = Warehouse(spark, out_dir)
    facts_df = stream_table(warehouse, data_dir, "monthly_registrations", batches)
    return run_available_now(
        updates.aggregate_adoption_stream(facts_df),
        lambda changed_df, _: updates.upsert_adoption(changed_df, warehouse),
        warehouse.monthly(updates.ADOPTION_TABLE),
        output_mode="update",
    )


def stream_latest_leaders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = TOP_MAKES,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Maintain a leaderboard of battery-electric makes for each market's latest month.

    A newer month replaces the leaderboard, and late rows for older months are ignored. Returns the
    top ``k`` ranks.
    """
    warehouse = Warehouse(spark, out_dir)
    leaderboard_df = run_available_now(
        stream_table(warehouse, data_dir, "monthly_registrations", batches),
        lambda batch_df, batch_id: updates.update_leaderboard(
            batch_df, batch_id, warehouse
        ),
        warehouse.table(updates.LEADERBOARD_TABLE),
    )
    return leaderboard_df.filter(F.col("place") <= k)
