"""Load strategies for revised sheets: upsert, insert-only, and full history (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platecount.execution import materialize
from platecount.operators import blocks
from platecount.operators.aggregates import get_latest_totals, sum_registrations_by
from platecount.operators.blocks import SHEET_RELEASE_KEY
from platecount.operators.joins import null_safe_anti_join, semi_join
from platecount.operators.periods import filter_released_periods
from platecount.operators.succession import with_next_fetch
from platecount.sinks.warehouse import Warehouse

# Values of the ``origin`` column: pre-existing table data, or a sheet loaded by this module.
ORIGIN_STORED = "stored"
ORIGIN_RELEASE = "release"

_MARKET_MONTH_KEYS = ("country", "reg_month")


def filter_latest_release(df: DataFrame) -> DataFrame:
    """Return the key of the most recently fetched release in ``df`` for each market and month."""
    return df.groupBy(*_MARKET_MONTH_KEYS).agg(F.max("fetched_at").alias("fetched_at"))


def write_rejects(annotated_rows: DataFrame, block: str, warehouse: Warehouse) -> None:
    """Log the releases whose ``make`` or ``fuel`` block failed validation, with the ``reason``."""
    reason = F.col(f"{block}_outcome").alias("reason")
    rejects = (
        annotated_rows.filter(~blocks.is_valid_block(block))
        .select(*SHEET_RELEASE_KEY, reason)
        .distinct()
    )
    warehouse.log(f"sheet_{block}_rejects").overwrite(rejects)


def extract_make_figures(annotated_rows: DataFrame) -> DataFrame:
    """Return one figure per release and non-null make, summing duplicate entries for a make."""
    make_rows = blocks.clean_make_block(annotated_rows, SHEET_RELEASE_KEY).filter(
        F.col("make").isNotNull()
    )
    return sum_registrations_by(make_rows, *SHEET_RELEASE_KEY, "make")


def upsert_makes(
    sheet_rows: DataFrame, make_totals: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Replace each month's make figures with its latest valid sheet, and return the full table.

    The table is seeded with the current figures in ``make_totals``. Valid releases are logged and
    the latest is selected from the full log, so the result is independent of load order.
    A month is rewritten only if its latest sheet is new or has gained rows since it was merged.
    """
    table = warehouse.monthly("current_make_totals")
    log = warehouse.log("usable_make_sheets")
    seed_totals = get_latest_totals(
        make_totals.filter(F.col("make").isNotNull()), "make"
    )
    table.create_if_absent(
        seed_totals.drop("loaded_at").withColumn("origin", F.lit(ORIGIN_STORED))
    )

    valid_blocks = _valid_make_blocks(sheet_rows)
    releases = valid_blocks.groupBy(*SHEET_RELEASE_KEY).agg(
        F.count("*").alias("n_rows")
    )
    logged_releases = log.read() if log.exists() else releases.limit(0)
    new_releases = materialize(null_safe_anti_join(releases, logged_releases))
    pending_releases = materialize(
        semi_join(
            new_releases,
            filter_latest_release(new_releases.unionByName(logged_releases)),
        ).drop("n_rows")
    )
    figures = semi_join(extract_make_figures(valid_blocks), pending_releases).drop(
        "fetched_at"
    )
    table.replace_groups(
        figures.withColumn("origin", F.lit(ORIGIN_RELEASE)),
        pending_releases.select(*_MARKET_MONTH_KEYS),
    )
    log.append(new_releases)
    return table.read()


def insert_missing_fuel_figures(
    sheet_rows: DataFrame,
    fuel_labels: DataFrame,
    fuel_totals: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Insert the earliest figure for each missing market, month and fuel; return the full table."""
    key_cols = [*_MARKET_MONTH_KEYS, "fuel_type"]
    table = warehouse.table("first_fuel_totals")
    seed_totals = fuel_totals.select(*key_cols, "registrations")
    table.create_if_absent(seed_totals.withColumn("origin", F.lit(ORIGIN_STORED)))

    annotated_rows = blocks.annotate_sheets(
        filter_released_periods(sheet_rows, F.col("fetched_at"))
    )
    earliest_figures = (
        blocks.clean_fuel_block(annotated_rows, SHEET_RELEASE_KEY, fuel_labels)
        .groupBy(*key_cols)
        .agg(F.min_by("registrations", "fetched_at").alias("registrations"))
    )
    table.append_new(
        earliest_figures.withColumn("origin", F.lit(ORIGIN_RELEASE)), key_cols
    )
    return table.read()


def build_make_figure_history(sheet_rows: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of every published make figure, with validity intervals.

    A version stays current while consecutive valid releases for its month repeat the figure. It is
    closed by the first release that changes the figure or no longer lists the make.
    """
    valid_blocks = _valid_make_blocks(sheet_rows)
    key_cols = [*_MARKET_MONTH_KEYS, "make"]
    releases = with_next_fetch(
        valid_blocks.select(*SHEET_RELEASE_KEY).distinct(), _MARKET_MONTH_KEYS
    )

    # Emit a +1 event at each figure's release and a -1 event at the next release. Events for an
    # unchanged figure cancel out, so the window only sorts real changes, regardless of refetches.
    events = F.stack(
        F.lit(2), "fetched_at", F.lit(1), "successor.fetched_at", F.lit(-1)
    )
    changes = (
        extract_make_figures(valid_blocks)
        .join(releases, list(SHEET_RELEASE_KEY))
        .select(*key_cols, "registrations", events.alias("valid_from", "change"))
        .groupBy(*key_cols, "registrations", "valid_from")
        .agg(F.sum("change").alias("change"))
        .filter(F.col("change") != 0)
    )
    version_window = Window.partitionBy(*key_cols).orderBy("valid_from", "change")
    return (
        changes.withColumn("valid_to", F.lead("valid_from").over(version_window))
        .filter(F.col("change") > 0)
        .withColumn("version_no", F.row_number().over(version_window))
        .select(*key_cols, "version_no", "registrations", "valid_from", "valid_to")
    )


def _valid_make_blocks(sheet_rows: DataFrame) -> DataFrame:
    """Return the valid make blocks, including total rows so that empty blocks are not lost."""
    annotated_rows = blocks.annotate_sheets(
        filter_released_periods(sheet_rows, F.col("fetched_at"))
    )
    is_make_or_total = F.col("in_makes") | F.col("is_total")
    return materialize(
        annotated_rows.filter(blocks.is_valid_block("make") & is_make_or_total)
    )
