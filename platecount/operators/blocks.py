"""Extraction of the make and fuel blocks from sheets given as rows of ``row_idx`` and ``cells``.

The make block is everything above the first row labelled ``Total``. The fuel block is the eight
sheet rows, including blank ones, starting at the first row labelled ``Benzin``. Both break down the
same vehicles, so they must never be added together. Each is validated, and can fail, independently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platecount.functions.numbers import parse_number, sum_or_zero
from platecount.operators.joins import map_fuel_labels
from platecount.sources.outcomes import Outcome

# Sheet layout: labels in column A, counts in column D, and the marker rows.
LABEL_CELL_INDEX = 0
COUNT_CELL_INDEX = 3
MAKES_END_MARKER = "Total"
FUELS_START_MARKER = "Benzin"
FUEL_ROWS = 8

# The columns that identify one release of a sheet that is delivered as rows.
SHEET_RELEASE_KEY = ("country", "reg_month", "fetched_at")


def extract_labelled_rows(
    sheet_rows: DataFrame, release_key: Sequence[str]
) -> DataFrame:
    """Extract the ``label`` and ``count`` cells from each sheet row, both as strings."""
    label = F.get("cells", LABEL_CELL_INDEX)
    count = F.get("cells", COUNT_CELL_INDEX)
    return sheet_rows.select(
        *release_key, "row_idx", label.alias("label"), count.alias("count")
    )


def annotate_blocks(labelled_rows: DataFrame, release_key: Sequence[str]) -> DataFrame:
    """Annotate distinct labelled rows with block membership and each block's validation outcome.

    Adds ``registrations``, ``is_total``, ``in_makes``, ``in_fuels``, and the release's
    ``make_outcome`` and ``fuel_outcome``. Each window partition is one sheet, so its size is
    bounded by the sheet format's row limit.
    """
    sheet_window = Window.partitionBy(*release_key)
    row_idx = F.col("row_idx").cast("bigint")
    is_invalid_count = F.col("count").isNotNull() & F.col("registrations").isNull()

    def offset_from_marker(marker: str) -> Column:
        return row_idx - F.min(F.when(F.col("label") == marker, row_idx)).over(
            sheet_window
        )

    def block_outcome(in_block: Column) -> Column:
        return (
            F.when(in_block.isNull(), Outcome.NO_MARKER)
            .when(
                F.bool_or(in_block & is_invalid_count).over(sheet_window),
                Outcome.BAD_COUNT,
            )
            .otherwise(Outcome.UPDATED)
        )

    flagged_rows = labelled_rows.withColumns(
        {
            "registrations": parse_number(F.col("count")),
            "is_total": offset_from_marker(MAKES_END_MARKER) == 0,
            "in_makes": offset_from_marker(MAKES_END_MARKER) < 0,
            "in_fuels": offset_from_marker(FUELS_START_MARKER).between(
                0, FUEL_ROWS - 1
            ),
        }
    )
    return flagged_rows.withColumns(
        {
            "make_outcome": block_outcome(F.col("in_makes")),
            "fuel_outcome": block_outcome(F.col("in_fuels")),
        }
    ).drop("count")


def annotate_sheets(sheet_rows: DataFrame) -> DataFrame:
    """Deduplicate sheet rows, which may be redelivered, and apply :func:`annotate_blocks`."""
    return annotate_blocks(
        extract_labelled_rows(sheet_rows, SHEET_RELEASE_KEY).distinct(),
        SHEET_RELEASE_KEY,
    )


def reject_releases(annotated_rows: DataFrame, rejection_reason: Column) -> DataFrame:
    """Set both block outcomes to ``rejection_reason`` for releases where it is not null."""
    outcome_cols = ("make_outcome", "fuel_outcome")
    return annotated_rows.withColumns(
        {name: F.coalesce(rejection_reason, name) for name in outcome_cols}
    )


def summarize_block_outcomes(
    annotated_rows: DataFrame, release_key: Sequence[str]
) -> DataFrame:
    """Return one row per release with the outcome of each block."""
    return annotated_rows.select(
        *release_key, "make_outcome", "fuel_outcome"
    ).distinct()


def is_valid_block(block: str) -> Column:
    """Return whether the release's ``make`` or ``fuel`` block is valid for loading."""
    return F.col(f"{block}_outcome") == Outcome.UPDATED


def clean_make_block(
    annotated_rows: DataFrame, release_key: Sequence[str]
) -> DataFrame:
    """Return valid make block rows that have a ``make`` or a count, keeping zeros and nulls."""
    is_non_empty = F.col("label").isNotNull() | F.col("registrations").isNotNull()
    return annotated_rows.filter(
        is_valid_block("make") & F.col("in_makes") & is_non_empty
    ).select(*release_key, "row_idx", F.col("label").alias("make"), "registrations")


def filter_valid_fuel_rows(annotated_rows: DataFrame) -> DataFrame:
    """Return the rows of valid fuel blocks, with the publisher's original labels."""
    return annotated_rows.filter(is_valid_block("fuel") & F.col("in_fuels"))


def clean_fuel_block(
    annotated_rows: DataFrame, release_key: Sequence[str], fuel_labels: DataFrame
) -> DataFrame:
    """Sum valid fuel blocks by fuel type, treating nulls as 0 and dropping unmapped labels."""
    return (
        map_fuel_labels(filter_valid_fuel_rows(annotated_rows), "label", fuel_labels)
        .filter(F.col("fuel_type").isNotNull())
        .groupBy(*release_key, "fuel_type")
        .agg(sum_or_zero("registrations").alias("registrations"))
    )
