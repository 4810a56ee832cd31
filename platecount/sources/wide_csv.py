"""Parse wide CSV histories: one file with all of a market's months and one column per make.

Every file has its own header, which Spark's CSV reader cannot handle in one scan. Each file is
therefore a single row of text, parsed with Spark's string functions inside the JVM and without a
shuffle. Each line is validated with one regex built from its file's header, and is split into cells
only to load it or to locate an error. A malformed file never raises or affects other files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platecount.execution import force_column_evaluation
from platecount.functions.csv_text import (
    field_at,
    field_text,
    split_masked_lines,
    split_fields,
    strip_quotes,
)
from platecount.functions.months import (
    MONTH_NAMES,
    latest_expected_month,
    is_fresh,
    month_from_name,
)
from platecount.functions.numbers import NUMBER_PATTERN, ZERO_MARK, parse_count
from platecount.sources.outcomes import Outcome, was_fetched

# The ID columns of a line and their validation patterns. Every other column is a make.
MONTH = "Month"
YEAR = "Year"
FUEL = "Driving power"
_ID_CELL_PATTERNS = {
    MONTH: f"(?i:{'|'.join(MONTH_NAMES)})",
    YEAR: "[0-9]{4}",
    FUEL: "[^,]*",
}
_MAKE_CELL_PATTERN = f"{ZERO_MARK}|{NUMBER_PATTERN}|"
_ID_COLUMNS = list(_ID_CELL_PATTERNS)


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse each ``body`` into its ``header`` and data ``lines``.

    Both are null if the file has an unclosed quote or an invalid header.
    """
    header = F.col("header")
    # A header is valid if adding required names and dropping empty and duplicate ones is a no-op.
    normalized_header = F.array_remove(F.array_union(header, F.lit(_ID_COLUMNS)), "")
    return (
        files_df.withColumn("lines", split_masked_lines(F.col("body")))
        .withColumn("header", F.transform(split_fields(F.get("lines", 0)), field_text))
        .withColumn("header", F.when(header == normalized_header, header))
        .withColumn(
            "lines", F.when(header.isNotNull(), F.slice("lines", 2, F.size("lines")))
        )
        .drop("body")
    )


def explode_lines(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed files to one row per ``line``, with a 1-based ``line_no`` and ``is_valid``.

    ``reg_month`` and ``fuel_type`` are only meaningful on valid lines. A file with no lines yields
    one row with a null line.
    """
    year = strip_quotes(_get_field(YEAR))
    month = strip_quotes(_get_field(MONTH))
    return (
        parsed_df.withColumn("pattern", _line_pattern())
        .select("*", F.posexplode_outer("lines").alias("line_no", "line"))
        .withColumn("is_valid", F.regexp_like(F.concat("line", F.lit(",")), "pattern"))
        .withColumns(
            {"year": year, "month": month, "fuel_type": field_text(_get_field(FUEL))}
        )
        .withColumns(
            {
                "line_no": F.col("line_no") + 1,
                "reg_month": month_from_name(F.col("year"), F.col("month")),
                "fuel_type": F.nullif("fuel_type", F.lit("")),
            }
        )
        .drop("lines", "pattern", "year", "month")
    )


def get_make_count(make: Column) -> Column:
    """Return the count in the given make's column of a valid line."""
    return parse_count(strip_quotes(_get_field(make)))


def unpivot_makes(lines_df: DataFrame) -> DataFrame:
    """Unpivot valid lines to one row per cell, with ``make`` and ``registrations``.

    ID cells are also emitted, with a null make and 0 registrations, so that no line is dropped.
    """
    cells = F.posexplode(split_fields(strip_quotes(F.col("line"))))
    is_make = ~F.col("make").isin(_ID_COLUMNS)
    return (
        force_column_evaluation(lines_df, "reg_month", "fuel_type")
        .select("*", cells.alias("position", "cell"))
        .withColumn("make", F.get("header", "position"))
        .withColumn(
            "registrations", F.when(is_make, parse_count(F.col("cell"))).otherwise(0.0)
        )
        .withColumn("make", F.when(is_make, F.col("make")))
        .drop("header", "line", "is_valid", "position", "cell")
    )


def clean_wide_registrations(files_df: DataFrame) -> DataFrame:
    """Unpivot well-formed files, dropping zeros but keeping null counts and corrections."""
    cells_df = unpivot_makes(explode_lines(parse_files(files_df)))
    return cells_df.filter(~F.col("registrations").eqNullSafe(0.0))


def validate_releases(releases_df: DataFrame) -> DataFrame:
    """Return one row per fetch, whose ``outcome`` says whether it may replace its market's history.

    A file qualifies if it is well-formed and ends with the month before it was fetched.
    ``latest_month`` and ``n_rows`` (the row count it would load) are null unless it is well-formed.
    """
    fetched_df = releases_df.withColumn("body", F.when(was_fetched(), F.col("body")))
    file_stats_df = (
        explode_lines(parse_files(fetched_df.withColumn("failed", F.isnull("body"))))
        .groupBy("release_id", "country", "file_path", "fetched_at", "failed")
        .agg(
            (~F.bool_or(_is_malformed())).alias("well_formed"),
            F.max("reg_month").alias("latest_month"),
            F.sum(F.when(F.col("is_valid"), _count_nonzero_cells()).otherwise(0)).alias(
                "n_rows"
            ),
        )
    )
    outcome = (
        F.when(F.col("failed"), Outcome.FETCH_FAILED)
        .when(~F.col("well_formed"), Outcome.MALFORMED)
        .when(
            ~is_fresh(F.col("latest_month"), F.col("fetched_at")), Outcome.NOT_RELEASED
        )
        .otherwise(Outcome.UPDATED)
    )
    return file_stats_df.select(
        "release_id",
        "country",
        "file_path",
        "fetched_at",
        latest_expected_month(F.col("fetched_at")).alias("expected_month"),
        F.when(F.col("well_formed"), F.col("latest_month")).alias("latest_month"),
        F.when(F.col("well_formed"), F.col("n_rows")).alias("n_rows"),
        outcome.alias("outcome"),
    )


def find_validation_errors(releases_df: DataFrame) -> DataFrame:
    """Return one row per ``file``, ``field_count`` or ``cell`` error in the fetched files."""
    fields = split_fields(F.col("line"))
    error_type = (
        F.when(F.isnull("header"), "file")
        .when(F.size(fields) != F.size("header"), "field_count")
        .otherwise("cell")
    )
    cells = F.arrays_zip(F.col("header").alias("column_name"), fields.alias("field"))
    pattern = F.format_string(
        r"\A%s\z", _cell_pattern(_column_kind(F.col("column_name")))
    )
    return (
        explode_lines(parse_files(releases_df.filter(was_fetched())))
        .filter(_is_malformed())
        .select(
            "*",
            error_type.alias("fault"),
            F.inline_outer(F.when(error_type == "cell", cells)),
        )
        .filter(F.isnull("field") | ~F.regexp_like("field", pattern))
        .select(
            "release_id",
            F.coalesce("line_no", F.lit(0)).alias("line_no"),
            "fault",
            "column_name",
            field_text(F.col("field")).alias("raw_text"),
        )
    )


def _get_field(column_name: Column | str) -> Column:
    return field_at(F.col("line"), F.array_position("header", column_name))


def _is_malformed() -> Column:
    return F.isnull("header") | F.col("is_valid").eqNullSafe(False)


def _count_nonzero_cells() -> Column:
    """Count a line's non-zero make cells without splitting the line."""

    def count_zeros(*fields: Column) -> Column:
        zero_pattern = rf',"?(?:{ZERO_MARK}|-?0+(?:\.0+)?)"?(?![^,])'
        return F.regexp_count(F.concat_ws(",", F.lit(""), *fields), F.lit(zero_pattern))

    num_zero_makes = count_zeros(F.col("line")) - count_zeros(
        _get_field(YEAR), _get_field(FUEL)
    )
    return F.size("header") - len(_ID_COLUMNS) - num_zero_makes


def _column_kind(column_name: Column) -> Column:
    """Return 0 for a make column, or 1 to 3 for the ID columns."""
    return F.array_position(F.lit(_ID_COLUMNS), column_name)


def _cell_pattern(kind: Column) -> Column:
    patterns = (_MAKE_CELL_PATTERN, *_ID_CELL_PATTERNS.values())
    return F.get(
        F.lit([f'(?:{pattern}|"(?:{pattern})")' for pattern in patterns]),
        kind.cast("int"),
    )


def _line_pattern() -> Column:
    """Build the regex for a file's lines, expecting a comma after each cell.

    Adjacent make columns share one repeated group, so thousands of them need no extra stack depth.
    """

    def build_run_pattern(run: Column) -> Column:
        return F.format_string(
            "(?:%s,){%d}+", _cell_pattern(run.substr(1, 1)), F.length(run)
        )

    column_kinds = F.array_join(
        F.transform("header", _column_kind).cast("array<string>"), ""
    )
    runs = F.regexp_extract_all(column_kinds, F.lit("0+|."), 0)
    return F.concat(
        F.lit(r"\A"),
        F.array_join(F.transform(runs, build_run_pattern), ""),
        F.lit(r"\z"),
    )
