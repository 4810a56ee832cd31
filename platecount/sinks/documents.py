"""Serialize reports to column-oriented JSON documents for the web pages, one per market."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collect_market_rows(report: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Group a report by market, collecting the other columns into the sorted struct array ``rows``.

    Pass an aggregated report, never raw facts: each market's rows must fit in a single document.
    """
    row_struct = F.struct(
        *(name for name in report.columns if name != "country")
    ).alias("row")
    sorted_rows = F.sort_array(F.collect_list(F.struct(*order_by, row_struct)))
    return report.groupBy("country").agg(sorted_rows["row"].alias("rows"))


def scatter_rows(markets: DataFrame) -> DataFrame:
    """Explode ``rows`` back into a flat report. This is the inverse of :func:`collect_market_rows`."""
    return markets.select("country", F.inline("rows"))


def to_columnar_json(markets: DataFrame) -> DataFrame:
    """Add a ``payload`` column that serializes ``rows`` as ``{column: [values], ...}``.

    Arrays are projected from the row structs, so nulls are preserved and positions stay aligned.
    A market with no rows gets empty arrays.
    """
    field_names = markets.schema["rows"].dataType.elementType.names
    column_arrays = (
        _or_empty_array(F.col("rows")[name]).alias(name) for name in field_names
    )
    return markets.withColumn("payload", F.to_json(F.struct(*column_arrays)))


def to_history_json(grids: DataFrame) -> DataFrame:
    """Serialize each grid into ``payload`` as ``{"date": [...], "lastUpdate": ..., <fuel>: [...]}``.

    Fuel names are uppercase, so they cannot collide with the other two keys.
    """

    def build_entry(key: Column, value: Column) -> Column:
        return F.struct(key.alias("name"), value.cast("variant").alias("value"))

    months = _or_empty_array(F.col("months"))
    date_entries = F.array(
        build_entry(F.lit("date"), months),
        build_entry(F.lit("lastUpdate"), F.array_max(months)),
    )
    fuel_entries = F.transform(
        "fuels", lambda series: build_entry(series["fuel"], series["registrations"])
    )
    document = F.map_from_entries(F.concat(date_entries, _or_empty_array(fuel_entries)))
    return grids.withColumn("payload", F.to_json(document))


def _or_empty_array(array_col: Column) -> Column:
    return F.coalesce(array_col, F.array())
