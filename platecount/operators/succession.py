"""Next-fetch lookup for skewed data, where one source may account for much of the fetch volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next_fetch(
    fetches: DataFrame, source_cols: Sequence[str], tie_break: Sequence[str] = ()
) -> DataFrame:
    """Add ``successor``: ``fetched_at`` and ``tie_break`` of the source's next fetch, or null.

    A window partitioned only by source would sort all its fetches in one task. Instead, each day is
    sorted separately, and only the first fetch of each day enters the source-level window.
    ``fetches`` is read twice and should be materialized.
    """
    order_cols = ("fetched_at", *tie_break)
    dated_df = fetches.withColumn("day", F.to_date("fetched_at"))
    daily_first_df = (
        dated_df.groupBy(*source_cols, "day")
        .agg(F.min(F.struct(*order_cols)).alias("first"))
        .withColumn(
            "next_day",
            F.lead("first").over(Window.partitionBy(*source_cols).orderBy("day")),
        )
    )
    next_in_day = F.lead(F.struct(*order_cols)).over(
        Window.partitionBy(*source_cols, "day").orderBy(*order_cols)
    )
    return dated_df.join(daily_first_df, [*source_cols, "day"]).select(
        *fetches.columns, F.coalesce(next_in_day, "next_day").alias("successor")
    )
