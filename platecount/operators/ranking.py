"""Rankings with deterministic tie-breaking, so the same input always produces the same ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platecount.defaults import TOP_MAKES

_BUCKETS_PER_POINT = 100


def rank_by_sales(group_cols: Sequence[Column | str], by: str = "bev_sales") -> Column:
    """Return a make's 1-based rank in its group, breaking ties by name with nulls last."""
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc(by), F.asc_nulls_last("make")
    )
    return F.row_number().over(rank_window)


def top_makes(
    sales: DataFrame,
    group_cols: Sequence[str],
    by: str = "bev_sales",
    k: int = TOP_MAKES,
) -> DataFrame:
    """Return the top ``k`` makes of each group, with their rank in ``place``.

    Spark limits each task's rows to ``k`` per group before the shuffle.
    """
    return sales.withColumn("place", rank_by_sales(group_cols, by)).filter(
        F.col("place") <= k
    )


def monthly_rank(sales: DataFrame, k: int = TOP_MAKES) -> DataFrame:
    """Return the top ``k`` non-null makes for each market and month."""
    return top_makes(
        sales.filter(F.col("make").isNotNull()), ["country", "reg_month"], k=k
    )


def rank_by_share(df: DataFrame, group_col: str, share_col: str) -> DataFrame:
    """Add ``place``: 1 plus the number of rows in the group with a strictly greater share.

    A plain rank would sort the whole group in one task. Instead, rows are counted per distinct
    share and ranked within narrow buckets, so only the bucket counts go through a single task.
    """
    bucket = F.floor(
        F.least(F.greatest(share_col, F.lit(0.0)), F.lit(100.0)) * _BUCKETS_PER_POINT
    )
    share_counts = df.groupBy(group_col, share_col).count().withColumn("band", bucket)
    bucket_counts = share_counts.groupBy(group_col, "band").agg(
        F.sum("count").alias("count")
    )

    def count_greater(partition_cols: Sequence[str], order_col: str) -> Column:
        desc_window = Window.partitionBy(*partition_cols).orderBy(F.desc(order_col))
        return F.sum("count").over(desc_window) - F.col("count")

    bucket_offsets = bucket_counts.select(
        group_col, "band", count_greater([group_col], "band").alias("above_band")
    )
    ranks_df = (
        share_counts.withColumn(
            "above_in_band", count_greater([group_col, "band"], share_col)
        )
        .join(bucket_offsets, [group_col, "band"])
        .select(
            group_col,
            share_col,
            F.expr("int(1 + above_band + above_in_band)").alias("place"),
        )
    )
    return df.join(ranks_df, [group_col, share_col])
