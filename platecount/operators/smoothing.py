"""Rolling windows over packed series.

Window size is measured in observations, so a window spans any months a market did not report. The
size may be a column and so vary per series. Smoothing requires no sort or shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platecount.errors import JobRejectedError
from platecount.operators.series import (
    sum_aligned_arrays,
    get_key_columns,
    unpack_series,
)


def rolling_sum(
    series: DataFrame, measures: Sequence[str], window: int | Column
) -> DataFrame:
    """Return one row of sums per complete window, dated at its last month. Nulls propagate."""
    if not isinstance(window, int):
        return _variable_window_sums(series, measures, window)
    if window < 1:
        raise JobRejectedError(
            f"a rolling window needs at least one observation, not {window}"
        )
    return _fixed_window_sums(series, measures, window)


def rolling_mean(
    series: DataFrame, measures: Sequence[str], window: int | Column
) -> DataFrame:
    """Return means over the :func:`rolling_sum` windows, dropping windows that contain a null."""
    sums_df = rolling_sum(series, measures, window).dropna(subset=list(measures))
    return sums_df.withColumns({name: F.col(name) / window for name in measures})


def _fixed_window_sums(
    series: DataFrame, measures: Sequence[str], window: int
) -> DataFrame:
    """Compute unrolled window sums, which support codegen unlike higher-order array functions."""

    def window_sum(name: str) -> Column:
        return reduce(
            add, (F.get(name, F.col("start") + offset) for offset in range(window))
        )

    windows_df = series.select(
        "*", F.posexplode(_slice_from("months", window)).alias("start", "reg_month")
    )
    sums = (window_sum(name).alias(name) for name in measures)
    return windows_df.select(*get_key_columns(series, measures), "reg_month", *sums)


def _variable_window_sums(
    series: DataFrame, measures: Sequence[str], window: Column
) -> DataFrame:
    """Compute window sums by adding shifted copies of each series, one per window position."""

    def window_sums(name: str) -> Column:
        return sum_aligned_arrays(
            F.transform(F.sequence(F.lit(1), window), lambda n: _slice_from(name, n))
        )

    sums = {name: window_sums(name) for name in measures}
    return unpack_series(
        series.withColumns({"months": _slice_from("months", window), **sums}), measures
    )


def _slice_from(array_col: str, position: int | Column) -> Column:
    return F.slice(array_col, position, F.size(array_col))
