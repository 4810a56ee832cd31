"""Make-by-fuel estimates for markets that publish only totals by make and totals by fuel.

Each make is seeded with its fuel mix in the markets that do publish one. Iterative proportional
fitting (Deming and Stephan, 1940) then scales each month's matrix to match both marginal totals.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platecount.execution import distribute
from platecount.functions.labels import fuel_class
from platecount.functions.numbers import coalesce_zero
from platecount.operators.aggregates import get_latest_totals, sum_registrations_by

# Pickle this module by value so executors can run the solver without the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Added to every seed weight so that all make-fuel cells are positive and a solution always exists.
MIN_WEIGHT = 0.01

_TOLERANCE = 1e-13
_MOST_SWEEPS = 100_000


def allocate_make_fuel(
    make_totals: DataFrame, fuel_totals: DataFrame, facts: DataFrame
) -> DataFrame:
    """Compute an ``estimate`` per market, month, make and fuel from the latest positive totals.

    A make's estimates sum to its published total. If the two breakdowns disagree on the monthly
    total, the fuel totals are rescaled to match the make totals. Each month's matrix comes from a
    single published sheet, so it is small enough to be solved within one row.
    """
    month_keys = ["country", "reg_month"]
    fuel_struct = F.struct("fuel_type", fuel_class(), "registrations")
    fuels = (
        _positive_figures(fuel_totals, "fuel_type")
        .groupBy(*month_keys)
        .agg(F.sort_array(F.collect_list(fuel_struct)).alias("fuels"))
    )
    make_struct = F.struct(
        "make", "registrations", F.transform("fuels", _seed_weight).alias("weights")
    )
    matrices = (
        _positive_figures(make_totals, "make")
        .withColumn("brand", F.upper("make"))
        .join(_compute_fuel_mixes(facts), "brand", "left")
        .transform(distribute, *month_keys)
        .join(fuels, month_keys)
        .groupBy(*month_keys)
        .agg(
            F.collect_list(make_struct).alias("makes"),
            F.any_value("fuels").alias("fuels"),
        )
    )
    estimates = F.pandas_udf(_balance_batch, "array<double>")(
        F.flatten("makes.weights"), "makes.registrations", "fuels.registrations"
    )
    cell = F.col("estimates")[F.col("row") * F.size("fuels") + F.col("column")]
    return (
        matrices.withColumn("estimates", estimates)
        .select("*", F.posexplode("makes.make").alias("row", "make"))
        .select("*", F.posexplode("fuels.fuel_type").alias("column", "fuel_type"))
        .select(*month_keys, "make", "fuel_type", cell.alias("estimate"))
    )


def _positive_figures(totals: DataFrame, label_col: str) -> DataFrame:
    labelled = totals.where(F.col(label_col).isNotNull())
    return get_latest_totals(labelled, label_col).where(F.col("registrations") > 0)


def _compute_fuel_mixes(facts: DataFrame) -> DataFrame:
    """Sum worldwide sales per uppercased make, in total (``sold``) and by known fuel."""
    sales = facts.where(F.col("registrations") > 0)
    fuel_entry = F.when(F.col("fuel").isNotNull(), F.struct("fuel", "registrations"))
    return (
        sum_registrations_by(sales, F.upper("make").alias("brand"), fuel_class())
        .groupBy("brand")
        .agg(
            F.sum("registrations").alias("sold"),
            F.map_from_entries(F.collect_list(fuel_entry)).alias("sold_by_fuel"),
        )
    )


def _seed_weight(fuel: Column) -> Column:
    return MIN_WEIGHT + coalesce_zero(
        F.try_element_at("sold_by_fuel", fuel["fuel"]) / F.col("sold")
    )


def _balance_batch(
    weights: pd.Series, rows: pd.Series, columns: pd.Series
) -> pd.Series:
    return pd.Series(list(map(balance, weights, rows, columns)), dtype=object)


def balance(
    weights: np.ndarray, row_sums: np.ndarray, column_sums: np.ndarray
) -> np.ndarray:
    """Scale a flattened positive matrix to the given sums by iterative proportional fitting."""
    matrix = weights.reshape(len(row_sums), len(column_sums))
    target_column_sums = column_sums * (row_sums.sum() / column_sums.sum())
    column_factors = target_column_sums
    for _ in range(_MOST_SWEEPS):
        row_factors = row_sums / (matrix @ column_factors)
        correction = target_column_sums / (row_factors @ matrix * column_factors)
        if abs(correction - 1).max() < _TOLERANCE:
            return (matrix * np.outer(row_factors, column_factors)).ravel()
        column_factors = column_factors * correction
    raise ArithmeticError(
        f"a make-by-fuel table is not balanced after {_MOST_SWEEPS} sweeps"
    )
