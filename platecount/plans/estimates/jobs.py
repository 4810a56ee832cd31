"""Entry points for forecasts, nowcasts and make-by-fuel estimates.

The default dates are in the past so that results can be compared with reported actuals.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from platecount.defaults import RUN_DATE
from platecount.plans.estimates import allocation, seasonal
from platecount.sources.tables import read_table, scan_registrations

_LAST_YEAR = RUN_DATE.year - 1
_NOWCAST_RUN_DATE = date(_LAST_YEAR, 7, 10)


def registration_forecast(
    spark: SparkSession, data_dir: str, year: int = _LAST_YEAR
) -> DataFrame:
    """Forecast a year of each market's monthly totals from its historical seasonality and trend.

    The model is trained only on data before ``year``. Each row has the ``forecast``, a seasonal
    naive ``baseline`` (the same month a year earlier), and the ``actual`` total if known.
    """
    return seasonal.forecast_year(scan_registrations(spark, data_dir), year)


def late_market_nowcast(
    spark: SparkSession, data_dir: str, run_date: date = _NOWCAST_RUN_DATE
) -> DataFrame:
    """Estimate last month's total for markets that had not reported it by the run date.

    This allows a world total to be published early. Each row has the ``estimate``, the market's
    last known total as a ``baseline``, and the ``actual`` total if it has since arrived.
    """
    return seasonal.nowcast(scan_registrations(spark, data_dir), run_date)


def make_fuel_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate make-by-fuel figures where only separate make and fuel totals are published.

    A make's fuel mix in other markets is used as a prior. Its estimates sum to its published
    total, and each fuel's published share of the month is preserved.
    """
    return allocation.allocate_make_fuel(
        read_table(spark, data_dir, "make_totals"),
        read_table(spark, data_dir, "fuel_totals"),
        scan_registrations(spark, data_dir),
    )
