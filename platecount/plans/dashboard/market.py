"""Dashboard chart data for a single market."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platecount.defaults import MAX_WINDOW, MAX_BACKTEST_MONTHS
from platecount.errors import JobRejectedError
from platecount.execution import materialize
from platecount.functions.months import latest_expected_month, format_month
from platecount.operators.aggregates import sum_registrations_by
from platecount.operators.joins import union_by_name
from platecount.plans.adoption import curves
from platecount.plans.dashboard import fuels, makers
from platecount.plans.dashboard.exports import Dataset

logger = logging.getLogger(__name__)

_FUEL_CHARTS = {Dataset.FUEL_MIX, Dataset.ADOPTION_CURVE}


@dataclass(frozen=True)
class ChartSelection:
    """Chart options selected by the user in the dashboard."""

    country: str
    window: int
    fuel: str
    months_back: Sequence[int]

    def __post_init__(self):
        if not 1 <= self.window <= MAX_WINDOW:
            raise JobRejectedError(
                f"the window must be 1 to {MAX_WINDOW}, not {self.window}"
            )
        if not self.months_back or not all(
            0 <= n <= MAX_BACKTEST_MONTHS for n in self.months_back
        ):
            raise JobRejectedError(
                f"cut-offs must be 0 to {MAX_BACKTEST_MONTHS}, not {self.months_back}"
            )


def get_allowed_charts(coverage: DataFrame, country: str) -> set[Dataset]:
    """Return the charts the coverage list allows for a market, logging a warning for the rest."""
    entry = coverage.filter(F.col("country") == country).first()
    allowed = (
        set() if entry is None else set(Dataset) if entry.has_makes else _FUEL_CHARTS
    )
    if excluded := [chart.name.lower() for chart in Dataset if chart not in allowed]:
        logger.warning(
            "the coverage list refuses %s for %r", ", ".join(excluded), country
        )
    return allowed


def build_market_charts(
    facts: DataFrame,
    aliases: DataFrame,
    allowed_charts: set[Dataset],
    selection: ChartSelection,
    run_date: date,
) -> DataFrame:
    """Return the ``amount`` per ``series`` and month for one market's allowed charts."""
    totals = materialize(
        sum_registrations_by(facts, "country", "reg_month", "make", "fuel_type")
    )
    shares = makers.maker_market_share(
        totals, aliases, selection.fuel, selection.window
    )
    backtests = curves.scurve_backtest(totals, selection.months_back, selection.window)
    leaders = makers.leader_series(totals, window=selection.window)
    charts = {
        Dataset.FUEL_MIX: (
            fuels.fuel_mix_series(totals, selection.window),
            "fuel",
            "share",
        ),
        Dataset.MAKER_SHARE: (shares, "maker", "market_share"),
        Dataset.ADOPTION_CURVE: (backtests, "kind", "share"),
        Dataset.LEADING_MAKES: (leaders, "make", "registrations"),
    }
    chart_dfs = (
        df.withColumnsRenamed({series_col: "series", amount_col: "amount"})
        .withColumn("dataset", F.lit(chart.value))
        .filter(F.lit(chart in allowed_charts))
        for chart, (df, series_col, amount_col) in charts.items()
    )
    cutoff = F.add_months(latest_expected_month(F.lit(run_date)), -F.col("months_back"))
    label = F.when(F.col("months_back") > 0, format_month(cutoff, in_words=True))
    columns = (
        "country",
        "dataset",
        "series",
        "months_back",
        "reg_month",
        "amount",
        "width",
    )
    return union_by_name(*chart_dfs).select(*columns, label.alias("cutoff_label"))
