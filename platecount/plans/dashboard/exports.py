"""Process the queue of CSV export requests.

All requests are served by one scan of the facts for the requested markets. Each series is packed
into a single row, and only these packed rows are joined to the requests, then smoothed with each
request's window size. They are exploded in the task that writes them, so the exported rows are
never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platecount.defaults import MAX_WINDOW, MAKER_SHARE_START, WORLD
from platecount.execution import materialize
from platecount.functions.labels import country_label, fuel_class
from platecount.operators.joins import (
    salted_join,
    semi_join,
    semi_join_if_broadcastable,
)
from platecount.operators.periods import filter_from_month
from platecount.operators.smoothing import rolling_mean
from platecount.plans.adoption import curves, series
from platecount.plans.dashboard import fuels, makers
from platecount.sinks.table import PARTITION_COLUMN, repartition_by_bucket
from platecount.sinks.warehouse import Warehouse

# Approximate output rows per series and per market (all fuels or leaders). Only used to size tasks.
_ROWS_PER_SERIES = 200
_ROWS_PER_MARKET = 1500


class Dataset(IntEnum):
    """Dashboard datasets, identified by the ID used in export requests."""

    FUEL_MIX = 1
    MAKER_SHARE = 2
    ADOPTION_CURVE = 3
    LEADING_MAKES = 4


def requested_markets() -> Column:
    """Return a request's distinct market codes, lowercased and in their original order."""
    return F.array_distinct(F.transform("countries", lambda code: F.lower(code)))


def rejection_reason() -> Column:
    """Return ``no_country`` or ``bad_options`` for an invalid request, and null for a valid one."""
    dataset = F.col("dataset")
    has_maker_and_fuel = F.isnotnull("maker") & F.isnotnull("fuel_type")
    has_valid_options = (
        dataset.isin([member.value for member in Dataset])
        & F.coalesce("rolling_window", F.lit(1)).between(1, MAX_WINDOW)
        & ((dataset != Dataset.MAKER_SHARE.value) | has_maker_and_fuel)
    )
    no_country = F.when(_first_market().isNull(), "no_country")
    return no_country.when(~has_valid_options.eqNullSafe(True), "bad_options")


def export_pending(
    queue: DataFrame,
    facts: DataFrame,
    dataset: Dataset,
    build_rows: Callable[[DataFrame, DataFrame], DataFrame],
    warehouse: Warehouse,
) -> DataFrame:
    """Process a dataset's pending requests and return all of its exported rows.

    A run first claims its requests under the next batch ID, then writes their rows under that ID.
    Claims from a batch that was never written are ignored, so a restart reprocesses those requests.
    Invalid requests are logged to ``logs/<dataset>_rejects`` with their ``reason``.
    """
    name = dataset.name.lower()
    exports = warehouse.exports(name)
    claims = warehouse.log(f"{name}_requests")
    batch_id = exports.last_batch() + 1

    pending = queue.filter(F.col("dataset") == dataset.value)
    claimed = pending.select("request_id", F.lit(batch_id).alias("batch_id"))
    if claims.exists():
        processed = claims.read().filter(F.col("batch_id") < batch_id)
        pending = pending.join(processed, "request_id", "left_anti")
        claimed = claimed.unionByName(processed)
    claims.overwrite(
        claimed.groupBy("request_id").agg(F.min("batch_id").alias("batch_id"))
    )
    rejects = pending.select("request_id", rejection_reason().alias("reason")).dropna(
        subset="reason"
    )
    warehouse.log(f"{name}_rejects").append_new(rejects, ["request_id"])
    rows = build_rows(pending, _filter_requested_markets(facts, pending, dataset))
    exports.append(rows, batch_id, dealt=True)
    return exports.read()


def _filter_requested_markets(
    facts: DataFrame, requests: DataFrame, dataset: Dataset
) -> DataFrame:
    """Filter facts to the requested markets. Only the world adoption curve needs all markets."""
    markets = materialize(
        requests.select(_explode_markets().alias("country")).distinct()
    )
    if (
        dataset is Dataset.ADOPTION_CURVE
        and not markets.filter(F.col("country") == WORLD).isEmpty()
    ):
        return facts
    return semi_join_if_broadcastable(facts, markets)


def fuel_mix_rows(queue: DataFrame, facts: DataFrame) -> DataFrame:
    """Return smoothed fuel shares, or volumes if requested, for each request's first market."""
    requests = _select_requests(queue, Dataset.FUEL_MIX, _first_market(), "as_share")
    results = _join_and_partition_results(
        requests, fuels.fuel_series(facts), ["country"], _ROWS_PER_MARKET
    )
    mix = fuels.smooth_fuel_mix(results, _window_size())
    amount = F.when(~F.col("as_share"), F.col("registrations")).otherwise(
        F.col("share")
    )
    return mix.select(
        "request_id", "country", "reg_month", "fuel", amount.alias("amount")
    )


def leader_rows(queue: DataFrame, facts: DataFrame) -> DataFrame:
    """Return smoothed sales of the top battery-electric makes in each request's first market."""
    requests = _select_requests(queue, Dataset.LEADING_MAKES, _first_market())
    sales = _join_and_partition_results(
        requests, makers.pack_leader_sales(facts), ["country"], _ROWS_PER_MARKET
    )
    return rolling_mean(sales, ["registrations"], _window_size()).select(
        "request_id", "country", "make", "reg_month", "width", "registrations"
    )


def maker_share_rows(
    queue: DataFrame, facts: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return the smoothed market share for each request's maker, fuel and markets."""
    requests = _comparison_requests(queue)
    requested_keys = requests.select("country", "fuel").distinct()
    packed_series = makers.maker_series(
        semi_join(makers.aggregate_maker_months(facts, aliases), requested_keys)
    )
    results = _join_and_partition_results(
        requests, packed_series, ["country", "fuel", "maker"], _ROWS_PER_SERIES
    )
    shares = makers.smooth_maker_share(results, _window_size())
    return shares.select("request_id", "country", "reg_month", "market_share")


def find_missing_markets(
    queue: DataFrame, facts: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return each comparison request's markets that have no rows for its maker and fuel."""
    make_aliases = aliases.withColumnRenamed("spelling", "make")
    maker_facts = filter_from_month(facts, MAKER_SHARE_START).join(make_aliases, "make")
    existing_keys = maker_facts.select("country", fuel_class(), "maker").distinct()
    label = country_label(F.col("country")).alias("country_label")
    missing = _comparison_requests(queue).join(
        existing_keys, existing_keys.columns, "left_anti"
    )
    return missing.select("request_id", "country", label, "maker", "fuel_type")


def adoption_curve_rows(queue: DataFrame, facts: DataFrame) -> DataFrame:
    """Return observed and fitted shares per requested market (or world) and backtest cutoff.

    Each distinct curve is fitted once and shared by all requests for it.
    """
    requests = _select_requests(
        queue, Dataset.ADOPTION_CURVE, _explode_markets(), "months_back"
    ).withColumn("months_back", F.explode(F.array_distinct("months_back")))
    curve_keys = ["country", "window_size", "months_back"]
    observed = series.pack_observations(
        series.with_world_total(series.build_observations(facts))
    )
    fit_inputs = observed.join(requests.select(*curve_keys).distinct(), "country")
    fitted = curves.fit_backtests(fit_inputs, curve_keys, _window_size())
    return curves.project_curves(
        _join_and_partition_results(requests, fitted, curve_keys, _ROWS_PER_SERIES)
    ).select("request_id", "country", "months_back", "reg_month", "observed", "fitted")


def _join_and_partition_results(
    requests: DataFrame, results: DataFrame, on: list[str], rows_per_request: int
) -> DataFrame:
    """Join packed results to their requests and repartition by request ID bucket for writing."""
    joined = salted_join(requests, results, on)
    return repartition_by_bucket(
        joined, "request_id", requests.count() * rows_per_request
    ).drop(PARTITION_COLUMN)


def _select_requests(
    queue: DataFrame, dataset: Dataset, market: Column, *options: Column | str
) -> DataFrame:
    """Select a dataset's valid requests, deduplicating retries. A null window defaults to 1."""
    return (
        queue.filter((F.col("dataset") == dataset.value) & rejection_reason().isNull())
        .distinct()
        .select(
            "request_id",
            market.alias("country"),
            F.coalesce("rolling_window", F.lit(1)).alias("window_size"),
            *options,
        )
    )


def _comparison_requests(queue: DataFrame) -> DataFrame:
    return _select_requests(
        queue,
        Dataset.MAKER_SHARE,
        _explode_markets(),
        "maker",
        "fuel_type",
        fuel_class(),
    )


def _window_size() -> Column:
    return F.col("window_size")


def _first_market() -> Column:
    return F.lower(F.get("countries", 0))


def _explode_markets() -> Column:
    return F.explode(requested_markets())
