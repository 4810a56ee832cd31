"""Full refresh of markets that publish their whole history in one wide CSV file.

A new history is appended and becomes current for its market once it is recorded in the small load
log, so refreshing one market does not rewrite any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platecount.execution import materialize, materialize_for_size_stats
from platecount.operators.aggregates import max_per_key
from platecount.operators.joins import null_safe_anti_join, semi_join
from platecount.plans.loads.archive import quarantine_files
from platecount.plans.loads.backlog import select_fetches, filter_unlogged_fetches
from platecount.schemas import FACTS, conform_schema
from platecount.sinks.table import Table
from platecount.sinks.warehouse import Warehouse
from platecount.sources.outcomes import Outcome
from platecount.sources.wide_csv import clean_wide_registrations, validate_releases

_LOAD_LOG_SCHEMA = {
    "country": "string",
    "release_id": "bigint",
    "fetched_at": "timestamp_ntz",
}


def history_table(warehouse: Warehouse) -> Table:
    """Return the long-format table of all loaded histories, including superseded ones.

    See :func:`read_current_histories` for the current ones only.
    """
    return warehouse.table("wide_history")


def load_log_table(warehouse: Warehouse) -> Table:
    """Return the log of loaded releases, including those that produced no rows."""
    return warehouse.log("wide_loads")


def run_log_table(warehouse: Warehouse) -> Table:
    """Return the log that records the validation outcome of every fetch."""
    return warehouse.log("wide_runs")


def filter_well_formed(outcomes: DataFrame) -> DataFrame:
    """Keep the outcomes of well-formed files, whether or not they passed the freshness check."""
    return outcomes.filter(F.col("outcome").isin(Outcome.UPDATED, Outcome.NOT_RELEASED))


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return ``country`` and ``release_id`` of each market's latest fetch.

    Ties are broken by the highest ``release_id``.
    """
    return max_per_key(fetches, ["country"], ["fetched_at", "release_id"]).drop(
        "fetched_at"
    )


def get_current_releases(outcomes: DataFrame) -> DataFrame:
    """Return each market's latest release that passed all validation checks."""
    return get_latest_fetches(outcomes.filter(F.col("outcome") == Outcome.UPDATED))


def parse_selected_releases(releases: DataFrame, selected: DataFrame) -> DataFrame:
    """Parse the selected releases into long format, filtering out other files before parsing."""
    return clean_wide_registrations(semi_join(releases, selected.select("release_id")))


def parse_all_vintages(releases: DataFrame) -> DataFrame:
    """Parse every well-formed release, fresh or not, keeping each figure's source line number."""
    well_formed_ids = materialize_for_size_stats(
        filter_well_formed(validate_releases(releases)).select("release_id")
    )
    return parse_selected_releases(releases, well_formed_ids).select(
        "release_id",
        "country",
        "line_no",
        "reg_month",
        "fuel_type",
        "make",
        "registrations",
    )


def log_releases(releases: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Validate unlogged fetches, append their outcomes to the run log, and return the full log."""
    log = run_log_table(warehouse)
    log.append(validate_releases(filter_unlogged_fetches(log, releases)))
    return log.read()


def quarantine_malformed(
    releases: DataFrame, log: DataFrame, warehouse: Warehouse
) -> None:
    """Quarantine the files marked as malformed in the run log."""
    quarantine_files(
        releases, log.filter(F.col("outcome") == Outcome.MALFORMED), "wide", warehouse
    )


def refresh_histories(
    releases: DataFrame, log: DataFrame, warehouse: Warehouse
) -> None:
    """Load each market's current release if it is in ``releases`` and not yet loaded.

    The current release is selected from the full run log, so a late-arriving older file replaces
    nothing, and a run that was interrupted after logging is completed by the next one.
    """
    history = history_table(warehouse)
    load_log = load_log_table(warehouse)
    if (
        history.last_batch() > load_log.last_batch()
    ):  # Recover from a failure between the writes
        stored_releases = history.read().select(*_LOAD_LOG_SCHEMA).distinct()
        load_log.append(
            _exclude_loaded(load_log, stored_releases), history.last_batch()
        )

    unloaded_ids = _exclude_loaded(
        load_log, get_current_releases(log).select("release_id")
    )
    pending_releases = materialize(
        semi_join(releases.select(*_LOAD_LOG_SCHEMA), unloaded_ids)
    )
    if load_log.exists() and pending_releases.isEmpty():
        return
    figures = clean_wide_registrations(select_fetches(releases, pending_releases))
    history.append(
        conform_schema(figures, {**FACTS, **_LOAD_LOG_SCHEMA}),
        load_log.last_batch() + 1,
    )
    load_log.append(pending_releases, history.last_batch())


def read_current_histories(
    warehouse: Warehouse, loads: DataFrame | None = None
) -> DataFrame:
    """Read the stored history of each market's most recently fetched release.

    The release is selected from ``loads``, which defaults to the full load log.
    """
    latest_loads = get_latest_fetches(
        load_log_table(warehouse).read() if loads is None else loads
    )
    release_ids = materialize_for_size_stats(latest_loads.select("release_id"))
    return semi_join(history_table(warehouse).read(), release_ids)


def drop_superseded(warehouse: Warehouse) -> None:
    """Delete superseded histories once they outnumber the current ones.

    This threshold amortizes the rewrite: it never costs more than the loads that triggered it.
    """
    load_log = load_log_table(warehouse)
    current_loads = semi_join(load_log.read(), get_latest_fetches(load_log.read()))
    if 2 * current_loads.count() < load_log.read().count():
        history_table(warehouse).overwrite(read_current_histories(warehouse))
        load_log.overwrite(current_loads)


def _exclude_loaded(load_log: Table, df: DataFrame) -> DataFrame:
    return (
        null_safe_anti_join(df, load_log.read().select("release_id"))
        if load_log.exists()
        else df
    )
