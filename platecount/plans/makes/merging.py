"""Incremental maintenance of fact summary tables, using a watermark on ``loaded_at``."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platecount.execution import materialize_for_size_stats
from platecount.operators.joins import semi_join
from platecount.sinks.table import Table

SummaryFn = Callable[[DataFrame], DataFrame]


def full_refresh(facts: DataFrame, summarise: SummaryFn, table: Table) -> DataFrame:
    """Overwrite ``table`` with the summary of all facts and reset the watermark for later merges."""
    summary = table.overwrite(summarise(facts))
    _marks(table).overwrite(
        _build_watermark(
            facts, _next_watermark(_timestamp_literal(datetime(1970, 1, 1)))
        )
    )
    return summary


class SummaryMerge:
    """A single incremental update of ``table``, which holds ``summarise(facts)``.

    Each run records a watermark just past the latest ``loaded_at`` it merged, so rows that arrive
    later must have a later timestamp. The next run resumes from that watermark regardless of its
    age, and a rerun on the same date reuses the original starting point. A table with no watermark
    is bootstrapped from the rows loaded before ``new_since``, which defaults to the first day of
    the run date's month. Once a watermark exists, ``new_since`` can only extend the lookback.
    """

    def __init__(
        self,
        facts: DataFrame,
        summarise: SummaryFn,
        table: Table,
        run_date: date,
        new_since: date | None = None,
    ):
        self._facts = facts
        self._summarise = summarise
        self._run_date = run_date
        self._table, self._marks = table, _marks(table)
        cutoff = datetime.combine(new_since or run_date.replace(day=1), time.min)
        if self._marks.exists():
            self._since = _timestamp_literal(
                min(self._last_mark(), cutoff if new_since else datetime.max)
            )
        else:
            self._since = _timestamp_literal(cutoff)
            table.overwrite(summarise(self.older(facts)))
            self._marks.append(_build_watermark(facts.limit(0), self._since))

    def older(self, facts: DataFrame) -> DataFrame:
        """Return the rows loaded before this run's starting watermark."""
        return facts.filter(F.col("loaded_at") < self._since)

    def run(self, keys: Sequence[str]) -> DataFrame:
        """Replace the ``keys`` groups that have new rows and return all fact rows in those groups.

        Groups are recomputed rather than adjusted by a delta, so the merge is idempotent.
        """
        new_facts = self._facts.filter(F.col("loaded_at") >= self._since)
        affected_keys = materialize_for_size_stats(new_facts.select(*keys).distinct())
        affected_facts = semi_join(self._facts, affected_keys)
        self._table.replace_groups(self._summarise(affected_facts), affected_keys)
        end_of_day = _timestamp_literal(datetime.combine(self._run_date, time.max))
        watermark = F.least(_next_watermark(self._since), end_of_day)
        self._marks.append(_build_watermark(new_facts, watermark, self._run_date))
        return affected_facts

    def _last_mark(self) -> datetime:
        is_prior_run = F.isnull("run_date") | (
            F.col("run_date") < F.lit(self._run_date)
        )
        return (
            self._marks.read()
            .filter(is_prior_run)
            .agg(F.max("merged_before"))
            .first()[0]
        )


def _marks(table: Table) -> Table:
    return Table(table.spark, f"{table.path}/marks", key=None)


def _build_watermark(
    facts: DataFrame, watermark: Column, run_date: date | None = None
) -> DataFrame:
    return facts.agg(watermark, F.lit(run_date).cast("date")).toDF(
        "merged_before", "run_date"
    )


def _next_watermark(default: Column) -> Column:
    return F.coalesce(F.max("loaded_at") + F.expr("INTERVAL 1 MICROSECOND"), default)


def _timestamp_literal(value: datetime) -> Column:
    return F.lit(value.isoformat()).cast("timestamp_ntz")
