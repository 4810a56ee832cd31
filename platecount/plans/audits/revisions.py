"""Detect revisions and schema drift between consecutive snapshots of a market's CSV history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platecount.execution import distribute, materialize, materialize_for_size_stats
from platecount.functions.numbers import sum_or_zero
from platecount.operators.succession import with_next_fetch
from platecount.sources import wide_csv

# Key columns that identify a pair of consecutive releases.
_RELEASE_PAIR_KEYS = ("release_id", "previous_release_id", "country")


def diff_snapshots(releases: DataFrame) -> DataFrame:
    """Return the values each snapshot changed, within the months the previous snapshot covered."""
    registrations = F.col("registrations")
    is_later = F.col("is_later")
    pair_month_window = Window.partitionBy("release_id", "reg_month")
    lines = (
        wide_csv.explode_lines(wide_csv.parse_files(_pair_consecutive_files(releases)))
        .withColumn("was_covered", F.bool_or(~is_later).over(pair_month_window))
        .filter("was_covered")
    )
    return (
        wide_csv.unpivot_makes(lines)
        .filter(registrations != 0)
        .groupBy(*_RELEASE_PAIR_KEYS, "reg_month", "fuel_type", "make")
        .agg(
            sum_or_zero(F.when(~is_later, registrations)).alias("old_registrations"),
            sum_or_zero(F.when(is_later, registrations)).alias("new_registrations"),
        )
        .filter(F.col("old_registrations") != F.col("new_registrations"))
    )


def detect_header_drift(releases: DataFrame) -> DataFrame:
    """Return the make columns each snapshot added or removed, with their total registrations."""
    drifted_files = (
        wide_csv.parse_files(_pair_consecutive_files(releases))
        .withColumn("own_makes", F.array_except("header", _paired_file_value("header")))
        .filter(F.size("own_makes") > 0)
    )
    change_type = F.when(F.col("is_later"), "added").otherwise("removed")
    return (
        wide_csv.explode_lines(drifted_files)
        .withColumn("make", F.explode("own_makes"))
        .groupBy(*_RELEASE_PAIR_KEYS, "make", change_type.alias("drift"))
        .agg(sum_or_zero(wide_csv.get_make_count(F.col("make"))).alias("registrations"))
    )


def _pair_consecutive_files(releases: DataFrame) -> DataFrame:
    """Pair each well-formed, non-empty snapshot with its predecessor, as one row per ``body``.

    Both files are moved to the same partition as raw text, so parsed cells are never shuffled.
    Pairs of identical files are dropped.
    """
    non_empty = wide_csv.validate_releases(releases).filter(F.isnotnull("latest_month"))
    fetches = materialize(non_empty.select("country", "fetched_at", "release_id"))
    pair_members = (
        with_next_fetch(fetches, ["country"], tie_break=["release_id"])
        .filter(F.isnotnull("successor"))
        .select(
            "successor.release_id",
            F.col("release_id").alias("previous_release_id"),
            "country",
        )
        .withColumn("file_id", F.explode(F.array("previous_release_id", "release_id")))
    )
    bodies = releases.select(F.col("release_id").alias("file_id"), "body")
    return (
        bodies.join(materialize_for_size_stats(pair_members), "file_id")
        .select(
            *_RELEASE_PAIR_KEYS,
            (F.col("file_id") == F.col("release_id")).alias("is_later"),
            "body",
        )
        .transform(distribute, "release_id")
        .withColumn("differs", F.col("body") != _paired_file_value("body"))
        .filter("differs")
    )


def _paired_file_value(column: str) -> Column:
    pair_window = Window.partitionBy("release_id").orderBy("is_later")
    return F.coalesce(F.lag(column).over(pair_window), F.lead(column).over(pair_window))
