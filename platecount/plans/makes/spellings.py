"""Fuzzy matching and clustering of make spellings that refer to the same manufacturer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platecount.execution import materialize
from platecount.functions.numbers import sum_or_zero
from platecount.operators.aggregates import sum_registrations_by
from platecount.operators.components import connected_components
from platecount.operators.joins import union_by_name
from platecount.operators.similarity import join_by_edit_distance, find_one_edit_edges

# Shorter names are too often one edit apart for that to reliably indicate a typo.
MIN_FUZZY_MATCH_LENGTH = 6


def alias_suggestions(
    facts: DataFrame, aliases: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return each unmapped make's closest alias and its volume, ignoring case and padding."""
    unmapped_makes = (
        _market_spellings(facts)
        .groupBy("spelling")
        .agg(
            F.count("*").alias("n_countries"),
            sum_or_zero("registrations").alias("registrations"),
        )
        .join(aliases, "spelling", "left_anti")
        .withColumnRenamed("spelling", "make")
    )
    candidate_pairs = join_by_edit_distance(
        unmapped_makes.withColumn("plain_make", F.trim(F.lower("make"))),
        "plain_make",
        aliases.withColumn("plain_spelling", F.trim(F.lower("spelling"))),
        "plain_spelling",
        max_distance,
    )
    best_match = F.min(F.struct("distance", "spelling", "maker")).alias("nearest")
    return (
        candidate_pairs.groupBy("make", "n_countries", "registrations")
        .agg(best_match)
        .select(
            "make",
            "nearest.spelling",
            "nearest.maker",
            "nearest.distance",
            "n_countries",
            "registrations",
        )
    )


def cluster_spellings(facts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Label each spelling with its cluster's best-selling spelling and the cluster size.

    Two spellings are linked if they are aliases of the same maker, if they differ only in case,
    punctuation and non-ASCII characters, or if they appear in the same market and are one edit
    apart. Clusters are the connected components of the resulting graph.
    """
    spellings = materialize(
        _market_spellings(facts).withColumn("folded", _normalize_spelling("spelling"))
    )
    fuzzy_candidates = spellings.filter(F.length("folded") >= MIN_FUZZY_MATCH_LENGTH)
    edges = find_one_edit_edges(fuzzy_candidates, ["country"], "folded").union(
        _alias_edges(aliases)
    )

    members = materialize(
        sum_registrations_by(union_by_name(spellings, aliases), "spelling")
        .fillna(0.0, "registrations")
        .withColumn("node", _node_key("spelling"))
        .join(connected_components(edges), "node", "left")
        .select("spelling", "registrations", F.coalesce("root", "node").alias("root"))
    )
    top_spelling = F.min_by("spelling", F.struct(-F.col("registrations"), "spelling"))
    clusters = members.groupBy("root").agg(
        top_spelling.alias("group_label"), F.count("*").alias("group_size")
    )
    return members.join(clusters, "root").select(
        "spelling", "group_label", "group_size"
    )


def _market_spellings(facts: DataFrame) -> DataFrame:
    facts_with_make = facts.filter(F.col("make").isNotNull())
    return sum_registrations_by(
        facts_with_make, "country", F.col("make").alias("spelling")
    )


def _alias_edges(aliases: DataFrame) -> DataFrame:
    """Build edges from each of a maker's spellings to one representative spelling."""
    nodes = aliases.select("maker", _node_key("spelling").alias("a"))
    return nodes.join(
        nodes.groupBy("maker").agg(F.min("a").alias("b")), "maker"
    ).select("a", "b")


def _normalize_spelling(spelling_col: str) -> Column:
    return F.lower(F.regexp_replace(spelling_col, "[^A-Za-z0-9]+", ""))


def _node_key(spelling_col: str) -> Column:
    """Return the graph node key: the normalized spelling, or the original if that is empty."""
    return F.coalesce(
        F.nullif(_normalize_spelling(spelling_col), F.lit("")), spelling_col
    )
