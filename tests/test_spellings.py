"""Tests for alias suggestions and spelling clusters against a brute-force pairwise comparison."""

import re
from collections import Counter, defaultdict
from itertools import combinations

from platecount.plans.makes import spellings
from tests.support.builders import make_fact_row, create_facts_df, create_df
from tests.support.compare import assert_rows_equal
from tests.support.plain import edit_distance, find_connected_components


def get_spelling_usage(results) -> tuple[Counter, dict[str, set]]:
    """Return the total registrations and the set of markets for each spelling in the fact table."""
    volumes, markets = Counter(), defaultdict(set)
    for row in results.input("monthly_registrations"):
        if row["make"] is not None:
            volumes[row["make"]] += row["registrations"] or 0
            markets[row["make"]].add(row["country"])
    return volumes, markets


def is_within_edit_distance(a: str, b: str, max_distance: int) -> bool:
    return abs(len(a) - len(b)) <= max_distance and edit_distance(a, b) <= max_distance


def test_suggests_closest_known_alias(results):
    def normalize(text: str) -> str:
        return text.lower().strip(" ")

    volumes, markets = get_spelling_usage(results)
    aliases = [(row["spelling"], row["maker"]) for row in results.input("make_aliases")]
    expected = []
    for make in markets.keys() - dict(aliases).keys():
        candidates = [
            alias
            for alias in aliases
            if is_within_edit_distance(normalize(make), normalize(alias[0]), 2)
        ]
        if candidates:
            distance, alias = min(
                (edit_distance(normalize(make), normalize(a[0])), a) for a in candidates
            )
            expected.append((make, *alias, distance, len(markets[make]), volumes[make]))
    assert expected
    assert_rows_equal(results["alias_suggestions"], expected)


def test_clusters_spellings_by_alias_normalized_name_and_edit_distance(results):
    volumes, markets = get_spelling_usage(results)
    makers = defaultdict(set)
    for row in results.input("make_aliases"):
        makers[row["spelling"]].add(row["maker"])
    normalized = {
        name: re.sub("[^A-Za-z0-9]", "", name).lower() for name in [*markets, *makers]
    }

    def is_linked(a: str, b: str) -> bool:
        if makers[a] & makers[b] or normalized[a] == normalized[b] != "":
            return True
        is_long = min(len(normalized[a]), len(normalized[b])) >= 6
        return (
            is_long
            and bool(markets[a] & markets[b])
            and is_within_edit_distance(normalized[a], normalized[b], 1)
        )

    groups = find_connected_components(
        normalized, (pair for pair in combinations(normalized, 2) if is_linked(*pair))
    )
    assert_rows_equal(
        results["make_spelling_groups"],
        [
            (
                name,
                min(group, key=lambda member: (-volumes[member], member)),
                len(group),
            )
            for group in groups
            for name in group
        ],
    )


def test_fuzzy_match_requires_long_names_in_same_market(spark):
    makes_by_market = {
        "aa": ["Altamira", "Altamora", "Kia", "Kio", "电"],
        "bb": ["Altamiro", "ALTA-MORA", "车"],
    }
    rows = [
        make_fact_row(market, "2023-01", make, "BEV", 1)
        for market in makes_by_market
        for make in makes_by_market[market]
    ]
    aliases_df = create_df(spark, spelling=["Altamira", "A.M."], maker=["Altamira"] * 2)
    assert_rows_equal(
        spellings.cluster_spellings(create_facts_df(spark, rows), aliases_df),
        [
            *(
                (name, "ALTA-MORA", 4)
                for name in ["Altamira", "Altamora", "ALTA-MORA", "A.M."]
            ),
            *((name, name, 1) for name in ["Altamiro", "Kia", "Kio", "电", "车"]),
        ],
    )
