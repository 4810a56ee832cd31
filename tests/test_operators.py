"""Tests for the shared operators, mostly against brute-force results on random data."""

from datetime import datetime, timedelta
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from platecount.errors import JobRejectedError
from platecount.operators import joins, series, smoothing
from platecount.operators.aggregates import sum_by_fuel_month
from platecount.operators.clustering import assign_kmeans_clusters
from platecount.operators.components import connected_components
from platecount.operators.ranking import rank_by_share, top_makes
from platecount.operators.similarity import join_by_edit_distance, find_one_edit_edges
from platecount.operators.succession import with_next_fetch
from platecount.schemas import conform_schema
from tests.support.builders import (
    make_fact_row,
    create_facts_df,
    create_df,
    month,
    month_at,
)
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.plain import edit_distance, find_connected_components


@pytest.fixture
def random() -> Random:
    return Random(11)


@pytest.fixture
def packed(spark):
    """Return one packed series built from unsorted rows with missing months and a null value."""
    values = {9: 16.0, 0: 2.0, 1: 4.0, 5: 9.0, 6: None, 8: 10.0}
    months = [month_at(index) for index in values]
    monthly_df = create_df(
        spark, country=["aa"] * 6, reg_month=months, n=list(values.values())
    )
    return series.pack_series(monthly_df, ["country"], ["n"])


def generate_words(random: Random, n: int, max_length: int) -> list[str]:
    return sorted(
        {
            "".join(random.choices("abé", k=random.randint(0, max_length)))
            for _ in range(n)
        }
    )


def test_rolling_mean_spans_gaps_and_drops_incomplete_windows(packed):
    assert_rows_equal(
        smoothing.rolling_mean(packed, ["n"], 2),
        [("aa", month_at(1), 3.0), ("aa", month_at(5), 6.5), ("aa", month_at(9), 13.0)],
    )


@pytest.mark.parametrize("window", [1, 3, 6, 7])
def test_column_window_size_matches_fixed_window_size(packed, window):
    expected = collect_rows(smoothing.rolling_sum(packed, ["n"], window))
    assert len(expected) == 7 - window
    assert collect_rows(smoothing.rolling_sum(packed, ["n"], F.lit(window))) == expected


def test_window_size_one_leaves_values_unchanged(packed):
    unpacked_df = series.unpack_series(packed, ["n"])
    assert collect_rows(smoothing.rolling_sum(packed, ["n"], 1)) == collect_rows(
        unpacked_df
    )


def test_window_size_zero_is_rejected(packed):
    with pytest.raises(JobRejectedError):
        smoothing.rolling_mean(packed, ["n"], 0)


@pytest.mark.parametrize(
    ("n", "left"), [(0, [0, 1, 5, 6, 8, 9]), (4, [0, 1]), (36, [])]
)
def test_drop_last_periods_counts_observations(packed, n, left):
    remaining_df = series.unpack_series(
        series.drop_last_periods(packed, ["n"], F.lit(n)), ["n"]
    )
    assert collect_rows(remaining_df, "reg_month") == [
        (month_at(index),) for index in left
    ]


def test_fuel_grid_includes_only_months_and_fuels_observed_per_market(spark):
    rows = [
        make_fact_row("aa", "2023-01", "A", "BEV", 1),
        make_fact_row("aa", "2023-03", "A", None, 2),
        make_fact_row("bb", "2023-02", "A", "ICE", 3),
    ]
    grids_df = series.build_fuel_grids(sum_by_fuel_month(create_facts_df(spark, rows)))
    assert_rows_equal(
        series.unpack_series(series.explode_fuel_grids(grids_df), ["registrations"]),
        [
            ("aa", "BEV", month("2023-01"), 1),
            ("aa", "BEV", month("2023-03"), 0),
            ("aa", None, month("2023-01"), 0),
            ("aa", None, month("2023-03"), 2),
            ("bb", "ICE", month("2023-02"), 3),
        ],
    )


def test_top_makes_breaks_ties_by_name_with_nulls_last(spark):
    sales_df = create_df(
        spark, country=["aa"] * 4, make=[None, "b", "C", "D"], bev_sales=[5, 5, 5, 1]
    )
    top_df = top_makes(sales_df, ["country"], k=3)
    assert collect_rows(top_df, "place", "make") == [(1, "C"), (2, "b"), (3, None)]


def test_rank_by_share_matches_standard_rank(spark, random):
    choices = [-20.0, -1.0, 0.0, 0.001, 0.002, 0.01, 33.3, 100.0, 100.5, 250.0]
    rows = [(random.randrange(3), random.choice(choices)) for _ in range(90)]
    shares_df = create_df(
        spark, year=[row[0] for row in rows], share=[row[1] for row in rows]
    )
    assert_rows_equal(
        rank_by_share(shares_df, "year", "share"),
        [
            (year, share, 1 + sum(y == year and s > share for y, s in rows))
            for year, share in rows
        ],
    )


def test_with_next_fetch_crosses_day_boundaries_and_breaks_ties(spark, random):
    times = [
        datetime(2024, 1, 1) + timedelta(hours=8 * random.randrange(30))
        for _ in range(80)
    ]
    markets = random.choices(["aa", "bb"], k=80)
    fetches_df = create_df(
        spark, country=markets, fetched_at=times, release_id=range(80)
    )
    expected = []
    for market in ("aa", "bb"):
        market_fetches = sorted(
            (times[n], n) for n in range(80) if markets[n] == market
        )
        expected += pairwise([*(n for _, n in market_fetches), None])
    result_df = with_next_fetch(fetches_df, ["country"], ["release_id"])
    assert_rows_equal(
        result_df.select("release_id", F.col("successor.release_id").alias("next")),
        expected,
    )


@pytest.mark.parametrize("limit", [0, 1, 2])
def test_join_by_edit_distance_finds_all_pairs_within_limit(spark, random, limit):
    left = generate_words(random, 80, 7)
    right = generate_words(random, 30, 7)
    pairs_df = join_by_edit_distance(
        create_df(spark, a=left), "a", create_df(spark, b=right), "b", limit
    )
    distances = [(a, b, edit_distance(a, b)) for a in left for b in right]
    assert_rows_equal(
        pairs_df.distinct(), [pair for pair in distances if pair[2] <= limit]
    )


def test_one_edit_edges_connect_strings_only_within_a_group(spark, random):
    rows = [
        (group, text) for group in range(4) for text in generate_words(random, 12, 5)
    ]
    texts = [text for _, text in rows]
    edges_df = find_one_edit_edges(
        create_df(spark, g=[g for g, _ in rows], text=texts), ["g"], "text"
    )
    expected = [
        (a, b)
        for (g, a), (h, b) in combinations(rows, 2)
        if g == h and edit_distance(a, b) == 1
    ]
    assert find_connected_components(
        texts, collect_rows(edges_df)
    ) == find_connected_components(texts, expected)


def test_connected_components_handles_long_chains_and_hubs(spark, random):
    chain_edges = list(pairwise(random.sample(range(60), 60)))
    hub_edges = [(150, leaf) for leaf in range(100, 200)]
    edges = chain_edges + hub_edges + [(300, 301), (301, 300), (400, 400)]
    result_df = connected_components(
        create_df(spark, a=[a for a, _ in edges], b=[b for _, b in edges])
    )
    groups = find_connected_components({node for edge in edges for node in edge}, edges)
    assert_rows_equal(
        result_df,
        [(node, min(group)) for group in groups for node in group - {min(group)}],
    )


def test_kmeans_finds_clusters_regardless_of_partitioning(spark, random):
    centroids = [10.0 + 40 * (n % 3) for n in range(60)]
    df = create_df(
        spark, id=range(60), x=[random.gauss(centroid, 2) for centroid in centroids]
    )
    for partitioned_df in (df.coalesce(1), df.repartition(5)):
        result_df = assign_kmeans_clusters(partitioned_df, "id", ["x"], 3)
        assert collect_rows(result_df, "id", "cluster") == [
            (n, n % 3 + 1) for n in range(60)
        ]


def test_kmeans_assigns_identical_points_to_one_cluster(spark):
    result_df = assign_kmeans_clusters(
        create_df(spark, id=range(9), x=[1.0] * 9), "id", ["x"], 5
    )
    assert set(collect_rows(result_df, "cluster")) == {(1,)}


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    requests_df = create_df(spark, request_id=range(400), country=["aa"] * 399 + ["zz"])
    responses_df = create_df(
        spark, country=["aa", "aa", "bb"], fuel=["BEV", "ICE", "BEV"]
    )
    joined_df = joins.salted_join(requests_df, responses_df, ["country"])
    rows = collect_rows(joined_df.select("request_id", "fuel", F.spark_partition_id()))
    assert [row[:2] for row in rows] == [
        (n, fuel) for n in range(399) for fuel in ("BEV", "ICE")
    ]
    assert len({row[2] for row in rows}) >= 4


def test_null_safe_anti_join_matches_null_keys(spark):
    df = create_df(spark, make=["A", "B", None], n=[1, 2, 3])
    assert_rows_equal(
        joins.null_safe_anti_join(df, create_df(spark, make=["A", None])), [("B", 2)]
    )


def test_explode_by_maker_deduplicates_aliases(spark):
    aliases_df = create_df(spark, spelling=["A", "A", "A"], maker=["X", "X", "Y"])
    assert_rows_equal(
        joins.explode_by_maker(create_df(spark, make=["A", "B"]), aliases_df),
        [("A", "X"), ("A", "Y"), ("A", None), ("B", None)],
    )


def test_conform_schema_reorders_casts_and_rejects_missing_columns(spark):
    df = create_df(spark, n=["1"], extra=[0], make=["A"])
    assert conform_schema(df, {"make": "string", "n": "double"}).collect() == [
        ("A", 1.0)
    ]
    with pytest.raises(ValueError, match="fuel_type"):
        conform_schema(df, {"fuel_type": "string"})
