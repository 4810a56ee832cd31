"""Tests for Hamming nearest-neighbor search against a brute-force reference."""

import math
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from platecount.llm.hamming_search import find_nearest_neighbors, binary_quantize
from tests.llm.corpus import table, with_colliding_columns
from tests.support.compare import collect_rows


def codes(spark, rows, bits):
    def to_longs(code: int) -> list[int]:
        packed = code.to_bytes(8 * math.ceil(bits / 64), "little")
        return memoryview(packed).cast("q").tolist()

    schema = pa.schema({"id": pa.int64(), "code": pa.list_(pa.int64())})
    return table(
        spark,
        schema,
        [(n, None if code is None else to_longs(code)) for n, code in rows],
    )


def reference_nearest(queries, items, k):
    valid_items = {row for row in items if None not in row}
    for query_id, query in {row for row in queries if None not in row}:
        nearest = sorted(
            ((query ^ code).bit_count(), item_id) for item_id, code in valid_items
        )
        yield from (
            (query_id, rank, item, distance)
            for rank, (distance, item) in enumerate(nearest[:k], 1)
        )


@pytest.mark.parametrize(
    ("bits", "n_items", "k"), [(64, 300, 5), (100, 60, 3), (6, 4, 50)]
)
def test_search_matches_brute_force(spark, bits, n_items, k):
    rng = Random(bits)
    items = [(n, rng.getrandbits(bits)) for n in range(n_items)]
    common_code = items[0][1]
    items += [(1000 + n, common_code ^ (n % 3 == 0) << n % bits) for n in range(30)]
    items += [items[1], (None, common_code), (2000, None)]
    queries = [
        *items[:4],
        items[1],
        (-1, common_code ^ (1 << bits) - 1),
        (None, 0),
        (-2, None),
    ]
    result = find_nearest_neighbors(
        with_colliding_columns(codes(spark, queries, bits), "query"),
        codes(spark, items, bits),
        bits,
        k,
    )
    assert collect_rows(result) == sorted(reference_nearest(queries, items, k))


def test_search_radius_expands_to_max_hamming_distance(spark):
    result = find_nearest_neighbors(
        codes(spark, [(1, 0)], 4), codes(spark, [(2, 15)], 4), 4
    )
    assert collect_rows(result) == [(1, 1, 2, 4)]


def test_empty_queries_or_items_return_no_rows(spark):
    non_empty_df = codes(spark, [(1, 5)], 8)
    empty_df = codes(spark, [], 8)
    assert find_nearest_neighbors(non_empty_df, empty_df, 8).isEmpty()
    assert find_nearest_neighbors(empty_df, non_empty_df, 8).isEmpty()


def test_only_positive_components_set_bits(spark):
    vectors = [
        [1.0, -1.0, None, math.nan, 0.0, 2.0],
        None,
        [],
        [-1.0] * 63 + [1.0, 1.0],
    ]
    schema = pa.schema({"id": pa.int64(), "vector": pa.list_(pa.float32())})
    result = table(spark, schema, enumerate(vectors)).select(
        "id", binary_quantize(F.col("vector"), 65)
    )
    assert collect_rows(result) == [
        (0, [33, 0]),
        (1, None),
        (2, [0, 0]),
        (3, [-(2**63), 1]),
    ]
