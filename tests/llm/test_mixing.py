"""Tests for source mixing against hand-computed targets and sort-based reference thresholds."""

from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow as pa
import pytest

from platecount.llm import jobs, mixing
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    read_rows,
    table,
    with_colliding_columns,
    split_on_whitespace,
)
from tests.support.compare import assert_rows_equal, collect_rows


def make_sources_df(spark, rows):
    schema = pa.schema(
        {"doc_id": pa.int64(), "source": pa.string(), "text": pa.string()}
    )
    return table(spark, schema, rows)


def test_excess_from_capped_targets_is_redistributed(spark):
    sizes = {"B": 770, "a": 80, "b": 10, "é": 140, None: 0}
    docs = make_sources_df(
        spark, [(1, source, "x " * size) for source, size in sizes.items()]
    )
    doc_sizes = mixing.compute_document_sizes(docs)
    weights = mixing.cyclic_weights(doc_sizes)
    assert dict(collect_rows(weights)) == {"B": 1, "a": 2, "b": 3, "é": 1, None: 2}
    assert_rows_equal(
        mixing.plan_mix(doc_sizes, weights).select("source", "target"),
        [("B", 365.0), ("a", 240.0), ("b", 30.0), ("é", 365.0), (None, 0.0)],
    )


def test_thresholds_match_full_sort_and_mixes_are_nested(spark):
    rows = [
        (n, "hot" if n % 3 else f"s{n % 4}", "x " * (1 + n % 17)) for n in range(6000)
    ]
    doc_sizes = mixing.compute_document_sizes(make_sources_df(spark, rows))
    sizes_by_source = defaultdict(list)
    for source, _, size in collect_rows(doc_sizes, "source", "draw", "size"):
        sizes_by_source[source].append(size)

    previous_copies = Counter()
    for share in (0.2, 1.0):
        plan = mixing.plan_mix(doc_sizes, mixing.cyclic_weights(doc_sizes), share)
        result = mixing.with_copy_counts(doc_sizes, plan).toPandas()
        for source, group in result.groupby("source"):
            target, sampled_size = (
                round(group.target.iloc[0]),
                (group["size"] * group.copies).sum(),
            )
            prefix_sums = accumulate(sizes_by_source[source] * 3, initial=0)
            assert abs(sampled_size - target) == min(
                abs(prefix_sum - target) for prefix_sum in prefix_sums
            )
        copies = Counter(dict(zip(result.doc_id, result.copies)))
        assert copies >= previous_copies
        previous_copies = copies


def test_edge_case_rows_are_upsampled_unchanged(spark):
    rows = [(1, None, "a b"), (1, None, "a b"), (None, None, "c d"), (2, None, None)]
    rows += [(3, None, " "), (4, "long", "x " * 300_000), (5, "unlisted", "y " * 12)]
    docs = with_colliding_columns(make_sources_df(spark, rows), "weight", "threshold")
    weights = spark.createDataFrame(
        [(None, 1), ("long", 1), ("absent", 5)], ["source", "weight"]
    )
    result = mixing.apply_mix_plan(
        docs, mixing.plan_mix(mixing.compute_document_sizes(docs), weights)
    ).toArrow()
    assert result.column_names == docs.columns
    assert Counter(collect_rows(result, "doc_id", "source", "text")) == Counter(
        rows[:3] * 3 + rows[5:6]
    )
    assert_colliding_columns_preserved(result)


def test_empty_input_returns_empty_plan(spark):
    doc_sizes = mixing.compute_document_sizes(make_sources_df(spark, []))
    assert mixing.plan_mix(doc_sizes, mixing.cyclic_weights(doc_sizes)).isEmpty()


def test_job_meets_every_target_and_is_deterministic(spark, sample_dir, setting):
    result = jobs.source_mix(spark, sample_dir).toArrow()
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    assert collect_rows(result, "doc_id", "size") == sorted(
        (n, len(split_on_whitespace(text))) for n, text in rows
    )
    result_pdf = result.to_pandas()
    assert result_pdf.groupby("source").target.first().sum() == pytest.approx(
        result_pdf["size"].sum()
    )
    assert (result_pdf.taken <= 3 * result_pdf["size"]).all()
    for _, group in result_pdf.groupby("source"):
        assert (
            abs(group.taken.sum() - group.target.iloc[0]) <= group["size"].max() / 2 + 1
        )
    setting("spark.sql.shuffle.partitions", "3")
    assert collect_rows(jobs.source_mix(spark, sample_dir)) == collect_rows(result)
