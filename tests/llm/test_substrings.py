"""Tests for substring deduplication against a brute-force n-gram index."""

from random import Random

import pyarrow as pa
import pytest

from platecount.llm import substrings
from platecount.llm.seeds import RepeatConfig, winnow
from platecount.llm.substrings import remove_repeats_with_stats, deduplicate_substrings
from platecount.llm.words import EncodedWords
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents_df,
    random_text,
    with_colliding_columns,
    split_on_whitespace,
)
from tests.support.compare import sort_rows, collect_rows


def reference_substring_dedup(rows, n):
    def enumerate_ngrams(text):
        return enumerate(
            zip(*(split_on_whitespace(text)[offset:] for offset in range(n)))
        )

    first_doc_by_ngram = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for _, ngram in enumerate_ngrams(text):
            first_doc_by_ngram.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        starts = (
            []
            if doc_id is None
            else [
                start
                for start, ngram in enumerate_ngrams(text)
                if first_doc_by_ngram[ngram] < doc_id
            ]
        )
        removed_positions = {start + offset for start in starts for offset in range(n)}
        remaining_words = [
            word
            for position, word in enumerate(split_on_whitespace(text))
            if position not in removed_positions
        ]
        yield doc_id, len(split_on_whitespace(text)), len(
            removed_positions
        ), remaining_words


def assert_matches_reference(result, rows, n=13):
    actual = collect_rows(result, "doc_id", "n_words", "n_removed", "text")
    assert sort_rows(
        (*row, split_on_whitespace(text)) for *row, text in actual
    ) == sort_rows(reference_substring_dedup(rows, n))


def generate_overlapping_documents(seed: int) -> list[tuple[int, str]]:
    """Build documents from slices of one small-vocabulary text to produce varied overlapping matches."""
    rng = Random(seed)
    source_words = split_on_whitespace(random_text(seed, 400, vocabulary=3))

    def sample_passage() -> str:
        start = rng.randrange(len(source_words))
        return " ".join(source_words[start : start + rng.randint(1, 25)])

    return [
        (n, " ".join(sample_passage() for _ in range(6)))
        for n in rng.sample(range(-50, 999), 80)
    ]


@pytest.mark.parametrize(
    "repeat", [RepeatConfig(), RepeatConfig(9, 1), RepeatConfig(5, 5)]
)
def test_overlapping_and_partial_matches_are_exact(spark, small_batches, repeat):
    rows = generate_overlapping_documents(repeat.min_words)
    assert_matches_reference(
        remove_repeats_with_stats(make_documents_df(spark, rows), repeat),
        rows,
        repeat.min_words,
    )


def test_high_frequency_anchors_match_reference(spark, monkeypatch):
    monkeypatch.setattr(substrings, "CROWDED_IN_CORPUS", 4)
    passage = random_text(0, 30)
    rows = [
        (1000 + n, f"{random_text(n, n % 9)} {passage} {random_text(-n, n % 7)}")
        for n in range(1, 200)
    ]
    rows += [
        *generate_overlapping_documents(3),
        (5000, "la " * 5000),
        (5001, "la " * 13),
        (5002, "la " * 12),
    ]
    assert_matches_reference(
        remove_repeats_with_stats(make_documents_df(spark, rows)), rows
    )


def test_handles_edge_case_rows(spark):
    text = random_text(1, 40)
    other_text = random_text(2, 40)
    long_text = random_text(3, 400_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, text),
        (10, text),
        (10, text),
        (10, f"{other_text} {other_text}"),
    ]
    rows += [
        (11, text),
        (11, text),
        (11, f"new {other_text}"),
        (12, long_text),
        (13, long_text[-9000:]),
    ]
    result = remove_repeats_with_stats(
        with_colliding_columns(make_documents_df(spark, rows), "n_words")
    ).toArrow()
    assert_matches_reference(result, rows)
    assert_colliding_columns_preserved(result)
    assert (
        collect_rows(result, "doc_id", "text")[1 : len(EDGE_CASE_TEXTS) + 1]
        == rows[: len(EDGE_CASE_TEXTS)]
    )


def test_spans_are_maximal_and_remaining_text_preserves_whitespace(spark):
    passage = random_text(1, 60)
    rows = [(1, passage), (2, f"Title\n\n{passage}\tmiddle  part\n{passage}\n")]
    rows += [(3, passage), (4, "")]
    spans = (
        remove_repeats_with_stats(make_documents_df(spark, rows))
        .filter("doc_id = 2")
        .first()
        .repeats
    )
    assert spans == [(1, 61), (63, 123)]
    deduplicated_rows = collect_rows(
        deduplicate_substrings(make_documents_df(spark, rows))
    )
    assert deduplicated_rows == [rows[0], (2, "Title\n\nmiddle  part"), rows[3]]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats_with_stats(make_documents_df(spark, [])).isEmpty()


def test_winnowing_keeps_about_two_in_nine_positions():
    seeds = winnow(EncodedWords.of(pa.array([random_text(1, 50_000)])), RepeatConfig())
    assert len(seeds.anchor) / 50_000 == pytest.approx(2 / 9, abs=0.01)
    assert (seeds.length - 12).sum() == 50_000 - 12
