"""Tests for word splitting, subword tokenization and array helpers against pure-Python references."""

import os
from itertools import product
from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from platecount.llm import arrays, tokens
from platecount.llm.execution import deterministic_sample
from platecount.llm.tokens import SubwordTokenizer
from platecount.llm.words import (
    EncodedWords,
    normalize_whitespace,
    word_count,
    hash_words,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    split_on_whitespace,
)
from tests.support.compare import collect_rows

TEXT_FRAGMENTS = [
    *"aAzÉéßİΣí'.,1-_ \t\n\x0b\x1c\x85\xa0\u0301\u2003",
    "'s",
    "<|endoftext|>",
    "The",
    "日",
]
TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
TEXTS = st.lists(st.none() | TEXT | st.text(max_size=20), max_size=6)


def split(values: np.ndarray, offsets: np.ndarray) -> list[list]:
    return [values[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_split_on_ascii_whitespace_only(texts):
    encoded = EncodedWords.of(pa.array(["cut off", *texts], pa.string())[1:])
    decoded = encoded.vocabulary.to_numpy(zero_copy_only=False)[encoded.codes]
    assert split(decoded, encoded.bounds) == [
        split_on_whitespace(text) for text in texts
    ]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_hash_is_independent_of_position(texts):
    def hash_single_word(word: str) -> int:
        return hash_words(pa.array([word]))[0].item()

    actual = hash_words(pa.array(["cut off", *texts], pa.string())[1:])
    assert split(*actual) == [
        list(map(hash_single_word, split_on_whitespace(text))) for text in texts
    ]


def test_word_hash_depends_on_every_byte_and_length():
    words = {
        padding * n_before + char + padding * n_after
        for padding, char, n_before, n_after in product(
            "a\0", "abc\0", range(20), range(20)
        )
    }
    hashes, _ = hash_words(pa.array([" ".join(words)]))
    assert len(set(hashes)) == len(words)


def test_word_count_and_whitespace_normalization_match_reference(spark):
    texts = [*EDGE_CASE_TEXTS, "a \n b\tc  d", "\x1ca\x85b"]
    documents_df = make_documents_df(spark, list(enumerate(texts)))
    result_df = documents_df.select(
        "doc_id", word_count(F.col("text")), normalize_whitespace(F.col("text"))
    )
    assert collect_rows(result_df) == [
        (n, len(split_on_whitespace(t)), " ".join(split_on_whitespace(t)))
        for n, t in enumerate(texts)
    ]


def test_ngram_hash_depends_only_on_words_and_their_order():
    hashes = (
        EncodedWords.of(pa.array(["a b c", "x a\n\nb", "b a", "b", "c"]))
        .run_hashes(2)
        .tolist()
    )
    ab, bc, c, _, ab_again, b, ba, _, b_alone, c_alone = hashes
    assert (ab, b, c) == (ab_again, b_alone, c_alone)
    assert len({ab, ba, bc, b, c}) == 5


@settings(deadline=None, database=None, max_examples=400)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(subwords, plain_ids, texts):
    ids = subwords.encode(pa.array(texts, pa.string()), end_id=1)
    assert split(*ids) == [[*plain_ids(text), 1] for text in texts]


def test_cache_overflow_does_not_change_token_ids(subwords, plain_ids):
    with patch.object(tokens, "_CACHED_WORDS", 5):
        for text in ("One, two. Three one", random_text(1, 50), "One, two. Three one"):
            assert subwords.encode(pa.array([text]))[0].tolist() == plain_ids(text)


def test_whitespace_preserving_tokenizer_encodes_full_texts(spark, vocabulary):
    path = os.path.join(os.path.dirname(vocabulary), "byte_bpe_50k.json")
    expected = [
        Tokenizer.from_file(path).encode(text or "").ids for text in EDGE_CASE_TEXTS
    ]
    assert (
        split(*SubwordTokenizer(spark, path).encode(pa.array(EDGE_CASE_TEXTS)))
        == expected
    )


def test_chunks_cover_all_rows_without_splitting_any():
    column = pa.array(["x" * (3 << 20), None, "y", "z" * (1 << 20), ""])
    chunks = [column[row_slice] for row_slice in arrays.iter_chunk_slices(column)]
    assert len(chunks) > 1
    assert pa.concat_arrays(chunks) == column


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 5)), st.integers(1, 4))
def test_rebatching_keeps_each_key_in_one_batch(keys, batch_size):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    rebatched = [
        b["key"].to_pylist()
        for b in arrays.rebatch_by_key(table.to_batches(batch_size), "key")
    ]
    assert sum(rebatched, []) == sorted(keys)
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        collect_rows(deterministic_sample(spark.range(0, 5000, 1, n), 100, "id"))
        for n in (1, 7)
    )
    assert first == second
    assert 70 < len(first) <= 100
