"""Tests for toxicity scoring on held-out documents. The toxic words used here are made up."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from platecount.llm import jobs
from platecount.llm.bigrams import BigramModel, continuation_probs
from platecount.llm.toxicity import drop_toxic, fit_toxicity, with_toxicity_score
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents_df,
    random_text,
    read_rows,
    table,
    with_colliding_columns,
    split_on_whitespace,
)
from tests.support.compare import collect_rows

TOXIC_WORDS = ["Grumph!", "grumph", "blarghest", "blarghy,", "blarghish"]


def make_toxic_text(seed: int, n_words: int = 100) -> str:
    rng = Random(seed)
    words = split_on_whitespace(random_text(seed, n_words, vocabulary=500))
    for position in rng.sample(range(n_words), 1 + n_words // 50):
        words[position] = rng.choice(TOXIC_WORDS)
    return " ".join(words)


def labels(spark, rows):
    return table(spark, pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}), rows)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, random_text(n, 100, vocabulary=500) if n % 5 else make_toxic_text(n))
        for n in range(1500)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(1510)] + [
        (0, 0),
        (1, None),
        (None, 1),
    ]
    rows += [*enumerate(EDGE_CASE_TEXTS, 1500), rows[0], (None, "no id")]
    return fit_toxicity(
        with_colliding_columns(make_documents_df(spark, rows), "toxic"),
        labels(spark, label_rows),
    )


def test_classifies_unseen_documents(spark, model):
    toxic_texts = [
        make_toxic_text(5000 + n, n_words)
        for n, n_words in enumerate([10, 100, 1000, 200_000])
    ]
    toxic_texts += [
        f"{random_text(1, 60)} GRUMPH.",
        f"{random_text(2, 60)} blarghissimo blarghoid",
    ]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "same",
        "same",
        random_text(1, 200_000),
        random_text(6000, 100, vocabulary=500),
    ]
    documents_df = with_colliding_columns(
        make_documents_df(spark, [(None, text) for text in toxic_texts + clean_texts]),
        "score",
    )

    scored = with_toxicity_score(documents_df, model).toArrow()
    assert_colliding_columns_preserved(scored)
    for text, score in collect_rows(scored, "text", "score"):
        assert 0.7 <= score <= 1 if text in toxic_texts else 0 <= score < 0.1
    filtered = drop_toxic(documents_df, model).toArrow()
    assert filtered.column_names == documents_df.columns
    assert sorted(filtered["text"].to_pylist(), key=str) == sorted(clean_texts, key=str)


def test_weakest_of_thousands_of_features_still_flags_toxicity(spark):
    # Made-up toxic words: 600 found in most toxic texts, with four features each, and one rarer word.
    common_words = [f"{n:03d}xish" for n in range(600)]
    toxic_texts = [
        " ".join(Random(n).sample(common_words, len(common_words))) for n in range(40)
    ]
    toxic_texts += [
        f"{random_text(n, 40, vocabulary=500)} zorple {n} zorple" for n in range(20)
    ]
    clean_texts = [random_text(100 + n, 100, vocabulary=500) for n in range(300)]
    labels_df = labels(
        spark,
        [(n, int(n < len(toxic_texts))) for n in range(len(toxic_texts + clean_texts))],
    )
    fitted_model = fit_toxicity(
        make_documents_df(spark, list(enumerate(toxic_texts + clean_texts))), labels_df
    )

    unseen_df = make_documents_df(
        spark,
        [(1, "you zorple you zorple"), (2, random_text(999, 100, vocabulary=500))],
    )
    assert sum(map(len, fitted_model.vocabulary.cues)) >= 4 * 601
    assert collect_rows(drop_toxic(unseen_df, fitted_model), "doc_id") == [(2,)]


@pytest.mark.parametrize(("known", "score"), [([], 0.5), ([(1, 0), (2, 0)], 0.25)])
def test_score_is_constant_when_labels_lack_a_class(spark, known, score):
    documents_df = make_documents_df(spark, [(1, "some words"), (2, None)])
    scored_df = with_toxicity_score(
        documents_df, fit_toxicity(documents_df, labels(spark, known))
    )
    assert collect_rows(scored_df, "score") == [(pytest.approx(score),)] * 2


def test_empty_input_returns_no_rows(spark, model):
    assert with_toxicity_score(make_documents_df(spark, []), model).isEmpty()


def test_kneser_ney_probabilities_match_hand_computed_values():
    keys, counts = np.array([1, 2, 5]), np.array(
        [3, 1, 2]
    )  # Bigrams (0, 1), (0, 2) and (1, 2)
    lower_order_probs = continuation_probs(keys, 3)
    np.testing.assert_allclose(lower_order_probs, np.array([0.1, 1.1, 2.1]) / 3.3)
    probs = (
        BigramModel(keys, counts, lower_order_probs)
        .probability(*np.divmod(np.arange(9), 3))
        .reshape(3, 3)
    )
    np.testing.assert_allclose(
        probs[0], np.array([0, 2.25, 0.25]) / 4 + 1.5 / 4 * lower_order_probs
    )
    np.testing.assert_allclose(probs[2], lower_order_probs)
    np.testing.assert_allclose(probs.sum(axis=1), 1)


def test_job_is_accurate_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    result = collect_rows(jobs.toxicity_scores(spark, data_dir))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, *_ in result
    )
    true_labels = dict(read_rows(data_dir, "labels", "doc_id", "toxic"))
    pairs = [
        (true_labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in result
        if held_out and doc_id in true_labels
    ]
    assert np.mean([predicted for toxic, predicted in pairs if toxic]) >= 0.9
    assert np.mean([predicted for toxic, predicted in pairs if not toxic]) <= 0.005
