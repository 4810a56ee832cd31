"""Extract the main text of web pages using a conditional random field over their leaf blocks."""

from __future__ import annotations

from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platecount.execution import distribute
from platecount.llm.arrays import lengths_to_offsets
from platecount.llm.crf import LabelledSequences, CrfModel, fit_crf
from platecount.llm.execution import (
    checkpoint_and_release_shuffles,
    deterministic_sample,
)
from platecount.llm.page_blocks import extract_leaf_blocks
from platecount.llm.page_layouts import SyntheticPage

BLOCK_SEPARATOR = "\n\n"

_LABELLED_BLOCKS_SCHEMA = (
    "array<struct<features: array<string>, flag: int, label: int>>"
)


def generate_synthetic_pages(pages_df: DataFrame, n_pages: int = 1500) -> DataFrame:
    """Generate about ``n_pages`` labelled ``(html, main_text)`` pages from an unlabelled crawl.

    Each renders the prose of a sampled page in a random layout. Pages without text are skipped.
    """
    sampled_df = checkpoint_and_release_shuffles(
        deterministic_sample(pages_df.select("html").dropna(), n_pages, "html")
    )
    variants = F.sequence(
        F.lit(1), F.lit(max(n_pages // max(sampled_df.count(), 1), 1))
    )
    seeded_df = sampled_df.withColumn("variant", F.explode(variants))
    seeded_df = seeded_df.withColumn("seed", F.xxhash64("html", "variant"))

    def render_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in (page for batch in batches for page in batch.to_pylist()):
            texts = sorted(
                (
                    block.text
                    for block in extract_leaf_blocks(page["html"], _reject_all_features)
                ),
                key=len,
            )
            if texts:
                synthetic_page = SyntheticPage(texts[len(texts) // 2 :], page["seed"])
                yield pa.record_batch(
                    {
                        "html": [synthetic_page.html],
                        "main_text": [synthetic_page.main_text],
                    }
                )

    labelled_df = distribute(seeded_df, "seed").mapInArrow(
        render_pages, "html string, main_text string"
    )
    return checkpoint_and_release_shuffles(labelled_df)


def fit_extractor(labelled_df: DataFrame, max_pages: int = 2000) -> CrfModel:
    """Train a CRF on at most ``max_pages`` distinct ``(html, main_text)`` pages, skipping nulls.

    ``main_text`` is the expected output of :func:`with_main_text`: the page's main content blocks.
    """
    sampled_df = deterministic_sample(
        labelled_df.select("html", "main_text").dropna(), max_pages, "html"
    )
    blocks = F.udf(_label_blocks, _LABELLED_BLOCKS_SCHEMA, useArrow=True)(
        "html", "main_text"
    )
    features_df = distribute(sampled_df, "html").select(
        F.xxhash64("html").alias("page"), blocks
    )
    page_blocks = features_df.toArrow().sort_by("page")[1].combine_chunks()
    features, flags, labels = page_blocks.flatten().flatten()
    encoded_features = features.flatten().dictionary_encode()
    sequences = LabelledSequences(
        features=encoded_features.indices.to_numpy().astype(np.intp),
        feature_bounds=lengths_to_offsets(pc.list_value_length(features).to_numpy()),
        flags=flags.to_numpy(),
        labels=labels.to_numpy(),
        bounds=lengths_to_offsets(pc.list_value_length(page_blocks).to_numpy()),
    )
    return fit_crf(sequences, encoded_features.dictionary.to_pylist())


def with_main_text(pages_df: DataFrame, model: CrfModel) -> DataFrame:
    """Add or replace ``text`` with the main content blocks of the full ``html``, joined by blank lines.

    ``text`` is empty if the page is null, empty or has no main content. Malformed HTML is tolerated.
    Rows are processed independently, so duplicate rows and other columns are preserved.
    """
    broadcast_model = pages_df.sparkSession.sparkContext.broadcast(model)

    def extract_main_text(pages: pa.Array) -> pa.Array:
        crf, texts = broadcast_model.value, []
        cached_score = lru_cache(maxsize=1 << 14)(crf.score)
        for page in pages:
            blocks = extract_leaf_blocks(page.as_py() or "", crf.knows)
            scores = [
                cached_score(block.ancestry) + cached_score(block.traits)
                for block in blocks
            ]
            labels = crf.viterbi(scores, [block.same_container for block in blocks])
            texts.append(
                BLOCK_SEPARATOR.join(
                    [block.text for block, is_main in zip(blocks, labels) if is_main]
                )
            )
        return pa.array(texts, pa.string())

    return pages_df.withColumn("text", F.arrow_udf(extract_main_text, "string")("html"))


def _reject_all_features(_: str) -> bool:
    return False


def _label_blocks(html: str, main_text: str) -> list[tuple[list[str], int, int]]:
    blocks = extract_leaf_blocks(html)
    block_texts = [block.text for block in blocks]
    expected_texts = main_text.split(BLOCK_SEPARATOR)
    matches = SequenceMatcher(
        None, block_texts, expected_texts, autojunk=False
    ).get_matching_blocks()
    main_indices = {
        index for start, _, size in matches for index in range(start, start + size)
    }
    return [
        (
            [*block.ancestry, *block.traits],
            int(block.same_container),
            int(index in main_indices),
        )
        for index, block in enumerate(blocks)
    ]
