"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the ``documents`` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platecount.llm import mixing, packing
from platecount.llm.jobs import read_corpus_table, toxicity_model
from platecount.llm.near_duplicates import drop_near_duplicates
from platecount.llm.substrings import deduplicate_substrings
from platecount.llm.tokens import SubwordTokenizer
from platecount.llm.toxicity import drop_toxic
from platecount.session import new_shared_path


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a text-only model trained on ``labels``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% five-word shingle overlap).

    Duplicate rows collapse to one. Documents with no words or a null id are not clustered.
    """
    return drop_near_duplicates(docs)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove spans of 13+ words that occur in a document with a lower id, and update ``n_chars``.

    Documents that lose all their words are dropped. Rows with null or empty text, or a null id,
    pass through unchanged.
    """
    return deduplicate_substrings(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to cyclic source weights of 1, 2 and 3 (null source last).

    Upsampled documents appear as identical rows. Documents with no words are dropped.
    """
    sizes_df = mixing.compute_document_sizes(docs)
    return mixing.apply_mix_plan(
        docs, mixing.plan_mix(sizes_df, mixing.cyclic_weights(sizes_df))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the pieces, with their ``ids``, into sequences of <= 4,096 tokens.

    Duplicate rows are packed separately, and null text is treated as empty.
    """
    pieces_df = packing.tokenize_into_pieces(docs, SubwordTokenizer(spark))
    return packing.pack_pieces(pieces_df.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("toxicity", filter_toxic),
    ("near_dedup", dedup_documents),
    ("substring_dedup", dedup_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the packed pieces.

    Each stage's output is written as Parquet to a new directory under ``out_dir`` (by default in
    the shared directory) and read back as the next stage's input.
    """
    out_dir = out_dir or new_shared_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out_dir}/{name}")
        docs = spark.read.parquet(f"{out_dir}/{name}")
    return docs
