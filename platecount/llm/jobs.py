"""Job entry points that run each corpus operator over a full table and report per-input results.

Jobs return ids, counts and digests. Call the operators directly for the texts, spans and tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platecount.execution import ensure_scan_parallelism
from platecount.llm import extraction, language_model, mixing, packing, toxicity
from platecount.llm.chat import WindowConfig, format_conversations
from platecount.llm.execution import checkpoint_and_release_shuffles, configure_session
from platecount.llm.hamming_search import find_nearest_neighbors, binary_quantize
from platecount.llm.minhash import SimilarityConfig
from platecount.llm.near_duplicates import find_near_duplicate_groups
from platecount.llm.semantic_duplicates import find_semantic_duplicate_groups
from platecount.llm.substrings import remove_repeats_with_stats
from platecount.llm.tokens import SubwordTokenizer
from platecount.llm.unigrams import with_unigram_scores
from platecount.llm.words import normalize_whitespace
from platecount.sources.tables import table_path

# Repartition key for each table, used when the file scan produces too few tasks.
_TABLE_KEYS = {"documents": "doc_id", "pages": "page_id", "embeddings": "vec_id"}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages``, ``embeddings`` or ``conversations`` table."""
    configure_session(spark)
    df = spark.read.parquet(table_path(data_dir, table_name))
    return (
        ensure_scan_parallelism(df, _TABLE_KEYS[table_name])
        if table_name in _TABLE_KEYS
        else df
    )


def is_held_out(n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the one fold of ``n_folds`` that is held out from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(1)


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on ``labels``, excluding the held-out third."""
    train_labels_df = read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out(3)
    )
    return toxicity.fit_toxicity(
        read_corpus_table(spark, data_dir, "documents"), train_labels_df
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Pack document pieces into sequences of at most 4,096 tokens and return each piece's position."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    pieces_df = packing.tokenize_into_pieces(
        documents_df, SubwordTokenizer(spark, vocabulary)
    )
    return packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def hamming_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the ``k`` nearest neighbours of each vector whose id is divisible by 100.

    Uses the Hamming distance between sign bits. Self-matches are not excluded.
    """
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    bits = embeddings_df.agg(F.max(F.array_size("embedding"))).first()[0] or 1
    code = binary_quantize(F.col("embedding"), bits).alias("code")
    codes_df = checkpoint_and_release_shuffles(
        embeddings_df.select(F.col("vec_id").alias("id"), code)
    )
    neighbors_df = find_nearest_neighbors(
        codes_df.filter(F.col("id") % 100 == 0), codes_df, bits, k
    )
    return neighbors_df.withColumnRenamed("item_id", "vec_id")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 13 or more words found in an earlier document and return per-document stats."""
    deduped_df = remove_repeats_with_stats(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = F.sha2(normalize_whitespace(F.col("text")), 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest)


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on synthetic layouts of the pages' prose."""
    pages_df = read_corpus_table(spark, data_dir, "pages")
    model = extraction.fit_extractor(extraction.generate_synthetic_pages(pages_df))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extraction.with_main_text(pages_df, model).select(
        "page_id", "url", "text", n_chars
    )


def chat_windows(
    spark: SparkSession,
    data_dir: str,
    vocabulary: str | None = None,
    budget: WindowConfig = WindowConfig(),
) -> DataFrame:
    """Format all conversations as training windows with loss masks."""
    turns_df = read_corpus_table(spark, data_dir, "conversations")
    return format_conversations(turns_df, SubwordTokenizer(spark, vocabulary), budget)


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a similarity threshold of 85% over three-word shingles."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        documents_df, SimilarityConfig(shingle_words=3, percent=85)
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability under the attention model and a word unigram model.

    The held-out fifth of the documents is excluded from training for both models.
    """
    tokenizer = SubwordTokenizer(spark, vocabulary)
    documents_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out(5).alias("held_out"), "text"
    )
    documents_df = documents_df.withColumn(
        "key", F.struct("doc_id", F.xxhash64("text").alias("text"))
    )
    is_train = ~F.col("held_out")

    encoded_df = checkpoint_and_release_shuffles(
        language_model.with_token_ids(documents_df, tokenizer).drop("text")
    )
    model = language_model.fit_language_model(encoded_df.filter(is_train), tokenizer)
    scored_df = language_model.with_scores(encoded_df, model)
    score_by_key_df = scored_df.groupBy("key").agg(F.max("score").alias("score"))
    return (
        with_unigram_scores(documents_df, documents_df.filter(is_train))
        .join(score_by_key_df, "key")
        .drop("key")
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at a cosine similarity of at least 0.95, and its connected component."""
    return find_semantic_duplicate_groups(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its predicted label at the 0.7 threshold."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    scored_df = toxicity.with_toxicity_score(
        documents_df, toxicity_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", is_held_out(3).alias("held_out"), "score", predicted
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix with cyclic source weights 1, 2, 3."""
    sizes_df = mixing.compute_document_sizes(
        read_corpus_table(spark, data_dir, "documents")
    )
    plan = mixing.plan_mix(sizes_df, mixing.cyclic_weights(sizes_df))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixing.with_copy_counts(sizes_df, plan).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )
