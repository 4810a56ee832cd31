"""Tests that jobs with a SQL equivalent match its DuckDB results on the sample tables."""

import duckdb
import pyarrow as pa
import pytest

from platecount.llm import jobs
from platecount.statements import load_sql
from tests.support.compare import assert_results_equal


@pytest.mark.parametrize(
    "job",
    [
        jobs.hamming_top_k,
        jobs.substring_dedup,
        jobs.minhash_dedup,
        jobs.embedding_dedup,
    ],
)
def test_job_matches_reference_sql(spark, sample_dir, job):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
        assert_results_equal(
            job(spark, sample_dir), pa.table(conn.sql(load_sql(job.__name__)))
        )
