"""Synthetic test corpora and pure-Python reference implementations of the operators."""

import re
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

# Temporary column names that the operators use internally, plus some names that need quoting.
INTERNAL_COLUMN_NAMES = (
    "row",
    "count",
    "key",
    "serial",
    "salt",
    "rank",
    "draw",
    "size",
    "version",
    "matches",
    "cut",
    "group",
    "kept",
    "root",
    "found",
    "vector",
    "point",
    "segment",
    "end",
    "epochs",
    "a.b",
    "c d",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "naïve\u00a0café \u2003 日本語 😀",
    " padded  text\n",
]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


def random_text(seed: int, n_words: int, vocabulary: int = 100_000) -> str:
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def make_documents_df(spark: SparkSession, rows: Sequence[Document]) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    return table(spark, schema, rows)


def table(
    spark: SparkSession, schema: pa.Schema, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a multi-partition DataFrame from tuples."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(3)


def with_colliding_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that may collide with an operator's internal ones. Each holds its own name."""
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in (*INTERNAL_COLUMN_NAMES, *extra_names)),
    )


def assert_colliding_columns_preserved(result: pa.Table) -> None:
    assert all(
        set(result[name].to_pylist()) == {name} for name in INTERNAL_COLUMN_NAMES
    )


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
