"""End-to-end corpus pipeline tests with synthetic toxic text, duplicates and shared passages."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from platecount.llm.__main__ import main
from tests.llm.corpus import EDGE_CASE_TEXTS, INTERNAL_COLUMN_NAMES, random_text
from tests.llm.test_packing import contiguous_fills, reference_chunks
from tests.llm.test_toxicity import make_toxic_text
from tests.support.compare import sort_rows, collect_rows


def write_corpus(data_dir, rows, labels) -> pa.Schema:
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "source": pa.array(
            [("a", "a", "a", None)[(n or 0) % 4] for n in ids], pa.string()
        ),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    columns |= {
        name: pa.array([name] * len(rows), pa.string())
        for name in INTERNAL_COLUMN_NAMES
    }
    pq.write_table(pa.table(columns), data_dir / "documents.parquet")
    label_columns = {
        "doc_id": pa.array(labels, pa.int64()),
        "toxic": pa.array(labels.values(), pa.int32()),
    }
    pq.write_table(pa.table(label_columns), data_dir / "labels.parquet")
    return pa.table(columns).schema


def test_each_stage_processes_previous_stage_output(spark, tmp_path, plain_ids):
    clean = {n: random_text(n, 100, vocabulary=500) for n in range(200) if n % 5}
    toxic = {n: make_toxic_text(n) for n in range(0, 250, 5)}
    duplicates = {300: clean[1], 301: f"{clean[2]} more"}
    overlapping = {302: f"{random_text(302, 80)} {clean[3]}"}
    edge_cases = {
        None: "no id",
        303: random_text(303, 9000),
        **dict(enumerate(EDGE_CASE_TEXTS, 400)),
    }
    rows = [
        *(clean | toxic | duplicates | overlapping | edge_cases).items(),
        (4, clean[4]),
    ]
    schema = write_corpus(tmp_path, rows, {n: int(n % 5 == 0) for n in range(200)})
    packed = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).toArrow()

    def read_stage_output(stage: str) -> list[tuple]:
        output = pq.read_table(tmp_path / "out" / stage)
        assert (output.schema.names, output.schema.types) == (
            schema.names,
            schema.types,
        )
        assert all(
            n == len(text)
            for text, n in collect_rows(output, "text", "n_chars")
            if text
        )
        return collect_rows(output, "doc_id", "text")

    assert read_stage_output("toxicity") == sort_rows(
        row for row in rows if row[0] not in toxic
    )
    assert read_stage_output("near_dedup") == sort_rows(
        (clean | overlapping | edge_cases).items()
    )
    deduplicated = read_stage_output("substring_dedup")
    assert deduplicated == sort_rows(
        (clean | {302: random_text(302, 80)} | edge_cases).items()
    )
    mixed = read_stage_output("source_mix")
    assert set(mixed) < set(deduplicated)
    assert set(Counter(mixed).values()) == {1, 2}
    pieces = collect_rows(packed, "doc_id", "piece", "start", "length", "ids")
    assert pieces == sort_rows(reference_chunks(mixed, plain_ids, 4096))
    assert (
        max(contiguous_fills(collect_rows(packed, "sequence_id", "offset", "length")))
        == 4096
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path, vocabulary):
    write_corpus(tmp_path, [], {})
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_cli_writes_job_output(spark, tmp_path):
    write_corpus(tmp_path, [(1, "two words")], {})
    main(["source_mix", str(tmp_path), str(tmp_path / "mix")])
    assert collect_rows(pq.read_table(tmp_path / "mix"), "doc_id", "taken") == [(1, 2)]
