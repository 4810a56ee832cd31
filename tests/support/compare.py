"""Helpers for comparing results and running reference SQL over the input tables."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from platecount.schemas import INPUT_TABLES
from platecount.statements import load_sql

Result = DataFrame | pa.Table


def query(data_dir: Path | str, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with a view for each input table."""
    with duckdb.connect() as connection:
        for table_name in INPUT_TABLES:
            path = Path(data_dir, f"{table_name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql))


def collect_rows(result: Result, *columns: str) -> list[tuple]:
    """Collect rows as tuples ordered by :func:`sort_rows`, selecting ``columns`` if given."""
    table = _as_arrow(result)
    table = table.select(columns) if columns else table
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in ascending order, nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_rows_equal(result: Result, expected: Iterable[tuple]) -> None:
    """Assert that the rows equal ``expected`` in any order, comparing doubles to six digits."""
    assert collect_rows(result) == [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in sort_rows(expected)
    ]


def assert_matches_sql(result: Result, query_name: str, data_dir: Path | str) -> None:
    """Assert that the result matches the output of the named SQL query."""
    assert_results_equal(result, query(data_dir, load_sql(query_name)))


def assert_results_equal(result: Result, expected_result: Result) -> None:
    """Assert that column names, types and rows match, comparing doubles to nine digits."""
    actual = _as_arrow(result)
    expected = _as_arrow(expected_result)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    fields = sorted(actual.schema, key=lambda field: field.type == pa.float64())
    sort_keys = [(field.name, "ascending") for field in fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields:
        actual_column = actual[field.name]
        expected_column = expected[field.name]
        if field.type == pa.float64():
            assert actual_column.is_null().equals(expected_column.is_null()), field.name
            np.testing.assert_allclose(
                actual_column, expected_column, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        else:
            assert actual_column.equals(expected_column), field.name


def _as_arrow(result: Result) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result
