"""Tests that every job matches its reference SQL and handles empty input."""

import pytest

from platecount.catalog import JOBS
from platecount.statements import has_sql
from tests.support.builders import write_tables
from tests.support.compare import assert_matches_sql, collect_rows
from tests.support.results import JobResults


@pytest.fixture
def selected(request) -> list[str]:
    """Return the job names selected for the current test function in this pytest session."""
    cases = (
        item for item in request.session.items if item.function is request.function
    )
    return [case.callspec.params["name"] for case in cases]


@pytest.fixture(scope="module")
def without_rows(spark, tmp_path_factory) -> JobResults:
    return JobResults(spark, write_tables(tmp_path_factory.mktemp("empty")))


@pytest.mark.parametrize("name", [name for name in JOBS if has_sql(name)])
def test_job_matches_reference_sql(results, selected, name):
    results.run(selected)
    assert results[name].num_rows > 0
    assert_matches_sql(results[name], name, results.data_dir)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_input_tables(without_rows, selected, name):
    without_rows.run(selected)
    if name == "monthly_close":
        assert set(collect_rows(without_rows[name], "n_rows")) == {(0,)}
    else:
        assert without_rows[name].num_rows == 0
