import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from platecount.session import SHARED_DIR_SETTING, build_session
from tests.support.builders import write_tables
from tests.support.messy import generate_messy_tables
from tests.support.results import JobResults

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        SHARED_DIR_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.platecount.buckets": "3",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Root directory of the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Directory of small input tables covering malformed and edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture(scope="session")
def sample_results(spark, data_root) -> JobResults:
    return JobResults(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="session")
def messy_results(spark, messy_dir) -> JobResults:
    return JobResults(spark, messy_dir)


@pytest.fixture(params=["sample", "messy"])
def results(request) -> JobResults:
    """Job results, parametrized over the sample and messy datasets."""
    return request.getfixturevalue(f"{request.param}_results")


@pytest.fixture
def tables(tmp_path) -> Callable[..., str]:
    """Factory that writes input tables to a new directory and returns it. Omitted tables are empty."""
    counter = count()
    return lambda **rows: write_tables(tmp_path / f"input-{next(counter)}", **rows)


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def setting(spark) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_values = {}

    def set_conf(name: str, value: str) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
