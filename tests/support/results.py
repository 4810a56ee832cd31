"""Cache job results across tests so that each job runs once per dataset."""

from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from platecount.catalog import JOBS
from platecount.sources.tables import table_path

# Query planning dominates runtime on small tables, so several jobs can share the cores.
_MAX_CONCURRENT_JOBS = 4


class JobResults:
    """Cached results of jobs run with default arguments on the tables in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._runs: dict[str, Future] = {}

    def __getitem__(self, job_name: str) -> pa.Table:
        self.run([job_name])
        return self._runs[job_name].result()

    def run(self, job_names: Iterable[str]) -> None:
        """Run the jobs that haven't run yet. A job's exception is raised when its result is accessed."""
        with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
            for job_name in job_names:
                if job_name not in self._runs:
                    self._runs[job_name] = pool.submit(self._compute, job_name)

    def input(self, table_name: str) -> list[dict]:
        """Read an input table as a list of dicts."""
        return pq.read_table(table_path(self.data_dir, table_name)).to_pylist()

    def _compute(self, job_name: str) -> pa.Table:
        return JOBS[job_name](self.spark, self.data_dir).toArrow()
