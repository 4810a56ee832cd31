"""Tests that task count grows with the input, task size stays bounded and shuffles are minimized."""

import gzip
import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from platecount.execution import ROWS_PER_TASK_SETTING
from platecount.plans.audits.facts import quality_profile
from platecount.plans.close.jobs import monthly_close
from platecount.plans.dashboard import exports, makers
from platecount.plans.dashboard import jobs as dashboard
from platecount.plans.loads import jobs as loads
from platecount.plans.loads import serving
from platecount.plans.trends.growth import yoy_history
from platecount.sinks.warehouse import Warehouse
from platecount.sources.tables import read_table, scan_registrations
from tests.support.builders import make_fact_row
from tests.support.compare import assert_results_equal


@pytest.fixture
def n_markets(spark) -> int:
    return 16 * spark.sparkContext.defaultParallelism


@pytest.fixture
def data_dir(tables, n_markets, setting) -> str:
    """Write enough fact rows for four tasks per core, plus ten fuel mix and ten leader export requests."""
    setting(ROWS_PER_TASK_SETTING, "16")
    facts = [
        make_fact_row(f"m{market_index}", month, make, "BEV", 1)
        for market_index in range(n_markets)
        for month in ("2022-01", "2023-01")
        for make in "AB"
    ]
    options = (None,) * 5
    requests = [
        (n, datetime(2024, 1, 1), 1 if n < 10 else 4, ["m0"], *options)
        for n in range(20)
    ]
    return tables(monthly_registrations=facts, export_requests=requests)


def get_max_buckets_per_task(df, key: str) -> int:
    bucket = F.pmod(F.xxhash64(key), F.lit(3)).alias("bucket")
    task_buckets_pdf = df.select(
        F.spark_partition_id().alias("task"), bucket
    ).toPandas()
    return task_buckets_pdf.groupby("task").bucket.nunique().max()


def test_exports_are_partitioned_by_output_bucket_and_gzipped(spark, data_dir, out_dir):
    dashboard.export_fuel_mix(spark, data_dir, out_dir)
    export_dir = Path(Warehouse(spark, out_dir).exports("fuel_mix").path)
    lines_per_file = [
        gzip.decompress(file.read_bytes()).splitlines()
        for file in export_dir.rglob("*.csv.gz")
    ]
    assert {lines[0] for lines in lines_per_file} == {
        b"request_id,country,reg_month,fuel,amount"
    }
    assert sum(len(lines) - 1 for lines in lines_per_file) == 20
    requests_df = read_table(spark, data_dir, "export_requests")
    fuel_mix_df = exports.fuel_mix_rows(
        requests_df, scan_registrations(spark, data_dir)
    )
    assert get_max_buckets_per_task(fuel_mix_df, "request_id") == 1


def test_monthly_close_colocates_each_market_month_and_gzips_datasets(
    spark, data_dir, out_dir
):
    monthly_close(spark, data_dir, out_dir)
    warehouse = Warehouse(spark, out_dir)
    serving_df = warehouse.table(serving.SERVED_TABLE).read()
    assert len(serving_df.inputFiles()) > 2 * spark.sparkContext.defaultParallelism
    row_files_pdf = serving_df.select(
        "country", "reg_month", F.input_file_name().alias("file")
    ).toPandas()
    assert row_files_pdf.groupby(["country", "reg_month"]).file.nunique().max() == 1
    files = warehouse.dataset("leader_series").read().inputFiles()
    assert {Path(file).suffix for file in files} == {".gz"}


def test_leader_export_partition_count_scales_with_requests(spark, data_dir, setting):
    setting(ROWS_PER_TASK_SETTING, "3000")
    single_request_df = read_table(spark, data_dir, "export_requests").where(
        F.col("request_id") == 10
    )
    requests_df = (
        spark.range(200)
        .toDF("request_id")
        .crossJoin(single_request_df.drop("request_id"))
    )
    leaders_df = exports.leader_rows(requests_df, scan_registrations(spark, data_dir))
    assert leaders_df.rdd.getNumPartitions() >= 100
    assert get_max_buckets_per_task(leaders_df, "request_id") == 1


def test_leaders_are_ranked_and_aggregated_in_bounded_partitions(
    spark, data_dir, n_markets, capsys
):
    requests_df = read_table(spark, data_dir, "export_requests")
    exports.leader_rows(requests_df, scan_registrations(spark, data_dir)).explain()
    plan = re.sub(r"#\d+", "", capsys.readouterr().out)
    assert f"hashpartitioning(country, reg_month, {n_markets // 4})" in plan
    make_partitionings = set(
        re.findall(r"hashpartitioning\(([^)]*\bmake\b[^)]*)\)", plan)
    )
    assert make_partitionings == {f"country, make, {n_markets // 4}"}


def test_leader_series_avoids_shuffle_when_prepartitioned_by_market(
    spark, messy_dir, capsys
):
    facts_df = scan_registrations(spark, messy_dir)
    leaders_df = makers.leader_series(facts_df.repartition(5, "country"), dealt=True)
    leaders_df.explain()
    assert not re.search(
        r"hashpartitioning\([^)]*(make|reg_month)", capsys.readouterr().out
    )
    assert_results_equal(leaders_df, makers.leader_series(facts_df))


def test_yoy_history_is_sorted_in_bounded_partitions(spark, data_dir, n_markets):
    yoy_df = yoy_history(scan_registrations(spark, data_dir))
    assert yoy_df.rdd.getNumPartitions() == n_markets // 4
    assert yoy_df.count() == n_markets


def test_compacted_facts_are_partitioned_by_output_bucket(
    spark, data_dir, out_dir, n_markets
):
    assert (
        get_max_buckets_per_task(
            serving.compact(scan_registrations(spark, data_dir)), "country"
        )
        == 1
    )
    loads.registrations_store(spark, data_dir, out_dir)
    table = Warehouse(spark, out_dir).table("compact_registrations")
    assert len(table.read().inputFiles()) > n_markets // 8
    assert table.lookup("m0").count() == 4


def test_duplicates_are_counted_in_bounded_partitions(
    spark, data_dir, n_markets, capsys
):
    quality_profile(scan_registrations(spark, data_dir)).explain()
    first_stage = capsys.readouterr().out.rpartition("Exchange")[2]
    assert "Aggregate" not in first_stage
    assert f", {n_markets // 4}), REPARTITION_BY_NUM" in first_stage
