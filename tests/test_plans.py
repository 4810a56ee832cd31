"""Tests for query plan properties that only matter at scale."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platecount.catalog import JOBS
from platecount.execution import materialize
from platecount.plans.adoption import curves, series
from platecount.plans.dashboard import fuels, makers
from platecount.plans.loads import serving
from platecount.plans.makes.summary import maker_summary
from platecount.plans.pages import reports
from platecount.plans.trends import growth
from platecount.session import SHARED_DIR_SETTING
from platecount.sinks.warehouse import Warehouse
from platecount.sources.tables import scan_registrations
from tests.support.builders import make_fact_row, create_facts_df
from tests.support.compare import assert_matches_sql, assert_results_equal

ONE_PASS_REPORTS = [
    reports.trailing_year_comparison,
    reports.latest_month_yoy,
    maker_summary,
    fuels.fuel_mix_series,
    fuels.peak_volume,
    series.world_adoption,
    series.window_sweep,
    curves.scurve_projection,
    growth.trailing_year_history,
    growth.like_for_like_growth,
    growth.year_rollup,
]


@pytest.fixture
def plan_of(capsys):
    def explain_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain_plan


@pytest.fixture
def facts(spark, data_root) -> DataFrame:
    return scan_registrations(spark, str(data_root / "sf0.01"))


@pytest.mark.parametrize("report", ONE_PASS_REPORTS)
def test_facts_are_scanned_once_and_partially_aggregated_before_shuffle(
    facts, plan_of, report
):
    plan = plan_of(report(facts))
    assert plan.count("FileScan") == 1
    assert "partial_sum" in plan.rpartition("Exchange")[2]
    assert "loaded_at" not in plan
    assert not re.search("SinglePartition|Join|Python", plan)


@pytest.mark.parametrize("report", [*ONE_PASS_REPORTS, makers.leader_series])
def test_reports_match_on_pre_aggregated_facts(spark, messy_dir, report):
    facts_df = scan_registrations(spark, messy_dir)
    assert_results_equal(report(serving.condense_facts(facts_df)), report(facts_df))


def test_market_month_and_fuel_filters_are_pushed_down(
    spark, data_root, plan_of, setting
):
    setting("spark.sql.maxMetadataStringLength", "1000")
    facts_df = scan_registrations(spark, str(data_root / "sf0.01"), ["nz"])
    assert "GreaterThanOrEqual(reg_month,2018-01-01)" in plan_of(
        series.adoption_series(facts_df)
    )
    plan = plan_of(maker_summary(facts_df))
    assert "EqualTo(country,nz)" in plan
    assert "In(fuel_type" in plan


@pytest.mark.parametrize(
    ("threshold", "join"), [("20k", "BroadcastHash"), ("100", "SortMerge")]
)
def test_leaders_are_broadcast_only_below_threshold(
    facts, plan_of, setting, threshold, join
):
    setting("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert re.findall(r"(\w+)Join", plan_of(makers.all_time_leaders(facts))) == [join]


@pytest.mark.parametrize(
    "name",
    [
        "served_table_refresh",
        "top_make_fuel_mix",
        "export_maker_share",
        "wide_snapshot_diff",
    ],
)
def test_results_match_with_auto_broadcast_disabled(spark, messy_dir, setting, name):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_matches_sql(JOBS[name](spark, messy_dir), name, messy_dir)


def test_skewed_market_is_written_by_multiple_tasks(spark, out_dir, setting):
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    country = F.when(F.col("id") % 3 == 0, "big").otherwise(
        F.conv(F.col("id") % 500, 10, 36)
    )
    table = Warehouse(spark, out_dir).table("facts")
    table.overwrite(
        spark.range(120_000, numPartitions=8).withColumn("country", country)
    )
    rows_per_file_df = table.lookup("big").groupBy(F.input_file_name()).count()
    assert rows_per_file_df.agg(F.max("count")).first()[0] <= 10_000


def test_intermediate_results_are_written_to_shared_dir(spark):
    shared_dir = Path(spark.conf.get(SHARED_DIR_SETTING))
    initial_files = set(shared_dir.rglob("part-*"))
    facts_df = materialize(
        create_facts_df(spark, [make_fact_row("aa", "2023-01", "A", "BEV", 1)])
    )
    makers.all_time_leaders(facts_df)
    checkpoint_file, join_side_file = sorted(
        set(shared_dir.rglob("part-*")) - initial_files, key=lambda f: f.suffix
    )
    assert checkpoint_file.parent.name.startswith("rdd-")
    assert pq.read_table(join_side_file).to_pylist() == [{"country": "aa", "make": "A"}]
