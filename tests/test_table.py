"""Tests for table state after each write mode, including failed writes."""

import csv
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from platecount.sinks.table import Table
from platecount.sinks.versions import NO_BATCH, VersionLog
from platecount.sinks.warehouse import Warehouse
from tests.support.builders import create_df, month
from tests.support.compare import assert_rows_equal, collect_rows

MARKETS = [f"m{letter}" for letter in "abcdefghijkl"]


@pytest.fixture
def table(spark, out_dir) -> Table:
    table = Warehouse(spark, out_dir).table("figures")
    table.overwrite(create_df(spark, country=MARKETS, n=[1] * 12))
    return table


def test_reading_missing_table_raises(spark, out_dir):
    table = Warehouse(spark, out_dir).table("figures")
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_overwrite_replaces_rows_with_snapshot_isolation(spark, table):
    snapshot_df = table.read()
    table.overwrite(create_df(spark, country=["zz"], n=[2]))
    assert_rows_equal(table.read(), [("zz", 2)])
    assert snapshot_df.count() == 12


def test_lookup_prunes_to_single_bucket(table):
    market_df = table.lookup("mc")
    assert_rows_equal(market_df, [("mc", 1)])
    assert len(market_df.inputFiles()) == 1 < len(table.read().inputFiles())


def test_replacing_a_market_rewrites_only_its_bucket(spark, table):
    folders_before = set(table.folders())
    table.replace_groups(
        create_df(spark, country=["mc"] * 2, n=[5, 5]), create_df(spark, country=["mc"])
    )
    assert_rows_equal(
        table.read(), [(name, 1) for name in MARKETS if name != "mc"] + [("mc", 5)] * 2
    )
    [rewritten_folder] = folders_before - set(table.folders())
    assert table.unused_folders() == [rewritten_folder]


def test_monthly_table_reads_and_rewrites_only_requested_partitions(
    spark, out_dir, setting
):
    setting("spark.platecount.buckets", "256")
    table = Warehouse(spark, out_dir).monthly("figures")
    months = [month("2023-01"), month("2023-02")]
    table.overwrite(
        create_df(spark, country=MARKETS * 2, reg_month=sorted(months * 12), n=[1] * 24)
    )
    folders_before = set(table.folders())
    updates_df = create_df(spark, country=["mc"], reg_month=months[1:], n=[2])
    assert len(folders_before) == 4
    assert len(table.read_groups(updates_df.select("reg_month")).inputFiles()) == 2
    table.replace_groups(updates_df, updates_df.drop("n"))
    [rewritten_folder] = folders_before - set(table.folders())
    assert "month=2023-02" in rewritten_folder
    assert table.unused_folders() == [rewritten_folder]
    assert_rows_equal(table.lookup("mc"), [("mc", months[0], 1), ("mc", months[1], 2)])


def test_compaction_merges_files_and_preserves_rows(spark, table):
    n_files = len(table.read().inputFiles())
    table.append(table.read())
    table.compact()
    assert len(table.read().inputFiles()) == n_files
    assert_rows_equal(table.read(), [(name, 1) for name in MARKETS * 2])
    assert not any(
        folder.startswith(tuple(table.unused_folders())) for folder in table.folders()
    )


def test_append_new_inserts_each_missing_key_once(spark, table):
    df = create_df(spark, country=["ma", "ma", "ma", "ma"], n=[1, 2, 2, None])
    assert_rows_equal(table.append_new(df, ["country", "n"]), [("ma", 2), ("ma", None)])
    assert_rows_equal(table.append_new(df, ["country", "n"]), [])
    assert table.read().count() == 14


def test_existing_table_preserves_its_bucket_layout(spark, table, setting):
    setting("spark.platecount.buckets", "7")
    Table(spark, table.path, key=None).append(create_df(spark, country=["mc"], n=[2]))
    assert_rows_equal(table.lookup("mc"), [("mc", 1), ("mc", 2)])


def test_append_rejects_schema_mismatch(spark, table):
    with pytest.raises(ValueError, match="n:bigint"):
        table.append(create_df(spark, country=["zz"], n=["2"]))


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_col = F.when(F.col("id") == 7, F.raise_error("lost")).otherwise(F.col("id"))
    failing_df = spark.range(8, numPartitions=8).select(
        F.lit("zz").alias("country"), failing_col.alias("n")
    )
    for write in (table.overwrite, table.append):
        with pytest.raises((SparkRuntimeException, Py4JJavaError)):
            write(failing_df)
    assert_rows_equal(table.read(), [(name, 1) for name in MARKETS])


def test_concurrent_commit_from_stale_version_fails(spark, table):
    version_log = VersionLog(spark, table.path)
    stale_version = version_log.current()
    table.append(create_df(spark, country=["zz"], n=[2]))
    with pytest.raises(FileExistsError):
        version_log.commit(stale_version, [])
    assert table.read().count() == 13


def test_last_batch_id_is_preserved_across_non_batch_writes(spark, table):
    assert table.last_batch() == NO_BATCH
    table.append(create_df(spark, country=["zz"], n=[2]), batch_id=0)
    table.overwrite(table.read())
    assert table.last_batch() == 0


def test_csv_round_trips_and_is_readable_by_stdlib(spark, out_dir):
    strings = [
        None,
        "",
        " a ",
        '"b", c',
        '"',
        "back\\",
        "x\ny",
        "x\r\ny",
        "x\r",
        "#c",
        "null",
        "é",
    ]
    numbers = [None, 0.1 + 0.2, 1e-300, 123456789012345.0, -2.5, *range(7)]
    df = create_df(spark, make=strings, n=numbers, reg_month=[month("2023-01")] * 12)
    dataset = Warehouse(spark, out_dir).dataset("odd")
    assert collect_rows(dataset.overwrite(df.coalesce(1))) == collect_rows(df)

    [csv_path] = Path(*dataset.folders()).glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        assert [row["make"] for row in csv.DictReader(csv_file)] == ["", *strings[1:]]
