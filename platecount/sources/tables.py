"""Readers for the input tables, each a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platecount.errors import JobRejectedError
from platecount.execution import ensure_scan_parallelism
from platecount.schemas import INPUT_TABLES, to_ddl
from platecount.sinks.warehouse import Warehouse
from platecount.sources.landing import ingest_landing_files, read_landing_files

SERVED_TABLE = "served_registrations"

# If set, reports read this warehouse's served table instead of ``monthly_registrations``.
SERVED_FROM_SETTING = "spark.platecount.servedFrom"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
        table_path(data_dir, name)
    )


def scan_registrations(
    spark: SparkSession, data_dir: str, countries: Sequence[str] | None = None
) -> DataFrame:
    """Read the registrations fact table, pushing down a filter on ``countries`` if given."""
    if served_from := spark.conf.get(SERVED_FROM_SETTING, None):
        facts_df = (
            Warehouse(spark, served_from).table(SERVED_TABLE).read().drop("origin")
        )
    else:
        facts_df = read_table(spark, data_dir, "monthly_registrations")
    return (
        facts_df
        if countries is None
        else facts_df.filter(F.col("country").isin(list(countries)))
    )


def normalize_market_code(country: str) -> str:
    """Validate a market code and lowercase it to match the tables."""
    if not re.fullmatch("[a-z-]+", country.lower()):
        raise JobRejectedError(f"{country!r} is not a market code")
    return country.lower()


def scan_market(spark: SparkSession, data_dir: str, country: str | None) -> DataFrame:
    """Call :func:`scan_registrations` for one market, or for all if ``country`` is None."""
    return scan_registrations(
        spark, data_dir, None if country is None else [normalize_market_code(country)]
    )


def read_releases(
    spark: SparkSession, data_dir: str, feed: str, landing_dir: str | None = None
) -> DataFrame:
    """Read ``wide`` or ``workbook`` releases from the input table, or ``landing_dir`` if given."""
    if landing_dir is not None:
        return read_landing_files(spark, landing_dir, feed)
    return ensure_scan_parallelism(
        read_table(spark, data_dir, f"{feed}_releases"), "release_id"
    )


def ingest_releases(
    warehouse: Warehouse, data_dir: str, feed: str, landing_dir: str | None = None
) -> DataFrame:
    """Ingest any landing files, then read the feed's releases for a load job.

    Unlike :func:`read_releases`, this includes ingested files that have since been overwritten.
    """
    if landing_dir is not None:
        data_dir = ingest_landing_files(warehouse, landing_dir, feed)
    return read_releases(warehouse.spark, data_dir, feed)
