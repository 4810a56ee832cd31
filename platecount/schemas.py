"""Input table schemas and the schema enforcement applied on every load."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Schema = Mapping[str, str]

MARKET_MONTH: Schema = {"country": "string", "reg_month": "date"}
FACTS: Schema = {
    **MARKET_MONTH,
    "make": "string",
    "fuel_type": "string",
    "registrations": "double",
}
FETCH: Schema = {
    "release_id": "bigint",
    "country": "string",
    "file_path": "string",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
}

INPUT_TABLES: Mapping[str, Schema] = {
    "monthly_registrations": {**FACTS, "loaded_at": "timestamp_ntz"},
    "market_coverage": {"country": "string", "has_makes": "boolean"},
    "wide_releases": {**FETCH, "body": "string"},
    "workbook_releases": {**FETCH, "body": "binary"},
    "sheet_rows": {
        **MARKET_MONTH,
        "fetched_at": "timestamp_ntz",
        "row_idx": "int",
        "cells": "array<string>",
    },
    "make_totals": {
        **MARKET_MONTH,
        "make": "string",
        "registrations": "double",
        "loaded_at": "timestamp_ntz",
    },
    "fuel_totals": {
        **MARKET_MONTH,
        "fuel_type": "string",
        "registrations": "double",
        "loaded_at": "timestamp_ntz",
    },
    "export_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "dataset": "int",
        "countries": "array<string>",
        "rolling_window": "int",
        "as_share": "boolean",
        "fuel_type": "string",
        "maker": "string",
        "months_back": "array<int>",
    },
    "fuel_labels": {"source_label": "string", "fuel_type": "string"},
    "make_aliases": {"spelling": "string", "maker": "string"},
}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def conform_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the schema's columns in order. Raise ``ValueError`` if any are missing."""
    actual_cols = set(df.columns)
    missing_cols = [name for name in schema if name not in actual_cols]
    if missing_cols:
        raise ValueError(f"rows lack the columns {', '.join(missing_cols)}")
    return df.select(*(F.col(name).cast(dtype) for name, dtype in schema.items()))
