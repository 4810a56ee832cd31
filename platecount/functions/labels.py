"""Column expressions for fuel and market labels."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from platecount.defaults import BEV

# Market codes whose display name is not the code in title case.
DISPLAY_NAMES = {"nz": "New Zealand", "hk": "Hong Kong", "us": "US", "uk": "UK"}

_MAX_CASE_VARIANT_LENGTH = 4


def fuel_class() -> Column:
    """Return ``fuel_type`` in upper case as ``fuel``, since casing varies between markets."""
    return F.upper("fuel_type").alias("fuel")


def is_fuel(fuel: str = BEV) -> Column:
    """Check whether ``fuel_type`` matches the given fuel, ignoring case.

    Short names are matched against all their case variants to allow Parquet predicate pushdown.
    """
    if len(fuel) > _MAX_CASE_VARIANT_LENGTH or not fuel.isascii():
        return F.upper("fuel_type") == fuel.upper()
    case_variants = product(*({letter.upper(), letter.lower()} for letter in fuel))
    return F.col("fuel_type").isin(sorted(map("".join, case_variants)))


def look_up(key: Column, mapping: Mapping[str, str], otherwise: Column) -> Column:
    """Look up ``key`` in a small static mapping, falling back to ``otherwise``."""
    map_col = F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair))
    return F.coalesce(F.try_element_at(map_col, key), otherwise)


def country_label(code: Column) -> Column:
    """Return a market's name from ``DISPLAY_NAMES``, falling back to the code in title case."""
    segments = F.regexp_extract_all(code, F.lit(r"\p{L}+|\P{L}+"), 0)
    title_cased = F.array_join(
        F.transform(segments, lambda segment: F.initcap(segment)), ""
    )
    return look_up(F.lower(code), DISPLAY_NAMES, otherwise=title_cased)
