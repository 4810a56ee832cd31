"""Parse CSV text without knowing the field count up front, which Spark's CSV reader requires.

Commas and line breaks inside quotes are first masked with escape codes. Every comma in a masked
line is then a delimiter, so the line can be split with plain string functions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTE = '"'
_MASKS = {",": "%2C", "\r": "%0D", "\n": "%0A"}
_UNMASKS = {code: character for character, code in _MASKS.items()} | {"%25": "%"}


def split_masked_lines(text: Column) -> Column:
    """Strip any BOM and split into non-empty masked lines; null if the quotes are unbalanced."""

    def mask_if_quoted(segment: Column, index: Column) -> Column:
        is_quoted = index % 2 == 1
        return F.when(is_quoted, _replace(segment, _MASKS)).otherwise(segment)

    no_bom = F.when(
        text.startswith("\N{BYTE ORDER MARK}"), F.substr(text, F.lit(2))
    ).otherwise(text)
    segments = F.split(_replace(no_bom, {"%": "%25"}), _QUOTE)
    masked = F.array_join(F.transform(segments, mask_if_quoted), _QUOTE)
    lines = F.array_remove(F.split(_replace(masked, {"\r\n": "\n"}), "\n"), "")
    n_quotes = F.octet_length(text) - F.octet_length(strip_quotes(text))
    return F.when(n_quotes % 2 == 0, lines)


def split_fields(line: Column) -> Column:
    """Split a masked line into its fields."""
    return F.split(line, ",")


def field_at(line: Column, position: Column) -> Column:
    """Extract the field at a 1-based position without splitting the whole masked line."""
    prefix = F.call_function("substring_index", line, F.lit(","), position.cast("int"))
    return F.substring_index(prefix, ",", -1)


def field_text(field: Column) -> Column:
    """Unquote and unmask a field, collapsing each doubled quote to a single one."""
    unquoted = F.regexp_replace(field, r'(?s)\A"(.*)"\z', "$1")
    return _replace(unquoted, {_QUOTE * 2: _QUOTE} | _UNMASKS)


def strip_quotes(text: Column) -> Column:
    """Remove all quotes. Cheaper than :func:`field_text` when a field is just a word or number."""
    return _replace(text, {_QUOTE: ""})


def _replace(text: Column, replacements: Mapping[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
