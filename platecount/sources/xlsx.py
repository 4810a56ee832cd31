"""Decode .xlsx files into rows of cells, the only step with no built-in Spark function."""

from __future__ import annotations

import posixpath
import re
import sys
from collections.abc import Iterator
from io import BytesIO
from xml.etree.ElementTree import Element, fromstring
from zipfile import ZipFile

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHEET_TYPE = "array<struct<row_no: int, cells: array<string>>>"

_CELL_ADDRESS_PATTERN = re.compile(r"([A-Z]{1,3})[0-9]+")
_ESCAPE_PATTERN = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")
_MAX_ROWS = 2**20

# Cells use far more memory as Python objects than in Arrow, so decode only a few files at a time.
_FILE_BATCH_SIZE = 16

Row = tuple[int, list[str | None]]


def last_sheets(bodies: pa.Array) -> pa.Array:
    """Apply :func:`read_last_sheet` to an Arrow batch of files."""
    row_type = pa.struct([("row_no", pa.int32()), ("cells", pa.list_(pa.string()))])
    chunks = [pa.array([], pa.list_(row_type))]
    for start in range(0, len(bodies), _FILE_BATCH_SIZE):
        batch = bodies[start : start + _FILE_BATCH_SIZE]
        chunks.append(
            pa.array(
                [read_last_sheet(body.as_py()) for body in batch], pa.list_(row_type)
            )
        )
    return pa.concat_arrays(chunks)


def read_last_sheet(body: bytes | None) -> list[Row] | None:
    """Return the last sheet's non-empty rows, starting at column A, or None if it is unreadable."""
    if body is None:
        return None
    try:
        with ZipFile(BytesIO(body)) as archive:
            return list(_iter_rows(*_open_last_sheet(archive)))
    except (
        Exception
    ):  # each codec raises its own errors, and one bad file must not fail the run
        return None


def _open_last_sheet(archive: ZipFile) -> tuple[Element, list[str]]:
    """Return the last sheet and the shared strings, resolved via the workbook's relationships."""

    def read_part(name: str) -> Element:
        return fromstring(
            archive.read(posixpath.normpath(posixpath.join("/xl", name))[1:])
        )

    rels = [rel.attrib for rel in read_part("_rels/workbook.xml.rels")]
    sheet_entry = read_part("workbook.xml").findall("{*}sheets/{*}sheet")[-1]
    [rel_id] = (
        value for name, value in sheet_entry.attrib.items() if name.endswith("}id")
    )
    [sheet] = (read_part(rel["Target"]) for rel in rels if rel["Id"] == rel_id)
    string_tables = (
        read_part(rel["Target"])
        for rel in rels
        if rel["Type"].endswith("/sharedStrings")
    )
    return sheet, [_extract_text(item) for table in string_tables for item in table]


def _iter_rows(sheet: Element, shared_strings: list[str]) -> Iterator[Row]:
    """Yield non-empty rows, positioned by address because blank rows and cells aren't stored."""
    row_no = 0
    for row in sheet.iterfind("{*}sheetData/{*}row"):
        row_no, column_no, values = int(row.get("r", row_no + 1)), 0, {}
        if not 0 < row_no <= _MAX_ROWS:
            raise ValueError(f"a sheet has no row {row_no}")
        for cell in row:
            address = _CELL_ADDRESS_PATTERN.fullmatch(cell.get("r", ""))
            column_no = _column_number(address[1]) if address else column_no + 1
            if value := _read_cell_value(cell, shared_strings):
                values[column_no] = value
        if values:
            yield row_no, [values.get(i + 1) for i in range(max(values))]


def _read_cell_value(cell: Element, shared_strings: list[str]) -> str | None:
    for child in cell:
        if child.tag.endswith("}is"):
            return _extract_text(child)
        if child.tag.endswith("}v") and child.text:
            return (
                shared_strings[int(child.text)]
                if cell.get("t") == "s"
                else _unescape(child.text)
            )
    return None


def _extract_text(item: Element) -> str:
    """Return a string item's plain text or joined rich text runs, excluding phonetic hints."""
    nodes = (
        node
        for child in item
        if not child.tag.endswith("}rPh")
        for node in child.iter()
    )
    return _unescape(
        "".join(node.text or "" for node in nodes if node.tag.endswith("}t"))
    )


def _unescape(text: str) -> str:
    """Decode escapes such as ``_x000D_``, which workbooks use for characters that XML forbids."""
    return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def _column_number(letters: str) -> int:
    return sum(
        (ord(letter) - ord("@")) * 26**power
        for power, letter in enumerate(letters[::-1])
    )
