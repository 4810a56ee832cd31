"""Naive Python reference implementations of logic SQL cannot express. They share no code with the jobs."""

import re
from collections import Counter
from collections.abc import Iterable
from datetime import date
from io import BytesIO
from xml.dom.minidom import Element, parseString
from zipfile import ZipFile, is_zipfile

Grid = dict[int, dict[int, str]]


def read_grid(release: dict) -> Grid | None:
    """Return the last sheet's values by row number and column index, or None if it is unreadable."""
    if release["http_status"] != 200 or not is_zipfile(BytesIO(release["body"] or b"")):
        return None
    archive = ZipFile(BytesIO(release["body"]))

    def find_elements(member: str, tag: str) -> list[Element]:
        if member not in archive.namelist():
            return []
        return parseString(archive.read(member)).getElementsByTagName(tag)

    def get_text(element: Element, tag: str) -> str:
        return "".join(
            n.data for e in element.getElementsByTagName(tag) for n in e.childNodes
        )

    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    sheet_path = targets[
        find_elements("xl/workbook.xml", "sheet")[-1].getAttribute("r:id")
    ]
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    grid: Grid = {}
    for cell in find_elements(f"xl/{sheet_path.removeprefix('/xl/')}", "c"):
        value = get_text(cell, "v") or get_text(cell, "t")
        value = shared_strings[int(value)] if cell.getAttribute("t") == "s" else value
        address = cell.getAttribute("r")
        grid.setdefault(int(address[1:]), {})[ord(address[0]) - ord("A")] = value
    return grid if grid.get(9, {}).get(0) == "Marken / marques" else None


def parse_month_from_path(path: str) -> date | None:
    """Parse the month from a workbook's file name, returning None if the name is invalid."""
    file_name = path.rpartition("/")[2]
    match = re.fullmatch(r"(\d{4})-(\d\d)\.xlsx", file_name) or re.fullmatch(
        r"[A-Za-z]+(\d{4})_([1-9]\d?)\.xlsx", file_name
    )
    return (
        date(int(match[1]), int(match[2]), 1)
        if match and 1 <= int(match[2]) <= 12
        else None
    )


def validate_block(
    release: dict, block: str, as_of: date | None = None
) -> tuple[str, list[tuple]]:
    """Return the status of a workbook's make or fuel block and, if valid, its labels and counts."""
    reg_month = parse_month_from_path(release["file_path"])
    if reg_month is None:
        return "bad_name", []
    if reg_month >= (as_of or release["fetched_at"].date()).replace(day=1):
        return "not_released", []
    if release["http_status"] != 200 or release["body"] is None:
        return "fetch_failed", []
    grid = read_grid(release)
    if grid is None:
        return "unreadable", []

    rows = [grid.get(row_number, {}) for row_number in range(10, max(grid) + 1)]
    labels = [row.get(0) for row in rows]
    marker = {"make": "Total", "fuel": "Benzin"}[block]
    if marker not in labels:
        return "no_marker", []
    marker_index = labels.index(marker)
    rows = (
        rows[:marker_index]
        if block == "make"
        else rows[marker_index : marker_index + 8]
    )
    if not all(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", row.get(3, "0")) for row in rows):
        return "bad_count", []
    return "updated", [
        (row.get(0), float(row[3]) if 3 in row else None) for row in rows
    ]


def extract_workbook_figures(
    releases: Iterable[dict],
    block: str,
    fuel_labels: list[dict],
    as_of: date | None = None,
) -> set[tuple]:
    """Extract distinct ``(country, month, label, count)`` rows from the given block of each workbook."""
    fuel_type_by_label = {row["source_label"]: row["fuel_type"] for row in fuel_labels}
    figures = set()
    for release in releases:
        _, entries = validate_block(release, block, as_of)
        if block == "fuel":
            fuel_totals = Counter()
            for label, count in entries:
                if label in fuel_type_by_label:
                    fuel_totals[fuel_type_by_label[label]] += count or 0.0
            entries = list(fuel_totals.items())
        key = release["country"], parse_month_from_path(release["file_path"])
        figures |= {(*key, *entry) for entry in entries if entry != (None, None)}
    return figures


def edit_distance(a: str, b: str) -> int:
    """Return the Levenshtein distance between ``a`` and ``b``."""
    previous_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        current_row = [i]
        for j, char_b in enumerate(b):
            current_row.append(
                min(
                    previous_row[j] + (char_a != char_b),
                    previous_row[j + 1] + 1,
                    current_row[j] + 1,
                )
            )
        previous_row = current_row
    return previous_row[-1]


def find_connected_components(
    nodes: Iterable, edges: Iterable[tuple]
) -> set[frozenset]:
    """Return the connected components of an undirected graph as sets of nodes."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())
