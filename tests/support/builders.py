"""Builders for input rows, files and tables. All markets, makes and figures in tests are synthetic."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime
from io import BytesIO
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZipFile, ZipInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from platecount.schemas import INPUT_TABLES, to_ddl

Cell = str | int | float | None
Sheet = list[list[Cell]]

FUEL_LABELS = [
    ("Benzin", "petrol"),
    ("Diesel", "diesel"),
    ("Hybrid", "FHEV"),
    ("Plug-in, petrol", "PHEV"),
    ("Electric", "BEV"),
    ("Gas", "other"),
    ("Hydrogen", "other"),
    ("Others", "other"),
]

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<int>": pa.list_(pa.int32()),
}
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def month(year_month: str) -> date:
    """Parse a string such as ``2023-03`` into the first day of that month."""
    return date.fromisoformat(f"{year_month}-01")


def month_at(index: int) -> date:
    """Return the first day of the month ``index`` months after January 2018."""
    return date(2018 + index // 12, index % 12 + 1, 1)


def make_fact_row(
    country: str,
    reg_month: str | date,
    make: str | None,
    fuel: str | None,
    count: float | None,
    loaded_at: str = "2024-01-15",
) -> tuple:
    """Build a ``monthly_registrations`` row."""
    reg_month = month(reg_month) if isinstance(reg_month, str) else reg_month
    return country, reg_month, make, fuel, count, datetime.fromisoformat(loaded_at)


def fetch(
    release_id: int,
    body: str | bytes | None,
    fetched_at: str = "2023-03-15",
    country: str = "aa",
    path: str = "history.csv",
    status: int = 200,
) -> tuple:
    """Build a ``wide_releases`` or ``workbook_releases`` row."""
    return release_id, country, path, datetime.fromisoformat(fetched_at), status, body


def build_sheet(*entries: tuple[Cell, Cell] | None) -> Sheet:
    """Build a sheet with labels in column A, counts in column D and dummy values in between.

    A None entry produces a blank row.
    """
    return [
        [] if entry is None else [entry[0], 111, 222, entry[1]] for entry in entries
    ]


def to_sheet_rows(
    rows: Sheet, reg_month: str, fetched_at: str, country: str = "aa"
) -> list[tuple]:
    """Convert a sheet to ``sheet_rows`` records, skipping blank rows."""
    release_key = country, month(reg_month), datetime.fromisoformat(fetched_at)
    return [
        (
            *release_key,
            position,
            [None if cell is None else str(cell) for cell in cells],
        )
        for position, cells in enumerate(rows)
        if cells
    ]


def build_workbook(
    rows: Sheet, header_row: int = 9, shared_strings: bool = True
) -> bytes:
    """Build an .xlsx file with ``rows`` below the header of its last sheet, stored as sheet1.xml."""
    string_table: list[str] = []

    def render_cell(address: str, value: Cell) -> str:
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        text_runs = (
            f"<r><t>{escape(value[:2])}</t></r><r><t>{escape(value[2:])}</t></r>"
        )
        if not shared_strings:
            return f'<c r="{address}" t="inlineStr"><is>{text_runs}</is></c>'
        string_table.append(f"<si>{text_runs}</si>")
        return f'<c r="{address}" t="s"><v>{len(string_table) - 1}</v></c>'

    def render_rows(data_rows: Sheet, first_row: int) -> str:
        return "".join(
            f'<row r="{row_number}">'
            + "".join(
                render_cell(f"{letter}{row_number}", value)
                for letter, value in zip("ABCDEFG", cells)
            )
            + "</row>"
            for row_number, cells in enumerate(
                [["Marken / marques", "Count"], *data_rows], first_row
            )
            if cells
        )

    last_sheet_xml = render_rows(rows, header_row)
    first_sheet_xml = render_rows(build_sheet(("Decoy", 1), ("Total", 1)), 9)
    return build_workbook_from_xml(
        last_sheet_xml, "".join(string_table), first_sheet_xml
    )


def build_workbook_from_xml(
    last_sheet_xml: str, shared_strings_xml: str = "", first_sheet_xml: str = ""
) -> bytes:
    """Build a two-sheet .xlsx file from XML fragments for the rows and shared strings."""
    members = {
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"><sheets>'
        '<sheet name="first" sheetId="2" r:id="b"/><sheet name="last" sheetId="1" r:id="a"/>'
        "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{_PACKAGE_RELS_NS}">'
        f'<Relationship Id="a" Type="{_DOCUMENT_RELS_NS}/worksheet" Target="/xl/worksheets/sheet1.xml"/>'
        f'<Relationship Id="b" Type="{_DOCUMENT_RELS_NS}/worksheet" Target="worksheets/sheet2.xml"/>'
        f'<Relationship Id="c" Type="{_DOCUMENT_RELS_NS}/sharedStrings" Target="sharedStrings.xml"/>'
        "</Relationships>",
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings_xml}</sst>',
    }
    for name, rows_xml in {"sheet1": last_sheet_xml, "sheet2": first_sheet_xml}.items():
        content = f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        members[f"xl/worksheets/{name}.xml"] = content
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(ZipInfo(name), content)
    return buffer.getvalue()


def build_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from tuples, using the schema of the named input table."""
    columns = INPUT_TABLES[table_name]
    schema = pa.schema(
        {column: _ARROW_TYPES[type_name] for column, type_name in columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples, using the schema of the named input table."""
    return spark.createDataFrame(
        build_arrow_table(table_name, rows), to_ddl(INPUT_TABLES[table_name])
    )


def create_facts_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows built by :func:`make_fact_row`."""
    return create_input_df(spark, "monthly_registrations", rows)


def create_df(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Create a DataFrame from one list of values per column."""
    return spark.createDataFrame(pa.table(columns))


def write_tables(folder: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write all input tables that don't yet exist in ``folder``; unspecified tables are empty."""
    folder.mkdir(exist_ok=True)
    for table_name, rows in (dict.fromkeys(INPUT_TABLES, ()) | rows_by_table).items():
        if not (folder / f"{table_name}.parquet").exists():
            pq.write_table(
                build_arrow_table(table_name, rows), folder / f"{table_name}.parquet"
            )
    return str(folder)


def add_input_file(folder: Path, table_name: str, rows: Iterable[Sequence]) -> str:
    """Append a Parquet file to an input table's directory, as an upstream producer would.

    Missing tables are created empty, except ``fuel_labels``, which gets the default mapping.
    """
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        build_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )
    return write_tables(folder, fuel_labels=FUEL_LABELS)
