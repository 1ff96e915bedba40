"""Helpers for writing test tables and workbooks and comparing results with the reference SQL."""

import csv
import io
import json
import math
import zipfile
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyward.sources.tables import SCHEMAS
from tallyward.sql_definitions import sql_definition


def read_rows(folder, table_name: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def as_arrow(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def write_tables(folder, part: str = "part-0", **tables: list[dict]) -> str:
    """Write one Parquet part file to each of the named input tables."""
    for table_name, rows in tables.items():
        table_path = Path(folder) / f"{table_name}.parquet"
        table_path.mkdir(parents=True, exist_ok=True)
        pq.write_table(as_arrow(table_name, rows), table_path / f"{part}.parquet")
    return str(folder)


def rows_of(df) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_sorted_tuples(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def submit_concurrently(tasks: dict[str, Callable[[], object]]) -> dict[str, Future]:
    """Run tasks in a thread pool, since Spark planning and compilation dominate on small tables."""
    with ThreadPoolExecutor(max_workers=4) as executor:
        return {name: executor.submit(task) for name, task in tasks.items()}


def current_run_dir(output_dir) -> Path:
    """Return the directory of the latest completed run."""
    return max(Path(output_dir).glob("*-run-*/_COMPLETE")).parent


def expected_table(name: str, folder=None, **tables: pa.Table) -> pa.Table:
    """Run a job's reference SQL in DuckDB on the tables in `folder` and any passed by keyword."""
    with duckdb.connect() as conn:
        for table_path in Path(folder).glob("*.parquet") if folder else ():
            tables.setdefault(table_path.stem, pq.read_table(table_path))
        for table_name, table in tables.items():
            conn.register(table_name, table)
        return pa.table(conn.sql(sql_definition(name)))


def expected_rows(name: str, folder=None, **tables: pa.Table) -> list[dict]:
    return expected_table(name, folder, **tables).to_pylist()


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal ignoring order, with a 1e-9 tolerance for floats."""

    def sort_key(row: dict) -> list[str]:
        return [
            repr(value)
            for _, value in sorted(row.items())
            if not isinstance(value, float)
        ]

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        for name, value in expected_row.items():
            if isinstance(value, float):
                assert math.isclose(
                    actual_row[name], value, rel_tol=1e-9, abs_tol=1e-9
                ), (actual_row, expected_row)
            else:
                assert actual_row[name] == value, (actual_row, expected_row)


def read_csv(folder: Path) -> list[dict]:
    """Read all CSV files under an export directory with the standard library CSV reader."""
    rows = []
    for part in sorted(folder.glob("**/*.csv")):
        with part.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def read_json(path: Path):
    return json.loads(path.read_text(encoding="utf-8"))


_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# Style 1 is a built-in date, 2 a custom date, and 3 a currency format with date-pattern letters.
_STYLES_XML = (
    '<numFmts><numFmt numFmtId="164" formatCode="dd\\-mm\\-yyyy"/>'
    '<numFmt numFmtId="165" formatCode="&quot;IDR&quot;\\ #,##0;[Red]\\-#,##0"/></numFmts>'
    '<cellXfs><xf/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
)


def _links(*relationships: tuple[str, str, str]) -> str:
    elements_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in relationships
    )
    package_ns = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{package_ns}">{elements_xml}</Relationships>'


def _rows_xml(rows: list[list]) -> str:
    return "".join(
        f'<row r="{row_no}">'
        + "".join(
            f'<c r="{chr(ord("A") + col_idx)}{row_no}" t="inlineStr"><is><t>{escape(cell)}</t></is></c>'
            for col_idx, cell in enumerate(cells)
            if cell is not None
        )
        + "</row>"
        for row_no, cells in enumerate(rows, start=1)
    )


def workbook(sheets: dict[str, list[list] | str], shared_strings: str = "") -> bytes:
    """Build an .xlsx file in memory. Each sheet is given as rows of text cells or as raw row XML.

    Worksheet files in the archive are numbered in reverse tab order.
    """
    members = {
        name: f"sheet{len(sheets) - tab_idx}" for tab_idx, name in enumerate(sheets)
    }
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="{members[name]}"/>' for name in sheets
    )
    parts = {
        "_rels/.rels": _links(("book", "officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _links(
            ("formats", "styles", "/xl/styles.xml"),
            ("texts", "sharedStrings", "sharedStrings.xml"),
            *(
                (member, "worksheet", f"worksheets/{member}.xml")
                for member in members.values()
            ),
        ),
        "xl/styles.xml": f"<styleSheet {_MAIN_XMLNS}>{_STYLES_XML}</styleSheet>",
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{shared_strings}</sst>",
    }
    for name, rows in sheets.items():
        data = f"<sheetData>{rows if isinstance(rows, str) else _rows_xml(rows)}</sheetData>"
        parts[f"xl/worksheets/{members[name]}.xml"] = (
            f"<worksheet {_MAIN_XMLNS}>{data}</worksheet>"
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()
