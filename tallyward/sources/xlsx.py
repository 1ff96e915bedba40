"""Decode ``.xlsx`` files into sheet grids, in parallel across files."""

from __future__ import annotations

import io
import math
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from enum import Enum
from functools import partial
from string import ascii_uppercase, digits
from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tallyward.session import register_module_by_value

# Strings that represent null in exported files.
NULL_TEXTS = frozenset(("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"))

# Sheet size limits and built-in date formats, as defined by ECMA-376.
_MOST_ROWS, _MOST_COLUMNS = 1_048_576, 16_384
_DATE_FORMAT_IDS = frozenset(
    (*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59))
)
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ONE_LETTER_COLUMNS = {
    letter: number for number, letter in enumerate(ascii_uppercase, start=1)
}

_PIECE_BYTES = 16 * 1024
_BATCH_CELLS = 200_000
_DECODED_SCHEMA = pa.schema(
    {
        "sheet": pa.string(),
        "row_no": pa.int64(),
        "cells": pa.list_(pa.string()),
        "fault": pa.string(),
        "error": pa.string(),
        "row_count": pa.int64(),
        "width": pa.int32(),
        "filled_cells": pa.int64(),
    }
)

register_module_by_value(__name__)

_SparseRows = dict[int, dict[int, str | None]]


class CellLayout(Enum):
    """Controls which empty rows and cells are emitted. Row 1 always has the sheet's full width."""

    PADDED = "every row, at the full width"
    RAGGED = "every row, up to its last filled cell"
    SPARSE = "only the rows with a filled cell, up to the last one"


class _Workbook:
    """Reader for one workbook, holding the shared strings and date settings used to parse cells."""

    def __init__(self, content: bytes) -> None:
        self.archive = zipfile.ZipFile(io.BytesIO(content))
        main_part = self._links("")["officeDocument"]
        root = self._xml(main_part)
        rels = self._links(main_part)
        self.ns = root.tag[: root.tag.index("}workbook") + 1]
        self.value_tag, self.text_tag, self.piece_tag = (
            self.ns + tag for tag in ("v", "t", "r")
        )
        self.sheet_parts = {
            sheet.get("name"): rels[
                next(v for k, v in sheet.attrib.items() if k.endswith("}id"))
            ]
            for sheet in root.iterfind("{*}sheets/{*}sheet")
        }
        self.from_1904 = any(
            settings.get("date1904") in ("1", "true")
            for settings in root.iterfind("{*}workbookPr")
        )
        shared_strings = (
            self._xml(rels["sharedStrings"]) if "sharedStrings" in rels else ()
        )
        self.strings = [self._text(item) for item in shared_strings]
        self.date_styles = (
            self._date_styles(rels["styles"]) if "styles" in rels else set()
        )

    def _xml(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self.archive.read(part))

    def _links(self, part: str) -> dict[str, str]:
        """Return a part's relationship targets, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        rels = {}
        for rel in self._xml(posixpath.join(folder, "_rels", f"{name}.rels")):
            target = posixpath.normpath(
                posixpath.join(folder, rel.get("Target"))
            ).lstrip("/")
            rels[rel.get("Id")] = rels[posixpath.basename(rel.get("Type"))] = target
        return rels

    def _date_styles(self, part: str) -> set[str]:
        styles = self._xml(part)
        is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
        for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
            placeholders = _FORMAT_LITERALS.sub(
                "", custom_format.get("formatCode")
            ).lower()
            is_date[int(custom_format.get("numFmtId"))] = not set("dmyhs").isdisjoint(
                placeholders
            )
        formats = (
            int(style.get("numFmtId", 0))
            for style in styles.iterfind("{*}cellXfs/{*}xf")
        )
        return {
            str(index)
            for index, format_id in enumerate(formats)
            if is_date.get(format_id)
        }

    def _text(self, item: ElementTree.Element) -> str:
        """Return the plain text or concatenated rich text runs, excluding phonetic hints."""
        text = item.findtext(self.text_tag, "")
        for run in item.findall(self.piece_tag):
            text += run.findtext(self.text_tag, "")
        return text

    def _timestamp(self, serial: str) -> str:
        days = float(serial)
        if self.from_1904:
            epoch = datetime(1904, 1, 1)
        else:
            # Excel's 1900 date system incorrectly treats 1900 as a leap year.
            epoch = datetime(1899, 12, 31 if 0 < days < 60 else 30)
        try:
            return (
                epoch + timedelta(seconds=math.floor(days * 86_400 + 0.5))
            ).isoformat(" ")
        except OverflowError:
            return serial

    def _stored_value(self, cell: ElementTree.Element, kind: str) -> str | None:
        if kind == "inlineStr":
            return "".join(map(self._text, cell.findall(self.ns + "is")))
        value = cell.findtext(self.value_tag)
        if not value:
            return None
        if kind == "s":
            return self.strings[int(value)]
        if kind == "n" and cell.get("s", "0") in self.date_styles:
            return self._timestamp(value)
        if kind == "b":
            return "TRUE" if value == "1" else "FALSE"
        return value[:19].replace("T", " ") if kind == "d" else value

    def read(self, sheet: str) -> _SparseRows:
        """Return a sheet's non-empty cells, keyed by 1-based row and column number."""
        rows: _SparseRows = {}
        row_no = 0
        for row in _iter_elements(
            self.archive.open(self.sheet_parts[sheet]), self.ns + "row"
        ):
            row_no, column = int(row.get("r", row_no + 1)), 0
            values = rows.get(row_no, {})
            for cell in row:
                letters = cell.get("r", "").rstrip(digits)
                column = (
                    _ONE_LETTER_COLUMNS.get(letters)
                    or _column_number(letters)
                    or column + 1
                )
                kind = cell.get("t", "n")
                value = self._stored_value(cell, kind)
                if value:
                    if not (0 < row_no <= _MOST_ROWS and 0 < column <= _MOST_COLUMNS):
                        raise ValueError(
                            f"Row {row_no}, column {column} lies outside any sheet"
                        )
                    values[column] = (
                        None if kind == "e" or value in NULL_TEXTS else value
                    )
            if values:
                rows[row_no] = values
        return rows

    def verify(self, sheet: str) -> None:
        """Raise if the sheet's XML is corrupt, without the cost of decoding its cells."""
        expat.ParserCreate().ParseFile(self.archive.open(self.sheet_parts[sheet]))


def _iter_elements(xml: io.BufferedIOBase, tag: str) -> Iterator[ElementTree.Element]:
    """Yield elements with the given tag, parsing the document in chunks to limit memory use.

    ``iterparse`` would add Python-level overhead for each of their descendants as well.
    """
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    while chunk := xml.read(_PIECE_BYTES):
        parser.feed(chunk)
        # At each level, only the last child can still be open.
        parent = document
        while len(parent) and parent.tag != tag:
            for closed_element in parent[:-1]:
                yield from closed_element.iter(tag)
            del parent[:-1]
            parent = parent[0]
    parser.close()
    yield from document.iter(tag)


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _decode_file(
    content: bytes | None, wanted: list | None, first_only: bool, shape: CellLayout
) -> Iterator[tuple]:
    """Decode one workbook into rows matching ``_DECODED_SCHEMA``."""
    try:
        workbook = _Workbook(content or b"")
        available = list(workbook.sheet_parts)
        requested = (
            wanted if wanted is not None else available[: 1 if first_only else None]
        )
        sheets = {name: workbook.read(name) for name in available if name in requested}
        for name in set(available) - set(requested):
            workbook.verify(name)
        if not available:
            raise ValueError("The workbook has no sheets")
    except MemoryError:
        raise
    except Exception as error:
        # Catch broadly: a corrupt file can fail in the archive, decompressor, XML or cell parsing.
        reason = f"{type(error).__name__}: {error}"
        for name in wanted or [None]:
            yield name, None, None, "unreadable_file", reason, None, None, None
        return

    for name in requested:
        if name not in sheets:
            yield name, None, None, "missing_sheet", f"The sheets are {available}", None, None, None
            continue
        rows = sheets[name]
        row_count = max(rows, default=0)
        width = max(map(max, rows.values()), default=0)
        yield name, None, None, None, None, row_count, width, sum(
            map(len, rows.values())
        )
        is_sparse = rows and shape is CellLayout.SPARSE
        for row_no in sorted({1, *rows}) if is_sparse else range(1, row_count + 1):
            values = rows.get(row_no, {})
            last_col = (
                width
                if shape is CellLayout.PADDED or row_no == 1
                else max(values, default=0)
            )
            cells = list(map(values.get, range(1, last_col + 1)))
            yield name, row_no, cells, None, None, None, None, None


def _decode_batches(
    batches: Iterator[pa.RecordBatch], first_only: bool, shape: CellLayout
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passthrough = batch.drop_columns(["file_bytes", "wanted"])
        file_indices, rows, cell_count = [], [], 0
        for index, (content, wanted) in enumerate(
            zip(batch["file_bytes"], batch["wanted"])
        ):
            for row in _decode_file(content.as_py(), wanted.as_py(), first_only, shape):
                file_indices.append(index)
                rows.append(row)
                cell_count += 1 + len(row[2] or ())
                if cell_count >= _BATCH_CELLS:
                    yield _build_record_batch(passthrough.take(file_indices), rows)
                    file_indices, rows, cell_count = [], [], 0
        if rows:
            yield _build_record_batch(passthrough.take(file_indices), rows)


def _build_record_batch(labels: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
    decoded = pa.record_batch(list(zip(*rows)), _DECODED_SCHEMA)
    return pa.record_batch(
        labels.columns + decoded.columns, labels.schema.names + _DECODED_SCHEMA.names
    )


def decode_workbooks(
    files: DataFrame,
    sheets: Column | None = None,
    first_only: bool = False,
    shape: CellLayout = CellLayout.PADDED,
) -> DataFrame:
    """Decode each row's ``file_bytes``, passing its other columns through to every output row.

    Reads the sheets named in the array column ``sheets``. If it is omitted, reads all sheets, or
    just the first with ``first_only``. Bad files produce error rows instead of failing the job.

    The result contains both grid rows and sheet metadata; separate them with ``select_grid_rows``
    and ``select_sheet_metadata``. Materialize it before selecting both, or the files are decoded
    twice. This does not trigger a shuffle.
    """
    requested_sheets = F.lit(None).cast("array<string>") if sheets is None else sheets
    passthrough_schema = files.drop("file_bytes").schema.toNullable()
    return files.withColumn("wanted", requested_sheets).mapInArrow(
        partial(_decode_batches, first_only=first_only, shape=shape),
        StructType([*passthrough_schema, *from_arrow_schema(_DECODED_SCHEMA)]),
    )


def select_grid_rows(decoded: DataFrame) -> DataFrame:
    """Return each sheet's rows and their ``cells``, from row 1 to the last non-empty row."""
    metadata_cols = ("fault", "error", "row_count", "width", "filled_cells")
    return decoded.where(F.col("row_no").isNotNull()).drop(*metadata_cols)


def select_sheet_metadata(decoded: DataFrame) -> DataFrame:
    """Return one metadata row per sheet.

    Each row has either ``row_count``, ``width`` and ``filled_cells``, or ``fault`` and ``error``.
    """
    return decoded.where(F.col("row_no").isNull()).drop("row_no", "cells")
