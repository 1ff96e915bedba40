"""Test the workbook jobs on the sample uploads against a naive reference XLSX parser."""

import html
import io
import re
import zipfile
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise
from operator import itemgetter

import pytest

from tallyward.plans import ingestion
from tallyward.sources.xlsx import NULL_TEXTS
from tallyward.streaming.uploads import stream_workbook_uploads
from tests.support import read_rows, collect_sorted_tuples

# The cell styles that the sample workbooks use for dates.
DATE_STYLE_PATTERN = re.compile('s="[123]"')


def joined_text(xml: str) -> str:
    return html.unescape("".join(re.findall("<t(?: [^>]*)?>([^<]*)</t>", xml)))


def parse_reference_cells(
    xml: str, shared_strings: list[str]
) -> dict[tuple[int, int], str | None]:
    cells = {}
    for column, row, attrs, body in re.findall(
        r'(?s)<c r="(\D)(\d+)"([^>/]*)>(.*?)</c>', xml
    ):
        value = joined_text(body) or html.unescape(
            "".join(re.findall("<v>(.*)</v>", body))
        )
        if 't="s"' in attrs:
            value = shared_strings[int(value)]
        elif "t=" not in attrs and DATE_STYLE_PATTERN.search(attrs):
            value = str(
                datetime(1899, 12, 30) + timedelta(seconds=round(float(value) * 86_400))
            )
        is_null = 't="e"' in attrs or value in NULL_TEXTS
        cells[int(row), ord(column) - ord("A") + 1] = None if is_null else value
    return cells


def parse_reference_sheets(content: bytes | None) -> dict[str, dict] | None:
    if not zipfile.is_zipfile(io.BytesIO(content or b"")):
        return None
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
    string_items = re.findall(
        "(?s)<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", "")
    )
    shared_strings = list(map(joined_text, string_items))
    rels_xml = parts["xl/_rels/workbook.xml.rels"]
    targets = dict(re.findall(r'Id="(\w+)"[^>]*Target="([^"]*)', rels_xml))
    sheet_refs = re.findall(
        r'<sheet name="([^"]*)"[^>]*r:id="(\w+)"', parts["xl/workbook.xml"]
    )
    return {
        name: parse_reference_cells(parts[f"xl/{targets[rel_id]}"], shared_strings)
        for name, rel_id in sheet_refs
    }


def get_sheet_dimensions(cells: dict) -> tuple[int, int]:
    return tuple(map(max, zip(*cells, (0, 0))))


def to_numbered_rows(cells: dict) -> list[tuple[int, list]]:
    rows, columns = (range(1, size + 1) for size in get_sheet_dimensions(cells))
    return [(row, [cells.get((row, column)) for column in columns]) for row in rows]


@pytest.fixture(scope="module")
def folder(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def versions(folder) -> dict[tuple, list[tuple]]:
    """Return each file's uploads as (file_id, sheets) tuples, oldest first."""
    uploads_by_file = defaultdict(dict)
    for row in sorted(
        read_rows(folder, "workbooks"), key=itemgetter("uploaded_at", "file_id")
    ):
        file_key = (row["clinic_id"], row["folder"], row["file_name"])
        uploads_by_file[file_key][row["file_id"]] = parse_reference_sheets(
            row["file_bytes"]
        )
    return {
        file_key: list(uploads.items()) for file_key, uploads in uploads_by_file.items()
    }


def test_loaded_ledger_sheets_match_reference(spark, folder, versions):
    expected = []
    for row in read_rows(folder, "submissions"):
        ledger_sources = {
            "counter": (row["cashier_file"], "TO"),
            "transfer": (row["cashier_file"], "TRANSFERAN"),
            "closing": (row["closing_file"], row["closing_sheet"]),
            "cashbook": (row["cashbook_file"], row["cashbook_sheet"]),
        }
        cells_by_ledger = {}
        for ledger, (file_name, sheet) in ledger_sources.items():
            _, sheets = versions.get(
                (row["clinic_id"], row["folder"], file_name), [(None, None)]
            )[-1]
            cells_by_ledger[ledger] = (sheets or {}).get(sheet)
        if None not in cells_by_ledger.values():
            for ledger, cells in cells_by_ledger.items():
                expected += [
                    (row["submission_id"], ledger, *sheet_row)
                    for sheet_row in to_numbered_rows(cells)
                ]
    assert expected
    assert collect_sorted_tuples(ingestion.load_ledger_sheets(spark, folder)) == sorted(
        expected
    )


def test_first_sheet_stats_match_reference(spark, folder, versions):
    submitted_folders = {
        (row["clinic_id"], row["folder"]) for row in read_rows(folder, "submissions")
    }
    expected = []
    for file_key, (*_, (file_id, sheets)) in versions.items():
        if file_key[:2] in submitted_folders and file_key[2].endswith(
            (".xlsx", ".xls")
        ):
            stats = [
                (name, *get_sheet_dimensions(cells), len(cells))
                for name, cells in (sheets or {}).items()
            ]
            expected.append(
                (file_id, *file_key, bool(stats), *(stats[0] if stats else [None] * 4))
            )
    assert collect_sorted_tuples(
        ingestion.scan_workbook_folders(spark, folder)
    ) == sorted(expected)


def test_revision_changes_match_reference(spark, folder, versions):
    def count_rows_by_content(cells: dict) -> Counter:
        rows = (enumerate(values) for _, values in to_numbered_rows(cells))
        return Counter(
            filter(None, (tuple(c for c in row if c[1] is not None) for row in rows))
        )

    expected = []
    for uploads in versions.values():
        for (old_id, old_sheets), (new_id, new_sheets) in pairwise(
            upload for upload in uploads if upload[1]
        ):
            for sheet in old_sheets | new_sheets:
                before, after = count_rows_by_content(
                    old_sheets.get(sheet, {})
                ), count_rows_by_content(new_sheets.get(sheet, {}))
                diff_counts = (
                    rows.total()
                    for rows in (after & before, after - before, before - after)
                )
                expected.append((new_id, sheet, old_id, *diff_counts))
    assert expected
    assert collect_sorted_tuples(
        ingestion.workbook_revision_changes(spark, folder)
    ) == sorted(expected)


def test_streamed_rows_match_reference(spark, folder, versions):
    assert collect_sorted_tuples(stream_workbook_uploads(spark, folder)) == sorted(
        (file_id, *file_key, sheet, *sheet_row)
        for file_key, (*_, (file_id, sheets)) in versions.items()
        if sheets and file_key[2].endswith(".xlsx")
        for sheet, cells in sheets.items()
        for sheet_row in to_numbered_rows(cells)
    )
