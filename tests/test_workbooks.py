"""Tests for decoding, locating and validating workbooks."""

import cProfile
import io
import pstats
import re
import tracemalloc
from collections import defaultdict

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from tallyward.conventions import LEDGERS
from tallyward.operators import joins
from tallyward.plans import ingestion
from tallyward.plans.inputs import read_submissions_and_uploads
from tallyward.session import create_small_df
from tallyward.sources import xlsx
from tallyward.sources.workbooks import decode_located_files, locate_files, read_sheet
from tallyward.sources.xlsx import (
    NULL_TEXTS,
    CellLayout,
    decode_workbooks,
    select_grid_rows,
    select_sheet_metadata,
)
from tests import uploads
from tests.support import (
    current_run_dir,
    read_csv,
    read_rows,
    collect_sorted_tuples,
    workbook,
    write_tables,
)


@pytest.fixture(scope="module")
def upload_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("uploads"), **uploads.make_input_tables()
    )


def decode(spark, *files: bytes):
    return decode_workbooks(
        create_small_df(spark, enumerate(files), "file int, file_bytes binary")
    )


def test_decodes_all_cell_types(spark):
    expected_by_xml = {
        '<c t="s"><v>0</v></c>': " Ny. Dewi ",
        '<c t="s"><v>1</v></c>': None,
        '<c t="inlineStr"><is><r><t>a</t></r><r><t>&amp;\nb</t></r></is></c>': "a&\nb",
        '<c t="str"><f>A1</f><v>text</v></c>': "text",
        "<c><f>1+1</f><v>2.50</v></c>": "2.50",
        '<c s="1"><v>45791.999999</v></c>': "2025-05-15 00:00:00",
        '<c s="2"><v>45791.5</v></c>': "2025-05-14 12:00:00",
        '<c s="2"><v>59</v></c>': "1900-02-28 00:00:00",
        '<c s="3"><v>45791</v></c>': "45791",
        '<c t="b"><v>1</v></c>': "TRUE",
        '<c s="1"/>': None,
        '<c t="e"><v>#REF!</v></c>': None,
    }
    rows_xml = f'<row r="2">{"".join(expected_by_xml)}<c r="AB2" s="3"/></row><row r="9"><c s="1"/></row>'
    rich_text_runs = "<r><t> Ny.</t></r><r><t> Dewi </t></r><rPh><t>x</t></rPh>"
    shared_strings = f"<si>{rich_text_runs}</si><si><t>N/A</t></si>"
    metadata, blank_row, data_row = decode(
        spark, workbook({"s": rows_xml}, shared_strings)
    ).collect()
    assert (metadata.row_count, metadata.width, metadata.filled_cells) == (
        2,
        len(expected_by_xml),
        len(expected_by_xml) - 1,
    )
    assert (blank_row.row_no, blank_row.cells) == (1, [None] * len(expected_by_xml))
    assert (data_row.row_no, data_row.cells) == (2, list(expected_by_xml.values()))


def test_sample_sheets_round_trip_through_workbooks(spark, samples):
    workbooks = defaultdict(lambda: defaultdict(list))
    for row in sorted(
        read_rows(samples / "sf0.001", "sheet_rows"), key=lambda row: row["row_no"]
    ):
        cells = [None if cell in NULL_TEXTS else cell or None for cell in row["cells"]]
        workbooks[row["clinic_id"], row["source_file"]][row["sheet"]].append(
            [*cells, "end"]
        )
    decoded_df = select_grid_rows(decode(spark, *map(workbook, workbooks.values())))
    assert collect_sorted_tuples(decoded_df) == sorted(
        (file_id, sheet, row_no, cells)
        for file_id, sheets in enumerate(workbooks.values())
        for sheet, rows in sheets.items()
        for row_no, cells in enumerate(rows, start=1)
    )


def test_corruption_in_skipped_sheet_marks_file_unreadable(spark):
    # The second sheet's XML is deliberately malformed.
    files_df = create_small_df(
        spark, [(workbook({"a": [["x"]], "b": "<row>"}),)], "file_bytes binary"
    )
    (metadata,) = select_sheet_metadata(
        decode_workbooks(files_df, first_only=True)
    ).collect()
    assert metadata.fault == "unreadable_file"


def test_parser_makes_fewer_than_two_python_calls_per_cell():
    rows_xml = "".join(
        f'<row r="{n}">'
        + "".join(f'<c r="{column}{n}"><v>{n}</v></c>' for column in "ABCDEFGH")
        + "</row>"
        for n in range(1, 501)
    )
    reader = xlsx._Workbook(workbook({"s": rows_xml}))
    profiler = cProfile.Profile()
    cell_count = sum(map(len, profiler.runcall(reader.read, "s").values()))
    call_counts = (
        n
        for (file, _, _), (_, n, *_) in pstats.Stats(profiler).stats.items()
        if file != "~"
    )
    assert cell_count == 4_000 and sum(call_counts) < 2 * cell_count


@pytest.mark.parametrize("piece_bytes", [1, 7, 100, 100_000])
def test_irregular_rows_parse_identically_across_chunk_sizes(monkeypatch, piece_bytes):
    monkeypatch.setattr(xlsx, "_PIECE_BYTES", piece_bytes)
    # Synthetic input: empty, unnumbered and repeated rows, plus two deliberately malformed sheets.
    irregular_xml = (
        '<row r="3"><c r="AB3"><v>1</v></c><c><v>2</v></c></row><row/><row><c><v>NA</v></c></row>'
        '<row r="3"><c r="B3"><v>3</v></c><c r="AB3"><v>4</v></c></row><row r="9"><c/></row>'
    )
    sheets = {
        "odd": irregular_xml,
        "empty": "",
        "open": "<row>",
        "far": '<row r="0"><c><v>1</v></c></row>',
    }
    reader = xlsx._Workbook(workbook(sheets))
    assert reader.read("odd") == {3: {2: "3", 28: "4", 29: "2"}, 5: {1: None}}
    assert reader.read("empty") == {}
    with pytest.raises(SyntaxError, match="mismatched tag"):
        reader.read("open")
    with pytest.raises(ValueError, match="outside any sheet"):
        reader.read("far")


def test_large_sheet_xml_is_parsed_in_bounded_memory():
    xml = io.BytesIO(b"<sheet><data>%b</data></sheet>" % (b"<row><c/></row>" * 100_000))
    tracemalloc.start()
    try:
        row_count = sum(1 for _ in xlsx._iter_elements(xml, "row"))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert row_count == 100_000 and peak_bytes < 1_000_000


def test_submission_validation_reports_status_per_ledger(spark, upload_dir):
    validation_rows = ingestion.validate_submissions(spark, upload_dir).collect()
    statuses = {
        (row.submission_id, row.ledger): (row.file_id, row.status)
        for row in validation_rows
    }
    assert len(validation_rows) == 32
    assert {
        submission_id: [statuses[submission_id, ledger] for ledger in LEDGERS]
        for submission_id in range(1, 9)
    } == {
        1: [(11, "ok"), (12, "ok"), (10, "ok"), (10, "ok")],
        2: [(21, "ok"), (25, "ok"), (20, "ok"), (20, "ok")],
        3: [
            (11, "missing_sheet"),
            (12, "missing_sheet"),
            *[(None, "missing_file")] * 2,
        ],
        4: [(31, "ok"), (32, "ok"), *[(33, "unreadable_file")] * 2],
        5: [
            (41, "missing_column"),
            (42, "fractional_amount"),
            (40, "ok"),
            (40, "wrong_width"),
        ],
        6: [(None, "missing_file")] * 4,
        7: [(51, "ok"), (52, "ok"), (50, "ok"), (50, "ok")],
        8: [(11, "ok"), (12, "missing_column"), (10, "ok"), (10, "ok")],
    }
    assert all(
        row.accepted == (row.submission_id in (1, 2, 7)) for row in validation_rows
    )


def test_submission_load_is_all_or_nothing(spark, upload_dir, tmp_path):
    rows = ingestion.load_ledger_sheets(spark, upload_dir, str(tmp_path)).collect()
    expected_sheets = {
        (submission_id, ledger)
        for submission_id in (1, 2, 5, 7, 8)
        for ledger in LEDGERS
    }
    assert {row[:2] for row in rows} == expected_sheets - {(8, "cashbook")}
    assert [row.cells[5] for row in sorted(rows) if row[:2] == (2, "cashbook")] == [
        None,
        "60",
    ]
    unloaded_report = read_csv(current_run_dir(tmp_path) / "reports/unloaded_sheets")
    assert {(row["submission_id"], row["fault"]) for row in unloaded_report} == {
        ("3", "missing_file"),
        ("4", "unreadable_file"),
        ("6", "missing_file"),
    }
    loaded_report = read_csv(current_run_dir(tmp_path) / "reports/loaded_sheets")
    dimensions = {
        (
            int(row["submission_id"]),
            row["ledger"],
        ): f"{row['row_count']} x {row['width']}"
        for row in loaded_report
    }
    assert dimensions.keys() == expected_sheets
    assert (dimensions[5, "counter"], dimensions[8, "cashbook"]) == ("6 x 12", "0 x 0")


def test_folder_scan_reads_first_sheets_and_reports_unreadable_files(
    spark, upload_dir, tmp_path
):
    scan_rows = ingestion.scan_workbook_folders(
        spark, upload_dir, str(tmp_path)
    ).collect()
    file_summaries = {row.file_id: row[4:] for row in scan_rows}
    assert len(file_summaries) == len(scan_rows)
    assert sorted(file_summaries) == [
        10,
        11,
        12,
        13,
        15,
        20,
        21,
        25,
        31,
        32,
        33,
        40,
        41,
        42,
        50,
        51,
        52,
    ]
    assert file_summaries[10] == (True, "TRANSFERAN", 7, 11, 50)
    assert file_summaries[12] == (True, "Catatan", 0, 0, 0)
    assert file_summaries[13] == (False, None, None, None, None)
    unreadable_report = read_csv(current_run_dir(tmp_path) / "reports/unreadable_files")
    assert sorted(row["file_id"] for row in unreadable_report if row["error"]) == [
        "13",
        "15",
        "33",
    ]
    output_df = spark.read.parquet(str(current_run_dir(tmp_path) / "first_sheet_rows"))
    assert output_df.filter("file_id = 10").count() == 7


def test_revisions_are_compared_in_upload_order(spark, upload_dir):
    changes = ingestion.workbook_revision_changes(spark, upload_dir).collect()
    assert sorted(map(tuple, changes)) == [
        (24, "Catatan", 26, 0, 0, 0),
        (24, "Mei", 26, 2, 2, 1),
        (25, "Catatan", 24, 0, 0, 0),
        (25, "Mei", 24, 1, 1, 3),
        (26, "Catatan", 22, 0, 0, 0),
        (26, "Mei", 22, 3, 0, 0),
    ]


def test_reads_workbooks_from_filesystem_paths(spark, tmp_path):
    folder = tmp_path / "raw [mei]"
    (folder / "inner").mkdir(parents=True)
    # cut.xlsx is a synthetic truncated file.
    files = {
        "a.xlsx": uploads.make_cashier_workbook(),
        "cut.xlsx": b"PK",
        "notes.txt": b"text",
    }
    for name, content in {
        **files,
        "inner/b.xlsx": uploads.make_cashier_workbook(),
    }.items():
        (folder / name).write_bytes(content)

    scan_df = ingestion.scan_folder(spark, str(folder), str(tmp_path / "out"))
    readable_by_file = dict(scan_df.select("file_name", "readable").collect())
    assert readable_by_file == {"a.xlsx": True, "cut.xlsx": False}
    assert read_sheet(spark, str(folder / "a.xlsx"), "TO").count() == 6
    with pytest.raises(SparkRuntimeException, match="missing_sheet"):
        read_sheet(spark, str(folder / "a.xlsx"), "to").count()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_sheet(spark, str(folder / "absent.xlsx"), "TO")


def test_folder_scan_returns_one_row_per_top_level_workbook(spark, tmp_path):
    folder = tmp_path / "mei 100% ü"
    (folder / "rev=1").mkdir(parents=True)
    xlsx_bytes = uploads.make_cashier_workbook()
    files = {
        "a.xlsx": xlsx_bytes,
        "empty.xlsx": b"",
        "_x.xlsx": xlsx_bytes,
        ".y z.xlsx": xlsx_bytes,
    }
    for name, content in {**files, "rev=1/inner.xlsx": xlsx_bytes}.items():
        (folder / name).write_bytes(content)
    scan_df = ingestion.scan_folder(spark, str(folder), str(tmp_path / "out"))
    assert sorted(scan_df.select("folder", "file_name", "row_count").collect()) == [
        (f"file:{folder}", name, 7 if content else None)
        for name, content in sorted(files.items())
    ]


def test_file_bytes_are_shuffled_once(spark, upload_dir, monkeypatch, capsys):
    monkeypatch.setattr(joins, "SMALL_TABLE_ROWS", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    submissions_df, files_df = read_submissions_and_uploads(session, upload_dir)
    decode_located_files(
        locate_files(submissions_df, files_df), files_df, CellLayout.PADDED
    ).explain("formatted")
    exchanges = re.findall(
        r"^\(\d+\) \w*Exchange.*\n(.*)", capsys.readouterr().out, re.MULTILINE
    )
    assert sum("file_bytes" in columns for columns in exchanges) == 1


def test_sparse_sheet_with_only_last_cell_is_not_densified(spark, tmp_path):
    format_last_cell = '<row r="1048576"><c r="XFD1048576"><v>{}</v></c></row>'.format
    files = [
        uploads.make_upload(
            file_id,
            "far",
            uploads.DEFAULT_MONTH_FILES.cashier_file,
            workbook({"TO": format_last_cell(file_id)}),
        )
        for file_id in (1, 2)
    ]
    input_dir = write_tables(
        tmp_path, submissions=[uploads.make_submission(1, "far")], workbooks=files
    )
    validation_df = ingestion.validate_submissions(spark, input_dir)
    assert (
        dict(validation_df.select("ledger", "status").collect())["counter"]
        == "wrong_width"
    )
    assert ingestion.workbook_revision_changes(spark, input_dir).collect() == [
        (2, "TO", 1, 0, 1, 1)
    ]
