"""Submission and upload test data covering every failure mode. The corrupt files are synthetic."""

from datetime import UTC, datetime, timedelta

from tallyward.sources.workbooks import MonthFiles
from tests.awkward import CASHBOOK_HEADER, CLOSING_HEADER
from tests.support import workbook

DEFAULT_MONTH_FILES = MonthFiles()
DATE_CELL = "2025-05-14 00:00:00"


def make_cashier_workbook(counter_width: int = 10) -> bytes:
    counter_rows = [["title"] * counter_width] * 5 + [
        [DATE_CELL, "1", "Budi", *["0"] * 6, "50"]
    ]
    transfer_rows = [["title"] * 11] * 4 + [
        ["1", DATE_CELL, "Rina", "70"],
        ["total"],
        ["checked"],
    ]
    return workbook({"TRANSFERAN": transfer_rows, "TO": counter_rows})


def make_closing_workbook(**bills: str) -> bytes:
    rows = [
        ["1", DATE_CELL, "n", f"Ny. {name}", "Umum", "Kas", amount]
        for name, amount in bills.items()
    ]
    return workbook(
        {DEFAULT_MONTH_FILES.closing_sheet: [CLOSING_HEADER, *rows, *[["footer"]] * 10]}
    )


def make_cashbook_workbook(*amounts: str) -> bytes:
    rows = [["1", DATE_CELL, "a/n Dewi", None, None, amount] for amount in amounts]
    return workbook(
        {"Catatan": [], DEFAULT_MONTH_FILES.cashbook_sheet: [CASHBOOK_HEADER, *rows]}
    )


def make_month_files() -> dict[str, bytes]:
    return {
        DEFAULT_MONTH_FILES.cashier_file: make_cashier_workbook(),
        DEFAULT_MONTH_FILES.closing_file: make_closing_workbook(
            Dewi="100", Budi="50", Rina="80"
        ),
        DEFAULT_MONTH_FILES.cashbook_file: make_cashbook_workbook("100", "100"),
    }


def make_submission(submission_id: int, folder: str, **overrides) -> dict:
    base_fields = {"submission_id": submission_id, "clinic_id": 1, "folder": folder}
    return base_fields | vars(DEFAULT_MONTH_FILES) | overrides


def make_upload(
    file_id: int, folder: str, file_name: str, content: bytes | None, day: int = 0
) -> dict:
    return {
        "file_id": file_id,
        "clinic_id": 1,
        "folder": folder,
        "file_name": file_name,
        "uploaded_at": datetime(2025, 6, 1, tzinfo=UTC) + timedelta(days=day),
        "file_bytes": content,
    }


def make_complete_folder_uploads(
    first_file_id: int, folder: str, day: int = 0
) -> list[dict]:
    files = enumerate(make_month_files().items(), start=first_file_id)
    return [
        make_upload(file_id, folder, file_name, content, day)
        for file_id, (file_name, content) in files
    ]


def make_input_tables() -> dict[str, list[dict]]:
    """Build the submissions and workbooks input tables.

    Submissions 1, 2 and 7 are valid. Uploads on day 9 form the later half of the upload history.
    """
    submissions = [
        make_submission(1, "good"),
        make_submission(2, "revised"),
        make_submission(
            3, "good", closing_sheet=None, cashbook_sheet="MEI", cashier_file=None
        ),
        make_submission(4, "damaged"),
        make_submission(5, "misshapen"),
        make_submission(6, "good", clinic_id=2),
        make_submission(7, "late"),
        make_submission(8, "good", cashbook_sheet="Catatan"),
    ]
    uploads = [
        *make_complete_folder_uploads(10, "good") * 2,
        make_upload(13, "good", "old.xls", b"\xd0\xcf\x11\xe0"),
        make_upload(14, "good", "NOTES.XLSX", make_cashbook_workbook()),
        make_upload(15, "good", "empty.xlsx", None),
        make_upload(16, "good/inner", "deeper.xlsx", make_cashbook_workbook()),
        *make_complete_folder_uploads(20, "revised"),
        make_upload(23, "revised", DEFAULT_MONTH_FILES.cashbook_file, b"", day=8),
        make_upload(
            24,
            "revised",
            DEFAULT_MONTH_FILES.cashbook_file,
            make_cashbook_workbook("100", "7", "8"),
            day=9,
        ),
        make_upload(
            25,
            "revised",
            DEFAULT_MONTH_FILES.cashbook_file,
            make_cashbook_workbook("60"),
            day=9,
        ),
        make_upload(
            26,
            "revised",
            DEFAULT_MONTH_FILES.cashbook_file,
            make_cashbook_workbook("100", "100"),
            day=1,
        ),
        *make_complete_folder_uploads(30, "damaged"),
        make_upload(
            33,
            "damaged",
            DEFAULT_MONTH_FILES.cashier_file,
            make_cashier_workbook()[:-40],
            day=9,
        ),
        make_upload(
            40,
            "misshapen",
            DEFAULT_MONTH_FILES.cashier_file,
            make_cashier_workbook(counter_width=12),
        ),
        make_upload(
            41,
            "misshapen",
            DEFAULT_MONTH_FILES.closing_file,
            workbook({DEFAULT_MONTH_FILES.closing_sheet: [["No."]]}),
        ),
        make_upload(
            42,
            "misshapen",
            DEFAULT_MONTH_FILES.cashbook_file,
            make_cashbook_workbook("10.5"),
        ),
        *make_complete_folder_uploads(50, "late", day=9),
    ]
    return {"submissions": submissions, "workbooks": uploads}
