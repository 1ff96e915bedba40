"""End-to-end tests of the sheet and workbook pipelines against the reference SQL."""

import math
from collections import Counter

import pyarrow as pa
import pytest

from tallyward import cli
from tallyward.conventions import LAYOUTS
from tallyward.plans import end_to_end, ingestion, refresh
from tallyward.sources import stored_table
from tests import uploads
from tests.support import (
    as_arrow,
    assert_same_rows,
    current_run_dir,
    expected_rows,
    expected_table,
    read_csv,
    read_json,
    rows_of,
    submit_concurrently,
    collect_sorted_tuples,
    write_tables,
)


def expected_audit_of_submissions(spark, folder) -> pa.Table:
    """Compute the expected audit of accepted submissions, treating each as a separate clinic."""
    accepted_df = ingestion.validate_submissions(spark, folder).filter("accepted")
    sheets_df = ingestion.load_ledger_sheets(spark, folder)
    sheet_rows = rows_of(sheets_df.join(accepted_df, "submission_id", "left_semi"))
    for row in sheet_rows:
        sheet_name = LAYOUTS[row["ledger"]].sheet_names[0]
        row.update(clinic_id=row["submission_id"], source_file="file", sheet=sheet_name)
    return expected_table(
        "audit_from_sheets", sheet_rows=as_arrow("sheet_rows", sheet_rows)
    )


@pytest.fixture(scope="module")
def out(tmp_path_factory):
    return tmp_path_factory.mktemp("runs")


@pytest.fixture(scope="module")
def runs(spark, data_dir, out, tmp_path_factory):
    raw_dir = tmp_path_factory.mktemp("raw")
    for name, content in uploads.make_month_files().items():
        (raw_dir / name.replace("2026", "2027")).write_bytes(content)
    command = [
        "prepare_folders",
        str(raw_dir),
        "--output-dir",
        f"{out}/folder",
        "--test-size",
        "0.5",
    ]
    no_files_dir = write_tables(
        tmp_path_factory.mktemp("no_files"),
        submissions=[uploads.make_submission(1, "a")],
        workbooks=[],
    )
    return submit_concurrently(
        {
            "sheets": lambda: end_to_end.audit_from_sheets(
                spark, data_dir, f"{out}/sheets"
            ),
            "dataset": lambda: end_to_end.prepare_dataset(
                spark, data_dir, f"{out}/dataset"
            ),
            "no_files": lambda: end_to_end.prepare_dataset(
                spark, no_files_dir, f"{out}/no_files"
            ),
            "folder": lambda: cli.main(
                [*command, "--cashbook-file", "ARUS KAS 2027.xlsx"], spark
            ),
        }
    )


def test_audit_from_sheets_exports_audit_and_reports(data_dir, runs, out):
    rows = rows_of(runs["sheets"].result())
    run_dir = current_run_dir(out / "sheets")
    assert_same_rows(rows, expected_rows("audit_from_sheets", data_dir))
    assert len(read_csv(run_dir / "audit")) == len(rows)
    statuses = [
        row["status"] for row in expected_rows("validate_sheet_layouts", data_dir)
    ]
    rejected_counts = Counter(
        row["status"] for row in read_csv(run_dir / "reports/rejected_sheets")
    )
    assert rejected_counts == Counter(status for status in statuses if status != "ok")
    cleaned_counts = read_json(run_dir / "summary.json")["cleaned_rows"]
    assert cleaned_counts == {
        name: len(expected_rows(f"clean_{name}", data_dir)) for name in LAYOUTS
    }


def test_prepare_dataset_builds_training_set_from_workbooks(spark, data_dir, runs, out):
    dataset_df = runs["dataset"].result()
    run_dir = current_run_dir(out / "dataset")
    history = expected_audit_of_submissions(spark, data_dir)
    rows = rows_of(dataset_df.withColumnRenamed("submission_id", "clinic_id"))
    test_row_ids = sorted(row["row_id"] for row in rows if row.pop("split") == "test")
    assert_same_rows(
        rows, expected_rows("prepare_audit_features", audit_history=history)
    )
    assert len(test_row_ids) == math.ceil(len(rows) / 5) > 0
    for name in ("X_test", "y_test"):
        assert (
            sorted(int(row["row_id"]) for row in read_csv(run_dir / name))
            == test_row_ids
        )
    label_mapping = read_json(run_dir / "label_mapping.json")
    assert all(label_mapping[str(row["target"])] == row["audit_label"] for row in rows)


def test_dataset_is_empty_without_accepted_submissions(runs, out):
    assert runs["no_files"].result().collect() == []
    rejected = read_csv(current_run_dir(out / "no_files") / "reports/rejected_sheets")
    assert [row["status"] for row in rejected] == ["missing_file"] * 4


def test_cli_prepares_dataset_from_folder(runs, out):
    runs["folder"].result()
    run_dir = current_run_dir(out / "folder")
    patient_labels = {
        row["patient"]: row["audit_label"]
        for row in read_csv(run_dir / "prepared_audit")
    }
    assert patient_labels == {"BUDI": "cleared", "DEWI": "cleared", "RINA": "underpaid"}
    assert len(read_csv(run_dir / "X_test")) == 2


def stop(*_):
    raise InterruptedError("stopped before the commit")


def test_incremental_refresh_reprocesses_only_changed_submissions(
    spark, tmp_path, monkeypatch
):
    tables = uploads.make_input_tables()
    out = tmp_path / "out"
    folder = write_tables(tmp_path, **tables)

    def collect_labels(df) -> list[tuple]:
        return collect_sorted_tuples(
            df.select("submission_id", "row_id", "audit_label")
        )

    def make_label_rows(submission_id: int, *labels: str) -> list[tuple]:
        return [(submission_id, row_id, label) for row_id, label in enumerate(labels)]

    default_labels = ("cleared", "cleared", "cleared", "underpaid")
    revised_rows = make_label_rows(2, "cleared", "underpaid", "underpaid")
    expected = [
        *make_label_rows(1, *default_labels),
        *revised_rows,
        *make_label_rows(7, *default_labels),
    ]
    assert (
        collect_labels(refresh.refresh_changed_submissions(spark, folder, str(out)))
        == expected
    )
    summary = read_json(current_run_dir(out) / "summary.json")
    assert (summary["submissions_backfilled"], summary["submissions_redone"]) == (8, 3)

    assert (
        collect_labels(refresh.refresh_changed_submissions(spark, folder, str(out)))
        == expected
    )
    assert read_json(current_run_dir(out) / "summary.json")["submissions_redone"] == 0

    write_tables(tmp_path, submissions=tables["submissions"][1:])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stored_table, "mark_complete", stop)
        refresh.update_audit(spark, folder, str(out))
    table = stored_table.StoredTable(spark, str(out / "audit"), ["submission_id"])
    assert collect_labels(table.rows()) == expected
    assert collect_labels(refresh.update_audit(spark, folder, str(out))) == [
        *revised_rows,
        *make_label_rows(7, *default_labels),
    ]
