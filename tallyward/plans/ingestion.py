"""Ingestion jobs for uploaded workbooks. They read the ``submissions`` and ``workbooks`` tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators.revisions import diff_revisions
from tallyward.operators.submissions import compute_submission_status
from tallyward.plans.inputs import split_by_completeness, read_submissions_and_uploads
from tallyward.session import materialize, run_concurrently
from tallyward.sources import workbooks
from tallyward.sources.outputs import JobOutput, job_run
from tallyward.sources.tables import read_table
from tallyward.sources.xlsx import (
    CellLayout,
    decode_workbooks,
    select_grid_rows,
    select_sheet_metadata,
)


def load_ledger_sheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the four ledger sheets of every submission as numbered rows of text cells.

    Loading is all-or-nothing per submission, and its files are opened only if all three exist.
    Reports the load failures and the size of each loaded sheet.
    """
    submissions, uploads = read_submissions_and_uploads(spark, data_dir)
    with job_run(spark, "load_ledger_sheets", output_dir) as output:
        complete_files, missing_files = split_by_completeness(submissions, uploads)
        decoded = materialize(
            workbooks.decode_located_files(complete_files, uploads, CellLayout.PADDED)
        )
        metadata = select_sheet_metadata(decoded)
        faults = metadata.filter("fault IS NOT NULL").select(*missing_files.columns)
        loaded_sheets = metadata.join(faults, "submission_id", "left_anti").drop(
            "fault", "error"
        )
        run_concurrently(
            spark,
            partial(output.report, "unloaded_sheets", faults.union(missing_files)),
            partial(output.report, "loaded_sheets", loaded_sheets),
        )
        sheet_rows = select_grid_rows(decoded).join(
            faults, "submission_id", "left_anti"
        )
        return sheet_rows.select("submission_id", "ledger", "row_no", "cells")


def validate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sheet status for each submission and ledger: ``ok`` or the rejection reason."""
    submissions, uploads = read_submissions_and_uploads(spark, data_dir)
    located_files = workbooks.locate_files(submissions, uploads)
    decoded = workbooks.decode_located_files(located_files, uploads, CellLayout.SPARSE)
    return compute_submission_status(submissions, decoded).drop("error")


def _write_first_sheets(decoded: DataFrame, output: JobOutput) -> DataFrame:
    decoded = materialize(decoded)
    metadata = select_sheet_metadata(decoded)
    file_columns = ["file_id", *workbooks.FILE_KEY]
    unreadable_files = metadata.filter("fault IS NOT NULL").select(
        *file_columns, "error"
    )
    run_concurrently(
        output.spark,
        partial(output.store, "first_sheet_rows", select_grid_rows(decoded)),
        partial(output.report, "unreadable_files", unreadable_files),
    )
    return metadata.selectExpr(
        *file_columns,
        "fault IS NULL AS readable",
        "sheet",
        "row_count",
        "width",
        "filled_cells",
    )


def scan_workbook_folders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the first sheet of every spreadsheet in the submitted folders.

    Stores the rows of those sheets and reports unreadable files.
    """
    submissions, uploads = read_submissions_and_uploads(spark, data_dir)
    latest_uploads = workbooks.get_latest_uploads(
        workbooks.filter_spreadsheets(uploads)
    )
    files = workbooks.with_file_bytes(
        workbooks.filter_to_submitted_folders(latest_uploads, submissions), uploads
    )
    with job_run(spark, "scan_workbook_folders", output_dir) as output:
        return _write_first_sheets(workbooks.read_first_sheets(files), output)


def scan_folder(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the first sheet of every spreadsheet in a folder, excluding subfolders."""
    with job_run(spark, "scan_folder", output_dir) as output:
        return _write_first_sheets(
            workbooks.read_workbook_folder(spark, folder), output
        )


def workbook_revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unchanged, added and removed rows per sheet for each re-upload of a workbook."""
    uploads = read_table(spark, data_dir, "workbooks")
    versions = workbooks.with_file_bytes(
        workbooks.get_revised_uploads(uploads), uploads
    )
    return diff_revisions(
        decode_workbooks(versions, shape=CellLayout.SPARSE), workbooks.FILE_KEY
    )
