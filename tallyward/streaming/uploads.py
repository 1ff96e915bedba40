"""Decode workbooks as they are uploaded."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyward.session import materialize
from tallyward.sources.outputs import JobOutput, job_run
from tallyward.sources.stored_table import StoredTable
from tallyward.sources.tables import stream_table
from tallyward.sources.workbooks import FILE_KEY, get_latest_uploads, with_file_bytes
from tallyward.sources.xlsx import (
    decode_workbooks,
    select_grid_rows,
    select_sheet_metadata,
)
from tallyward.streaming.runner import run_available_now

_SHEET_ROWS_SCHEMA = (
    "file_id bigint, clinic_id bigint, folder string, file_name string, sheet string, "
    "row_no bigint, cells array<string>"
)


def _sheet_rows_table(output: JobOutput) -> StoredTable:
    return output.table("sheet_rows", FILE_KEY, schema=_SHEET_ROWS_SCHEMA)


def apply_uploads(output: JobOutput, uploads: DataFrame, batch_id: int) -> None:
    """Replace the stored rows of each file that has a newer upload in the batch.

    Superseded uploads are never decoded. An unreadable upload clears its file's stored rows and is
    recorded in ``unreadable_uploads`` with its error.
    """
    table = _sheet_rows_table(output)
    latest = get_latest_uploads(uploads)
    if batch_id > 0:
        version_expr = "struct(uploaded_at, file_id)"
        stored = table.keys(before=batch_id).selectExpr(
            *FILE_KEY, f"{version_expr} AS stored"
        )
        joined = latest.join(stored, list(FILE_KEY), "left")
        latest = joined.filter(f"stored IS NULL OR {version_expr} > stored").drop(
            "stored"
        )

    decoded = materialize(decode_workbooks(with_file_bytes(latest, uploads)))
    files = (
        select_sheet_metadata(decoded)
        .select("file_id", *FILE_KEY, "uploaded_at", "error")
        .distinct()
    )
    output.table("unreadable_uploads").write(
        batch_id, files.filter("error IS NOT NULL")
    )
    rows = select_grid_rows(decoded).select(
        "file_id", *FILE_KEY, "sheet", "row_no", "cells"
    )
    table.write(batch_id, rows, files)


def stream_workbook_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a stored table of all sheet rows from the latest version of each workbook."""
    uploads = stream_table(spark, data_dir, "workbooks", files_per_batch)
    with job_run(spark, "stream_workbook_uploads", output_dir) as output:
        workbooks = uploads.filter("endswith(file_name, '.xlsx')")
        run_available_now(workbooks, output, partial(apply_uploads, output))
        return _sheet_rows_table(output).rows()
