"""Shared helpers that read and prepare the input tables for the jobs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyward.conventions import CHANNELS, LEDGERS
from tallyward.functions.sql_text import derive, over
from tallyward.operators.cleaning import LedgerSheets
from tallyward.operators.reconciliation import union_ledgers
from tallyward.operators.submissions import SCOPE, SubmissionAudit, audit_submissions
from tallyward.session import materialize
from tallyward.sources import workbooks
from tallyward.sources.tables import read_table
from tallyward.sources.xlsx import CellLayout

CLINIC_DAY = ("clinic_id", "txn_date")


def read_submissions_and_uploads(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the ``submissions`` and ``workbooks`` tables."""
    return read_table(spark, data_dir, "submissions"), read_table(
        spark, data_dir, "workbooks"
    )


def split_by_completeness(
    submissions: DataFrame, uploads: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the located files of complete submissions and the missing files of incomplete ones.

    A submission is complete if all three of its files exist.
    """
    is_complete_expr = f"bool_and(file_id IS NOT NULL) {over([SCOPE])}"
    located_files = materialize(
        derive(workbooks.locate_files(submissions, uploads), complete=is_complete_expr)
    )
    return located_files.filter("complete"), workbooks.find_missing_files(located_files)


def audit_uploads(submissions: DataFrame, uploads: DataFrame) -> SubmissionAudit:
    """Audit each submission from its workbooks, opening them only if all three exist."""
    complete_files, missing_files = split_by_completeness(submissions, uploads)
    decoded = workbooks.decode_located_files(complete_files, uploads, CellLayout.RAGGED)
    audit = audit_submissions(complete_files, decoded)
    missing_file_faults = missing_files.withColumnRenamed("fault", "status")
    return replace(
        audit,
        faults=audit.faults.unionByName(missing_file_faults, allowMissingColumns=True),
    )


def read_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of all decoded sheets."""
    return read_table(spark, data_dir, "sheet_rows")


def read_sheets(spark: SparkSession, data_dir: str, *ledgers: str) -> LedgerSheets:
    """Read the decoded sheets of the given ledgers, defaulting to all four."""
    return LedgerSheets.by_name(read_grid(spark, data_dir), ledgers or LEDGERS)


def read_ledgers(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the four typed ledgers, keyed by ledger name."""
    # Use the stored schema: the declared one would make a missing account column look like nulls.
    closing = read_table(spark, data_dir, "closing_ledger", as_stored=True)
    payments = {
        channel: read_table(spark, data_dir, f"{channel}_ledger")
        for channel in CHANNELS
    }
    return {"closing": closing, **payments}


def read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the four typed ledgers and union them into one DataFrame of entries."""
    return union_ledgers(read_ledgers(spark, data_dir))


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled audit rows of previous periods."""
    return read_table(spark, data_dir, "audit_history")
