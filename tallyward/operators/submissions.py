"""Validate the decoded sheets of each submission and audit the accepted submissions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyward.conventions import LEDGERS
from tallyward.functions.sql_text import over, strings
from tallyward.operators.cleaning import LedgerSheets, clean_ledgers, validate_layouts
from tallyward.operators.joins import Lookup
from tallyward.operators.ordering import top_n_per_group
from tallyward.operators.reconciliation import build_audit_table, union_ledgers
from tallyward.session import materialize, materialize_partitioned

SCOPE = "submission_id"
SHEET_KEY = (SCOPE, "ledger")


def compute_submission_status(submissions: DataFrame, decoded: DataFrame) -> DataFrame:
    """Return the validation ``status`` of each submission and ledger.

    ``accepted`` is true if all four of the submission's sheets are valid. ``decoded`` holds the
    rows and sheet metadata of the files that exist, and is scanned once.
    """
    expected_sheets = submissions.selectExpr(
        SCOPE, f"explode(array({strings(*LEDGERS)})) AS ledger"
    )
    sheets = validate_layouts(
        decoded.unionByName(expected_sheets, allowMissingColumns=True),
        SHEET_KEY,
        carry=["file_id", "fault", "error"],
    )
    status_expr = "nvl2(file_id, nvl(fault, status), 'missing_file')"
    return sheets.selectExpr(
        *SHEET_KEY, "file_id", "error", f"{status_expr} AS status"
    ).selectExpr("*", f"bool_and(status = 'ok') {over([SCOPE])} AS accepted")


def get_first_faults(faults: DataFrame) -> DataFrame:
    """Return each submission's first fault in pipeline order: file lookup, decoding, cleaning."""
    ledger_order = strings("counter", "transfer", "closing", "cashbook")
    order_by = (
        "status <> 'missing_file', status NOT IN ('unreadable_file', 'missing_sheet'), "
        f"array_position(array({ledger_order}), ledger)"
    )
    return top_n_per_group(faults, [SCOPE], order_by).select(
        *SHEET_KEY, "status", "error"
    )


@dataclass(frozen=True)
class SubmissionAudit:
    """The sheets that failed validation and the audit table of the accepted submissions."""

    faults: DataFrame
    rows: DataFrame


def audit_submissions(submissions: DataFrame, decoded: DataFrame) -> SubmissionAudit:
    """Independently clean and reconcile each submission whose four sheets all pass validation.

    The sheets are partitioned by ledger so that each cleaner scans only its own partition.
    """
    decoded = materialize_partitioned(decoded, "ledger")
    statuses = compute_submission_status(submissions, decoded)
    faults = materialize(statuses.drop("accepted").filter("status <> 'ok'"))
    grid = decoded.filter("row_no IS NOT NULL").select(*SHEET_KEY, "row_no", "cells")
    entries = union_ledgers(
        clean_ledgers(LedgerSheets(grid, SHEET_KEY), "row_no"), SCOPE
    )
    rejected_ids = Lookup(faults.select(SCOPE).distinct(), [SCOPE])
    accepted_entries = materialize(
        rejected_ids.join(entries, ["entry_id"], "left_anti")
    )
    return SubmissionAudit(faults, build_audit_table(accepted_entries, SCOPE))
