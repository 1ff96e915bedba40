"""End-to-end jobs that turn raw sheets or workbooks into an audit table or a training set."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.conventions import LEDGERS
from tallyward.operators import features
from tallyward.operators.cleaning import clean_ledgers
from tallyward.operators.reconciliation import union_ledgers, reconcile
from tallyward.operators.splits import DEFAULT_SEED, DEFAULT_TEST_SIZE
from tallyward.operators.submissions import SCOPE, SubmissionAudit, get_first_faults
from tallyward.plans.inputs import (
    audit_uploads,
    read_sheets,
    read_submissions_and_uploads,
)
from tallyward.plans.preparation import export_prepared
from tallyward.session import materialize, run_concurrently
from tallyward.sources import workbooks
from tallyward.sources.outputs import (
    JobOutput,
    job_run,
    write_label_mapping,
    write_splits,
)


def audit_from_sheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean all of each clinic's sheets, reconcile them together and export the audit table.

    Reports the rejected sheets and the row counts per cleaned ledger and per label.
    """
    with job_run(spark, "audit_from_sheets", output_dir) as output:
        sheets = read_sheets(spark, data_dir)
        ledgers = clean_ledgers(sheets, entry_id="struct(source_file, sheet, row_no)")
        entries = materialize(union_ledgers(ledgers))
        audit, ledger_counts, _ = run_concurrently(
            spark,
            partial(reconcile, entries),
            entries.groupBy("ledger").count().collect,
            partial(output.report, "rejected_sheets", sheets.rejected),
        )
        output.note(cleaned_rows=dict.fromkeys(LEDGERS, 0) | dict(ledger_counts))
        write_label_mapping(output, audit.labels)
        output.write_table("audit", audit.rows)
        return audit.rows


def build_dataset(
    audit: SubmissionAudit,
    output: JobOutput,
    test_size: float = DEFAULT_TEST_SIZE,
    seed: int = DEFAULT_SEED,
) -> features.PreparedAudit:
    """Prepare, split and export the audit rows of all submissions as one dataset.

    Submissions with a missing file or an invalid layout are excluded and reported.
    """
    prepared = features.prepare_features(audit.rows, SCOPE)
    split_rows, *_ = run_concurrently(
        output.spark,
        partial(features.split_for_training, prepared.rows, test_size, seed),
        partial(export_prepared, output, prepared),
        partial(output.report, "rejected_sheets", audit.faults),
        partial(output.note_totals, audit.faults, rejected_sheets="count(*)"),
    )
    write_splits(output, split_rows)
    return replace(prepared, rows=split_rows)


def prepare_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_size: float = DEFAULT_TEST_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Turn the uploaded workbooks into a reconciled, labelled, scaled and split training set."""
    with job_run(spark, "prepare_dataset", output_dir) as output:
        audit = audit_uploads(*read_submissions_and_uploads(spark, data_dir))
        return build_dataset(audit, output, test_size, seed).rows


class RejectedInputError(ValueError):
    """Raised when invalid input leaves a run with nothing to publish."""


def audit_folders(
    output: JobOutput, folders: str | Sequence[str], names: workbooks.MonthFiles
) -> SubmissionAudit:
    """Audit each folder of workbooks as a submission.

    Raises ``RejectedInputError``, describing one of the faults, if no folder is accepted.
    """
    submissions = workbooks.build_folder_submissions(output.spark, folders, names)
    audit = audit_uploads(
        submissions, workbooks.read_folder_uploads(output.spark, folders)
    )
    outcomes = submissions.select(SCOPE, "folder").join(
        get_first_faults(audit.faults), SCOPE, "left"
    )
    first_outcome = outcomes.orderBy(F.asc_nulls_first("status"), "folder").first()
    if first_outcome is None:
        raise RejectedInputError("No folder was given.")
    if first_outcome.status is not None:
        reason = f"{first_outcome.status} in the {first_outcome.ledger} ledger of {first_outcome.folder}"
        raise RejectedInputError(
            f"No folder can be processed: {reason}. {first_outcome.error or ''}".strip()
        )
    output.report("submissions", outcomes)
    return audit


def prepare_folders(
    spark: SparkSession,
    folders: str | Sequence[str],
    output_dir: str | None = None,
    test_size: float = DEFAULT_TEST_SIZE,
    seed: int = DEFAULT_SEED,
    **file_names: str,
) -> DataFrame:
    """Build the training set directly from folders of workbooks, one submission per folder.

    ``file_names`` overrides the default file and sheet names in ``MonthFiles``. If every
    folder is rejected, the run fails and the previous run remains current.
    """
    with job_run(spark, "prepare_folders", output_dir) as output:
        audit = audit_folders(output, folders, workbooks.MonthFiles(**file_names))
        return build_dataset(audit, output, test_size, seed).rows
