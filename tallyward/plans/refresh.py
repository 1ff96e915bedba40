"""Jobs that incrementally refresh the stored audit table as workbooks are uploaded and revised."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.sql_text import to_aliased_columns
from tallyward.operators.ordering import reset_numbers_per_group
from tallyward.operators.reconciliation import AUDIT_COLUMNS
from tallyward.operators.submissions import SCOPE
from tallyward.plans.inputs import audit_uploads, read_submissions_and_uploads
from tallyward.session import materialize
from tallyward.sources import workbooks
from tallyward.sources.outputs import JobOutput, job_run
from tallyward.sources.stored_table import StoredTable


def stored_audit_table(output: JobOutput) -> StoredTable:
    """Return the audit table, whose keys record each submission's file versions and status."""
    return output.table("audit", [SCOPE])


def _find_stale_submissions(
    submissions: DataFrame, uploads: DataFrame, table: StoredTable
) -> DataFrame:
    """Return submissions whose ``sources`` changed. Withdrawn submissions have null ``sources``."""
    sources = to_aliased_columns(
        sources="sort_array(collect_list(struct(ledgers, sheets, file_id)))"
    )
    files_df = workbooks.locate_files(submissions, uploads)
    current_df = files_df.groupBy(SCOPE).agg(*sources)
    if table.next_version == 0:
        return current_df
    stored_df = table.keys().selectExpr(SCOPE, "sources AS built_from")
    joined_df = current_df.join(stored_df, SCOPE, "full")
    return joined_df.filter("sources IS DISTINCT FROM built_from").drop("built_from")


def refresh_audit(
    submissions: DataFrame, uploads: DataFrame, table: StoredTable
) -> int:
    """Re-audit submissions whose files changed in one atomic commit, and return their count.

    Changes are detected from upload metadata, so only stale submissions' workbooks are decoded.
    """
    stale_df = materialize(_find_stale_submissions(submissions, uploads, table))
    stale_count = stale_df.count()
    version = table.next_version
    if stale_count == 0 and version > 0:
        return 0

    audit = audit_uploads(submissions.join(stale_df, SCOPE, "left_semi"), uploads)
    numbered_df = reset_numbers_per_group(audit.rows, [SCOPE])
    audit_df = numbered_df.selectExpr(SCOPE, "row_id", *AUDIT_COLUMNS)
    errors_df = audit.faults.groupBy(SCOPE).agg(
        *to_aliased_columns(
            faults="sort_array(collect_list(struct(ledger, status, error)))"
        )
    )
    table.write(version, audit_df, stale_df.join(errors_df, SCOPE, "left"))
    return stale_count


def update_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the audit table in the output directory to reflect all uploads."""
    with job_run(spark, "update_audit", output_dir) as output:
        table = stored_audit_table(output)
        output.note(
            submissions_redone=refresh_audit(
                *read_submissions_and_uploads(spark, data_dir), table
            )
        )
        return table.rows()


def refresh_changed_submissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the audit table to the midpoint of the upload history, then apply later changes.

    The backfill is skipped if the table already exists, so it never reverts to an earlier state.
    """
    submissions, uploads = read_submissions_and_uploads(spark, data_dir)
    with job_run(spark, "refresh_changed_submissions", output_dir) as output:
        table = stored_audit_table(output)
        if table.next_version == 0:
            upload_ts = F.unix_micros("uploaded_at")
            midpoint = uploads.agg(
                F.shiftright(F.min(upload_ts) + F.max(upload_ts), 1)
            ).first()[0]
            backfill_df = uploads.filter(upload_ts <= F.lit(midpoint))
            output.note(
                submissions_backfilled=refresh_audit(submissions, backfill_df, table)
            )
        output.note(submissions_redone=refresh_audit(submissions, uploads, table))
        return table.rows()
