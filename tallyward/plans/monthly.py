"""Jobs that process monthly folders independently; each one publishes a training set or fails."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.sql_text import to_aliased_columns
from tallyward.operators.features import PREPARED_COLUMNS, finalize_audit
from tallyward.operators.group_features import prepare_groups, with_group_features
from tallyward.operators.joins import Lookup
from tallyward.operators.ordering import reset_numbers_per_group
from tallyward.operators.splits import DEFAULT_SEED, DEFAULT_TEST_SIZE, stratified_split
from tallyward.operators.submissions import SCOPE, SubmissionAudit, get_first_faults
from tallyward.plans.end_to_end import RejectedInputError, audit_folders
from tallyward.plans.inputs import audit_uploads, read_submissions_and_uploads
from tallyward.session import materialize, run_concurrently
from tallyward.sources.outputs import JobOutput, code_table_name, job_run, write_splits
from tallyward.sources.stored_table import StoredTable
from tallyward.sources.workbooks import MonthFiles

MIN_ROWS = 2
ROWS_PER_FILE = 500_000


def published_runs_table(output: JobOutput) -> StoredTable:
    """Return the table mapping every published submission to its current ``run`` folder."""
    return output.table("published", [SCOPE])


def _publish(
    audit: SubmissionAudit, output: JobOutput, test_size: float, seed: int
) -> DataFrame:
    """Export each submission with at least ``MIN_ROWS`` rows and return its summary statistics."""
    renumbered = reset_numbers_per_group(audit.rows, [SCOPE])
    finalized = materialize(finalize_audit(renumbered, SCOPE))
    undersized = Lookup(
        finalized.groupBy(SCOPE).count().filter(f"count < {MIN_ROWS}"), [SCOPE]
    )
    if not undersized.is_empty:
        finalized = materialize(undersized.join(finalized, ["row_id"], "left_anti"))
    prepared = prepare_groups(finalized, SCOPE)
    split_rows = stratified_split(
        prepared.coded, "target", test_size, seed, per=[SCOPE]
    )
    feature_rows = with_group_features(
        finalized, split_rows, prepared.params, SCOPE, ROWS_PER_FILE
    )
    columns = [SCOPE, "row_id", *PREPARED_COLUMNS]
    params = prepared.params.table
    dataset = materialize(feature_rows.select(*columns, "split", "stratified"))

    param_tables = {"params/scaling": params, "label_mapping": prepared.labels}
    param_tables |= {
        code_table_name(name): table for name, table in prepared.codes.items()
    }
    run_concurrently(
        output.spark,
        partial(
            output.write_table, "prepared_audit", dataset.select(*columns), [SCOPE]
        ),
        partial(write_splits, output, dataset, [SCOPE]),
        *(partial(output.store, name, table) for name, table in param_tables.items()),
    )
    runs_table = published_runs_table(output)
    submissions = params.select(SCOPE)
    runs_table.write(
        runs_table.next_version,
        submissions.withColumn("run", F.lit(output.folder)),
        submissions,
    )

    split_stats = to_aliased_columns(
        train_rows="count_if(split = 'train')",
        test_rows="count_if(split = 'test')",
        stratified="bool_and(stratified)",
        outliers="count_if(is_outlier = 1)",
    )
    label_aggs = to_aliased_columns(
        labels="sort_array(collect_list(struct(target, audit_label))).audit_label"
    )
    paid_stats = to_aliased_columns(
        paid_mean="paid_total_scaling.mean", paid_scale="paid_total_scaling.scale"
    )
    return (
        dataset.groupBy(SCOPE)
        .agg(*split_stats)
        .join(prepared.labels.groupBy(SCOPE).agg(*label_aggs), SCOPE)
        .join(params.select(SCOPE, *paid_stats), SCOPE)
    )


def run_monthly_folders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_size: float = DEFAULT_TEST_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish a separate training set for each submission, or report its first fault.

    Labels, outlier bounds, category codes, scaling and splits are computed per submission. Exports
    are partitioned by submission, and the parameter tables have a submission column. A failed
    submission publishes nothing, so the ``published`` table still points to its previous outputs.
    """
    submissions, uploads = read_submissions_and_uploads(spark, data_dir)
    with job_run(spark, "run_monthly_folders", output_dir) as output:
        audit = audit_uploads(submissions, uploads)
        published = _publish(audit, output, test_size, seed)
        outcomes = (
            submissions.select(SCOPE)
            .join(get_first_faults(audit.faults), SCOPE, "left")
            .join(published, SCOPE, "left")
            .selectExpr(
                SCOPE,
                "nvl(status, nvl2(labels, 'published', 'too_few_rows')) AS status",
                "ledger AS failed_ledger",
                *published.drop(SCOPE).columns,
            )
        )
        return output.store("outcomes", outcomes)


def run_folder(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    test_size: float = DEFAULT_TEST_SIZE,
    seed: int = DEFAULT_SEED,
    **file_names: str,
) -> DataFrame:
    """Publish one workbook folder like ``run_monthly_folders``, or raise ``RejectedInputError``.

    ``file_names`` overrides the default file and sheet names in ``MonthFiles``.
    """
    with job_run(spark, "run_folder", output_dir) as output:
        audit = audit_folders(output, folder, MonthFiles(**file_names))
        published = output.store("outcomes", _publish(audit, output, test_size, seed))
        if published.isEmpty():
            raise RejectedInputError(
                f"too_few_rows: {folder} gives fewer than {MIN_ROWS} audit rows."
            )
        return published
