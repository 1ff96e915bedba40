"""Incrementally update scaler parameters as audit rows arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyward.functions.audit_rules import AMOUNTS, MEASURES
from tallyward.functions.sql_text import to_aliased_columns, derive, over
from tallyward.operators.features import CATEGORIES, fill_missing_text, with_measures
from tallyward.operators.reconciliation import with_payment_totals
from tallyward.session import materialize
from tallyward.sources.outputs import SCALER_SCHEMA, job_run
from tallyward.sources.stored_table import StoredTable
from tallyward.sources.tables import stream_table
from tallyward.streaming.runner import run_available_now


def _deduplicate_stream(audit: DataFrame) -> DataFrame:
    """Finalize and deduplicate audit rows, emitting each in the batch where it first appears.

    Unlike ``dropDuplicates``, an aggregation combines duplicates map-side, before the shuffle.
    """
    dedup_cols = [
        "clinic_id",
        "txn_date",
        "patient",
        *CATEGORIES,
        *AMOUNTS,
        "audit_label",
    ]
    # In a stream, current_timestamp() is the batch start time: constant across rows and replays.
    timestamped = derive(
        fill_missing_text(with_measures(audit)), batch_time="current_timestamp()"
    )
    deduped = timestamped.groupBy(*dedup_cols).agg(
        *to_aliased_columns(is_new="min(batch_time) = max(batch_time)")
    )
    return with_payment_totals(deduped.filter("is_new"))


def _compute_moments(rows: DataFrame) -> DataFrame:
    values = derive(
        rows.unpivot([], list(MEASURES), "measure", "value"), value="double(value)"
    )
    agg_exprs = to_aliased_columns(
        row_count="count(*)",
        mean="avg(value)",
        variance="var_pop(value)",
        lowest="min(value)",
        highest="max(value)",
    )
    return values.groupBy("measure").agg(*agg_exprs)


def _merge_moments(moments: DataFrame) -> DataFrame:
    """Merge the moments of disjoint sets of rows using the law of total variance."""
    agg_exprs = to_aliased_columns(
        row_count="sum(row_count)",
        mean="sum(weight * mean)",
        variance="sum(weight * (variance + shift * shift))",
        lowest="min(lowest)",
        highest="max(highest)",
    )
    return (
        moments.selectExpr(
            "*", f"row_count / sum(row_count) {over(['measure'])} AS weight"
        )
        .selectExpr("*", f"mean - sum(weight * mean) {over(['measure'])} AS shift")
        .groupBy("measure")
        .agg(*agg_exprs)
    )


def _update_params(table: StoredTable, new_rows: DataFrame, batch_id: int) -> None:
    moments = _compute_moments(new_rows)
    if batch_id > 0:
        moments = _merge_moments(
            moments.unionByName(table.rows(before=batch_id).drop("scale"))
        )
    params = materialize(
        derive(moments, scale="if(lowest = highest, 1D, sqrt(variance))")
    )
    table.write(batch_id, params, params.select("measure"))


def stream_scaler_params(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each measure's mean and scale, ignoring duplicates however late they arrive."""
    new_rows = _deduplicate_stream(
        stream_table(spark, data_dir, "audit_history", files_per_batch)
    )
    with job_run(spark, "stream_scaler_params", output_dir) as output:
        table = output.table("scaler", ["measure"], schema=SCALER_SCHEMA)
        run_available_now(new_rows, output, partial(_update_params, table))
        return table.rows().select("measure", "row_count", "mean", "scale")
