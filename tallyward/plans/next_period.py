"""Jobs that apply a previous run's saved artifacts to a new period's ledgers without refitting."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import DataFrame, SparkSession

from tallyward.functions.sql_text import to_aliased_columns, derive, strings
from tallyward.operators import features, models
from tallyward.operators.reconciliation import (
    Audit,
    union_ledgers,
    reconcile,
    with_target,
)
from tallyward.plans import preparation, scoring
from tallyward.plans.inputs import read_ledgers
from tallyward.session import new_scratch_path, materialize, run_concurrently
from tallyward.sources import outputs
from tallyward.sources.outputs import JobOutput, job_run

_ROW_COLUMNS = ("row_id", "clinic_id", "txn_date")


def prepare_period(ledgers: Mapping[str, DataFrame], saved_run: JobOutput) -> Audit:
    """Reconcile and finalize the four ledgers using a saved run's targets, codes and scaling."""
    known_labels = outputs.read_label_mapping(saved_run)
    params = outputs.read_fitted_params(saved_run)
    audit = reconcile(union_ledgers(ledgers), known_labels=known_labels)
    labelled_rows = with_target(features.finalize_audit(audit.rows), audit.labels)
    prepared = features.apply_params(labelled_rows, params)
    return Audit(
        prepared.select("row_id", "clinic_id", *features.PREPARED_COLUMNS), audit.labels
    )


def _open_saved_run(
    spark: SparkSession, saved_dir: str, output: JobOutput
) -> JobOutput:
    saved_run = JobOutput.current(spark, str(saved_dir).rstrip("/"))
    if saved_run.output_dir == output.output_dir:
        raise ValueError(
            "Choose another output folder: this run would replace the one it reads."
        )
    return saved_run


def prepare_from_saved(
    spark: SparkSession, data_dir: str, saved_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare the four ledgers using the label mapping and fitted parameters in ``saved_dir``.

    Exports the rows with the extended mapping and unchanged parameters so that the next period can
    reuse them. Reports new labels and unseen categories.
    """
    with job_run(spark, "prepare_from_saved", output_dir) as output:
        saved_run = _open_saved_run(spark, saved_dir, output)
        audit = prepare_period(read_ledgers(spark, data_dir), saved_run)
        prepared = materialize(audit.rows)
        new_labels = audit.labels.filter(
            f"target >= {len(outputs.read_label_mapping(saved_run))}"
        )
        run_concurrently(
            spark,
            partial(output.write_table, "prepared_audit", prepared),
            partial(outputs.write_label_mapping, output, audit.labels),
            partial(
                outputs.write_fitted_params,
                output,
                outputs.read_fitted_params(saved_run),
            ),
            partial(output.report, "new_labels", new_labels),
            partial(
                output.report,
                "unseen_categories",
                features.find_unseen_categories(prepared),
            ),
        )
        return prepared.select(
            *_ROW_COLUMNS, "patient", "audit_label", "target", *features.FEATURES
        )


def predict_from_saved(
    spark: SparkSession, data_dir: str, saved_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict audit labels for the four ledgers using the model in ``saved_dir``.

    Reports the agreement rate between the model and the audit rules, overall and per label.
    """
    with job_run(spark, "predict_from_saved", output_dir) as output:
        saved_run, model = _open_saved_run(spark, saved_dir, output), None
        if saved_run.read_json("summary.json").get("has_model") is not False:
            saved_run.require("model")
            model = DecisionTreeClassificationModel.load(saved_run.path("model"))
        prepared = prepare_period(read_ledgers(spark, data_dir), saved_run).rows
        labels_expr = f"cast(array({strings(*outputs.read_label_mapping(saved_run))}) AS array<string>)"
        predictions = derive(
            models.predict_targets(prepared, model).select(
                *_ROW_COLUMNS, "audit_label", "predicted_target"
            ),
            predicted_label=f"{labels_expr}[predicted_target]",
            agrees=f"{labels_expr}[predicted_target] = audit_label",
        )
        predictions = output.store("predictions", predictions)
        agreement_aggs = {"row_count": "count(*)", "agreeing_share": "avg(int(agrees))"}
        output.note_totals(predictions, **agreement_aggs)
        output.report(
            "agreement",
            predictions.groupBy("audit_label").agg(*to_aliased_columns(agreement_aggs)),
        )
        return predictions


def prepare_next_period(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit on the audit history in one run, then prepare the ledgers from its outputs in another."""
    base_dir = output_dir or new_scratch_path(spark, "prepare_next_period")
    preparation.prepare_audit_features(spark, data_dir, f"{base_dir}/history")
    return prepare_from_saved(
        spark, data_dir, f"{base_dir}/history", f"{base_dir}/period"
    )


def predict_with_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the audit history in one run, then apply that model to the ledgers in another."""
    base_dir = output_dir or new_scratch_path(spark, "predict_with_saved_model")
    with job_run(spark, "audit_label_classifier", f"{base_dir}/history") as output:
        scoring.train_and_save(output, data_dir)
    return predict_from_saved(
        spark, data_dir, f"{base_dir}/history", f"{base_dir}/period"
    )
