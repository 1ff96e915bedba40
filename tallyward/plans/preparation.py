"""Jobs that prepare training data from the labelled rows in ``audit_history``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.audit_rules import MEASURES
from tallyward.functions.sql_text import to_aliased_columns
from tallyward.operators import features, profiling, quartiles, scorecards, splits
from tallyward.operators.features import CALENDAR, CATEGORIES, FEATURES, SCALED
from tallyward.operators.ordering import factorize
from tallyward.plans.inputs import read_history
from tallyward.session import materialize, run_concurrently
from tallyward.sources import outputs
from tallyward.sources.outputs import JobOutput, job_run

_OUTLIER_COUNT_EXPR = "count_if(is_outlier = 1)"
_FENCE_CASTS = {name: f"double({name})" for name in ("lower_fence", "upper_fence")}


def _read_history_with_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_measures(read_history(spark, data_dir))


def finalize_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fill missing values, deduplicate the audit table and report the duplicate count."""
    with job_run(spark, "finalize_audit", output_dir) as output:
        audit_df = output.store(
            "audit", features.finalize_audit(read_history(spark, data_dir))
        )
        output.note_totals(audit_df, repeats_removed=features.DUPLICATES_REMOVED)
        return audit_df


def profile_audit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type and completeness of each audit table column."""
    return profiling.profile_table(read_history(spark, data_dir))


def audit_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each audit column before and after finalization."""
    history_df = read_history(spark, data_dir)
    before_df, after_df = (
        profiling.null_counts(df).toDF("column_name", f"rows_{stage}", f"nulls_{stage}")
        for stage, df in (
            ("before", history_df),
            ("after", features.finalize_audit(history_df).select(*history_df.columns)),
        )
    )
    return before_df.join(after_df, "column_name")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each audit row's day of month, weekday and weekend flag."""
    df = features.calendar_features(read_history(spark, data_dir))
    return df.select("row_id", "txn_date", *CALENDAR)


def iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, IQR bounds and outlier counts for each of the six measures."""
    long_df = _read_history_with_measures(spark, data_dir).unpivot(
        [], list(MEASURES), "measure", "amount"
    )
    # Safe to broadcast: there is only one row for each of the six measures.
    bounds_df = F.broadcast(quartiles.iqr_bounds(long_df, "amount", ["measure"]))
    return (
        long_df.join(bounds_df, "measure")
        .groupBy(
            "measure",
            *to_aliased_columns(q1="double(q1)", q3="double(q3)", **_FENCE_CASTS),
        )
        .agg(*to_aliased_columns(outliers=f"sum({quartiles.is_outside('amount')})"))
    )


def approx_iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and IQR bounds of paid totals per clinic and overall, in a single scan."""
    return quartiles.estimated_iqr_bounds(
        _read_history_with_measures(spark, data_dir), "paid_total"
    )


def flag_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag ``paid_total`` outliers within each clinic and month, and report the outlier count."""
    df = _read_history_with_measures(spark, data_dir).withColumn(
        "month_start", F.trunc("txn_date", "month")
    )
    flagged_df = quartiles.flag_outliers(df, "paid_total", ["clinic_id", "month_start"])
    with job_run(spark, "flag_outliers", output_dir) as output:
        flags_df = flagged_df.select(
            "row_id", "paid_total", *to_aliased_columns(_FENCE_CASTS), "is_outlier"
        )
        flags_df = output.store("flags", flags_df)
        output.note_totals(flags_df, outliers=_OUTLIER_COUNT_EXPR)
        return flags_df


def encode_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode payment method and account in sorted order, and save the code tables."""
    df = features.fill_missing_text(read_history(spark, data_dir)).select(
        "row_id", *CATEGORIES
    )
    with job_run(spark, "encode_categories", output_dir) as output:
        codes = features.fit_codes(df)
        outputs.write_codes(output, codes)
        return features.encode_categories(df, codes)


def standardize_amounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale the six measures to zero mean and unit variance, and save the scaler parameters."""
    df = _read_history_with_measures(spark, data_dir)
    with job_run(spark, "standardize_amounts", output_dir) as output:
        scaler = features.fit_scaler(df)
        outputs.write_scaler(output, scaler)
        return features.standardize(df, scaler).select("row_id", *SCALED)


def label_mapping(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index the labels in order of first appearance, and save the index-to-label mapping."""
    with job_run(spark, "label_mapping", output_dir) as output:
        labels_df = factorize(read_history(spark, data_dir))
        outputs.write_label_mapping(output, labels_df)
        return labels_df


def export_prepared(output: JobOutput, prepared: features.PreparedAudit) -> None:
    """Export the prepared table as CSV, and save its fitted parameters and label mapping."""
    run_concurrently(
        output.spark,
        partial(output.write_table, "prepared_audit", prepared.rows),
        partial(output.note_totals, prepared.rows, outliers=_OUTLIER_COUNT_EXPR),
        partial(outputs.write_fitted_params, output, prepared.params),
        partial(outputs.write_label_mapping, output, prepared.labels),
    )
    output.note(repeats_removed=prepared.repeats_removed)


def prepare_audit_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Finalize the audit table, add features and export it with the fitted parameters."""
    with job_run(spark, "prepare_audit_features", output_dir) as output:
        prepared = features.prepare_features(read_history(spark, data_dir))
        export_prepared(output, prepared)
        return prepared.rows


def apply_saved_params(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Transform the latest month's rows using saved parameters fitted on all other rows.

    Reports payment methods and accounts that are missing from the saved code tables.
    """
    with job_run(spark, "apply_saved_params", output_dir) as output:
        df = materialize(features.finalize_audit(read_history(spark, data_dir)))
        latest_month = df.agg(F.trunc(F.max("txn_date"), "month")).first()[0]
        is_new = (F.col("txn_date") >= F.lit(latest_month)).eqNullSafe(True)
        outputs.write_fitted_params(output, features.fit_params(df.filter(~is_new)))

        prepared_df = features.apply_params(
            df.filter(is_new), outputs.read_fitted_params(output)
        )
        output.report("unseen_categories", features.find_unseen_categories(prepared_df))
        return prepared_df.select("row_id", *FEATURES)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a reproducible 80/20 train/test split of the audit rows, stratified by label."""
    df = read_history(spark, data_dir).select("row_id", "audit_label")
    return splits.stratified_split(df, "audit_label").drop("test_rows")


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a reproducible 80/20 train/test split of the audit rows, without stratification."""
    return splits.random_split(
        read_history(spark, data_dir).select("row_id", "audit_label")
    )


def split_per_clinic_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an 80/20 train/test split per clinic and month, stratified by label where possible."""
    month = F.trunc("txn_date", "month").alias("month_start")
    df = read_history(spark, data_dir).select(
        "row_id", "clinic_id", month, "audit_label"
    )
    return splits.stratified_split(df, "audit_label", per=["clinic_id", "month_start"])


def export_training_splits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_size: float = splits.DEFAULT_TEST_SIZE,
    seed: int = splits.DEFAULT_SEED,
) -> DataFrame:
    """Export the 13 features and the target as train and test sets, and read them back."""
    with job_run(spark, "export_training_splits", output_dir) as output:
        prepared = features.prepare_features(read_history(spark, data_dir))
        features_df = features.select_features(prepared.rows, "audit_label")
        split_df = features.split_for_training(features_df, test_size, seed)
        train_label_counts_df = profiling.value_counts(
            splits.train_rows(split_df), "audit_label"
        )
        run_concurrently(
            spark,
            partial(outputs.write_splits, output, split_df),
            partial(outputs.write_label_mapping, output, prepared.labels),
            partial(output.report, "train_labels", train_label_counts_df),
        )
        return outputs.read_splits(output)


def clinic_month_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize audit outcomes by clinic and month, with clinic subtotals and a grand total."""
    return scorecards.build_monthly_scorecard(
        features.finalize_audit(read_history(spark, data_dir))
    )


def claimed_channel_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the payment channel claimed on bills against the actual one, per clinic."""
    return scorecards.claimed_channel_matrix(
        _read_history_with_measures(spark, data_dir)
    )
