"""Jobs that reconcile the four typed ledgers and build reports from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators import balances, reconciliation, scorecards, visits
from tallyward.operators.reconciliation import (
    ENTRY_ID_COLUMNS,
    align_entries,
    audit_entries,
    compute_weighted_labels,
)
from tallyward.plans.inputs import read_entries
from tallyward.session import materialize, run_concurrently
from tallyward.sources.outputs import job_run, write_label_mapping


def _read_aligned_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return align_entries(read_entries(spark, data_dir)).drop("payment_name")


def reconcile_ledgers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile bills with payments from three channels, and assign each row a label and an ID.

    Writes the target-to-label mapping and reports the row count per label.
    """
    with job_run(spark, "reconcile_ledgers", output_dir) as output:
        audit = reconciliation.reconcile(read_entries(spark, data_dir))
        write_label_mapping(output, audit.labels)
        return audit.rows


def outer_join_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer join bills and aligned payments on clinic, date and patient, and add their totals."""
    return reconciliation.outer_join_ledgers(
        materialize(_read_aligned_entries(spark, data_dir))
    )


def audit_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each combination of entries and flag related bills or payments on other dates."""
    audit_rows = audit_entries(read_entries(spark, data_dir))
    return audit_rows.select(
        *ENTRY_ID_COLUMNS, "closed_elsewhere", "paid_elsewhere", "audit_label"
    )


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the audit labels by row count and compute the net difference for each."""
    return scorecards.label_distribution(
        compute_weighted_labels(_read_aligned_entries(spark, data_dir))
    )


def alignment_label_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare label counts with and without name alignment."""
    aligned_labels, unaligned_labels = run_concurrently(
        spark,
        lambda: compute_weighted_labels(_read_aligned_entries(spark, data_dir)),
        lambda: compute_weighted_labels(read_entries(spark, data_dir)),
    )
    return scorecards.compare_label_counts(aligned_labels, unaligned_labels)


def closing_names_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the patients that each clinic billed on each day, in billing order."""
    return visits.collect_names_by_date(
        reconciliation.select_bills(read_entries(spark, data_dir))
    )


def dates_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each patient's billing and payment dates."""
    return visits.dates_by_name(_read_aligned_entries(spark, data_dir))


def paid_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct visits (clinic, date, aligned patient) with a payment in any channel."""
    return visits.union_payment_keys(_read_aligned_entries(spark, data_dir))


def visit_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net bills against payments per patient and date, so partial payments can settle a bill."""
    return balances.visit_balances(_read_aligned_entries(spark, data_dir))


def join_fanout_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the visits that cause join fan-out and how much they inflate the audit table amounts."""
    return balances.join_fanout(_read_aligned_entries(spark, data_dir))


def late_payment_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each unpaid bill to the nearest date on which the patient made an unbilled payment."""
    return balances.late_payment_links(visit_balances(spark, data_dir))


def open_debt_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset unpaid bills against the patient's surplus payments and age the outstanding debt."""
    visit_totals = balances.visit_balances(_read_aligned_entries(spark, data_dir))
    return balances.age_open_debts(visit_totals, read_entries(spark, data_dir))


def largest_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten largest unpaid balances per clinic and month."""
    return balances.largest_shortfalls(visit_balances(spark, data_dir))


def repeated_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List suspected duplicate payments."""
    return balances.repeated_payments(
        reconciliation.align_payments(read_entries(spark, data_dir))
    )


def daily_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each clinic's daily billed and received totals, regardless of patient name."""
    return balances.daily_control_totals(read_entries(spark, data_dir))


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct patient counts for each ledger."""
    return visits.estimate_monthly_patients(read_entries(spark, data_dir))
