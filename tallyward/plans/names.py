"""Jobs that match patient names across the four typed ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.text import key_initial, key_tokens, match_key
from tallyward.operators import match_checks, matching, settlement
from tallyward.operators.reconciliation import (
    align_payments,
    select_bills,
    select_payments,
)
from tallyward.plans.inputs import CLINIC_DAY, read_entries


def name_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's normalized name and the key, initial and tokens used for matching."""
    keyed_entries = read_entries(spark, data_dir).select(
        "ledger", "entry_id", "patient", match_key("patient").alias("match_key")
    )
    return keyed_entries.withColumns(
        {
            "initial": key_initial("match_key"),
            "tokens": F.sort_array(key_tokens("match_key")),
        }
    )


def similar_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List fuzzy matches between payment and bill names within each clinic and date."""
    entries = read_entries(spark, data_dir)
    return matching.similar_name_pairs(
        select_payments(entries), select_bills(entries), CLINIC_DAY
    )


def select_aligned_payments(entries: DataFrame) -> DataFrame:
    """Align the payment names in ``entries`` and select the output columns."""
    return align_payments(entries).selectExpr(
        "ledger AS channel",
        "entry_id",
        *CLINIC_DAY,
        "amount",
        "payment_name",
        "patient",
        "closing_id",
    )


def align_payment_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each payment's patient name with the first similar name billed on the same date."""
    return select_aligned_payments(read_entries(spark, data_dir))


def ambiguous_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the payments that match multiple billed patients, for an auditor to review."""
    return match_checks.ambiguous_alignments(read_entries(spark, data_dir))


def match_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmatched, uniquely matched and ambiguous payments at thresholds from 70% to 90%."""
    return match_checks.sweep_thresholds(read_entries(spark, data_dir))


def near_date_bill_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a candidate bill within a week of each payment that has no same-day match."""
    return match_checks.find_near_date_candidates(read_entries(spark, data_dir))


def patient_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each clinic's name variants that match directly or transitively."""
    return match_checks.cluster_names(read_entries(spark, data_dir))


def approx_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate billed names across each clinic's history without scoring all pairs."""
    return match_checks.find_name_variants(select_bills(read_entries(spark, data_dir)))


def one_to_one_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match payments to bills one-to-one, best match first, to keep same-name patients separate."""
    return settlement.settle_one_to_one(read_entries(spark, data_dir), CLINIC_DAY)
