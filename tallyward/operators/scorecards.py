"""Summaries of labelled audit rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyward.conventions import CHANNEL_KEYWORDS, CHANNELS, MONEY_TOTAL
from tallyward.functions.audit_rules import mentions_channel, has_amount
from tallyward.functions.sql_text import (
    FULL_PARTITION_FRAME,
    to_aliased_columns,
    case,
    derive,
    over,
    strings,
)

_OUTCOME_CONDITIONS = {
    "matched": "audit_label IN ('cleared', 'split_matched')",
    "other_date": "audit_label IN ('closed_other_date', 'paid_other_date')",
    "missing": "audit_label = 'missing_payment'",
    "unrecorded": "startswith(audit_label, 'unrecorded_')",
    "fraud_risk": "startswith(audit_label, 'claimed_')",
}


def label_distribution(rows: DataFrame, scope: str = "clinic_id") -> DataFrame:
    """Compute the row count, share, clinic count and net difference per label.

    ``rows`` is the output of ``compute_weighted_labels``.
    """
    aggs = to_aliased_columns(
        row_count="sum(weight)",
        clinics=f"count(DISTINCT {scope})",
        net_difference=f"CAST(sum(difference * weight) AS {MONEY_TOTAL})",
    )
    frequency_order = "row_count DESC, audit_label"
    label_totals = rows.groupBy("audit_label").agg(*aggs)
    return label_totals.selectExpr(
        "audit_label",
        "row_count",
        f"row_count / sum(row_count) {over([], frequency_order, FULL_PARTITION_FRAME)} AS share",
        "clinics",
        "net_difference",
        f"row_number() {over([], frequency_order)} AS label_rank",
    )


def compare_label_counts(aligned: DataFrame, unaligned: DataFrame) -> DataFrame:
    """Compare label counts from ``compute_weighted_labels`` with and without name alignment."""
    unioned = aligned.selectExpr(
        "audit_label", "weight AS aligned", "0 AS unaligned"
    ).union(unaligned.selectExpr("audit_label", "0", "weight"))
    count_aggs = to_aliased_columns(
        aligned_rows="sum(aligned)", unaligned_rows="sum(unaligned)"
    )
    label_counts = unioned.groupBy("audit_label").agg(*count_aggs)
    return derive(label_counts, row_change="aligned_rows - unaligned_rows")


def build_monthly_scorecard(rows: DataFrame) -> DataFrame:
    """Count outcomes per clinic and month, per clinic and overall; ``scope`` is the rollup level."""
    outcomes = {
        **_OUTCOME_CONDITIONS,
        "wrong_amount": f"NOT ({' OR '.join(_OUTCOME_CONDITIONS.values())})",
    }
    count_aggs = {
        name: f"count_if({condition})" for name, condition in outcomes.items()
    }
    rollup_level = (
        "CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'clinic' ELSE 'all' END"
    )
    return (
        derive(rows, month_start="trunc(txn_date, 'month')")
        .rollup("clinic_id", "month_start")
        .agg(
            *to_aliased_columns(scope=rollup_level, row_count="count(*)", **count_aggs)
        )
        .selectExpr("scope", "* EXCEPT (scope)", "matched / row_count AS match_rate")
    )


def claimed_channel_matrix(rows: DataFrame, scope: str = "clinic_id") -> DataFrame:
    """Cross-tabulate billed rows by the channel claimed in ``pay_method`` and the channels paid."""
    claim_cases = (
        (mentions_channel(name, "upper(pay_method)"), strings(name))
        for name in CHANNEL_KEYWORDS
    )
    paid_conditions = {
        f"only_{name}": f"channel_count = 1 AND {has_amount(name)}" for name in CHANNELS
    }
    paid_conditions |= {"several": "channel_count > 1", "unpaid": "channel_count = 0"}
    return (
        derive(
            rows.filter(has_amount("closing")),
            claimed=case(claim_cases, otherwise="'other'"),
        )
        .groupBy(scope, "claimed")
        .agg(
            *to_aliased_columns(
                {
                    name: f"count_if({condition})"
                    for name, condition in paid_conditions.items()
                }
            )
        )
    )
