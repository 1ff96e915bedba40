"""Diagnostics for name matching quality and missed matches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyward.functions.similarity import ratio_exceeds
from tallyward.functions.sql_text import to_aliased_columns, derive
from tallyward.functions.text import match_key
from tallyward.operators.components import connected_components
from tallyward.operators.joins import lookup_join
from tallyward.operators.matching import (
    find_high_ratio_pairs,
    find_matching_bill_groups,
    build_name_edges,
)
from tallyward.operators.name_join import ASCENDING_KEYS_CONDITION, with_match_rule
from tallyward.operators.reconciliation import (
    align_payments,
    select_bills,
    select_payments,
)
from tallyward.session import materialize

SWEEP_THRESHOLDS_PCT = (70, 75, 80, 85, 90)
DATE_TOLERANCE_DAYS = 7


def ambiguous_alignments(entries_df: DataFrame, scope: str = "clinic_id") -> DataFrame:
    """Return payments that match multiple billed names on the same day, with the chosen name."""
    day_keys = [scope, "txn_date"]
    payments_df = select_payments(entries_df)
    match_aggs = to_aliased_columns(
        chosen_name="min(bill).closing_name",
        candidates="sum(names)",
        has_exact="bool_or(key_a <=> key_b)",
    )
    ambiguous_df = (
        find_matching_bill_groups(payments_df, select_bills(entries_df), day_keys)
        .groupBy(*day_keys, "key_a")
        .agg(*match_aggs)
        .filter("candidates > 1")
        .withColumn("chosen_key", match_key("chosen_name"))
    )
    keyed_df = payments_df.withColumn("key_a", match_key("patient"))
    return lookup_join(
        keyed_df, ambiguous_df, [*day_keys, "key_a"], ["entry_id"], "inner"
    ).selectExpr(
        "ledger AS channel",
        "entry_id",
        *day_keys,
        "patient AS payment_name",
        "chosen_name",
        "candidates",
        "has_exact AND chosen_key <> key_a AS exact_passed_over",
    )


def sweep_thresholds(
    entries_df: DataFrame,
    scope: str = "clinic_id",
    thresholds_pct: Sequence[int] = SWEEP_THRESHOLDS_PCT,
) -> DataFrame:
    """Count matching name pairs and payments with zero, one or multiple matches per threshold.

    Names are joined once, at the lowest threshold; higher thresholds only filter that result.
    """
    day_keys = [scope, "txn_date"]
    payments_df = select_payments(entries_df)
    payer_keys = [*day_keys, "key_a"]
    match_count_exprs = {
        f"at_{pct}": f"sum(names) FILTER (WHERE matched IS NULL OR {ratio_exceeds(pct)})"
        for pct in thresholds_pct
    }
    bill_groups_df = find_matching_bill_groups(
        payments_df, select_bills(entries_df), day_keys, min(thresholds_pct)
    )
    payment_counts_df = (
        payments_df.groupBy(*day_keys, "patient")
        .agg(*to_aliased_columns(payments="count(*)"))
        .select(*day_keys, match_key("patient").alias("key_a"), "payments")
    )
    match_counts_df = (
        payment_counts_df.unionByName(bill_groups_df, allowMissingColumns=True)
        .groupBy(*payer_keys)
        .agg(
            *to_aliased_columns(
                match_count_exprs, entries="sum(payments)", spellings="count(payments)"
            )
        )
    )
    metric_structs = ", ".join(
        f"""struct(
            {pct} AS threshold_pct,
            nvl(sum(at_{pct} * spellings), 0) AS name_pairs,
            nvl(sum(entries) FILTER (WHERE at_{pct} IS NULL), 0) AS unmatched,
            nvl(sum(entries) FILTER (WHERE at_{pct} = 1), 0) AS single,
            nvl(sum(entries) FILTER (WHERE at_{pct} > 1), 0) AS ambiguous)"""
        for pct in thresholds_pct
    )
    return match_counts_df.selectExpr(f"array({metric_structs}) AS sweep").selectExpr(
        "inline(sweep)"
    )


def find_near_date_candidates(
    entries_df: DataFrame,
    scope: str = "clinic_id",
    tolerance_days: int = DATE_TOLERANCE_DAYS,
) -> DataFrame:
    """Find the best matching bill within ``tolerance_days`` for payments with no same-day match.

    Candidates are ranked by nearest date, then earlier date, then lowest ``entry_id``.
    """
    unmatched_df = materialize(
        align_payments(entries_df.filter("txn_date IS NOT NULL"), scope)
        .filter("closing_id IS NULL")
        .select(
            "ledger", "entry_id", scope, "txn_date", match_key("patient").alias("key_a")
        )
    )
    payer_keys = [scope, "txn_date", "key_a"]
    bill_day_keys = [scope, "bill_date"]
    lags_expr = f"array_remove(sequence({-tolerance_days}, {tolerance_days}), 0)"
    payers_df = unmatched_df.select(*payer_keys).distinct()
    lagged_df = payers_df.selectExpr("*", f"explode({lags_expr}) AS lag_days")
    probe_df = derive(lagged_df, bill_date="date_sub(txn_date, lag_days)")
    bills_df = select_bills(entries_df).withColumnRenamed("txn_date", "bill_date")
    daily_matches_df = (
        find_matching_bill_groups(
            probe_df.selectExpr(*bill_day_keys, "key_a AS patient"),
            bills_df,
            bill_day_keys,
        )
        .groupBy(*bill_day_keys, "key_a")
        .agg(*to_aliased_columns(entries="sum(entries)", bill="min(bill)"))
    )
    best_match_expr = "min(struct(abs(lag_days), bill_date, lag_days, bill))"
    # Each side has at most one row per key and calendar day, which bounds the join fan-out.
    best_matches_df = (
        payers_df.join(daily_matches_df.hint("merge"), [scope, "key_a"])
        .transform(derive, lag_days="datediff(txn_date, bill_date)")
        .filter(f"abs(lag_days) BETWEEN 1 AND {tolerance_days}")
        .groupBy(*payer_keys)
        .agg(*to_aliased_columns(candidates="sum(entries)", best=best_match_expr))
        .withColumn("key_b", match_key("best.bill.closing_name"))
    )
    return lookup_join(
        unmatched_df,
        with_match_rule(best_matches_df),
        payer_keys,
        ["entry_id"],
        "inner",
    ).selectExpr(
        "ledger AS channel",
        "entry_id",
        "candidates",
        "best.bill.closing_id",
        "match_rule",
        "best.lag_days",
    )


def cluster_names(entries_df: DataFrame, scope: str = "clinic_id") -> DataFrame:
    """Cluster each scope's names into connected components, using matches from all dates."""
    matches_df = build_name_edges(
        select_payments(entries_df), select_bills(entries_df), [scope, "txn_date"]
    )
    edges_df = matches_df.selectExpr(
        scope, "payment_name AS node", "closing_name AS neighbour"
    )
    components_df = connected_components(edges_df, [scope]).withColumnRenamed(
        "node", "patient"
    )
    join_keys = [scope, "patient"]
    joined_df = (
        entries_df.select(*join_keys).distinct().join(components_df, join_keys, "left")
    )
    names_df = materialize(derive(joined_df, component="nvl(component, patient)"))
    clusters_df = names_df.groupBy(scope, "component").agg(
        *to_aliased_columns(cluster_name="min(patient)", cluster_size="count(*)")
    )
    return lookup_join(names_df, clusters_df, [scope, "component"], ["patient"]).drop(
        "component"
    )


def find_name_variants(bills_df: DataFrame, scope: str = "clinic_id") -> DataFrame:
    """Return pairs of distinct match keys in a scope's bills that exceed the similarity threshold."""
    keys_df = bills_df.select(scope, match_key("patient").alias("key"))
    keys_df = materialize(keys_df.distinct()).filter("key <> ''")
    keys_a_df, keys_b_df = (
        keys_df.withColumnRenamed("key", name) for name in ("key_a", "key_b")
    )
    return find_high_ratio_pairs(
        keys_a_df, keys_b_df, [scope], ASCENDING_KEYS_CONDITION
    )
