"""Aggregate bills and payments by patient and date."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyward.functions.sql_text import to_aliased_columns, over
from tallyward.operators.reconciliation import (
    IS_BILL,
    IS_PAYMENT,
    select_payments,
    visit_key,
)

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_LG_K = 14


def collect_names_by_date(entries: DataFrame, scope: str = "clinic_id") -> DataFrame:
    """Collect the ``patients`` for each non-null date in entry order, including duplicates.

    Each day's list is a single array value, so this is for reporting only; matching does not use it.
    """
    patients_expr = "sort_array(collect_list(struct(entry_id, patient))).patient"
    grouped_by_date = entries.filter("txn_date IS NOT NULL").groupBy(scope, "txn_date")
    return grouped_by_date.agg(
        *to_aliased_columns(patients=patients_expr, entries="count(*)")
    )


def dates_by_name(entries: DataFrame, scope: str = "clinic_id") -> DataFrame:
    """Collect each patient's distinct billing and payment dates.

    The size of both arrays is bounded by the number of calendar days in the data.
    """
    return entries.groupBy(scope, "patient").agg(
        *to_aliased_columns(
            closing_dates=f"sort_array(collect_set(if({IS_BILL}, txn_date, NULL)))",
            payment_dates=f"sort_array(collect_set(if({IS_PAYMENT}, txn_date, NULL)))",
            undated_closing=f"bool_or({IS_BILL} AND txn_date IS NULL)",
            undated_payment=f"bool_or({IS_PAYMENT} AND txn_date IS NULL)",
        )
    )


def union_payment_keys(entries: DataFrame, scope: str = "clinic_id") -> DataFrame:
    """Return the distinct keys of visits that have a payment in any channel."""
    return select_payments(entries).select(*visit_key(scope)).distinct()


def estimate_monthly_patients(
    entries: DataFrame, scope: str = "clinic_id"
) -> DataFrame:
    """Estimate monthly and cumulative distinct patients per ledger using HyperLogLog sketches."""
    sketch_expr = f"hll_sketch_agg(xxhash64({scope}, patient), {_SKETCH_LG_K})"
    cumulative_sketch_expr = f"hll_union_agg(sketch) {over(['ledger'], 'month_start')}"
    return (
        entries.filter("txn_date IS NOT NULL")
        .selectExpr("*", "trunc(txn_date, 'month') AS month_start")
        .groupBy("ledger", "month_start")
        .agg(*to_aliased_columns(entries="count(*)", sketch=sketch_expr))
        .selectExpr(
            "* EXCEPT (sketch)",
            "hll_sketch_estimate(sketch) AS patients",
            f"hll_sketch_estimate({cumulative_sketch_expr}) AS patients_to_date",
        )
    )
