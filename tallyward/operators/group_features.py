"""Prepare features for many audit tables at once, fitting separate parameters per group.

Each group's result matches running ``prepare_features`` on that group alone, but the parameters are
tables that are joined back, so the number of jobs doesn't grow with the number of groups.

The parameter tables do grow, so joining one can require a shuffle. ``prepare_groups`` therefore
joins only the columns to be encoded, and ``with_group_features`` shuffles the full rows once.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tallyward.functions.audit_rules import MEASURES
from tallyward.functions.sql_text import to_aliased_columns, derive, over
from tallyward.operators.features import (
    CATEGORIES,
    CODES,
    calendar_features,
    scaling_of,
)
from tallyward.operators.joins import Lookup, repartition_for_compute
from tallyward.operators.ordering import number_within_groups
from tallyward.operators.quartiles import iqr_bounds, is_outside
from tallyward.session import materialize, run_concurrently


@dataclass(frozen=True)
class PreparedGroups:
    """Per-row targets and codes, plus per-group outlier bounds, scalers, labels and code tables."""

    coded: DataFrame
    params: Lookup
    labels: DataFrame
    codes: Mapping[str, DataFrame]


def _fit_group_params(rows: DataFrame, group: str) -> Lookup:
    scaling_aggs = to_aliased_columns(
        {f"{name}_scaling": scaling_of(name) for name in MEASURES}
    )
    bounds_df = iqr_bounds(rows, "paid_total", [group]).drop("q1", "q3")
    return Lookup(
        rows.groupBy(group).agg(*scaling_aggs).join(bounds_df, group), [group]
    )


def _build_label_lookup(rows: DataFrame, group: str) -> Lookup:
    """Map each group's labels to target codes in order of first appearance.

    The audit rules define 16 labels, which bounds the window partition size.
    """
    label_aggs = to_aliased_columns(first_row_id="min(row_id)", row_count="count(*)")
    labels_df = rows.groupBy(group, "audit_label").agg(*label_aggs)
    target_expr = f"row_number() {over([group], 'first_row_id')} - 1"
    return Lookup(derive(labels_df, target=target_expr), [group, "audit_label"])


def _build_category_lookup(rows: DataFrame, group: str, column: str) -> Lookup:
    code_col = f"{column}_code"
    numbered_df = number_within_groups(
        rows.select(group, column).distinct(), [group], [column], code_col
    )
    return Lookup(
        numbered_df.selectExpr(group, column, f"int({code_col}) AS {code_col}"),
        [group, column],
    )


def prepare_groups(rows: DataFrame, group: str) -> PreparedGroups:
    """Fit per group on materialized, finalized audit rows, and encode labels and categories."""
    params, label_lookup, *category_lookups = run_concurrently(
        rows.sparkSession,
        partial(_fit_group_params, rows, group),
        partial(_build_label_lookup, rows, group),
        *(
            partial(_build_category_lookup, rows, group, column)
            for column in CATEGORIES
        ),
    )
    for lookup in (label_lookup, *category_lookups):
        rows = lookup.join(rows, ["row_id"])
    code_tables = (
        lookup.table.toDF(group, "value", "code") for lookup in category_lookups
    )
    encoded_df = materialize(rows.select(group, "row_id", "target", *CODES))
    return PreparedGroups(
        encoded_df, params, label_lookup.table, dict(zip(CATEGORIES, code_tables))
    )


def with_group_features(
    rows: DataFrame, encoded_df: DataFrame, params: Lookup, group: str, part_rows: int
) -> DataFrame:
    """Add the features and the matching columns from ``encoded_df`` to finalized rows.

    The result is partitioned by group and by ranges of ``part_rows`` row ids. That single shuffle
    co-partitions all three tables, and the features are derived after it.
    """
    partition_keys = [group, "_part"]
    row_keys = [group, "_part", "row_id"]
    with_partition_key = partial(derive, _part=f"row_id div {part_rows}")
    # Union and aggregate to preserve the partitioning; a join on row_id would shuffle again.
    unioned_df = with_partition_key(
        rows.unionByName(encoded_df, allowMissingColumns=True)
    )
    merge_exprs = {
        name: f"first({name}, true)"
        for name in unioned_df.columns
        if name not in row_keys
    }
    merged_df = (
        repartition_for_compute(unioned_df, partition_keys)
        .groupBy(*row_keys)
        .agg(*to_aliased_columns(merge_exprs))
    )
    params_df = params.join(
        with_partition_key(rows).select(*partition_keys).distinct(), ["_part"]
    )
    enriched_df = merged_df.join(
        repartition_for_compute(params_df, partition_keys).hint("merge"),
        partition_keys,
        "left",
    ).drop("_part")
    scaled_exprs = {
        f"{m}_scaled": f"({m} - {m}_scaling.mean) / {m}_scaling.scale" for m in MEASURES
    }
    return derive(
        calendar_features(enriched_df),
        scaled_exprs,
        is_outlier=is_outside("paid_total"),
    )
