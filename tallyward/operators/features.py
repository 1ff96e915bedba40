"""Build model features from a labelled audit table.

Fitting returns ``FittedParams`` and applying them is a separate step, so that new rows can be
transformed using only the saved parameters.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyward.conventions import MONEY, UNKNOWN, UNKNOWN_METHODS
from tallyward.functions.audit_rules import AMOUNTS, MEASURES
from tallyward.functions.sql_text import to_aliased_columns, derive, names
from tallyward.operators.joins import Lookup
from tallyward.operators.ordering import assign_codes, factorize
from tallyward.operators.quartiles import iqr_bounds, is_outside
from tallyward.operators.reconciliation import (
    AUDIT_COLUMNS,
    with_payment_totals,
    with_target,
)
from tallyward.operators.relational import drop_duplicate_rows, fill_missing, project
from tallyward.operators.splits import DEFAULT_SEED, DEFAULT_TEST_SIZE, stratified_split
from tallyward.session import materialize, run_concurrently

CATEGORIES = ("pay_method", "account")
CALENDAR = ("day_of_month", "weekday", "is_weekend")
CODES = tuple(f"{name}_code" for name in CATEGORIES)
SCALED = tuple(f"{name}_scaled" for name in MEASURES)
FEATURES = (*SCALED, "channel_count", *CALENDAR, "is_outlier", *CODES)
PREPARED_COLUMNS = (*AUDIT_COLUMNS, "target", *CALENDAR, "is_outlier", *CODES, *SCALED)

# Aggregate expression over finalized rows: the number of rows removed by deduplication.
DUPLICATES_REMOVED = "nvl(sum(copies - 1), 0)"

_SATURDAY = 5


class Scaling(NamedTuple):
    """Mean and scale used to standardize a column; both are None if fitted on no rows."""

    row_count: int
    mean: float | None
    scale: float | None


class OutlierBounds(NamedTuple):
    """The bounds beyond which a value is an outlier; None if fitted on no rows."""

    lower_fence: Decimal | None
    upper_fence: Decimal | None


@dataclass(frozen=True)
class FittedParams:
    """Fitted preprocessing parameters: fixed-size statistics and a code table per column."""

    scaler: Mapping[str, Scaling]
    fences: OutlierBounds
    codes: Mapping[str, DataFrame]


def with_measures(audit_df: DataFrame) -> DataFrame:
    """Replace missing or unparseable amounts with zero, then derive the payment totals."""
    amount_exprs = {name: f"nvl(try_cast({name} AS {MONEY}), 0)" for name in AMOUNTS}
    return with_payment_totals(derive(audit_df, amount_exprs))


def fill_missing_text(audit_df: DataFrame) -> DataFrame:
    """Mark missing patients, payment methods and accounts as unknown."""
    defaults = dict.fromkeys(("patient", *CATEGORIES), UNKNOWN)
    return fill_missing(audit_df, defaults, sentinels={"pay_method": UNKNOWN_METHODS})


def finalize_audit(audit_df: DataFrame, scope: str = "clinic_id") -> DataFrame:
    """Fill missing values, then deduplicate within each scope, counting rows in ``copies``.

    A genuine second payment of the same amount looks identical to a duplicate and is also removed.
    """
    base_cols = [
        "row_id",
        scope,
        "txn_date",
        "patient",
        *CATEGORIES,
        *AMOUNTS,
        "audit_label",
    ]
    filled_df = project(
        fill_missing_text(with_measures(audit_df)), keep=base_cols, strict=False
    )
    deduped_df = with_payment_totals(drop_duplicate_rows(filled_df))
    return project(
        deduped_df, keep=["row_id", scope, *AUDIT_COLUMNS, "copies"], strict=False
    )


def calendar_features(df: DataFrame, column: str = "txn_date") -> DataFrame:
    """Add day of month, weekday (Monday is 0) and a weekend flag, which is 0 for null dates."""
    date_col = names(column)
    return derive(
        df,
        day_of_month=f"dayofmonth({date_col})",
        weekday=f"weekday({date_col})",
        is_weekend=f"int((weekday({date_col}) >= {_SATURDAY}) IS TRUE)",
    )


def scaling_of(column: str) -> str:
    """Build the SQL aggregate for ``Scaling``: count, mean and population stddev (1 if constant)."""
    value = f"double({names(column)})"
    is_constant = f"min({value}) = max({value})"
    mean = f"if({is_constant}, min({value}), avg({value}))"
    scale = f"if({is_constant}, 1D, stddev_pop({value}))"
    return f"struct(count({value}) AS row_count, {mean} AS mean, {scale} AS scale)"


def fit_scaler(df: DataFrame, columns: Sequence[str] = MEASURES) -> dict[str, Scaling]:
    """Compute scaling parameters for each of ``columns`` present in ``df``."""
    present_cols = [name for name in columns if name in df.columns]
    stats = df.selectExpr(*map(scaling_of, present_cols)).first()
    return {name: Scaling(*scaling) for name, scaling in zip(present_cols, stats)}


def standardize(df: DataFrame, scaler: Mapping[str, Scaling]) -> DataFrame:
    """Add ``<column>_scaled`` for each fitted column; null if it was fitted on no rows."""
    scaled_exprs = {
        f"{name}_scaled": (
            f"({names(name)} - {mean!r}D) / {scale!r}D" if count else "double(NULL)"
        )
        for name, (count, mean, scale) in scaler.items()
    }
    return derive(df, scaled_exprs)


def fit_fences(df: DataFrame, column: str = "paid_total") -> OutlierBounds:
    """Compute a column's exact IQR outlier bounds over the whole table."""
    return OutlierBounds(*iqr_bounds(df, column).select(*OutlierBounds._fields).first())


def with_outlier_flag(
    df: DataFrame, fences: OutlierBounds, column: str = "paid_total"
) -> DataFrame:
    """Add ``is_outlier``, which is null if the bounds were fitted on no rows."""
    if fences.lower_fence is None:
        return derive(df, is_outlier="int(NULL)")
    return derive(
        df, is_outlier=is_outside(column, *(f"{bound}BD" for bound in fences))
    )


def fit_codes(
    df: DataFrame, columns: Sequence[str] = CATEGORIES
) -> dict[str, DataFrame]:
    """Build a code table for each of ``columns`` present in ``df``.

    Each distinct ``value`` gets its rank in code point order as its ``code``.
    """
    present_cols = [name for name in columns if name in df.columns]
    distinct_dfs = (
        df.selectExpr(f"{names(name)} AS value").distinct() for name in present_cols
    )
    tasks = (
        partial(assign_codes, values_df, "value", "code") for values_df in distinct_dfs
    )
    return dict(zip(present_cols, run_concurrently(df.sparkSession, *tasks)))


def encode_categories(df: DataFrame, code_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``<column>_code`` for each code table. Unseen values are encoded as null."""
    for name, codes_df in code_tables.items():
        lookup_df = project(codes_df, rename={"value": name, "code": f"{name}_code"})
        df = Lookup(lookup_df, [name]).join(df, spread_by=["row_id"])
    return df


def find_unseen_categories(encoded_df: DataFrame) -> DataFrame:
    """Return the category values that have no code, with their column name and row count."""
    unseen_df = derive(
        encoded_df, {name: f"nvl2({name}_code, NULL, {name})" for name in CATEGORIES}
    )
    values_df = unseen_df.unpivot([], list(CATEGORIES), "column_name", "value").dropna()
    return values_df.groupBy("column_name", "value").agg(
        *to_aliased_columns(row_count="count(*)")
    )


def fit_params(rows: DataFrame) -> FittedParams:
    """Fit on finalized audit rows. They are scanned several times, so materialize them first."""
    tasks = (partial(fit, rows) for fit in (fit_scaler, fit_fences, fit_codes))
    return FittedParams(*run_concurrently(rows.sparkSession, *tasks))


def apply_params(rows: DataFrame, params: FittedParams) -> DataFrame:
    """Add the features to finalized audit rows. Each row is transformed independently."""
    return (
        encode_categories(rows, params.codes)
        .transform(calendar_features)
        .transform(with_outlier_flag, params.fences)
        .transform(standardize, params.scaler)
    )


def select_features(prepared: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``row_id``, the 13 model features, ``target`` and ``extra_cols``, where present."""
    return project(
        prepared, keep=["row_id", *FEATURES, "target", *extra_cols], strict=False
    )


def split_for_training(
    prepared: DataFrame, test_size: float = DEFAULT_TEST_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``split`` column stratified by target, and materialize the result for reuse."""
    split_df = stratified_split(prepared, "target", test_size, seed)
    return materialize(split_df.select(*prepared.columns, "split"))


@dataclass(frozen=True)
class PreparedAudit:
    """Audit rows with their features, and the parameters and labels fitted on them."""

    rows: DataFrame
    params: FittedParams
    labels: DataFrame
    repeats_removed: int


def prepare_features(audit_df: DataFrame, scope: str = "clinic_id") -> PreparedAudit:
    """Finalize an audit table with row ids, fit on all rows, and add the features and target."""
    finalized_df = materialize(finalize_audit(audit_df, scope))
    params, labels_df, (duplicate_count,) = run_concurrently(
        audit_df.sparkSession,
        partial(fit_params, finalized_df),
        partial(factorize, finalized_df),
        finalized_df.selectExpr(DUPLICATES_REMOVED).first,
    )
    prepared_df = apply_params(with_target(finalized_df, labels_df), params)
    output_df = project(
        prepared_df, keep=["row_id", scope, *PREPARED_COLUMNS], strict=False
    )
    return PreparedAudit(output_df, params, labels_df, duplicate_count)
