"""Projections and filters with the null handling that ledger cleaning needs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallyward.conventions import RECEIPT_KEYWORDS
from tallyward.functions.sql_text import to_aliased_columns, derive, names, strings
from tallyward.functions.text import has_keyword


def project(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
    strict: bool = True,
) -> DataFrame:
    """Select, drop and rename columns. Missing columns raise if ``strict``, or are ignored."""
    rename = rename or {}
    existing_cols = df.columns
    keep = existing_cols if keep is None else keep
    missing_cols = [
        name for name in (*keep, *drop, *rename) if name not in existing_cols
    ]
    if strict and missing_cols:
        raise KeyError(f"Columns {missing_cols} are not among {existing_cols}")
    selected_cols = [
        name for name in keep if name in existing_cols and name not in drop
    ]
    return df.selectExpr(
        *(f"{names(name)} AS {names(rename.get(name, name))}" for name in selected_cols)
    )


def ensure_column(df: DataFrame, name: str, default: str) -> DataFrame:
    """Add a constant string column if it does not already exist."""
    return df if name in df.columns else derive(df, {name: strings(default)})


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows in which any of the columns is null."""
    return df.dropna(how="any", subset=list(columns))


def drop_blank_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows in which all of the columns are null."""
    return df.dropna(how="all", subset=list(columns))


def exclude_values(df: DataFrame, column: str, texts: Sequence[str]) -> DataFrame:
    """Drop rows where ``column`` equals any of ``texts``. Unlike ``NOT IN``, this keeps nulls."""
    return df.filter(f"({names(column)} IN ({strings(*texts)})) IS NOT TRUE")


def exclude_containing(df: DataFrame, column: str, text: str) -> DataFrame:
    """Drop rows where ``column`` contains ``text`` (case-sensitive). Nulls are kept."""
    return df.filter(f"contains({names(column)}, {strings(text)}) IS NOT TRUE")


def keep_keyword_rows(
    df: DataFrame, column: str, keywords: Sequence[str] = RECEIPT_KEYWORDS
) -> DataFrame:
    """Keep rows where ``column`` contains any of the keywords (case-insensitive)."""
    return df.filter(has_keyword(column, keywords))


def fill_missing(
    df: DataFrame,
    defaults: Mapping[str, str | int],
    sentinels: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Replace nulls and ``sentinels`` with each column's default. Missing columns are skipped."""
    fill_values = {
        name: default for name, default in defaults.items() if name in df.columns
    }
    nullify_exprs = {
        name: f"if({names(name)} IN ({strings(*values)}), NULL, {names(name)})"
        for name, values in (sentinels or {}).items()
        if name in fill_values
    }
    return derive(df, nullify_exprs).fillna(fill_values) if fill_values else df


def drop_duplicate_rows(df: DataFrame, id_column: str = "row_id") -> DataFrame:
    """Deduplicate on all non-id columns, keeping the lowest id and the row count as ``copies``."""
    dedup_cols = [name for name in df.columns if name != id_column]
    aggs = to_aliased_columns({id_column: f"min({id_column})"}, copies="count(*)")
    return df.groupBy(*dedup_cols).agg(*aggs).select(*df.columns, "copies")
