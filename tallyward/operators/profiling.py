"""Data profiling for tables and raw sheets before cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyward.functions.cells import format_date, parse_date, to_amount
from tallyward.functions.sql_text import to_aliased_columns, names, over, strings
from tallyward.operators.grid import SHEET_KEY
from tallyward.operators.ordering import first_rows, last_rows
from tallyward.operators.relational import drop_blank_rows


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct value with its ``row_count``, most frequent first."""
    counts = df.groupBy(column).agg(*to_aliased_columns(row_count="count(*)"))
    return counts.orderBy(["row_count", column], ascending=[False, True])


def profile_table(df: DataFrame) -> DataFrame:
    """Return each column's type, non-null (``filled``) and ``nulls`` counts in a single scan."""
    column_stats = ", ".join(
        f"""struct(
            {position} AS position,
            {strings(name)} AS column_name,
            {strings(data_type)} AS data_type,
            count(*) AS row_count,
            count({names(name)}) AS filled)"""
        for position, (name, data_type) in enumerate(df.dtypes)
    )
    profile = df.selectExpr(f"array({column_stats}) AS columns").selectExpr(
        "inline(columns)"
    )
    return profile.selectExpr("*", "row_count - filled AS nulls")


def null_counts(df: DataFrame) -> DataFrame:
    """Return each column's ``nulls`` count (SQL NULLs only) with the table's ``row_count``."""
    return profile_table(df).select("column_name", "row_count", "nulls")


def _with_parsed_values(cells: DataFrame) -> DataFrame:
    return cells.withColumns(
        {"cell_date": parse_date("cell"), "cell_amount": to_amount("cell")}
    )


def parse_typed_cells(
    grid: DataFrame, sheet_key: Sequence[str] = SHEET_KEY
) -> DataFrame:
    """Return one row per cell that parses as a date or an amount."""
    cell_key = [*sheet_key, "row_no", "position"]
    cells = grid.selectExpr("*", "posexplode(cells) AS (position, cell)").filter(
        "cell IS NOT NULL"
    )
    # Pass the parsed values through a generator so Spark does not parse them again for the filter.
    parsed = _with_parsed_values(cells).selectExpr(
        *cell_key, "inline(array(struct(cell_date, cell_amount)))"
    )
    return drop_blank_rows(parsed, ["cell_date", "cell_amount"]).select(
        *cell_key,
        "cell_date",
        format_date("cell_date").alias("date_text"),
        "cell_amount",
    )


def profile_sheets(grid: DataFrame, sheet_key: Sequence[str] = SHEET_KEY) -> DataFrame:
    """Return the header, non-null cell counts and inferred ``kind`` of each sheet column."""
    count_columns = {
        "filled": "cell",
        "date_cells": "cell_date",
        "amount_cells": "cell_amount",
    }
    data_row_aggs = {
        name: f"count({column}) FILTER (WHERE row_no > 1)"
        for name, column in {"rows_reaching": "*", **count_columns}.items()
    }
    cells = _with_parsed_values(
        grid.selectExpr("*", "posexplode_outer(cells) AS (position, cell)")
    )
    column_stats = cells.groupBy(*sheet_key, "position").agg(
        *to_aliased_columns(data_row_aggs)
    )
    headers = grid.filter("row_no = 1").selectExpr(*sheet_key, "cells AS headers")
    kind_expr = """CASE filled
        WHEN 0 THEN 'empty' WHEN date_cells THEN 'date' WHEN amount_cells THEN 'amount' ELSE 'text'
    END"""
    return (
        column_stats.join(headers, list(sheet_key), "left")
        .selectExpr(
            *sheet_key,
            "position",
            f"max(position) {over(sheet_key)} + 1 AS width",
            "get(headers, position) AS header",
            # Every row appears once at position 0, or with a null position if it has no cells.
            f"sum(if(nvl(position, 0) = 0, rows_reaching, 0)) {over(sheet_key)} AS row_count",
            *count_columns,
            f"{kind_expr} AS kind",
        )
        .filter("position IS NOT NULL")
    )


def preview_sheets(
    grid: DataFrame, sheet_key: Sequence[str] = SHEET_KEY, count: int = 5
) -> DataFrame:
    """Return the first (``head``) and last (``tail``) rows below each sheet's header."""
    data_rows = grid.filter("row_no > 1")
    head, tail = (
        select_rows(data_rows, "row_no", count, sheet_key).selectExpr(
            *sheet_key, f"'{side}' AS side", "row_no", "cells"
        )
        for side, select_rows in (("head", first_rows), ("tail", last_rows))
    )
    return head.union(tail)
