"""Operators on sheet grids: tables with a sheet key, a 1-based ``row_no`` and a ``cells`` array.

Row order comes from ``row_no``, so nothing here depends on physical ordering. Order-dependent steps
work on *pages* of ``PAGE_ROWS`` row numbers and propagate a one-row summary between pages. This
limits each window partition to one page, regardless of sheet length.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallyward.functions.sql_text import (
    FULL_PARTITION_FRAME,
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_FRAME,
    to_aliased_columns,
    derive,
    over,
    strings,
)
from tallyward.operators.joins import Lookup

SHEET_KEY = ("clinic_id", "source_file", "sheet")
PAGE_ROWS = 20_000

# Expressions that give a sheet's width and header when aggregated with max().
SHEET_METADATA = {"width": "array_size(cells)", "header": "if(row_no = 1, cells, NULL)"}


def _page_key(key: Sequence[str]) -> list[str]:
    # page_count is constant per sheet. Including it lets filters on it be pushed below the shuffle.
    return [*key, "page", "page_count"]


def _page_window(key: Sequence[str], frame: str = "") -> str:
    return over(_page_key(key), "row_no", frame)


def _rows_after_first_page(grid_df: DataFrame) -> DataFrame:
    return grid_df.filter(f"row_no < 0 OR row_no >= {PAGE_ROWS}")


def fits_one_page(grid_df: DataFrame) -> bool:
    """Return whether every sheet fits on its first page. Parquet statistics can answer this."""
    return _rows_after_first_page(grid_df).isEmpty()


def paginate(
    grid_df: DataFrame,
    key: Sequence[str] = SHEET_KEY,
    facts: Mapping[str, str] = SHEET_METADATA,
    one_page: bool = False,
) -> DataFrame:
    """Add a ``page`` number and sheet-level metadata to each row.

    The metadata is the sheet's ``page_count``, the row count of subsequent pages (``later_rows``),
    and the sheet-wide maximum of each expression in ``facts``. Only multi-page sheets need page
    summaries; a single-page sheet is shuffled once, regardless of the other sheets. If
    ``fits_one_page`` is true, pass ``one_page=True`` to skip the scan for multi-page sheets.
    """
    paged_df = grid_df.selectExpr("*", f"floor(row_no / {PAGE_ROWS}) AS page")
    page_exprs = {
        name: f"max({expr}) {_page_window(key, FULL_PARTITION_FRAME)}"
        for name, expr in facts.items()
    }
    single_page_defaults = {"page_count": "1", "later_rows": "0"}
    if one_page:
        return derive(derive(paged_df, single_page_defaults), page_exprs)

    multi_page_sheets = Lookup(
        _rows_after_first_page(grid_df).select(*key).distinct(), key
    )
    sheet_window = over(key, "page DESC", FULL_PARTITION_FRAME)
    summary_exprs = [
        *(f"max({name}) {sheet_window} AS {name}" for name in facts),
        f"count(*) {sheet_window} AS page_count",
        f"nvl(sum(rows) {over(key, 'page DESC', PRECEDING_ROWS_FRAME)}, 0) AS later_rows",
    ]
    page_summary_df = (
        multi_page_sheets.join(paged_df, ["row_no"], "left_semi")
        .groupBy(*key, "page")
        .agg(
            *to_aliased_columns(
                {name: f"max({expr})" for name, expr in facts.items()}, rows="count(*)"
            )
        )
        .selectExpr(*key, "page", f"struct({', '.join(summary_exprs)}) AS _sheet")
    )
    enriched_df = Lookup(page_summary_df, [*key, "page"]).join(paged_df, ["row_no"])
    for fallbacks in (single_page_defaults, page_exprs):
        enriched_df = derive(
            enriched_df,
            {name: f"nvl(_sheet.{name}, {fallbacks[name]})" for name in fallbacks},
        )
    return enriched_df.drop("_sheet")


def skip_leading_rows(grid_df: DataFrame, num_rows: int) -> DataFrame:
    """Drop each sheet's title and header rows."""
    return grid_df.filter(f"row_no > {num_rows}")


def in_footer(key: Sequence[str], num_rows: int) -> str:
    """Build a SQL predicate for a paginated sheet's last ``num_rows`` rows, allowing for gaps."""
    page_row_count = f"count(*) {_page_window(key, FULL_PARTITION_FRAME)}"
    return (
        f"later_rows + {page_row_count} - row_number() {_page_window(key)} < {num_rows}"
    )


def trim_footer(rows: DataFrame, key: Sequence[str], num_rows: int) -> DataFrame:
    """Drop the last ``num_rows`` rows of each paginated sheet, regardless of their content."""
    if num_rows == 0:
        return rows
    return (
        derive(rows, _footer=in_footer(key, num_rows))
        .filter("NOT _footer")
        .drop("_footer")
    )


def position_of(field: int | str) -> str:
    """Build SQL for a field's 0-based position, given as an index or as header text.

    Header text requires paginated rows and resolves to the leftmost match.
    """
    if isinstance(field, int):
        return str(field)
    return f"int(array_position(header, {strings(field)}) - 1)"


def bind_columns(
    rows: DataFrame, fields: Mapping[str, int | str], width: int | None = None
) -> DataFrame:
    """Add a named column for each field, which is located by position or by header text.

    Headers are resolved to positions per sheet, so their order may vary and they need not be valid
    column names. If ``width`` is set, a sheet of any other width fails the job.
    """
    cells_expr = "cells"
    if width is not None:
        error_message = f"'Expected a sheet of {width} columns but found ' || width"
        cells_expr = f"if(width = {width}, cells, raise_error({error_message}))"
    return derive(
        rows,
        {
            name: f"get({cells_expr}, {position_of(field)})"
            for name, field in fields.items()
        },
    )


def promote_header(
    grid_df: DataFrame, key: Sequence[str] = SHEET_KEY, row_no: int = 1
) -> DataFrame:
    """Return a ``column_name`` for each ``position`` in a sheet, using ``row_no`` as the header.

    Blank headers become ``Unnamed: <position>``; duplicates are suffixed ``.1``, ``.2`` and so on.
    """
    duplicate_index = "position - size(array_remove(slice(cells, 1, position), text))"
    name_expr = f"nvl2(text, concat_ws('.', text, nullif({duplicate_index}, 0)), 'Unnamed: ' || position)"
    return (
        grid_df.filter(f"row_no = {row_no}")
        .selectExpr(*key, "cells", "posexplode(cells) AS (position, text)")
        .selectExpr(*key, "position", f"{name_expr} AS column_name")
    )


def forward_fill(
    rows: DataFrame, columns: Sequence[str], key: Sequence[str]
) -> DataFrame:
    """Fill nulls in each column with the last preceding non-null value in the same sheet.

    Expects paginated rows. Only multi-page sheets are scanned a second time, to compute the values
    carried across page boundaries.
    """
    last_value_exprs = {
        name: f"max_by({name}, nvl2({name}, row_no, NULL))" for name in columns
    }
    prior_pages_window = over(key, "page", PRECEDING_ROWS_FRAME)
    carryover_fields = ", ".join(
        f"last({name}, true) {prior_pages_window} AS {name}" for name in columns
    )
    carryover_df = (
        rows.filter("page_count > 1")
        .groupBy(*_page_key(key))
        .agg(*to_aliased_columns(last_value_exprs))
        .selectExpr(*_page_key(key), f"struct({carryover_fields}) AS _carried")
    )
    fill_window = _page_window(key, CUMULATIVE_FRAME)
    fill_exprs = {
        name: f"nvl(last({name}, true) {fill_window}, _carried.{name})"
        for name in columns
    }
    return derive(rows.join(carryover_df, _page_key(key), "left"), fill_exprs).drop(
        "_carried"
    )
