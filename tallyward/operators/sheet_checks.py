"""Data quality reports on what cleaning drops, fills or cannot parse, so clinics can fix sheets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.conventions import (
    COUNTER_FEE_POSITIONS,
    DEPARTMENTS,
    LAYOUTS,
    MONEY,
    MONEY_TOTAL,
)
from tallyward.functions.cells import cells_at, parse_date, row_total, to_amount
from tallyward.functions.sql_text import to_aliased_columns, derive, strings
from tallyward.functions.text import payer_name
from tallyward.operators import grid
from tallyward.operators.cleaning import (
    LedgerSheets,
    clean_counter,
    clean_transfer,
    closing_row_status,
    fill_closing_rows,
)


def cashbook_payer_names(sheets: LedgerSheets) -> DataFrame:
    """Extract the ``patient`` name, if any, from each distinct cash-book ``description``."""
    descriptions = (
        sheets.data_rows("cashbook").select("description").dropna().distinct()
    )
    return descriptions.withColumn("patient", payer_name("description"))


def closing_row_fates(sheets: LedgerSheets) -> DataFrame:
    """Summarize the row count and amount that each cleaning rule drops or keeps per billing sheet."""
    layout = LAYOUTS["closing"]
    # Null out header values so that they are not forward-filled into blank rows.
    fields = ["date_cell", "amount_cell", *layout.texts]
    nullify_header_exprs = {name: f"if(row_no > 1, {name}, NULL)" for name in fields}
    rows = derive(sheets.rows("closing"), nullify_header_exprs)
    status_expr = f"""CASE
        WHEN row_no <= 1 THEN 'header'
        WHEN {grid.in_footer(sheets.key, layout.footer_rows)} THEN 'footer'
        ELSE {closing_row_status()}
    END"""
    total_expr = "nvl(sum(amount) FILTER (WHERE fate NOT IN ('header', 'footer')), 0)"
    return (
        derive(fill_closing_rows(rows, sheets.key), fate=status_expr)
        .groupBy(*sheets.key, "fate")
        .agg(
            *to_aliased_columns(
                row_count="count(*)",
                total_amount=f"CAST({total_expr} AS {MONEY_TOTAL})",
            )
        )
    )


def closing_inherited_amounts(sheets: LedgerSheets) -> DataFrame:
    """Find bills with a forward-filled amount and flag whether the source row is dropped."""
    is_dropped = f"{closing_row_status()} <> 'kept'"
    rows = derive(
        fill_closing_rows(sheets.data_rows("closing"), sheets.key),
        dropped=is_dropped,
        from_dropped_row=f"if(amount_row_no = row_no, {is_dropped}, NULL)",
    )
    return (
        grid.forward_fill(rows, ["from_dropped_row"], sheets.key)
        .filter("amount_row_no < row_no AND NOT dropped")
        .withColumnRenamed("amount_row_no", "from_row_no")
        .select(
            *sheets.key,
            "row_no",
            "patient",
            "amount",
            "from_row_no",
            "from_dropped_row",
        )
    )


def unreadable_cells(sheets: LedgerSheets) -> DataFrame:
    """Find non-null date and amount cells in ledger rows that don't parse as the ``expected`` type."""

    def extract_typed_cells(ledger: str) -> DataFrame:
        layout = LAYOUTS[ledger]
        rows = sheets.data_rows(ledger)
        if ledger == "cashbook":
            rows = rows.filter(payer_name("description").isNotNull())
        expected_types = {grid.position_of(layout.date): "date"} | dict.fromkeys(
            layout.amounts, "amount"
        )
        cell_structs = ", ".join(
            f"struct({position} AS position, '{cell_type}' AS expected, get(cells, {position}) AS cell_text)"
            for position, cell_type in expected_types.items()
        )
        return rows.selectExpr(*sheets.key, "row_no", f"inline(array({cell_structs}))")

    cells = reduce(DataFrame.union, map(extract_typed_cells, LAYOUTS)).filter(
        "cell_text IS NOT NULL"
    )
    is_invalid_date = parse_date("cell_text").isNull()
    is_invalid_amount = to_amount("cell_text").isNull()
    return cells.filter(
        F.when(F.expr("expected = 'date'"), is_invalid_date).otherwise(
            is_invalid_amount
        )
    )


def transfer_department_totals(
    sheets: LedgerSheets, scope: str = "clinic_id"
) -> DataFrame:
    """Sum bank transfers per scope, month and department, including cents."""
    department_map_args = ", ".join(
        f"{strings(department)}, get(cells, {position})"
        for department, position in zip(
            DEPARTMENTS, LAYOUTS["transfer"].amounts, strict=True
        )
    )
    return (
        clean_transfer(sheets, extra=["cells"])
        .selectExpr(
            scope,
            "trunc(txn_date, 'month') AS month_start",
            f"explode(map({department_map_args})) AS (department, cell)",
        )
        .filter("cell IS NOT NULL")
        .withColumn("amount", to_amount("cell"))
        .groupBy(scope, "month_start", "department")
        .agg(
            *to_aliased_columns(
                payments="count(amount)",
                total_amount=f"CAST(sum(amount) AS {MONEY_TOTAL})",
            )
        )
        .filter("payments > 0")
    )


def counter_total_mismatches(sheets: LedgerSheets) -> DataFrame:
    """Find counter rows whose recorded total differs from the sum of their fee items."""
    return (
        clean_counter(sheets, extra=["cells"])
        .withColumn("items_total", row_total(cells_at(COUNTER_FEE_POSITIONS)))
        .selectExpr(
            "* EXCEPT (cells)", f"CAST(nvl(amount, 0) - items_total AS {MONEY}) AS gap"
        )
        .filter("gap <> 0")
    )
