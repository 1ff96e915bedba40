"""Clean raw sheet grids into typed ledgers.

The four cleaners only read sheets that pass layout validation, so a malformed sheet never fails a
job or affects other sheets.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.conventions import (
    LAYOUTS,
    LEDGERS,
    PHARMACY_SALE,
    PLACEHOLDER_PATIENTS,
    RECEIVABLE_ACCOUNTS,
)
from tallyward.functions.cells import (
    cells_at,
    is_fractional,
    parse_date,
    row_total,
    to_amount,
    to_whole_amount,
)
from tallyward.functions.sql_text import to_aliased_columns, case, derive, strings
from tallyward.functions.text import remove_keywords, strip_honorific, strip_prefixes
from tallyward.operators import grid as grids
from tallyward.operators.relational import (
    drop_incomplete_rows,
    exclude_containing,
    exclude_values,
    keep_keyword_rows,
)

_LAYOUT_METADATA = {**grids.SHEET_METADATA, "has_cents": "cash_has_cents"}


def _layout_status(ledger: str) -> str:
    layout, checks = LAYOUTS[ledger], []
    if layout.width is not None:
        checks.append((f"nvl(width, 0) <> {layout.width}", "'wrong_width'"))
    if layout.headers:
        has_header = [
            f"array_contains(header, {strings(text)})" for text in layout.headers
        ]
        is_blank = [
            f"size(header) > {idx} AND get(header, {idx}) IS NULL"
            for idx in layout.amounts
        ]
        checks.append(
            (f"({' AND '.join(has_header + is_blank)}) IS NOT TRUE", "'missing_column'")
        )
    if ledger == "cashbook":
        checks.append(("has_cents", "'fractional_amount'"))
    return case(checks, otherwise="'ok'")


def _with_cash_check(grid: DataFrame) -> DataFrame:
    (position,) = LAYOUTS["cashbook"].amounts
    cash = F.expr(f"if(ledger = 'cashbook', get(cells, {position}), NULL)")
    return grid.withColumn("cash_has_cents", is_fractional(to_amount(cash)))


def validate_layouts(
    grid: DataFrame, key: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Return the ``width`` and validation ``status`` of each sheet in a ``ledger``-tagged grid.

    The status is the first failing check among ``wrong_width``, ``missing_column`` and
    ``fractional_amount`` (cash amounts must be whole), or ``ok`` if all pass. Each ``carry`` column
    is aggregated with ``max``.
    """
    sheet_key = list(dict.fromkeys([*key, "ledger"]))
    status = case(
        (f"ledger = '{ledger}'", _layout_status(ledger)) for ledger in LEDGERS
    )
    # Spark uses a sort aggregate for max over arrays or strings, so pre-aggregate to reduce rows.
    return (
        derive(_with_cash_check(grid), _LAYOUT_METADATA)
        .groupBy(*sheet_key, "header", *carry)
        .agg(*to_aliased_columns(width="max(width)", has_cents="max(has_cents)"))
        .groupBy(*sheet_key)
        .agg(
            *to_aliased_columns(
                {name: f"max({name})" for name in (*_LAYOUT_METADATA, *carry)}
            )
        )
        .selectExpr("* EXCEPT (header, has_cents)", f"{status} AS status")
    )


@dataclass(frozen=True)
class LedgerSheets:
    """A grid with rows tagged by ``ledger``, and the key columns that identify each sheet."""

    grid: DataFrame
    key: tuple[str, ...] = grids.SHEET_KEY

    @classmethod
    def by_name(
        cls,
        grid: DataFrame,
        ledgers: Sequence[str] = LEDGERS,
        key: Sequence[str] = grids.SHEET_KEY,
    ) -> LedgerSheets:
        """Select the sheets of the given ledgers by exact match on the ``sheet`` name."""
        filters = {
            name: f"sheet IN ({strings(*LAYOUTS[name].sheet_names)})"
            for name in ledgers
        }
        ledger = case((condition, strings(name)) for name, condition in filters.items())
        return cls(
            derive(grid.filter(" OR ".join(filters.values())), ledger=ledger),
            tuple(key),
        )

    @cached_property
    def _one_page(self) -> bool:
        return grids.fits_one_page(self.grid)

    @property
    def verdicts(self) -> DataFrame:
        """Results of ``validate_layouts``, one row per sheet."""
        return validate_layouts(self.grid, self.key)

    @property
    def rejected(self) -> DataFrame:
        """Validation results for the invalid sheets, which the cleaners skip."""
        return self.verdicts.filter("status <> 'ok'")

    def rows(self, ledger: str) -> DataFrame:
        """Return all paginated rows of the ledger's valid sheets, with raw fields as columns."""
        layout = LAYOUTS[ledger]
        grid = self.grid.filter(f"ledger = '{ledger}'")
        metadata = grids.SHEET_METADATA
        if ledger == "cashbook":
            grid = _with_cash_check(grid)
            metadata = _LAYOUT_METADATA
        df = grids.paginate(grid, self.key, metadata, self._one_page)
        fields = {
            "date_cell": layout.date,
            "amount_cell": layout.amounts[0],
            **layout.texts,
        }
        return grids.bind_columns(df.filter(f"{_layout_status(ledger)} = 'ok'"), fields)

    def data_rows(self, ledger: str) -> DataFrame:
        """Return ``rows`` without each sheet's title, header and footer rows."""
        layout = LAYOUTS[ledger]
        df = grids.skip_leading_rows(self.rows(ledger), layout.first_data_row - 1)
        return grids.trim_footer(df, self.key, layout.footer_rows)


def _with_filled_dates(sheets: LedgerSheets, ledger: str) -> DataFrame:
    with_dates = sheets.data_rows(ledger).withColumn(
        "txn_date", parse_date("date_cell")
    )
    return grids.forward_fill(with_dates, ["txn_date"], sheets.key)


def _as_ledger(df: DataFrame, sheets: LedgerSheets, *columns: str) -> DataFrame:
    return df.selectExpr(*sheets.key, "row_no", "txn_date", "patient", *columns)


def clean_counter(sheets: LedgerSheets, extra: Sequence[str] = ()) -> DataFrame:
    """Clean the counter ledger. ``extra`` lists raw columns to pass through, such as ``cells``.

    Dates are forward-filled before incomplete rows are dropped, so a date-only row still propagates
    its date to the rows below.
    """
    df = drop_incomplete_rows(
        _with_filled_dates(sheets, "counter"), ["patient", "amount_cell"]
    )
    return _as_ledger(
        df.withColumn("amount", to_amount("amount_cell")), sheets, "amount", *extra
    )


def clean_transfer(sheets: LedgerSheets, extra: Sequence[str] = ()) -> DataFrame:
    """Clean the transfer ledger, summing department amounts. Blank rows are kept with amount 0."""
    amount = to_whole_amount(row_total(cells_at(LAYOUTS["transfer"].amounts)))
    df = _with_filled_dates(sheets, "transfer").withColumn("amount", amount)
    return _as_ledger(df, sheets, "amount", *extra)


def fill_closing_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Parse billing export rows and forward-fill blank fields, including amounts.

    ``amount_row_no`` is the source row of the amount.
    """
    source_row = F.expr("nvl2(amount_cell, row_no, NULL)")
    parsed = df.withColumns(
        {"txn_date": parse_date("date_cell"), "amount_row_no": source_row}
    )
    columns = ["txn_date", *LAYOUTS["closing"].texts, "amount_cell", "amount_row_no"]
    return grids.forward_fill(parsed, columns, key).withColumns(
        {"patient": strip_honorific("patient"), "amount": to_amount("amount_cell")}
    )


def closing_row_status() -> str:
    """Return SQL for a filled billing row's exclusion reason, or ``kept`` for a patient bill."""
    return f"""CASE
        WHEN account IN ({strings(*RECEIVABLE_ACCOUNTS)}) THEN 'receivable'
        WHEN patient IN ({strings(*PLACEHOLDER_PATIENTS)}) THEN 'placeholder'
        WHEN contains(pay_method, {strings(PHARMACY_SALE)}) THEN 'pharmacy'
        ELSE 'kept'
    END"""


def clean_closing(sheets: LedgerSheets, extra: Sequence[str] = ()) -> DataFrame:
    """Clean the closing ledger. Forward fill runs first, so excluded rows still supply values."""
    bills = (
        fill_closing_rows(sheets.data_rows("closing"), sheets.key)
        .transform(exclude_values, "account", RECEIVABLE_ACCOUNTS)
        .transform(exclude_values, "patient", PLACEHOLDER_PATIENTS)
        .transform(exclude_containing, "pay_method", PHARMACY_SALE)
    )
    return _as_ledger(bills, sheets, "pay_method", "account", "amount", *extra)


def clean_cashbook(sheets: LedgerSheets, extra: Sequence[str] = ()) -> DataFrame:
    """Extract patient receipts from the cash book. No values are forward-filled."""
    receipts = (
        sheets.data_rows("cashbook")
        .transform(keep_keyword_rows, "description")
        .withColumn("remainder", remove_keywords("description"))
        .transform(exclude_values, "remainder", [""])
        .withColumns(
            {
                "txn_date": parse_date("date_cell"),
                "patient": strip_prefixes("remainder"),
                "amount": to_amount("amount_cell"),
            }
        )
    )
    return _as_ledger(receipts, sheets, "amount", *extra)


CLEANERS = {
    "closing": clean_closing,
    "cashbook": clean_cashbook,
    "transfer": clean_transfer,
    "counter": clean_counter,
}


def clean_ledgers(sheets: LedgerSheets, entry_id: str) -> dict[str, DataFrame]:
    """Clean all four ledgers for reconciliation. ``entry_id`` is SQL that orders ledger rows."""
    return {
        name: derive(clean(sheets), entry_id=entry_id)
        for name, clean in CLEANERS.items()
    }
