"""Jobs that profile, validate and clean the decoded sheets in ``sheet_rows``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators import cleaning, grid, profiling, sheet_checks
from tallyward.plans.inputs import read_grid, read_sheets
from tallyward.session import run_concurrently
from tallyward.sources.outputs import job_run


def profile_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of every sheet: its header, non-empty cells and value types."""
    return profiling.profile_sheets(read_grid(spark, data_dir))


def preview_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet's first and last five rows below the header, to show titles and footers."""
    return profiling.preview_sheets(read_grid(spark, data_dir))


def sheet_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive column names from each sheet's first row, filling blanks and numbering duplicates."""
    return grid.promote_header(read_grid(spark, data_dir))


def parse_sheet_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell that parses as a date or monetary amount, with its typed value."""
    return profiling.parse_typed_cells(read_grid(spark, data_dir))


def validate_sheet_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each ledger sheet against its layout, and report any error that blocks cleaning."""
    return read_sheets(spark, data_dir).verdicts


def _run_cleaning_job(
    ledger: str, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    with job_run(spark, f"clean_{ledger}", output_dir) as output:
        sheets = read_sheets(spark, data_dir, ledger)
        cleaned_df, _ = run_concurrently(
            spark,
            partial(output.store, ledger, cleaning.CLEANERS[ledger](sheets)),
            partial(output.report, "rejected_sheets", sheets.rejected),
        )
        output.note_totals(cleaned_df, cleaned_rows="count(*)")
        return cleaned_df


def clean_counter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the cashiers' counter sheets, save the ledger and report rejected sheets."""
    return _run_cleaning_job("counter", spark, data_dir, output_dir)


def clean_transfer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the bank transfer sheets, save the ledger and report rejected sheets."""
    return _run_cleaning_job("transfer", spark, data_dir, output_dir)


def clean_closing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the billing exports, save the ledger of bills and report rejected sheets."""
    return _run_cleaning_job("closing", spark, data_dir, output_dir)


def clean_cashbook(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the cashbooks, save the ledger of receipts and report rejected sheets."""
    return _run_cleaning_job("cashbook", spark, data_dir, output_dir)


def cashbook_payer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the payer name, if any, from each distinct cashbook description."""
    return sheet_checks.cashbook_payer_names(read_sheets(spark, data_dir, "cashbook"))


def closing_row_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the billing export rows retained by cleaning and those dropped by each rule."""
    return sheet_checks.closing_row_fates(read_sheets(spark, data_dir, "closing"))


def closing_inherited_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bills whose blank amount was forward-filled from an earlier row."""
    return sheet_checks.closing_inherited_amounts(
        read_sheets(spark, data_dir, "closing")
    )


def unreadable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unparseable date and amount cells that cleaning would silently discard."""
    return sheet_checks.unreadable_cells(read_sheets(spark, data_dir))


def transfer_department_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the bank transfers by clinic, month and department."""
    return sheet_checks.transfer_department_totals(
        read_sheets(spark, data_dir, "transfer")
    )


def counter_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counter rows whose recorded total differs from the sum of their fee items."""
    return sheet_checks.counter_total_mismatches(
        read_sheets(spark, data_dir, "counter")
    )
