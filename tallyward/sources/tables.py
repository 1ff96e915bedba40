"""Input table schemas and readers. Each table is a file or directory named ``<table>.parquet``."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tallyward.conventions import MONEY

_ENTRY_SCHEMA = (
    f"entry_id bigint, clinic_id bigint, txn_date date, patient string, amount {MONEY}"
)
_PAYMENT_LEDGER_SCHEMA = f"{_ENTRY_SCHEMA}, posted_at timestamp"

SCHEMAS = {
    "submissions": (
        "submission_id bigint, clinic_id bigint, folder string, cashier_file string, "
        "closing_file string, closing_sheet string, cashbook_file string, cashbook_sheet string"
    ),
    "workbooks": (
        "file_id bigint, clinic_id bigint, folder string, file_name string, "
        "uploaded_at timestamp, file_bytes binary"
    ),
    "sheet_rows": (
        "clinic_id bigint, source_file string, sheet string, row_no bigint, cells array<string>"
    ),
    "closing_ledger": f"{_ENTRY_SCHEMA}, pay_method string, account string, posted_at timestamp",
    "cashbook_ledger": _PAYMENT_LEDGER_SCHEMA,
    "transfer_ledger": _PAYMENT_LEDGER_SCHEMA,
    "counter_ledger": _PAYMENT_LEDGER_SCHEMA,
    "audit_history": (
        "row_id bigint, clinic_id bigint, txn_date date, patient string, pay_method string, "
        f"account string, closing_amt {MONEY}, cashbook_amt {MONEY}, transfer_amt {MONEY}, "
        f"counter_amt {MONEY}, audit_label string"
    ),
}


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters in a path."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", str(path))


def read_table(
    spark: SparkSession, data_dir: str, name: str, as_stored: bool = False
) -> DataFrame:
    """Read an input table with its declared schema, or infer the schema if ``as_stored`` is set."""
    reader = spark.read if as_stored else spark.read.schema(SCHEMAS[name])
    return reader.parquet(f"{escape_glob(data_dir)}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read an input table as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The file source treats a plain path as a directory, so use a glob to also match a single file.
    return reader.parquet(f"{escape_glob(data_dir)}/{{{name}.parquet}}")
