"""Streaming jobs that align, reconcile and aggregate ledger entries as they are posted."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.conventions import CHANNELS, MONEY, MONEY_BALANCE, MONEY_TOTAL
from tallyward.functions.audit_rules import AMOUNTS
from tallyward.functions.sql_text import to_aliased_columns, derive
from tallyward.operators.joins import Lookup
from tallyward.operators.reconciliation import (
    AUDIT_COLUMNS,
    ENTRY_ID_COLUMNS,
    align_entries,
    label_entries,
    union_ledgers,
)
from tallyward.plans.inputs import CLINIC_DAY
from tallyward.plans.names import select_aligned_payments
from tallyward.session import materialize, run_concurrently
from tallyward.sources.outputs import JobOutput, job_run
from tallyward.sources.stored_table import StoredTable
from tallyward.sources.tables import read_table
from tallyward.streaming.runner import run_available_now, stream_ledgers

# Number of buckets for stored entries. Must not change for an existing output folder.
ENTRY_BUCKETS = 16

_PATIENT_KEY = ("clinic_id", "patient")
_DAILY_KEY = (*CLINIC_DAY, "ledger")
_SECONDS_PER_DAY = 86_400

_ENTRY_FIELDS = f"entry_id bigint, clinic_id bigint, txn_date date, amount {MONEY}"
_TEXT_FIELDS = "patient string, pay_method string, account string"
_ENTRIES_SCHEMA = f"ledger string, {_ENTRY_FIELDS}, {_TEXT_FIELDS}, payment_name string"
_PAYMENTS_SCHEMA = f"channel string, {_ENTRY_FIELDS}, payment_name string, patient string, closing_id bigint"
_TOTALS_SCHEMA = (
    f"clinic_id bigint, txn_date date, ledger string, entries bigint, total_amount {MONEY_TOTAL}, "
    "late_entries bigint"
)
_AUDIT_SCHEMA = ", ".join(
    [
        *(f"{name} bigint" for name in ENTRY_ID_COLUMNS),
        f"clinic_id bigint, txn_date date, {_TEXT_FIELDS}",
        *(f"{name} {MONEY}" for name in AMOUNTS),
        f"paid_total {MONEY_BALANCE}, difference {MONEY_BALANCE}",
        "channel_count int, audit_label string",
    ]
)


def _filter_to_batch_days(batch: DataFrame, entries: DataFrame) -> DataFrame:
    """Filter entries to the batch's clinic days. The range filter enables Parquet data skipping."""
    min_date, max_date, has_null_dates = batch.selectExpr(
        "min(txn_date)", "max(txn_date)", "count_if(txn_date IS NULL) > 0"
    ).first()
    day = F.col("txn_date")
    in_range = entries.filter(
        day.between(min_date, max_date) | (day.isNull() & F.lit(has_null_dates))
    )
    day_lookup = Lookup(batch.select(*CLINIC_DAY).distinct(), CLINIC_DAY)
    return day_lookup.join(in_range, ["entry_id"], "left_semi")


def stream_align_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Align incoming payments with stored bills from the same day, and append them to a table."""
    payments = union_ledgers(stream_ledgers(spark, data_dir, files_per_batch, CHANNELS))
    with job_run(spark, "stream_align_payments", output_dir) as output:
        table = output.table("payments", schema=_PAYMENTS_SCHEMA)

        def append_batch(batch: DataFrame, batch_id: int) -> None:
            closing = _filter_to_batch_days(
                batch, read_table(spark, data_dir, "closing_ledger")
            )
            entries = union_ledgers({"closing": closing}).union(batch)
            table.write(batch_id, select_aligned_payments(entries))

        run_available_now(payments, output, append_batch)
        return table.rows()


def _stored_audit_table(output: JobOutput) -> StoredTable:
    return output.table("audit", _PATIENT_KEY, schema=_AUDIT_SCHEMA)


def apply_entries(output: JobOutput, batch: DataFrame, batch_id: int) -> None:
    """Incrementally update the stored audit table with a micro-batch of new entries.

    A new bill can change the patient name of any payment on the same day, so the batch's days are
    realigned. A label can depend on a patient's entire history, so patients who gained or lost an
    entry are relabelled. Entries are stored bucketed both by day and by patient, so each step reads
    only the buckets it needs.
    """
    by_day, by_patient = (
        output.table(
            f"entries_by_{name}", key, schema=_ENTRIES_SCHEMA, buckets=ENTRY_BUCKETS
        )
        for name, key in (("day", CLINIC_DAY), ("patient", _PATIENT_KEY))
    )
    if batch_id == 0:
        aligned = changed_patients = histories = materialize(align_entries(batch))
    else:
        if by_day.next_version < batch_id:
            raise FileNotFoundError(
                f"{by_day.path} lacks the entries of the earlier batches"
            )
        existing = materialize(by_day.rows_of(batch, before=batch_id))
        unaligned = derive(existing, patient="nvl(payment_name, patient)")
        aligned = materialize(
            align_entries(batch.unionByName(unaligned.drop("payment_name")))
        )
        assignment_cols = ["ledger", "entry_id", *_PATIENT_KEY]
        assignments = aligned.select(*assignment_cols).union(
            existing.select(*assignment_cols)
        )
        changed_assignments = (
            assignments.groupBy(*assignment_cols).count().filter("count = 1")
        )
        patient_lookup = Lookup(
            changed_assignments.select(*_PATIENT_KEY).distinct(), _PATIENT_KEY
        )
        changed_patients = patient_lookup.table
        stored_histories = by_patient.rows_of(changed_patients, before=batch_id)
        other_day_entries = stored_histories.join(
            existing, ["ledger", "entry_id"], "left_anti"
        )
        batch_day_entries = patient_lookup.join(aligned, ["entry_id"], "left_semi")
        histories = materialize(batch_day_entries.unionByName(other_day_entries))

    days, changed_patients = (
        aligned.select(*CLINIC_DAY).distinct(),
        changed_patients.select(*_PATIENT_KEY).distinct(),
    )

    def relabel() -> None:
        rows = label_entries(histories).select(
            *ENTRY_ID_COLUMNS, "clinic_id", *AUDIT_COLUMNS
        )
        _stored_audit_table(output).write(batch_id, rows, changed_patients)

    run_concurrently(
        output.spark,
        partial(by_day.write, batch_id, aligned, days),
        partial(by_patient.write, batch_id, histories, changed_patients),
        relabel,
    )


def stream_reconcile_ledgers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the labelled audit table as bills and payments arrive in any order."""
    entries = union_ledgers(stream_ledgers(spark, data_dir, files_per_batch))
    with job_run(spark, "stream_reconcile_ledgers", output_dir) as output:
        run_available_now(entries, output, partial(apply_entries, output))
        return _stored_audit_table(output).rows()


def compute_daily_totals(ledgers: dict[str, DataFrame]) -> DataFrame:
    """Compute the entry count, total amount and late entry count per clinic, day and ledger.

    An entry is late if it was posted on a UTC day after its transaction date.
    """
    all_entries = reduce(
        DataFrame.union,
        (
            ledger.selectExpr(*CLINIC_DAY, f"'{name}' AS ledger", "amount", "posted_at")
            for name, ledger in ledgers.items()
        ),
    )
    posted_day = f"floor(unix_seconds(posted_at) / {_SECONDS_PER_DAY})"
    agg_exprs = to_aliased_columns(
        entries="count(*)",
        total_amount=f"CAST(nvl(sum(amount), 0) AS {MONEY_TOTAL})",
        late_entries=f"count_if({posted_day} > unix_date(txn_date))",
    )
    return all_entries.groupBy(*_DAILY_KEY).agg(*agg_exprs)


def stream_daily_channel_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain daily totals per clinic and ledger, counting late entries by transaction date."""
    totals = compute_daily_totals(stream_ledgers(spark, data_dir, files_per_batch))
    with job_run(spark, "stream_daily_channel_totals", output_dir) as output:
        table = output.table("totals", _DAILY_KEY, schema=_TOTALS_SCHEMA)

        def upsert_batch(updates: DataFrame, batch_id: int) -> None:
            updates = materialize(updates)
            table.write(batch_id, updates, updates.select(*_DAILY_KEY))

        run_available_now(totals, output, upsert_batch)
        return table.rows()
