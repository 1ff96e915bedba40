"""Test the reconciliation rules. Each case uses a separate clinic and synthetic patients."""

import itertools
from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tallyward.conventions import LEDGERS
from tallyward.operators.reconciliation import union_ledgers
from tallyward.plans import audit
from tallyward.plans.inputs import read_entries
from tallyward.session import create_small_df
from tests.awkward import DAY, make_entry
from tests.support import as_arrow, current_run_dir, read_json, write_tables

LATER_DAY = DAY + timedelta(days=90)


def make_ledger_entry(ledger, amount, patient="Dewi", day=DAY, method="UMUM"):
    return ledger, {
        "patient": patient,
        "amount": amount,
        "day": day,
        "pay_method": method,
    }


def make_bill(amount="100", **kwargs):
    return make_ledger_entry("closing", amount, **kwargs)


def make_cash_payment(amount="100", **kwargs):
    return make_ledger_entry("cashbook", amount, **kwargs)


def transfer(amount="100"):
    return make_ledger_entry("transfer", amount)


RECONCILIATION_CASES = {
    "exact payment": ([make_bill(), make_cash_payment(patient=" dewi\n")], ["cleared"]),
    "one cent short": ([make_bill(), make_cash_payment("99.99")], ["underpaid"]),
    "one over": ([make_bill(), make_cash_payment("101")], ["overpaid"]),
    "two channels": (
        [make_bill(), make_cash_payment("60"), transfer("40")],
        ["split_matched"],
    ),
    "two channels, short": (
        [make_bill(), make_cash_payment("50"), transfer("40")],
        ["split_underpaid"],
    ),
    "paid twice": ([make_bill(), make_cash_payment(), transfer()], ["double_input"]),
    "never paid": ([make_bill()], ["missing_payment"]),
    "paid months later": (
        [make_bill(), make_cash_payment(day=LATER_DAY)],
        ["paid_other_date", "closed_other_date"],
    ),
    "unbilled cash": ([make_cash_payment()], ["unrecorded_cash"]),
    "transfer goes first": ([make_cash_payment(), transfer()], ["unrecorded_transfer"]),
    "then the counter": (
        [make_cash_payment(), make_ledger_entry("counter", "5")],
        ["unrecorded_counter"],
    ),
    "a zero bill is no bill": ([make_bill("0")], ["unrecorded_no_amount"]),
    "claims a transfer": (
        [make_bill(method="tf bank"), make_cash_payment()],
        ["claimed_transfer_mismatch"],
    ),
    "claim inside a word": (
        [make_bill(method="SETORAN TUNAI"), make_cash_payment()],
        ["claimed_counter_mismatch"],
    ),
    "claims cash": ([make_bill(method="Cash"), transfer()], ["claimed_cash_mismatch"]),
    "method is inferred": ([make_bill(method=None), transfer()], ["cleared"]),
    "first similar name wins": (
        [make_bill(patient="SITI AMINAH"), make_bill("200", patient="SITI RAHAYU")]
        + [make_cash_payment("200", patient="SITI RAHAYU")],
        ["overpaid", "missing_payment"],
    ),
    "part payments are not summed": (
        [make_bill(), make_cash_payment("60"), make_cash_payment("40")],
        ["underpaid"] * 2,
    ),
    "missing dates meet": (
        [make_bill(day=None), make_cash_payment(day=None)],
        ["cleared"],
    ),
    "undated names are not aligned": (
        [make_bill(day=None), make_cash_payment(day=None, patient="Dewi.")],
        ["missing_payment", "unrecorded_cash"],
    ),
    "a missing date differs from itself": (
        [make_bill("0", day=None)],
        ["closed_other_date"],
    ),
    "a missing name is NAN": (
        [make_bill(patient="Nani"), make_cash_payment(patient=None)],
        ["cleared"],
    ),
    "a refund is no channel": (
        [make_bill(), make_cash_payment(), transfer("-20")],
        ["underpaid"],
    ),
}


@pytest.fixture(scope="module")
def reconciled(spark, tmp_path_factory):
    tables = {f"{ledger}_ledger": [] for ledger in LEDGERS}
    entry_ids = itertools.count()
    for clinic_id, (entries, _) in enumerate(RECONCILIATION_CASES.values()):
        for ledger, fields in entries:
            tables[f"{ledger}_ledger"].append(
                make_entry(next(entry_ids), clinic_id=clinic_id, **fields)
            )
    folder = tmp_path_factory.mktemp("cases")
    reconciled_df = audit.reconcile_ledgers(
        spark, write_tables(folder, **tables), str(folder / "out")
    )
    return sorted(reconciled_df.collect()), current_run_dir(folder / "out")


@pytest.mark.parametrize("case", RECONCILIATION_CASES)
def test_assigns_expected_audit_labels(reconciled, case):
    rows, _ = reconciled
    clinic_id = list(RECONCILIATION_CASES).index(case)
    assert [
        row.audit_label for row in rows if row.clinic_id == clinic_id
    ] == RECONCILIATION_CASES[case][1]


def test_labels_are_encoded_by_first_appearance_and_exported(reconciled):
    rows, run_dir = reconciled
    labels = list(dict.fromkeys(row.audit_label for row in rows))
    assert len(labels) == 16
    assert all(labels[row.target] == row.audit_label for row in rows)
    assert read_json(run_dir / "label_mapping.json") == {
        str(i): label for i, label in enumerate(labels)
    }
    assert read_json(run_dir / "summary.json")["label_rows"] == Counter(
        row.audit_label for row in rows
    )


def test_union_ledgers_casts_strings_and_defaults_missing_account(spark):
    schema = (
        "entry_id int, clinic_id int, txn_date string, patient string, amount string"
    )
    row = (1, 1, "14-05-2025", "a", "gratis", None)
    closing_df = create_small_df(spark, [row], f"{schema}, pay_method string")
    typed_row = union_ledgers({"closing": closing_df}).first()
    assert (typed_row.txn_date, typed_row.amount) == (DAY, None)
    assert (typed_row.pay_method, typed_row.account) == ("NAN", "UNKNOWN")


def test_read_entries_defaults_missing_account_column(spark, tmp_path):
    folder = write_tables(
        tmp_path, cashbook_ledger=[], transfer_ledger=[], counter_ledger=[]
    )
    bills = as_arrow("closing_ledger", [make_entry(1, "Dewi", "100")]).drop_columns(
        "account"
    )
    pq.write_table(bills, tmp_path / "closing_ledger.parquet")
    assert [row.account for row in read_entries(spark, folder).collect()] == ["UNKNOWN"]
