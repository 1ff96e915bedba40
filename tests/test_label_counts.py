"""Tests for audit label counts and their shuffle volume. All data is synthetic."""

import pytest

from tallyward.conventions import LEDGERS
from tallyward.operators import reconciliation
from tallyward.plans import audit
from tallyward.plans.inputs import read_entries
from tests import awkward
from tests.support import assert_same_rows, expected_rows, rows_of, write_tables
from tests.test_crowded_blocks import generate_names, measure_shuffle_rows


def test_weighted_labels_shuffle_entries_at_most_twice(spark, tmp_path):
    ledger = [
        awkward.make_entry(n, name, "100") for n, name in enumerate(generate_names(200))
    ]
    folder = write_tables(tmp_path, **{f"{name}_ledger": ledger for name in LEDGERS})
    actual, shuffle_rows = measure_shuffle_rows(
        spark,
        lambda: reconciliation.compute_weighted_labels(
            read_entries(spark, folder)
        ).collect(),
    )
    assert [(row.audit_label, row.weight) for row in actual] == [
        ("double_input", 1)
    ] * len(ledger)
    assert 0 < shuffle_rows <= 2 * len(LEDGERS) * len(ledger)


def test_skewed_patient_is_counted_and_keeps_paid_other_date_label(spark, tmp_path):
    null_name_entries = [awkward.make_entry(n, None, "1") for n in range(99)]
    tables = {f"{name}_ledger": list(null_name_entries) for name in LEDGERS}
    tables["closing_ledger"] += [
        awkward.make_entry(99, None, "5", None),
        awkward.make_entry(100, "Al", "5"),
    ]
    labels_df = reconciliation.compute_weighted_labels(
        read_entries(spark, write_tables(tmp_path, **tables))
    )
    assert sorted(labels_df.select("audit_label", "weight").collect()) == [
        ("double_input", 99**4),
        ("missing_payment", 1),
        ("paid_other_date", 1),
    ]


@pytest.mark.parametrize("most_rows", [2, 20_000], ids=["some busy", "none busy"])
def test_counts_handle_nulls_and_duplicates_regardless_of_skew(
    spark, tmp_path, monkeypatch, most_rows
):
    monkeypatch.setattr(reconciliation, "BUSY_VISIT_ROWS", most_rows)
    tables = awkward.make_ledgers()
    tables["closing_ledger"] += tables["closing_ledger"][:20]
    tables["counter_ledger"] = []
    folder = write_tables(tmp_path, **tables)
    actual = rows_of(audit.alignment_label_effect(spark, folder))
    assert_same_rows(actual, expected_rows("alignment_label_effect", folder))
