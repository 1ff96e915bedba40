"""Test jobs on small inputs against hand-computed results. All names and amounts are synthetic."""

from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from tallyward.cli import discover_jobs
from tests.awkward import CASHBOOK_HEADER, CLOSING_HEADER, make_entry
from tests.support import submit_concurrently, write_tables

MAY, JUNE = date(2025, 5, 1), date(2025, 6, 1)
MAY_10, MAY_12, MAY_14, MAY_20 = (date(2025, 5, day) for day in (10, 12, 14, 20))

SHEETS = {
    "TO": [
        *[["title"] * 10] * 5,
        ["2025-05-10 00:00:00"],
        [None, "1", "Budi", "30", "20", None, None, None, None, "50"],
        ["soon", "2", "Rina", "30", "-", None, None, None, None, "31"],
        ["5/12/2025", "3", "Sari", "5", None, None, None, None, None, "gratis"],
        [None, "4", "Unbilled"],
    ],
    "TRANSFERAN": [
        *[["title"] * 11] * 4,
        ["1", None, "Early", "1"],
        ["2", "2025-05-14", "Dewi", "10.6", "n.a.", None, "20.6"],
        [],
        ["total", None, None, "999"],
        ["checked"],
    ],
    "PendapatanPerAkunClosing": [
        CLOSING_HEADER,
        ["1", "2025-05-10", "n", "Ny. Dewi", "Umum", "Kas", "100"],
        ["2", None, "n", "By. Ny. Dewi"],
        ["3", None, "n", "Tn. x", None, None, "7"],
        ["4", "2025-05-12", "n", "Rina", "Penjualan Apotek", None, "8"],
        ["5", None, "n", "Sari", "Umum", "2. Piutang BPJS", "9"],
        ["6", None, "n", "AN.Budi", None, "Kas"],
        *[["footer"]] * 10,
    ],
    "Mei": [
        CASHBOOK_HEADER,
        ["1", "2025-05-14", "Poli Anak a/n An. Budi", None, None, "60"],
        ["2", None, "Vaksin Nyoman", None, None, "?"],
        ["3", "2025-05-14", "Listrik", None, None, "?"],
        ["4", "2025-05-14", "Vaksin", None, None, "5"],
    ],
    "Notes": [["a", None, "a"], *[["2025-05-10", "1"]] * 5, [None, "x"]],
}

LEDGERS = {
    "closing_ledger": [
        make_entry(1, "Siti Rahayu", "100", MAY_10),
        make_entry(2, "Siti Aminah", "80", MAY_10),
        make_entry(3, " budi", "50", MAY_10),
        make_entry(4, "Santi", "70", MAY_14),
        make_entry(5, "Budi", "40", MAY_14),
        make_entry(6, None, "5", None),
    ],
    "cashbook_ledger": [
        make_entry(1, "Siti Aminah", "30", MAY_10),
        make_entry(2, "Siti Aminah", "30", MAY_10),
    ],
    "transfer_ledger": [
        make_entry(1, "Budi", "60", MAY_12),
        make_entry(2, "Sinti", "70", MAY_14),
    ],
    "counter_ledger": [make_entry(1, "Wati", "0", MAY_20)],
}


def make_audit_row(row_id, txn_date, pay_method, amounts, label):
    column_amounts = zip(
        ("closing_amt", "cashbook_amt", "transfer_amt", "counter_amt"), amounts
    )
    row = {
        "row_id": row_id,
        "clinic_id": 1,
        "txn_date": txn_date,
        "pay_method": pay_method,
    }
    return (
        row
        | {name: Decimal(amount) for name, amount in column_amounts}
        | {"audit_label": label}
    )


AUDIT_HISTORY = [
    make_audit_row(0, MAY_10, "tunai", (9, 9, 0, 0), "cleared"),
    make_audit_row(1, MAY_10, "tunai", (9, 9, 0, 0), "cleared"),
    make_audit_row(
        2, MAY_12, "SETORAN TUNAI", (9, 0, 9, 0), "claimed_counter_mismatch"
    ),
    make_audit_row(3, JUNE, "TF", (9, 4, 4, 0), "split_underpaid"),
    make_audit_row(4, None, None, (9, 0, 0, 0), "missing_payment"),
]

NOTES_SHEET_FILTER = "sheet = 'Notes'"

# Job name -> (columns to select, expected rows, optional filter applied before comparison).
EXPECTED = {
    "clean_counter": (
        "row_no txn_date patient amount",
        [(7, MAY_10, "Budi", 50), (8, MAY_10, "Rina", 31), (9, MAY_12, "Sari", None)],
    ),
    "clean_transfer": (
        "row_no txn_date patient amount",
        [(5, None, "Early", 1), (6, MAY_14, "Dewi", 31), (7, MAY_14, None, 0)],
    ),
    "clean_closing": (
        "row_no txn_date patient pay_method amount",
        [
            (2, MAY_10, "Dewi", "Umum", 100),
            (3, MAY_10, "By. Ny. Dewi", "Umum", 100),
            (7, MAY_12, "Budi", "Umum", 9),
        ],
    ),
    "clean_cashbook": (
        "row_no txn_date patient amount",
        [(2, MAY_14, "Budi", 60), (3, None, "oman", None)],
    ),
    "closing_row_fates": (
        "fate row_count total_amount",
        [
            ("footer", 10, 0),
            ("header", 1, 0),
            ("kept", 3, 209),
            ("pharmacy", 1, 8),
            ("placeholder", 1, 7),
            ("receivable", 1, 9),
        ],
    ),
    "closing_inherited_amounts": (
        "row_no amount from_row_no from_dropped_row",
        [(3, 100, 2, False), (7, 9, 6, True)],
    ),
    "unreadable_cells": (
        "sheet row_no position expected cell_text",
        [
            ("Mei", 3, 5, "amount", "?"),
            ("TO", 8, 0, "date", "soon"),
            ("TO", 9, 9, "amount", "gratis"),
            ("TRANSFERAN", 6, 4, "amount", "n.a."),
        ],
    ),
    "transfer_department_totals": (
        "month_start department payments total_amount",
        [
            (None, "Poli OBGYN", 1, 1),
            (MAY, "IGD", 1, Decimal("20.6")),
            (MAY, "Poli OBGYN", 1, Decimal("10.6")),
        ],
    ),
    "counter_total_mismatches": (
        "row_no amount items_total gap",
        [(8, 31, 30, 1), (9, None, 5, -5)],
    ),
    "sheet_header_names": (
        "position column_name",
        [(0, "a"), (1, "Unnamed: 1"), (2, "a.1")],
        NOTES_SHEET_FILTER,
    ),
    "profile_sheets": (
        "position width header row_count filled date_cells amount_cells kind",
        [
            (0, 3, "a", 6, 5, 5, 0, "date"),
            (1, 3, None, 6, 6, 0, 5, "text"),
            (2, 3, "a", 6, 0, 0, 0, "empty"),
        ],
        NOTES_SHEET_FILTER,
    ),
    "preview_sheets": (
        "side row_no",
        [("head", n) for n in (2, 3, 4, 5, 6)] + [("tail", n) for n in (3, 4, 5, 6, 7)],
        NOTES_SHEET_FILTER,
    ),
    "ambiguous_alignments": (
        "channel entry_id chosen_name candidates exact_passed_over",
        [
            ("cashbook", 1, "SITI RAHAYU", 2, True),
            ("cashbook", 2, "SITI RAHAYU", 2, True),
        ],
    ),
    "match_threshold_sweep": (
        "threshold_pct name_pairs unmatched single ambiguous",
        [
            (70, 3, 2, 1, 2),
            (75, 3, 2, 1, 2),
            (80, 2, 3, 0, 2),
            (85, 2, 3, 0, 2),
            (90, 2, 3, 0, 2),
        ],
    ),
    "near_date_bill_candidates": (
        "channel entry_id candidates closing_id match_rule lag_days",
        [("transfer", 1, 2, 3, "equal", 2)],
    ),
    "closing_names_by_date": (
        "txn_date patients entries",
        [
            (MAY_10, ["SITI RAHAYU", "SITI AMINAH", "BUDI"], 3),
            (MAY_14, ["SANTI", "BUDI"], 2),
        ],
    ),
    "dates_by_name": (
        "patient closing_dates payment_dates undated_closing undated_payment",
        [
            ("BUDI", [MAY_10, MAY_14], [MAY_12], False, False),
            ("NAN", [], [], True, False),
        ],
        "patient < 'S'",
    ),
    "paid_visits": (
        "txn_date patient",
        [
            (MAY_10, "SITI RAHAYU"),
            (MAY_12, "BUDI"),
            (MAY_14, "SINTI"),
            (MAY_20, "WATI"),
        ],
    ),
    "visit_balances": (
        "patient bills payments billed paid balance",
        [
            ("BUDI", 1, 0, 50, 0, 50),
            ("SITI AMINAH", 1, 0, 80, 0, 80),
            ("SITI RAHAYU", 1, 2, 100, 60, 40),
        ],
        "txn_date = DATE '2025-05-10'",
    ),
    "daily_control_totals": (
        "txn_date closing_total gap running_gap",
        [
            (None, 5, 5, None),
            (MAY_10, 230, 170, 170),
            (MAY_12, 0, -60, 110),
            (MAY_14, 110, 40, 150),
            (MAY_20, 0, 0, 150),
        ],
    ),
    "join_fanout_keys": (
        "patient audit_rows billed_excess paid_excess",
        [("SITI RAHAYU", 2, 100, 0)],
    ),
    "repeated_payments": (
        "patient amount entries channels excess",
        [("SITI RAHAYU", 30, 2, ["cashbook"], 30)],
    ),
    "late_payment_links": (
        "patient txn_date paid_date lag_days",
        [
            ("BUDI", MAY_10, MAY_12, 2),
            ("BUDI", MAY_14, MAY_12, -2),
            ("SANTI", MAY_14, None, None),
            ("SITI AMINAH", MAY_10, None, None),
        ],
    ),
    "largest_shortfalls": (
        "shortfall_rank balance txn_date",
        [
            (1, 80, MAY_10),
            (2, 70, MAY_14),
            (3, 50, MAY_10),
            (4, 40, MAY_10),
            (5, 40, MAY_14),
        ],
    ),
    "open_debt_aging": (
        "patient txn_date balance open_amount settled_date days_open",
        [
            ("BUDI", MAY_10, 50, 0, MAY_12, 2),
            ("BUDI", MAY_14, 40, 30, None, 6),
            ("SANTI", MAY_14, 70, 70, None, 6),
            ("SITI AMINAH", MAY_10, 80, 80, None, 10),
            ("SITI RAHAYU", MAY_10, 40, 40, None, 10),
        ],
    ),
    "label_distribution": (
        "label_rank audit_label row_count net_difference",
        [
            (1, "missing_payment", 3, 155),
            (2, "paid_other_date", 2, 90),
            (3, "underpaid", 2, 140),
            (4, "closed_other_date", 1, -60),
            (5, "unrecorded_no_amount", 1, 0),
            (6, "unrecorded_transfer", 1, -70),
        ],
    ),
    "alignment_label_effect": (
        "audit_label aligned_rows unaligned_rows row_change",
        [
            ("missing_payment", 3, 3, 0),
            ("paid_other_date", 2, 2, 0),
            ("underpaid", 2, 2, 0),
        ],
        "aligned_rows > 1",
    ),
    "calendar_features": (
        "row_id day_of_month weekday is_weekend",
        [(0, 10, 5, 1), (1, 10, 5, 1), (2, 12, 0, 0), (3, 1, 6, 1), (4, None, None, 0)],
    ),
    "audit_null_counts": (
        "column_name rows_before nulls_before rows_after nulls_after",
        [
            ("account", 5, 5, 4, 0),
            ("patient", 5, 5, 4, 0),
            ("pay_method", 5, 1, 4, 0),
            ("txn_date", 5, 1, 4, 1),
        ],
        "nulls_before > 0",
    ),
    "claimed_channel_matrix": (
        "claimed only_cashbook only_transfer only_counter several unpaid",
        [
            ("cashbook", 2, 0, 0, 0, 0),
            ("counter", 0, 1, 0, 0, 0),
            ("other", 0, 0, 0, 0, 1),
            ("transfer", 0, 0, 0, 1, 0),
        ],
    ),
    "clinic_month_scorecard": (
        "scope month_start row_count matched missing fraud_risk wrong_amount match_rate",
        [
            ("all", None, 4, 1, 1, 1, 1, 0.25),
            ("clinic", None, 4, 1, 1, 1, 1, 0.25),
            ("month", None, 1, 0, 1, 0, 0, 0),
            ("month", MAY, 2, 1, 0, 1, 0, 0.5),
            ("month", JUNE, 1, 0, 0, 0, 1, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    sheet_rows = [
        {
            "clinic_id": 1,
            "source_file": "file",
            "sheet": sheet,
            "row_no": row_no,
            "cells": cells,
        }
        for sheet, rows in SHEETS.items()
        for row_no, cells in enumerate(rows, start=1)
    ]
    tables = {"sheet_rows": sheet_rows, "audit_history": AUDIT_HISTORY, **LEDGERS}
    input_dir = write_tables(tmp_path_factory.mktemp("examples"), **tables)

    def run_job(name: str, columns: str, _, predicate: str = "true") -> list[tuple]:
        result_df = (
            discover_jobs()[name](spark, input_dir)
            .filter(predicate)
            .select(columns.split())
        )
        return list(
            map(
                tuple,
                result_df.coalesce(1).sortWithinPartitions(result_df.columns).collect(),
            )
        )

    return submit_concurrently(
        {name: partial(run_job, name, *case) for name, case in EXPECTED.items()}
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_hand_computed_rows(results, name):
    assert results[name].result() == EXPECTED[name][1]
