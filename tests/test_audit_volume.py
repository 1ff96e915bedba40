"""Tests for audit shuffle volume with join fan-out and long sheets. All data is synthetic."""

import itertools

import pytest

from tallyward.conventions import LEDGERS
from tallyward.operators import grid, reconciliation
from tallyward.operators.ordering import assign_number_ranges
from tallyward.plans import end_to_end, sheets
from tallyward.plans.inputs import read_entries
from tests import awkward
from tests.support import current_run_dir, read_csv, write_tables
from tests.test_crowded_blocks import measure_shuffle_rows

DAY_CELL = f"{awkward.DAY} 00:00:00"
TITLE_ROWS = [["title"]] * 5


def counter_row(amount: int, day: str | None = DAY_CELL) -> list[str | None]:
    return [day, "1", "Dewi", *[None] * 6, str(amount)]


@pytest.mark.parametrize("count", [100, 150], ids=["one tile", "several tiles"])
def test_assigns_row_ids_without_shuffling_fanned_out_rows(spark, tmp_path, count):
    amounts = range(count, 0, -1)
    bills = [
        ["1", DAY_CELL, "n", "Dewi", "Umum", "Kas", str(amount)] for amount in amounts
    ]
    rows = awkward.sheet(
        "PendapatanPerAkunClosing", [awkward.CLOSING_HEADER, *bills, *[[]] * 10]
    )
    rows += awkward.sheet("TO", [*TITLE_ROWS, *map(counter_row, amounts)])
    folder = write_tables(tmp_path, sheet_rows=rows)
    actual, shuffle_rows = measure_shuffle_rows(
        spark,
        lambda: end_to_end.audit_from_sheets(
            spark, folder, f"{tmp_path}/out"
        ).collect(),
    )
    numbered_amounts = sorted(
        (row.row_id, (row.closing_amt, row.counter_amt)) for row in actual
    )
    assert numbered_amounts == list(enumerate(itertools.product(amounts, amounts)))
    exported_rows = read_csv(current_run_dir(tmp_path / "out") / "audit")
    assert sorted(int(row["row_id"]) for row in exported_rows) == list(range(count**2))
    assert 0 < shuffle_rows < 25 * count


def test_forward_filling_long_sheet_shuffles_short_sheets_once(spark, tmp_path):
    count = 1_000
    short_sheet = awkward.sheet("TO", [*TITLE_ROWS, *map(counter_row, range(count))])
    long_sheet = awkward.sheet(
        "TO", [*TITLE_ROWS, counter_row(1), counter_row(2, day=None)]
    )
    long_sheet[-1]["row_no"] = 2 * grid.PAGE_ROWS
    rows = short_sheet + [row | {"source_file": "long.xlsx"} for row in long_sheet]
    folder = write_tables(tmp_path, sheet_rows=rows)
    actual, shuffle_rows = measure_shuffle_rows(
        spark, lambda: sheets.clean_counter(spark, folder).collect()
    )
    assert [row.txn_date for row in actual] == [awkward.DAY] * (count + 2)
    assert count < shuffle_rows < 1.2 * count


@pytest.mark.parametrize("tile_rows", [5, 1_000])
def test_row_ids_follow_entry_id_order_with_duplicate_ids(
    spark, tmp_path, monkeypatch, tile_rows
):
    monkeypatch.setattr(reconciliation, "TILE_ROWS", tile_rows)
    ids_by_ledger = dict(
        zip(LEDGERS, ([2, 1, 2], [3, 3, 1, 4], [7, 5], [6, 6]), strict=True)
    )
    days = [awkward.DAY, None]
    tables = {
        f"{ledger}_ledger": [
            awkward.make_entry(n, "Dewi", str(n), day) for n in ids for day in days
        ]
        for ledger, ids in ids_by_ledger.items()
    }
    entries_df = read_entries(spark, write_tables(tmp_path, **tables)).replace(
        1, None, "entry_id"
    )
    joined_df = reconciliation.outer_join_ledgers(entries_df, numbered=True)
    actual = joined_df.select(
        "row_id", "txn_date", *(f"{ledger}_amt" for ledger in LEDGERS)
    ).collect()
    expected_order = itertools.product(
        days, sorted(itertools.product(*ids_by_ledger.values()))
    )
    assert sorted(actual) == [
        (n, day, *amounts) for n, (day, amounts) in enumerate(expected_order)
    ]


def test_number_ranges_are_contiguous_across_batches_and_partitions(spark):
    df = (
        spark.range(100_000)
        .selectExpr("id", "id % 3 AS size")
        .repartitionByRange(3, "id")
    )
    starts = (
        assign_number_ranges(df, ["id"], "size", "start")
        .select("id", "start")
        .collect()
    )
    expected = itertools.accumulate((n % 3 for n in range(99_999)), initial=0)
    assert sorted(starts) == list(enumerate(expected))
