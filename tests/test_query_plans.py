"""Test the scans, shuffles, joins and filter pushdown in Spark physical plans."""

import re

import pytest

from tallyward.operators import cleaning, grid
from tallyward.plans import audit, names, preparation, sheets
from tallyward.plans.inputs import read_sheets
from tallyward.session import materialize_partitioned


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(job) -> str:
        job(spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count(node: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node}\b", plan, re.MULTILINE))


def test_forward_fill_of_short_sheets_uses_one_scan_and_one_shuffle(plan_of):
    plan = plan_of(sheets.closing_inherited_amounts)
    assert (count("Scan", plan), count("Exchange", plan)) == (1, 1)
    assert "EqualTo(sheet,PendapatanPerAkunClosing)" in plan
    assert "Python" not in plan


def test_long_sheet_adds_no_extra_shuffle_for_short_sheets(plan_of):
    def paginate_sheets(spark, _):
        df = spark.range(30).selectExpr(
            "id % 3 AS sheet", "if(id = 0, 99999, id) AS row_no"
        )
        return grid.paginate(df, ["sheet"], {"last_row": "row_no"})

    assert count("Exchange", plan_of(paginate_sheets)) == 1


def test_layout_validation_does_not_sort_cells(plan_of):
    plan = plan_of(lambda spark, data_dir: read_sheets(spark, data_dir).rejected)
    sort_inputs = re.findall(r"^\(\d+\) Sort\b.*\nInput (.*)", plan, re.MULTILINE)
    assert sort_inputs and not any("cells#" in columns for columns in sort_inputs)


def test_cleaning_prunes_partitions_by_ledger(plan_of):
    def clean_counter_sheets(spark, data_dir):
        partitioned_df = materialize_partitioned(
            read_sheets(spark, data_dir).grid, "ledger"
        )
        return cleaning.clean_counter(cleaning.LedgerSheets(partitioned_df))

    assert re.search(
        r"PartitionFilters: .*ledger#\d+ = counter", plan_of(clean_counter_sheets)
    )


def test_unskewed_alignment_uses_one_shuffle_per_side_and_one_udf_step(plan_of):
    plan = plan_of(names.align_payment_names)
    assert [count(node, plan) for node in ("Scan", "Exchange", "ArrowEvalPython")] == [
        4,
        2,
        1,
    ]
    assert "posted_at" not in plan


def test_skewed_alignment_uses_only_equi_joins(plan_of, tiny_limits):
    plan = plan_of(names.align_payment_names)
    assert "signature" in plan
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin|Window", plan)


def test_control_totals_prune_patient_column(plan_of):
    assert "patient" not in plan_of(audit.daily_control_totals)


def test_preview_limit_is_applied_before_shuffle(plan_of):
    assert plan_of(sheets.preview_sheets).count("5, Partial") == 2


def test_stratified_split_shuffles_only_quota_boundary_range(plan_of):
    plan = plan_of(preparation.stratified_split)
    assert (count("Exchange", plan), count("BroadcastHashJoin", plan)) == (1, 2)


def test_scaling_uses_no_join_or_shuffle(plan_of):
    assert not re.search("Join|Exchange", plan_of(preparation.standardize_amounts))
