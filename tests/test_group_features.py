"""Tests for per-group feature preparation of audit rows. All data is synthetic."""

import re
from statistics import fmean, pstdev

import pytest

from tallyward.operators import joins
from tallyward.operators.features import finalize_audit
from tallyward.operators.group_features import prepare_groups, with_group_features
from tallyward.session import materialize


@pytest.fixture(scope="module")
def finalized(spark):
    """Build two groups and a null group sharing row IDs, with some null dates, names and methods."""
    audit_df = spark.range(60).selectExpr(
        "id div 3 AS row_id",
        "nullif(id % 3, 0) AS batch",
        "if(id % 4 = 0, NULL, date'2025-05-14') AS txn_date",
        "if(id % 5 = 0, NULL, 'P' || id) AS patient",
        "if(id % 2 = 0, NULL, 'TUNAI') AS pay_method",
        "'KAS' AS account",
        "100 AS closing_amt",
        "id AS cashbook_amt",
        "0 AS transfer_amt",
        "int(NULL) AS counter_amt",
        "if(id < 30, 'underpaid', 'overpaid') AS audit_label",
    )
    return materialize(finalize_audit(audit_df, "batch"))


@pytest.fixture(scope="module")
def prepared(finalized):
    """Add features in chunks of eight rows, treating lookup tables as too large to broadcast."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "SMALL_TABLE_ROWS", 1)
        groups = prepare_groups(finalized, "batch")
        return with_group_features(
            finalized, groups.coded, groups.params, "batch", part_rows=8
        )


def test_full_rows_are_shuffled_once_without_feature_columns(prepared, capsys):
    prepared.select("*").explain("formatted")
    exchanges = re.findall(
        r"^\(\d+\) \w*Exchange.*\n(.*)", capsys.readouterr().out, re.MULTILINE
    )
    (columns,) = [columns for columns in exchanges if "patient" in columns]
    assert "_scaled" not in columns and "_scaling" not in columns


def test_each_chunk_stays_in_one_partition_and_uses_its_group_params(
    finalized, prepared
):
    rows = prepared.selectExpr("*", "spark_partition_id() AS task").collect()
    projected_rows = [tuple(row[name] for name in finalized.columns) for row in rows]
    assert len(projected_rows) == 60 and set(projected_rows) == set(
        map(tuple, finalized.collect())
    )
    assert len({(row.batch, row.row_id // 8, row.task) for row in rows}) == 9
    for row in rows:
        assert (row.target, row.pay_method_code) == (
            row.row_id >= 10,
            row.pay_method == "TUNAI",
        )
        if row.batch is None:
            assert (row.paid_total_scaled, row.is_outlier) == (None, 1)
        else:
            paid_totals = range(row.batch, 60, 3)
            z_score = (float(row.paid_total) - fmean(paid_totals)) / pstdev(paid_totals)
            assert (row.paid_total_scaled, row.is_outlier) == (
                pytest.approx(z_score),
                0,
            )
