"""Test training data statistics, train/test splits and exports."""

import math
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tallyward.operators import features
from tallyward.plans import preparation
from tallyward.session import create_small_df
from tallyward.sources.outputs import JobOutput, job_run
from tests import awkward
from tests.support import (
    assert_same_rows,
    current_run_dir,
    expected_rows,
    read_csv,
    read_json,
    read_rows,
    rows_of,
    write_tables,
)


def test_outlier_bounds_and_scaler_match_known_values(spark):
    rows = [(Decimal(value), Decimal("0.1")) for value in (1, 2, 4, 10)]
    df = create_small_df(
        spark, rows, "paid_total decimal(20,2), difference decimal(20,2)"
    )
    assert features.fit_fences(df) == (Decimal("-3.875"), Decimal("11.125"))
    assert features.fit_scaler(df) == {
        "paid_total": (4, 4.25, pytest.approx(3.491060)),
        "difference": (4, 0.1, 1.0),
    }
    flagged_df = features.with_outlier_flag(
        df, features.OutlierBounds(Decimal(2), Decimal(4))
    )
    assert [row.is_outlier for row in flagged_df.collect()] == [1, 0, 0, 1]


def test_approx_quartile_rank_error_is_within_one_percent(spark, samples):
    totals_by_clinic = defaultdict(list)
    for row in read_rows(samples / "sf0.01", "audit_history"):
        total = sum(
            row[f"{name}_amt"] or 0 for name in ("cashbook", "transfer", "counter")
        )
        totals_by_clinic[row["clinic_id"]].append(float(total))
        totals_by_clinic[None].append(float(total))
    estimates = preparation.approx_iqr_bounds(spark, str(samples / "sf0.01")).collect()
    assert len(estimates) == len(totals_by_clinic)
    for row in estimates:
        values = totals_by_clinic[row.clinic_id]
        assert row.row_count == len(values)
        assert row.upper_fence == pytest.approx(row.q3 + 1.5 * (row.q3 - row.q1))
        for quantile, estimate in ((0.25, row.q1), (0.75, row.q3)):
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.01) * len(values) + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.01) * len(values) - 1
            )


def assert_split_by_quota(rows: list[dict], label_col: str) -> bool:
    """Assert one group's split sizes and return whether stratification was required."""
    label_counts = Counter(
        row[label_col] for row in sorted(rows, key=lambda row: row["row_id"])
    )
    train_counts = Counter(row[label_col] for row in rows if row["split"] == "train")
    train_size = len(rows) - math.ceil(len(rows) / 5)
    assert train_counts.total() == train_size
    if min(label_counts.values()) < 2:
        return False
    quotas = Counter(
        {
            label: count * train_size // len(rows)
            for label, count in label_counts.items()
        }
    )
    by_remainder = sorted(
        label_counts, key=lambda label: -(label_counts[label] * train_size % len(rows))
    )
    assert train_counts == quotas + Counter(by_remainder[: train_size - quotas.total()])
    return True


def test_stratified_split_preserves_label_proportions(spark, samples):
    rows = rows_of(preparation.stratified_split(spark, str(samples / "sf0.01")))
    history = read_rows(samples / "sf0.01", "audit_history")
    assert sorted(row["row_id"] for row in rows) == sorted(
        row["row_id"] for row in history
    )
    assert assert_split_by_quota(rows, "audit_label")
    assert all(row["stratified"] for row in rows)


def test_random_split_ignores_row_order(spark, samples):
    rows = sorted(preparation.random_split(spark, str(samples / "sf0.01")).collect())
    is_test = [row.split == "test" for row in rows]
    assert sum(is_test) == math.ceil(len(rows) / 5)
    assert sum(is_test[: len(rows) // 2]) == pytest.approx(sum(is_test) / 2, rel=0.15)


def test_each_clinic_month_is_split_independently(spark, data_dir):
    groups = defaultdict(list)
    for row in rows_of(preparation.split_per_clinic_month(spark, data_dir)):
        groups[row["clinic_id"], row["month_start"]].append(row)
    assert sum(map(len, groups.values())) == len(read_rows(data_dir, "audit_history"))
    assert {rows[0]["stratified"] for rows in groups.values()} == {True, False}
    for rows in groups.values():
        expected = (
            assert_split_by_quota(rows, "audit_label"),
            math.ceil(len(rows) / 5),
        )
        assert {(row["stratified"], row["test_rows"]) for row in rows} == {expected}


def test_prepared_table_export_preserves_strings(spark, data_dir, tmp_path):
    rows = preparation.prepare_audit_features(spark, data_dir, str(tmp_path)).collect()
    run_dir = current_run_dir(tmp_path)
    exported = read_csv(run_dir / "prepared_audit")
    actual = sorted(
        (int(row["row_id"]), row["patient"], row["pay_method"]) for row in exported
    )
    assert actual == sorted((row.row_id, row.patient, row.pay_method) for row in rows)
    summary = read_json(run_dir / "summary.json")
    assert summary["outliers"] == sum(row.is_outlier for row in rows)
    assert summary["repeats_removed"] == len(
        read_rows(data_dir, "audit_history")
    ) - len(rows)
    saved_params = sorted(path.name for path in (run_dir / "params").iterdir())
    assert saved_params == ["codes_account", "codes_pay_method", "fences", "scaler"]


def test_exported_splits_round_trip(spark, data_dir, tmp_path):
    rows = rows_of(
        preparation.export_training_splits(spark, data_dir, str(tmp_path / "new"))
    )
    assert_split_by_quota(rows, "target")
    run_dir = current_run_dir(tmp_path / "new")
    test_size = math.ceil(len(rows) / 5)
    assert len(read_csv(run_dir / "y_test")) == test_size
    assert list(read_csv(run_dir / "X_train")[0]) == ["row_id", *features.FEATURES]
    assert list(read_csv(run_dir / "y_train")[0]) == ["row_id", "target"]
    train_labels = read_csv(run_dir / "reports/train_labels")
    assert sum(int(row["row_count"]) for row in train_labels) == len(rows) - test_size

    def select_model_columns(table: list[dict]) -> list[dict]:
        columns = ["row_id", *features.FEATURES, "target"]
        return [{name: row[name] for name in columns} for row in table]

    expected = expected_rows("prepare_audit_features", data_dir)
    assert_same_rows(select_model_columns(rows), select_model_columns(expected))


def test_only_completed_run_replaces_previous_outputs(spark, tmp_path):
    def run_export(num_rows: int, interrupt: bool = False) -> None:
        with job_run(spark, "export", str(tmp_path)) as output:
            output.write_table("numbers", spark.range(num_rows))
            if interrupt:
                raise InterruptedError

    def count_published_rows() -> int:
        return (
            JobOutput.current(spark, str(tmp_path))
            .read_table("numbers", "id long")
            .count()
        )

    run_export(3)
    with pytest.raises(InterruptedError):
        run_export(5, interrupt=True)
    assert count_published_rows() == 3
    run_export(2)
    assert count_published_rows() == 2


def test_fitted_features_are_null_without_earlier_rows(spark, tmp_path):
    history = [row | {"txn_date": awkward.DAY} for row in awkward.audit_history(rows=6)]
    folder = write_tables(tmp_path, audit_history=history)
    rows = rows_of(preparation.apply_saved_params(spark, folder, str(tmp_path / "out")))
    fitted_columns = [*features.SCALED, *features.CODES, "is_outlier"]
    assert {row[name] for row in rows for name in fitted_columns} == {None}
    unseen_categories = read_csv(
        current_run_dir(tmp_path / "out") / "reports/unseen_categories"
    )
    assert sum(int(row["row_count"]) for row in unseen_categories) == 2 * len(rows)
