"""Test feature preparation and prediction for a new period using a previous run's artifacts."""

from datetime import date
from statistics import mean

import pytest

from tallyward.operators.features import FEATURES
from tallyward.operators.reconciliation import union_ledgers
from tallyward.plans import next_period, preparation
from tallyward.session import create_small_df
from tests.support import (
    current_run_dir,
    read_csv,
    read_json,
    submit_concurrently,
    write_tables,
)
from tests.test_worked_examples import AUDIT_HISTORY, LEDGERS


@pytest.fixture(scope="module")
def out(tmp_path_factory):
    return tmp_path_factory.mktemp("periods")


@pytest.fixture(scope="module")
def runs(spark, out):
    history = [*AUDIT_HISTORY[:3], AUDIT_HISTORY[4] | {"pay_method": "UMUM"}]
    folder = write_tables(out / "tables", audit_history=history, **LEDGERS)
    no_history_folder = write_tables(out / "new", audit_history=[], **LEDGERS)

    def prepare_without_saved_params():
        preparation.label_mapping(spark, folder, f"{out}/labels")
        next_period.prepare_from_saved(spark, folder, f"{out}/labels")

    return submit_concurrently(
        {
            "prepared": lambda: next_period.prepare_next_period(
                spark, folder, str(out)
            ).collect(),
            "untrained": lambda: next_period.predict_with_saved_model(
                spark, no_history_folder
            ).collect(),
            "unsaved": prepare_without_saved_params,
        }
    )


def test_preserves_saved_label_indices_and_appends_new_labels(runs, out):
    rows = sorted(runs["prepared"].result())
    run_dir = current_run_dir(out / "period")
    saved_labels = ["cleared", "claimed_counter_mismatch", "missing_payment"]
    new_labels = [
        "paid_other_date",
        "underpaid",
        "closed_other_date",
        "unrecorded_transfer",
    ]
    labels = [*saved_labels, *new_labels, "unrecorded_no_amount"]
    assert (
        list(
            read_json(current_run_dir(out / "history") / "label_mapping.json").values()
        )
        == saved_labels
    )
    assert list(read_json(run_dir / "label_mapping.json").values()) == labels
    assert [row.row_id for row in rows] == [0, 1, 2, 4, 5, 6, 7, 8, 9]
    assert all(labels[row.target] == row.audit_label for row in rows)
    assert {
        row["audit_label"] for row in read_csv(run_dir / "reports/new_labels")
    } == set(labels[3:])


def test_features_use_saved_params(runs, out):
    bill, _, _, payment, *_ = sorted(runs["prepared"].result())
    assert bill.__fields__[6:] == list(FEATURES)
    # In the history, every billed amount is 9 and the paid totals are 9, 9 and 0.
    assert (bill.closing_amt_scaled, bill.is_outlier, bill.pay_method_code) == (
        41,
        0,
        1,
    )
    assert payment.paid_total_scaled == pytest.approx((60 - 6) / 18**0.5)
    assert (payment.is_outlier, payment.pay_method_code) == (1, None)
    unseen_categories = read_csv(
        current_run_dir(out / "period") / "reports/unseen_categories"
    )
    assert {"KAS", "TRANSFER"} <= {row["value"] for row in unseen_categories}


def test_predictions_are_null_without_training_rows(runs):
    assert [row[4:] for row in runs["untrained"].result()] == [(None, None, None)] * 9


def test_missing_params_raise_descriptive_error(runs):
    with pytest.raises(FileNotFoundError, match="saved no params/scaler"):
        runs["unsaved"].result()


def test_saved_model_mostly_agrees_with_rule_based_labels(spark, samples, tmp_path):
    rows = next_period.predict_with_saved_model(
        spark, samples / "sf0.01", str(tmp_path)
    ).collect()
    mapping = read_json(current_run_dir(tmp_path / "history") / "label_mapping.json")
    assert all(
        row.predicted_label == mapping[str(row.predicted_target)] for row in rows
    )
    agreement_rate = mean(row.predicted_label == row.audit_label for row in rows)
    summary = read_json(current_run_dir(tmp_path / "period") / "summary.json")
    assert (
        summary["agreeing_share"] == pytest.approx(agreement_rate)
        and agreement_rate >= 0.7
    )


def test_ledger_date_strings_are_parsed_day_first(spark):
    date_strings = [
        "05/06/2025",
        "05-06-2025",
        "5.6.2025",
        "2025-06-05",
        "14/05/2025",
        "05/14/2025",
    ]
    ledger_df = create_small_df(
        spark, enumerate(date_strings), "entry_id int, txn_date string"
    )
    entries_df = union_ledgers(
        {"counter": ledger_df.selectExpr("*", "1 clinic_id", "'' patient", "1 amount")}
    )
    parsed_dates = [
        day for _, day in sorted(entries_df.select("entry_id", "txn_date").collect())
    ]
    assert parsed_dates == [date(2025, 6, 5)] * 4 + [date(2025, 5, 14), None]
