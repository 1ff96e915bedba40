"""Test each batch job that can be expressed in SQL against its reference query."""

from functools import partial

import pytest

from tallyward.cli import discover_jobs
from tallyward.operators import joins
from tallyward.sql_definitions import has_sql_definition
from tests.support import assert_same_rows, expected_rows, rows_of, submit_concurrently


def compare(spark, data_dir: str, name: str) -> None:
    expected = expected_rows(name, data_dir)
    assert expected
    assert_same_rows(rows_of(discover_jobs()[name](spark, data_dir)), expected)


@pytest.fixture(scope="class")
def comparisons(request, spark, data_dir):
    """Submit comparisons for the class's selected tests and return futures keyed by job name."""
    selected_tests = [test for test in request.session.items if test.cls is request.cls]
    job_names = [test.callspec.params["name"] for test in selected_tests]
    return submit_concurrently(
        {name: partial(compare, spark, data_dir, name) for name in job_names}
    )


class TestUsualSizes:
    @pytest.mark.parametrize(
        "name",
        [
            name
            for name in discover_jobs()
            if has_sql_definition(name) and "stream" not in name
        ],
    )
    def test_job_matches_its_sql(self, comparisons, name):
        comparisons[name].result()


class TestSamplesWithNullsAndRepeats:
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, samples):
        if not (samples / "odd").is_dir():
            pytest.skip("The sample tables have no variant with nulls and repeats")
        return str(samples / "odd")

    @pytest.mark.parametrize(
        "name",
        [
            "audit_from_sheets",
            "reconcile_ledgers",
            "prepare_audit_features",
            "open_debt_aging",
        ],
    )
    def test_job_matches_its_sql(self, comparisons, name):
        comparisons[name].result()


@pytest.fixture(scope="class")
def no_small_tables():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "SMALL_TABLE_ROWS", 0)
        yield


class TestNothingSmallEnoughToBroadcast:
    @pytest.mark.parametrize(
        "name", ["reconcile_ledgers", "prepare_audit_features", "iqr_bounds"]
    )
    def test_job_matches_its_sql(self, tiny_limits, no_small_tables, comparisons, name):
        comparisons[name].result()


class TestVeryLargeGroups:
    @pytest.mark.parametrize(
        "name",
        [
            "near_date_bill_candidates",
            "reconcile_ledgers",
            "label_distribution",
            "patient_name_clusters",
            "match_threshold_sweep",
            "ambiguous_alignments",
            "similar_name_pairs",
            "flag_outliers",
            "clean_transfer",
            "closing_row_fates",
            "closing_inherited_amounts",
            "cashbook_payer_names",
        ],
    )
    def test_job_matches_its_sql(self, tiny_limits, comparisons, name):
        comparisons[name].result()
