"""Test processing each monthly folder as an independent job."""

from statistics import mean, pstdev

import pytest

from tallyward.plans import end_to_end, monthly
from tallyward.plans.end_to_end import RejectedInputError
from tallyward.sources.outputs import JobOutput
from tests import uploads
from tests.awkward import CASHBOOK_HEADER
from tests.support import (
    current_run_dir,
    read_csv,
    submit_concurrently,
    workbook,
    write_tables,
)
from tests.uploads import DEFAULT_MONTH_FILES, make_submission, make_upload


def make_single_row_files() -> dict[str, bytes]:
    cashier = workbook({"TRANSFERAN": [["title"] * 11], "TO": [["title"] * 10]})
    expense = ["1", uploads.DATE_CELL, "Listrik", None, None, "5"]
    cashbook = workbook(
        {DEFAULT_MONTH_FILES.cashbook_sheet: [CASHBOOK_HEADER, expense]}
    )
    closing = uploads.make_closing_workbook(Dewi="1")
    return {
        DEFAULT_MONTH_FILES.cashier_file: cashier,
        DEFAULT_MONTH_FILES.closing_file: closing,
        DEFAULT_MONTH_FILES.cashbook_file: cashbook,
    }


@pytest.fixture(scope="module")
def out(tmp_path_factory):
    return tmp_path_factory.mktemp("monthly")


@pytest.fixture(scope="module")
def runs(spark, out):
    tables = uploads.make_input_tables()
    standalone_folder = write_tables(
        out / "alone", **tables | {"submissions": [make_submission(2, "revised")]}
    )
    tables["submissions"].append(make_submission(9, "tiny"))
    tables["workbooks"] += [
        make_upload(file_id, "tiny", *file)
        for file_id, file in enumerate(make_single_row_files().items(), 90)
    ]

    def run_before_and_after_bad_upload() -> list:
        folder = write_tables(out / "tables", **tables)
        outcomes = monthly.run_monthly_folders(spark, folder, f"{out}/all").collect()
        write_tables(
            folder,
            "later",
            workbooks=[
                make_upload(99, "late", DEFAULT_MONTH_FILES.closing_file, b"", day=30)
            ],
        )
        monthly.run_monthly_folders(spark, folder, f"{out}/all")
        return sorted(outcomes)

    def make_folder_task(job, name: str, files: dict[str, bytes]):
        (out / name).mkdir()
        for file_name, content in files.items():
            (out / name / file_name).write_bytes(content)
        return lambda: job(spark, f"{out}/{name}", f"{out}/{name}-out").collect()

    return submit_concurrently(
        {
            "all": run_before_and_after_bad_upload,
            "alone": lambda: end_to_end.prepare_dataset(
                spark, standalone_folder, f"{out}/one"
            ),
            "folder": make_folder_task(
                monthly.run_folder, "good", uploads.make_month_files()
            ),
            "tiny": make_folder_task(
                monthly.run_folder, "tiny", make_single_row_files()
            ),
            "empty": make_folder_task(end_to_end.prepare_folders, "empty", {}),
        }
    )


def test_each_submission_is_published_or_reports_first_error(runs):
    outcomes = runs["all"].result()
    assert [row[:3] for row in outcomes] == [
        (1, "published", None),
        (2, "published", None),
        (3, "missing_file", "counter"),
        (4, "unreadable_file", "counter"),
        (5, "wrong_width", "counter"),
        (6, "missing_file", "counter"),
        (7, "published", None),
        (8, "missing_column", "cashbook"),
        (9, "too_few_rows", None),
    ]
    paid_stats = [pytest.approx(stat_fn([50, 100, 70])) for stat_fn in (mean, pstdev)]
    assert outcomes[0][3:] == (2, 1, False, 0, ["cleared", "underpaid"], *paid_stats)
    assert outcomes[8][3:] == (None,) * 7
    assert runs["folder"].result()[0][1:6] == outcomes[0][3:8]


@pytest.mark.parametrize("name", ["X_train", "X_test", "y_train", "y_test"])
def test_batched_submission_matches_standalone_run(runs, out, name):
    def read_numeric_values(folder) -> list[float]:
        rows = sorted(
            [float(value) for value in row.values()] for row in read_csv(folder)
        )
        return [value for row in rows for value in row]

    runs["all"].result()
    runs["alone"].result()
    standalone_values = read_numeric_values(current_run_dir(out / "one") / name)
    batched_values = read_numeric_values(
        current_run_dir(out / "all") / name / "submission_id=2"
    )
    assert batched_values == pytest.approx(standalone_values) != []


def test_submission_failing_on_rerun_keeps_previous_outputs(spark, runs, out):
    runs["all"].result()
    first_run, second_run = map(str, sorted((out / "all").glob("*-run-*")))
    published_df = monthly.published_runs_table(
        JobOutput.current(spark, f"{out}/all")
    ).rows()
    assert dict(published_df.collect()) == {1: second_run, 2: second_run, 7: first_run}
    partition_dirs = (current_run_dir(out / "all") / "prepared_audit").glob(
        "submission_id=*"
    )
    assert sorted(path.name for path in partition_dirs) == [
        "submission_id=1",
        "submission_id=2",
    ]


@pytest.mark.parametrize(
    "name, fault",
    [("empty", DEFAULT_MONTH_FILES.cashier_file), ("tiny", "too_few_rows")],
)
def test_invalid_folder_reports_error_and_publishes_nothing(runs, out, name, fault):
    with pytest.raises(RejectedInputError, match=fault):
        runs[name].result()
    assert not list((out / f"{name}-out").glob("*-run-*/_COMPLETE"))
