"""Tests for CSV exports partitioned by submission. All data is synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from tallyward.session import create_small_df
from tallyward.sources import outputs
from tallyward.sources.outputs import JobOutput

TEXTS = [None, "", " ", ' Dewi, "Ny."\n\\ ', "a\r\nb", "#1", "É😀", "tail\t "]


@pytest.fixture
def rows(spark):
    payments = [(None, None, None), (date(2025, 5, 14), Decimal("-0.50"), 1e-9)]
    values = [
        (text, submission_id, *payment, text)
        for text in TEXTS
        for submission_id in (None, -1, 2, 10**12)
        for payment in payments
    ]
    schema = (
        "patient string, submission_id long, day date, paid decimal(18,2), scaled double, "
        "`last, too` string"
    )
    return create_small_df(spark, values, schema).coalesce(1)


def read_partition_bytes(folder) -> dict[str, bytes]:
    return {part.parent.name: part.read_bytes() for part in folder.glob("*/*.csv")}


def test_mounted_and_unmounted_exports_are_byte_identical(
    spark, rows, tmp_path, monkeypatch
):
    run_dir = tmp_path / "Mei 100%"
    output = JobOutput(spark, str(tmp_path), f"file://{run_dir}")
    output.write_table("mounted", rows, ["submission_id"])
    monkeypatch.setattr(outputs, "mounted_path", lambda *_: None)
    output.write_table("stored", rows, ["submission_id"])
    assert len(read_partition_bytes(run_dir / "stored")) == 4
    assert read_partition_bytes(run_dir / "mounted") == read_partition_bytes(
        run_dir / "stored"
    )


def test_export_writes_one_file_per_submission(spark, rows, tmp_path):
    JobOutput(spark, str(tmp_path), str(tmp_path)).write_table(
        "rows", rows, ["submission_id"]
    )
    partition_dirs = (tmp_path / "rows").glob("submission_id=*")
    assert [len(list(partition_dir.iterdir())) for partition_dir in partition_dirs] == [
        1
    ] * 4


def test_empty_export_writes_success_marker_and_rejects_overwrite(
    spark, rows, tmp_path
):
    output = JobOutput(spark, str(tmp_path), str(tmp_path))
    output.write_table("rows", rows.filter("submission_id = 0"), ["submission_id"])
    with pytest.raises(FileExistsError):
        output.write_table("rows", rows, ["submission_id"])
    assert [path.name for path in (tmp_path / "rows").iterdir()] == ["_SUCCESS"]
