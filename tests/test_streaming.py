"""Streams fed out of order, in several batches and with a stop in between."""

import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyward.conventions import CHANNELS, LEDGERS
from tallyward.plans.inputs import read_entries
from tallyward.session import create_small_df
from tallyward.sources import stored_table
from tallyward.sources.files import mark_complete
from tallyward.sources.outputs import job_run
from tallyward.sources.stored_table import StoredTable
from tallyward.streaming.ledgers import (
    apply_entries,
    stream_align_payments,
    stream_daily_channel_totals,
    stream_reconcile_ledgers,
)
from tallyward.streaming.scaler import stream_scaler_params
from tallyward.streaming.uploads import stream_workbook_uploads
from tests import awkward, uploads
from tests.support import (
    assert_same_rows,
    expected_rows,
    read_rows,
    rows_of,
    write_tables,
)

LEDGER_TABLES = [f"{ledger}_ledger" for ledger in LEDGERS]


def split_into_random_batches(
    folder, tables: list[str], count: int
) -> list[dict[str, list[dict]]]:
    """The tables' rows, dealt out at random."""
    shuffled = {name: read_rows(folder, name) for name in tables}
    for rows in shuffled.values():
        random.Random(7).shuffle(rows)
    return [
        {name: rows[turn::count] for name, rows in shuffled.items()}
        for turn in range(count)
    ]


def assert_empty_without_files(spark, job, usual, tmp_path) -> None:
    (tmp_path / "nothing").mkdir()
    empty = job(spark, str(tmp_path / "nothing"))
    assert (empty.dtypes, empty.collect()) == (usual.dtypes, [])


@pytest.mark.parametrize(
    ("job", "tables", "last_table"),
    [
        (stream_reconcile_ledgers, LEDGER_TABLES, "audit"),
        (stream_daily_channel_totals, LEDGER_TABLES, "totals"),
        (stream_scaler_params, ["audit_history"], "scaler"),
    ],
)
def test_a_stopped_stream_resumes_to_the_batch_result(
    spark, data_dir, tmp_path, monkeypatch, job, tables, last_table
):
    def stop_before_last_commit(session, path):
        if path.startswith(f"{out}/{last_table}/"):
            raise InterruptedError("stopped before the commit")
        mark_complete(session, path)

    out = str(tmp_path / "out")
    first, second = split_into_random_batches(data_dir, tables, 2)
    job(spark, write_tables(tmp_path, "first", **first), out)
    folder = write_tables(tmp_path, "second", **second)
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patched.setattr(stored_table, "mark_complete", stop_before_last_commit)
        job(spark, folder, out)
    resumed = job(spark, folder, out)
    assert_same_rows(rows_of(resumed), expected_rows(job.__name__, data_dir))
    assert_empty_without_files(spark, job, resumed, tmp_path)


def test_each_payment_is_aligned_exactly_once(spark, data_dir, tmp_path):
    out = tmp_path / "out"
    folder = write_tables(
        tmp_path, closing_ledger=read_rows(data_dir, "closing_ledger")
    )
    for turn, rows in enumerate(
        split_into_random_batches(data_dir, [f"{name}_ledger" for name in CHANNELS], 2)
    ):
        write_tables(tmp_path, f"part-{turn}", **rows)
    stream_align_payments(spark, folder, str(out), files_per_batch=1)
    assert len(list((out / "payments").iterdir())) == 2
    again = stream_align_payments(spark, folder, str(out))
    assert_same_rows(rows_of(again), expected_rows("stream_align_payments", data_dir))
    assert_empty_without_files(spark, stream_align_payments, again, tmp_path)


def test_only_each_files_newest_upload_is_kept(spark, tmp_path):
    out = tmp_path / "out"
    files = uploads.make_input_tables()["workbooks"]
    late = [row for row in files if row["file_id"] in (10, 24, 26, 33, 50)]
    early = [row for row in files if row["file_id"] not in (24, 26, 33, 50)]
    stream_workbook_uploads(
        spark, write_tables(tmp_path, "early", workbooks=early), str(out)
    )
    folder = write_tables(tmp_path, "late", workbooks=late)
    stored = stream_workbook_uploads(spark, folder, str(out))
    rows = stored.collect()
    assert_empty_without_files(spark, stream_workbook_uploads, stored, tmp_path)

    kept = [10, 11, 12, 16, 20, 21, 25, 31, 32, 40, 41, 42, 50, 51, 52]
    assert sorted({row.file_id for row in rows}) == kept
    assert len({(row.file_id, row.sheet, row.row_no) for row in rows}) == len(rows)
    assert [row.cells[5] for row in sorted(rows) if row.file_id == 25] == [None, "60"]
    set_aside = StoredTable(spark, str(out / "unreadable_uploads")).rows().collect()
    assert sorted(row.file_id for row in set_aside if row.error) == [15, 33]


def test_a_stored_table_replaces_and_deletes_by_key_across_a_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "CHANGES_PER_SNAPSHOT", 2)
    table = StoredTable(spark, str(tmp_path), ["key"])

    def replace(version: int, rows: list[tuple], keys: list) -> None:
        listed = create_small_df(spark, [(key,) for key in keys], "key int")
        table.write(
            version, create_small_df(spark, rows, "key int, value string"), listed
        )

    def values(**when) -> str:
        return "".join(sorted(row.value for row in table.rows(**when).collect()))

    with pytest.raises(FileNotFoundError):
        table.rows()
    replace(0, [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (3, "e")], [1, 2, None, 3])
    replace(1, [(None, "f")], [None, 2])
    replace(1, [(None, "x")], [None])
    assert (values(), values(before=1)) == ("abef", "abcde")
    replace(2, [(4, "g")], [4])
    replace(3, [(1, "h")], [1])
    assert (values(), table.next_version, table.keys().count()) == ("efgh", 4, 5)
    assert {path.split("/")[-3][:-9] for path in table.rows().inputFiles()} == {
        "000002-snapshot",
        "000003-change",
    }


def test_only_busy_buckets_get_a_snapshot_and_appended_tables_none(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "CHANGES_PER_SNAPSHOT", 2)
    keyed = StoredTable(spark, f"{tmp_path}/keyed", ["id"], buckets=4)
    appended = StoredTable(spark, f"{tmp_path}/appended")
    for version, count in enumerate([20, 1, 1]):
        rows = spark.range(count).selectExpr("id", f"{version} AS value")
        keyed.write(version, rows, rows.select("id"))
        appended.write(version, rows)
    keyed.write(3, rows.limit(0), spark.range(5, 20))
    assert sorted(keyed.rows().collect()) == [(0, 2), (1, 0), (2, 0), (3, 0), (4, 0)]
    assert len(list(tmp_path.glob("*/*-snapshot-*/rows/_bucket=*"))) == 1
    assert appended.rows().count() == 22 and not list(
        tmp_path.glob("appended/*-snapshot-*")
    )


def test_a_batch_for_one_patient_reads_one_bucket_of_each_table(
    spark, tmp_path, monkeypatch
):
    def batch(name: str, **ledgers):
        tables = dict.fromkeys(LEDGER_TABLES, []) | ledgers
        return read_entries(spark, write_tables(tmp_path / name, **tables))

    def watched(table, *arguments, **options):
        found = read(table, *arguments, **options)
        files = map(Path, found.inputFiles()) if found is not None else ()
        buckets.update((Path(table.path).name, file.parent.name) for file in files)
        return found

    bills = [
        awkward.make_entry(n, f"P{n}", "10", date(2025, 5, 1 + n % 28))
        for n in range(100)
    ]
    read, buckets = StoredTable._read, set()
    with job_run(spark, "stream", str(tmp_path / "out")) as output:
        apply_entries(output, batch("first", closing_ledger=bills), 0)
        with monkeypatch.context() as patched:
            patched.setattr(StoredTable, "_read", watched)
            apply_entries(output, batch("second", counter_ledger=[bills[7]]), 1)
        cleared = output.table("audit").rows().filter("audit_label = 'cleared'")
    assert sorted(table for table, _ in buckets) == [
        "entries_by_day",
        "entries_by_patient",
    ]
    assert [row.patient for row in cleared.collect()] == ["P7"]
