"""Tests for name matching results and shuffle volume on large blocks. All names are synthetic."""

import itertools
import random
import string
import uuid
from collections.abc import Callable
from datetime import timedelta
from functools import partial

import pytest

from tallyward.functions.similarity import count_matching_chars
from tallyward.operators import common_phrases, key_tiles, match_checks, name_join
from tallyward.plans import end_to_end, names
from tallyward.session import create_small_df
from tests import awkward
from tests.support import submit_concurrently, collect_sorted_tuples, write_tables
from tests.test_matching import compare_with_all_pairs, generate_key_variants
from tests.test_sql_definitions import compare


def generate_names(count: int, seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(string.ascii_uppercase, k=8)) for _ in itertools.count()
    )
    return [f"{next(words)} {next(words)}" for _ in range(count)]


def measure_shuffle_rows[T](spark, action: Callable[[], T]) -> tuple[T, int]:
    """Run an action and return its result and the number of shuffle records its jobs wrote."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    return result, sum(
        store.lastStageAttempt(stage).shuffleWriteRecords() for stage in stages
    )


@pytest.fixture
def narrow_lanes(monkeypatch):
    monkeypatch.setattr(name_join, "QUIET_BLOCK_ROWS", 0)
    monkeypatch.setattr(key_tiles, "LANE_KEYS", 9)


def test_tiled_matching_finds_all_pairs_at_each_threshold(spark, narrow_lanes):
    tasks = {
        f"{pct}%": partial(compare_with_all_pairs, spark, pct)
        for pct in (55, 70, 75, 80, 90)
    }
    for future in submit_concurrently(tasks).values():
        future.result()


def test_name_variants_are_independent_of_join_strategy(spark, monkeypatch):
    monkeypatch.setattr(name_join, "QUIET_BLOCK_ROWS", 60)
    monkeypatch.setattr(name_join, "TILED_BLOCK_KEYS", 200)
    monkeypatch.setattr(key_tiles, "LANE_KEYS", 70)
    monkeypatch.setattr(key_tiles, "_PAIRS_AT_ONCE", 20)
    monkeypatch.setattr(key_tiles, "_PAIRS_PER_BATCH", 3)
    rng = random.Random(2)
    lengths_by_clinic = [[9], [5, 12, 64], [3, 8, 8, 9, 15, 63, 66, 130], range(6, 22)]
    keys_by_clinic = [
        set().union(*(generate_key_variants(rng, n) for n in lengths))
        for lengths in lengths_by_clinic
    ]
    for keys in keys_by_clinic:
        keys |= {"ANI　NUR", "ANI NUR", "ANI\tNUR", "ANIINUR"}
    rows = [
        (clinic, key)
        for clinic, keys in enumerate(keys_by_clinic)
        for key in [*keys, ""]
    ]
    variants_df = match_checks.find_name_variants(
        create_small_df(spark, rows, "clinic_id int, patient string")
    )
    assert collect_sorted_tuples(variants_df.drop("ratio")) == [
        (clinic, a, b)
        for clinic, keys in enumerate(keys_by_clinic)
        for a, b in itertools.combinations(sorted(keys), 2)
        if 200 * count_matching_chars(a, b) > 80 * (len(a) + len(b))
    ]


def test_name_variant_shuffle_is_bounded_for_large_history(spark):
    rng, billed_names = random.Random(3), generate_names(1_500)
    billed_names += [awkward.add_typo(name, rng, "XYZ") for name in billed_names[:100]]
    bills_df = create_small_df(
        spark, [(1, name) for name in billed_names], "clinic_id int, patient string"
    )
    pairs, shuffle_rows = measure_shuffle_rows(
        spark, lambda: match_checks.find_name_variants(bills_df).collect()
    )
    variants = zip(billed_names, map(str.strip, billed_names[1_500:]))
    assert sorted([row.key_a, row.key_b] for row in pairs) == sorted(
        sorted(pair) for pair in variants if pair[0] != pair[1]
    )
    assert 0 < shuffle_rows < 5 * len(billed_names)


def test_signatures_are_never_broadcast(spark, capsys):
    def make_signatures_df(side: str):
        schema = (
            f"clinic int, key_{side} string, length_{side} int, signature long, run_first int, "
            "run_last int, phrases array<struct<id: long, first: int, last: int>>"
        )
        return create_small_df(spark, [(1, "SITI", 4, 7, 0, 4, [])], schema)

    payers_df, _ = common_phrases.separate_shared_anchors(
        make_signatures_df("a"), make_signatures_df("b"), ["clinic"]
    )
    payers_df.explain()
    inner_joins = [
        line for line in capsys.readouterr().out.splitlines() if " Inner" in line
    ]
    assert ["SortMergeJoin" in line for line in inner_joins] == [True]


def test_tiled_jobs_match_reference_sql(spark, data_dir, narrow_lanes):
    jobs = ["near_date_bill_candidates", "similar_name_pairs", "patient_name_clusters"]
    tasks = {name: partial(compare, spark, data_dir, name) for name in jobs}
    for future in submit_concurrently(tasks).values():
        future.result()


def test_tile_candidates_exclude_same_group_pairs(spark):
    keys = [
        (1, "PAID AT THE DESK A"),
        (1, "PAID AT THE DESK B"),
        (1, "LAID AT THE DESK A"),
    ]
    sides = [
        create_small_df(spark, keys, f"day int, key_{side} string") for side in "ab"
    ]
    block_sizes = key_tiles.count_block_sizes(*sides, ["day"])
    pairs_df = key_tiles.find_candidates_by_tile(
        *sides, block_sizes, ["day"], 80, group_of="left({}, 1)".format
    )
    initials = sorted(row.key_a[0] + row.key_b[0] for row in pairs_df.collect())
    assert initials == ["LP", "LP", "PL", "PL"]


def write_misspelt_ledgers(folder, billed_names: list[str], days_late: int = 0) -> str:
    """Write same-day bills, each with a payment whose payer name has the wrong first letter."""
    payment_date = awkward.DAY + timedelta(days_late)
    payers = (("B" if name[0] == "A" else "A") + name[1:] for name in billed_names)
    return write_tables(
        folder,
        closing_ledger=[
            awkward.make_entry(*bill, "1") for bill in enumerate(billed_names)
        ],
        cashbook_ledger=[
            awkward.make_entry(*payer, "1", payment_date) for payer in enumerate(payers)
        ],
        transfer_ledger=[],
        counter_ledger=[],
    )


def test_near_date_search_avoids_exploding_signatures_in_large_block(spark, tmp_path):
    count = 1_100
    folder = write_misspelt_ledgers(tmp_path, generate_names(count), days_late=7)
    actual, shuffle_rows = measure_shuffle_rows(
        spark,
        lambda: collect_sorted_tuples(names.near_date_bill_candidates(spark, folder)),
    )
    assert actual == [
        ("cashbook", entry_id, 1, entry_id, "ratio", 7) for entry_id in range(count)
    ]
    assert 0 < shuffle_rows < 50 * count


def test_threshold_sweep_avoids_exploding_signatures_in_large_block(spark, tmp_path):
    count = 1_100
    folder = write_misspelt_ledgers(tmp_path, generate_names(count))
    actual, shuffle_rows = measure_shuffle_rows(
        spark, lambda: collect_sorted_tuples(names.match_threshold_sweep(spark, folder))
    )
    assert actual == [(pct, count, 0, count, 0) for pct in (70, 75, 80, 85, 90)]
    assert 0 < shuffle_rows < 20 * count


def test_tiled_threshold_sweep_matches_reference_sql(spark, data_dir, narrow_lanes):
    compare(spark, data_dir, "match_threshold_sweep")


def test_audit_from_sheets_avoids_exploding_signatures_in_large_block(spark, tmp_path):
    billed_names = ["A" + name for name in generate_names(1_100)]
    day = "2025-05-14 00:00:00"
    bills = [["1", day, "n", name, "Umum", "Kas", "100"] for name in billed_names]
    payments = [[day, "1", "B" + name[1:], *[None] * 6, "100"] for name in billed_names]
    rows = awkward.sheet(
        "PendapatanPerAkunClosing", [awkward.CLOSING_HEADER, *bills, *[[]] * 10]
    )
    rows += awkward.sheet("TO", [*[["title"]] * 5, *payments])
    folder = write_tables(tmp_path, sheet_rows=rows)
    actual, shuffle_rows = measure_shuffle_rows(
        spark,
        lambda: end_to_end.audit_from_sheets(
            spark, folder, f"{tmp_path}/out"
        ).collect(),
    )
    patient_labels = sorted((row.patient, row.audit_label) for row in actual)
    assert patient_labels == [(name, "cleared") for name in sorted(billed_names)]
    assert 0 < shuffle_rows < 30 * len(billed_names)


def test_tiled_audit_from_sheets_matches_reference_sql(spark, data_dir, narrow_lanes):
    compare(spark, data_dir, "audit_from_sheets")
