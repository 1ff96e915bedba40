"""Test name matching against a brute-force reference. All names are synthetic."""

import itertools
import random
import string
from collections import defaultdict
from fractions import Fraction
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyward.conventions import LEDGERS
from tallyward.functions.similarity import count_matching_chars
from tallyward.operators import matching, name_join, settlement
from tallyward.plans import audit, names
from tallyward.session import create_small_df
from tests import awkward, brute_force
from tests.support import (
    read_rows,
    submit_concurrently,
    collect_sorted_tuples,
    write_tables,
)


@settings(deadline=None, database=None, max_examples=500)
@given(st.text("AB C", max_size=30), st.text("AB C", max_size=30))
def test_count_matching_chars_matches_brute_force(a, b):
    assert count_matching_chars(a, b) == brute_force.count_matched_chars(a, b)


def test_similarity_ratio_is_asymmetric():
    assert (
        count_matching_chars("TIDE", "DIET"),
        count_matching_chars("DIET", "TIDE"),
    ) == (1, 2)


def generate_key_variants(rng: random.Random, length: int) -> set[str]:
    """Generate a random key and variants above and below any similarity threshold.

    Variants include truncations, evenly spaced deletions and random typos.
    """
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"[: rng.choice([3, 26])]
    key = "".join(rng.choices(letters, k=length))
    variants = {key, key[: length * 7 // 10], key[length * 3 // 10 :]}
    for step, offset in itertools.product((3, 4, 6), (0, 2)):
        variants.add(
            "".join(letter for i, letter in enumerate(key) if i % step != offset)
        )
    for _ in range(12):
        variant = key
        for _ in range(rng.randint(1, 1 + length // 3)):
            variant = awkward.add_typo(variant, rng, letters)
        variants.add(variant)
    return variants - {""}


def compare_with_all_pairs(spark, threshold_pct: int) -> None:
    rng = random.Random(threshold_pct)
    blocks = [
        generate_key_variants(rng, length)
        for length in (*range(1, 30), 40, 48, 49, 55, 70, 120)
    ]
    keys = [(block, key) for block, members in enumerate(blocks) for key in members]
    join_inputs = (
        create_small_df(spark, keys, f"block int, key_{side} string") for side in "ab"
    )
    pairs_df = matching.find_high_ratio_pairs(
        *join_inputs, ["block"], "true", threshold_pct
    )
    expected = [
        (block, a, b, float(ratio))
        for block, members in enumerate(blocks)
        for a, b in itertools.product(members, repeat=2)
        if (ratio := brute_force.ratio(a, b)) > Fraction(threshold_pct, 100)
    ]
    assert collect_sorted_tuples(pairs_df) == sorted(expected)


def test_signature_join_finds_all_pairs_across_thresholds(spark, monkeypatch):
    monkeypatch.setattr(name_join, "QUIET_BLOCK_ROWS", 0)
    monkeypatch.setattr(name_join, "TILED_BLOCK_KEYS", 0)
    tasks = {
        f"{pct}%": partial(compare_with_all_pairs, spark, pct)
        for pct in (55, 70, 75, 80, 90)
    }
    for comparison in submit_concurrently(tasks).values():
        comparison.result()


def test_common_first_names_match_their_misspellings(spark, tiny_limits):
    first_names = ["SITI", "SITIA", "SITI NUR", "SIT", "SI"]
    last_names = ["AMINAH", "AMINA", "RAHAYU", "RAHAY"]
    keys = [
        first + sep + last
        for first in first_names
        for last in last_names
        for sep in ("", " ")
    ]
    rows = [(1, entry_id, key) for entry_id, key in enumerate(keys)]
    entries_df = create_small_df(spark, rows, "day int, entry_id int, patient string")
    pairs_df = matching.similar_name_pairs(entries_df, entries_df, ["day"])
    assert collect_sorted_tuples(
        pairs_df.select("payment_name", "closing_name")
    ) == sorted(
        pair
        for pair in itertools.product(keys, keys)
        if brute_force.rule_rank(*pair) is not None
    )


def test_finds_all_pairs_with_common_phrases_at_any_position(spark, monkeypatch):
    monkeypatch.setattr(name_join, "QUIET_BLOCK_ROWS", 0)
    monkeypatch.setattr(name_join, "TILED_BLOCK_KEYS", 0)
    monkeypatch.setattr(name_join, "COMMON_NAME_BILLS", 6)
    rng = random.Random(3)
    note = "PAID BY A RELATIVE AT THE FRONT DESK AFTER HOURS"
    templates = [
        "{} LESTARI",
        "SITI {}",
        "{} NUR {}",
        "{} ABAB AB {}",
        "A {} B",
        "{} BIN {} ALI",
    ]
    templates += [f"{{}} {note}", f"{{}} {note[:28]} {{}}", f"{{}} {note} {{}}"]

    def generate_key(template: str) -> str:
        words = (
            "".join(rng.choices("ABN", k=rng.randint(0, 3 + len(template) // 2)))
            for _ in "12"
        )
        text = template.format(*words)
        return (
            awkward.add_typo(text, rng, "AB ") if rng.random() < 0.3 else text
        ).strip()

    blocks = [
        {generate_key(template) for _ in range(70)} - {""} for template in templates
    ]
    keys = [(block, key) for block, members in enumerate(blocks) for key in members]
    join_inputs = (
        create_small_df(spark, keys, f"block int, key_{side} string") for side in "ab"
    )
    assert collect_sorted_tuples(
        matching.find_high_ratio_pairs(*join_inputs, ["block"], "true").drop("ratio")
    ) == sorted(
        (block, a, b)
        for block, members in enumerate(blocks)
        for a, b in itertools.product(members, repeat=2)
        if 200 * count_matching_chars(a, b) > 80 * (len(a) + len(b))
    )


def test_keys_sharing_only_a_common_phrase_yield_few_candidate_pairs(
    spark, record_property
):
    rng, num_keys = random.Random(5), 2_000
    shapes = ["{} LESTARI", "SITI {}", "{} NURUL {}", "{} {} PAID LATER"]

    def make_keys_df(side: str):
        def make_word() -> str:
            return "".join(rng.choices(string.ascii_uppercase, k=6))

        keys = [
            (shape, shape.format(make_word(), make_word()))
            for shape in shapes
            for _ in range(num_keys)
        ]
        return create_small_df(spark, keys, f"shape string, key_{side} string")

    payer_counts_df, bill_counts_df = (
        signatures_df.groupBy("shape", "signature")
        .count()
        .withColumnRenamed("count", side)
        for side, signatures_df in zip(
            "ab", name_join.SkewedBlocks(*map(make_keys_df, "ab"), ["shape"]).signed()
        )
    )
    pair_counts_df = payer_counts_df.join(
        bill_counts_df, ["shape", "signature"]
    ).selectExpr("shape", "a * b AS pairs")
    pairs_per_shape = dict(pair_counts_df.groupBy("shape").sum().collect())
    record_property("pairs_met", pairs_per_shape)
    assert max(pairs_per_shape.values()) < num_keys**2 / 20, pairs_per_shape


def test_name_pairs_get_expected_match_rule(spark, tmp_path):
    expected_rules = {
        ("dewi.", "DEWI"): "equal",
        ("123", "-"): "equal",
        ("KRISTINA", "CRISTINA"): "ratio",
        (None, "NANI"): "ratio",
        ("R. HALIM", "RAHMAWATI HALIM"): "token",
        ("SITI AMINAH", "SITI RAHAYU"): "token",
        ("SANTI", "SINTI"): None,
        ("LESTARI DEWI", "DEWI LESTARI"): None,
        ("NY. DEWI", "DEWI"): None,
    }
    payments, bills = (
        [
            awkward.make_entry(case, pair[side], "1", clinic_id=case)
            for case, pair in enumerate(expected_rules)
        ]
        for side in (0, 1)
    )
    folder = write_tables(
        tmp_path,
        closing_ledger=bills,
        cashbook_ledger=payments,
        transfer_ledger=[],
        counter_ledger=[],
    )
    pairs_df = names.similar_name_pairs(spark, folder)
    actual_rules = dict(pairs_df.select("clinic_id", "match_rule").collect())
    assert [actual_rules.get(case) for case in range(len(expected_rules))] == list(
        expected_rules.values()
    )


def test_finds_all_name_variants(spark, data_dir, monkeypatch):
    monkeypatch.setattr(name_join, "QUIET_BLOCK_ROWS", 60)
    keys_by_clinic = defaultdict(set)
    for bill in read_rows(data_dir, "closing_ledger"):
        keys_by_clinic[bill["clinic_id"]].add(
            brute_force.reference_match_key(bill["patient"])
        )
    expected = [
        (clinic, a, b, float(ratio))
        for clinic, members in keys_by_clinic.items()
        for a, b in itertools.combinations(sorted(members - {""}), 2)
        if (ratio := brute_force.ratio(a, b)) > Fraction(4, 5)
    ]
    assert expected
    assert collect_sorted_tuples(names.approx_name_variants(spark, data_dir)) == sorted(
        expected
    )


def test_approx_distinct_patient_counts_are_within_tolerance(spark, samples):
    folder = str(samples / "sf0.01")
    patients_by_group = defaultdict(list)
    for ledger in LEDGERS:
        for row in read_rows(folder, f"{ledger}_ledger"):
            if row["txn_date"]:
                patient = (
                    row["clinic_id"],
                    brute_force.reference_normalize(row["patient"]),
                )
                patients_by_group[ledger, row["txn_date"].replace(day=1)].append(
                    patient
                )
    estimates = audit.approx_distinct_patients(spark, folder).collect()
    assert len(estimates) == len(patients_by_group)
    for ledger, month, entry_count, patient_count, cumulative_count in estimates:
        groups_to_date = [
            patients_by_group[key]
            for key in patients_by_group
            if key[0] == ledger and key[1] <= month
        ]
        assert entry_count == len(patients_by_group[ledger, month])
        assert patient_count == pytest.approx(
            len(set(patients_by_group[ledger, month])), rel=0.03
        )
        assert cumulative_count == pytest.approx(
            len(set().union(*groups_to_date)), rel=0.03
        )


def match_greedily(candidates) -> list[tuple]:
    """Accept sorted (rule, gap, bill, payment) candidates, skipping entries already matched."""
    matched, accepted = set(), []
    for _, _, bill, payment in sorted(candidates):
        if matched.isdisjoint((bill, payment)):
            matched |= {bill, payment}
            accepted.append((*payment, bill[1]))
    return accepted


def settle_brute_force(members: list[tuple]) -> list[tuple]:
    """Match bills to payments by comparing all pairs of (rule, pool, cents, ledger, entry_id) rows."""
    return match_greedily(
        (bill[0], abs(bill[2] - payment[2]), bill[3:], payment[3:])
        for bill, payment in itertools.product(members, repeat=2)
        if bill[:2] == payment[:2] and bill[3] == "closing" != payment[3]
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["closing", "closing", "cashbook", "transfer"]),
            st.integers(1, 6),
            st.sets(st.tuples(st.integers(0, 2), st.sampled_from("pq"))),
        ),
        max_size=25,
    )
)
def test_pooled_settlement_matches_brute_force(entries):
    members = [
        (rule, pool, cents, ledger, entry_id)
        for entry_id, (ledger, cents, pools) in enumerate(entries)
        for rule, pool in pools
    ]
    assert list(settlement.match_greedy_best_fit(members)) == settle_brute_force(
        members
    )


@settings(deadline=None, database=None, max_examples=1000)
@given(
    st.lists(
        st.tuples(
            st.booleans(),
            st.integers(0, 40),
            st.sets(st.sampled_from("pq"), min_size=1),
        ),
        min_size=10,
        max_size=40,
    ),
    st.integers(0, 15),
    st.integers(25, 40),
)
def test_range_settlement_is_subset_of_full_settlement(entries, low, high):
    members = [
        (0, pool, cents, "closing" if is_bill else "cashbook", entry_id)
        for entry_id, (is_bill, cents, pools) in enumerate(entries)
        for pool in pools
    ]
    max_below = max((member[2] for member in members if member[2] < low), default=None)
    min_above = min((member[2] for member in members if member[2] > high), default=None)
    in_range = [member for member in members if low <= member[2] <= high]
    assert set(settlement.match_greedy_best_fit(in_range, max_below, min_above)) <= set(
        settle_brute_force(members)
    )


def test_increasing_amount_gaps_take_one_pass_per_range(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(settlement, "TASK_ROWS", 200)
    original_fn, calls = settlement._thin_out, []
    monkeypatch.setattr(
        settlement, "_thin_out", lambda *args: calls.append(1) or original_fn(*args)
    )
    amounts = enumerate(itertools.accumulate(range(1, 401)))
    entries = [
        awkward.make_entry(entry_id, "Sari", str(amount))
        for entry_id, amount in amounts
    ]
    ledgers = dict(zip(LEDGERS, (entries[::2], entries[1::2], [], [])))
    folder = write_tables(
        tmp_path, **{f"{name}_ledger": rows for name, rows in ledgers.items()}
    )
    assert collect_sorted_tuples(
        names.one_to_one_settlement(spark, folder)
    ) == expected_settlement(folder)
    assert len(calls) == 2


def test_mutual_best_pairs_are_correct_and_cover_every_matchable_block(spark):
    rng = random.Random(8)
    blocks = [
        [
            (0, pool, cents, ledger, 100 * block + entry_id)
            for entry_id in range(rng.randint(2, 30))
            for ledger, cents in [
                (rng.choice([*LEDGERS, "closing"]), rng.randint(0, block % 7))
            ]
            for pool in rng.sample("pqrs"[: 2 + block % 3], rng.randint(1, 2))
        ]
        for block in range(300)
    ]
    rows = [
        (block, *member) for block, members in enumerate(blocks) for member in members
    ]
    schema = (
        "block int, rule int, pool string, cents long, ledger string, entry_id long"
    )
    actual = collect_sorted_tuples(
        settlement.find_mutual_best_pairs(
            create_small_df(spark, rows, schema), ["block"]
        )
    )
    expected = {pair for members in blocks for pair in settle_brute_force(members)}
    assert len(set(actual)) == len(actual)
    assert set(actual) <= expected
    assert {bill // 100 for *_, bill in actual} == {
        bill // 100 for *_, bill in expected
    }


def expected_settlement(folder) -> list[tuple]:
    entries = {
        (ledger, row["entry_id"]): row
        for ledger in LEDGERS
        for row in read_rows(folder, f"{ledger}_ledger")
    }
    keys_by_clinic_day = defaultdict(list)
    for key, row in entries.items():
        if row["txn_date"] and row["amount"] and row["amount"] > 0:
            keys_by_clinic_day[row["clinic_id"], row["txn_date"]].append(key)
    candidates = []
    for entry_keys in keys_by_clinic_day.values():
        for bill, payment in itertools.product(entry_keys, repeat=2):
            if bill[0] == "closing" != payment[0]:
                match_keys = (
                    brute_force.reference_match_key(entries[key]["patient"])
                    for key in (payment, bill)
                )
                gap = abs(entries[bill]["amount"] - entries[payment]["amount"])
                candidates.append(
                    (brute_force.rule_rank(*match_keys), gap, bill, payment)
                )
    settlements = {key: (None, None) for key in entries if key[0] != "closing"}
    for channel, entry_id, bill in match_greedily(
        c for c in candidates if c[0] is not None
    ):
        balance = (
            entries["closing", bill]["amount"] - entries[channel, entry_id]["amount"]
        )
        settlements[channel, entry_id] = (bill, balance)
    return sorted((*key, *outcome) for key, outcome in settlements.items())


def test_settlement_is_best_fit_first(spark, data_dir):
    settled_df = names.one_to_one_settlement(spark, data_dir)
    assert collect_sorted_tuples(settled_df) == expected_settlement(data_dir)


def test_settlement_matches_brute_force_when_day_exceeds_task_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(settlement, "TASK_ROWS", 60)
    rng = random.Random(4)
    tables = awkward.make_ledgers(rows=150)
    for rows in tables.values():
        for entry_id in range(1000, 1030):
            amount = rng.choice(["10", "10", "20", "35", "37", "80"])
            rows.append(awkward.make_entry(entry_id, "Sari Nur", amount, clinic_id=7))
    folder = write_tables(tmp_path, **tables)
    settled_df = names.one_to_one_settlement(spark, folder)
    assert collect_sorted_tuples(settled_df) == expected_settlement(folder)
