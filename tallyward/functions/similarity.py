"""Fuzzy name matching to decide whether two match keys may refer to the same person.

The similarity of keys ``a`` and ``b`` is the Ratcliff/Obershelp ratio ``2M / (len a + len b)``,
where M counts the characters in recursively found longest common substrings. Spark has no built-in
for this, so M is computed in Python, and only for pairs that pass cheaper upper-bound filters.
Thresholds are integer percentages, which keeps every comparison exact.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tallyward.session import register_module_by_value

DEFAULT_THRESHOLD_PCT = 80

# SQL for the ratio of key_a and key_b, given M as ``matched``. Equal keys score 1, even if empty.
RATIO = "if(key_a = key_b, 1D, 2 * matched / (length(key_a) + length(key_b)))"

register_module_by_value(__name__)


def count_matching_chars(a: str, b: str) -> int:
    """Count matching characters (M). Ties go to the earliest substring in ``a``, then in ``b``."""
    match_count = 0
    stack = [(a, b)]
    while stack:
        a, b = stack.pop()
        best_start = best_size = position = 0
        while position + best_size < len(a):
            if a[position : position + best_size + 1] in b:
                best_start, best_size = position, best_size + 1
            else:
                position += 1
        if best_size:
            match_count += best_size
            b_prefix, _, b_suffix = b.partition(a[best_start : best_start + best_size])
            stack += [
                (a[:best_start], b_prefix),
                (a[best_start + best_size :], b_suffix),
            ]
    return match_count


@F.arrow_udf(IntegerType())
def _matched_characters_batch(keys_a: pa.Array, keys_b: pa.Array) -> pa.Array:
    pairs = zip(keys_a.to_pylist(), keys_b.to_pylist())
    counts = [
        None if a is None or b is None else count_matching_chars(a, b) for a, b in pairs
    ]
    return pa.array(counts, pa.int32())


def matched_characters(key_a: Column, key_b: Column) -> Column:
    """Return the matching character count (M), or null if either key is null. Not symmetric."""
    # Marked nondeterministic so a filter on the result isn't pushed down, running the UDF twice.
    return _matched_characters_batch.asNondeterministic()(key_a, key_b)


def find_first_similar(
    key_a: Column | str, keys_b: Column | str, threshold_pct: int
) -> Column:
    """Return the index of the first key in ``keys_b`` above the similarity threshold, or null.

    A null element represents a key that is already known to match.
    """

    def is_similar(a: str, b: str | None) -> bool:
        return b is None or 200 * count_matching_chars(a, b) > threshold_pct * (
            len(a) + len(b)
        )

    @F.arrow_udf(IntegerType())
    def find_first_match(payer_keys: pa.Array, candidate_lists: pa.Array) -> pa.Array:
        match_positions = (
            next(
                (position for position, b in enumerate(candidates) if is_similar(a, b)),
                None,
            )
            for a, candidates in zip(
                payer_keys.to_pylist(), candidate_lists.to_pylist()
            )
        )
        return pa.array(match_positions, pa.int32())

    return find_first_match(key_a, keys_b)


def ratio_exceeds(threshold_pct: int) -> str:
    """Return SQL that tests whether the ratio from ``matched`` is strictly above the threshold."""
    return f"(200 * matched > {threshold_pct} * (length(key_a) + length(key_b)))"


def letter_mask(key: str) -> str:
    """Return SQL for a bitmask with one bit per letter in the key, and a second if it repeats."""
    bit = "shiftleft(1L, ascii(letter) & 31)"
    merge_lambda = f"(mask, letter) -> mask | {bit} | shiftleft(mask & {bit}, 32)"
    return f"aggregate(split({key}, ''), 0L, {merge_lambda})"


def within_edit_distance(
    threshold_pct: int, total_length: str = "length_a + length_b"
) -> str:
    """Return SQL that is false if the edit distance rules out a ratio above the threshold."""
    max_edits = f"int(({100 - threshold_pct} * ({total_length}) - 1) div 100)"
    return f"levenshtein(key_a, key_b, {max_edits}) >= 0"


def ratio_may_exceed(threshold_pct: int) -> str:
    """Return a SQL prefilter that rejects only pairs whose ratio cannot exceed the threshold.

    Requires ``key``, ``length`` and ``mask`` for both sides, suffixed ``_a`` and ``_b``. The bounds
    hold because neither letters present in only one key nor edited characters can be matched.
    """
    only_in_a = "bit_count(mask_a & ~mask_b)"
    only_in_b = "bit_count(mask_b & ~mask_a)"
    max_matched = f"least(length_a - {only_in_a}, length_b - {only_in_b})"
    return (
        f"(200 * {max_matched} > {threshold_pct} * (length_a + length_b)"
        f" AND {within_edit_distance(threshold_pct)})"
    )
