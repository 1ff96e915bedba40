"""Avoid a candidate pair explosion among keys that only share a common word, such as a surname.

All keys containing a common word share that word's signatures. A *phrase* is a maximal run of
common words that frequently occur in sequence, including the surrounding spaces. If two keys align
at the same offset of the same phrase, or both start or end with it, the phrase contributes at most
its length in matched characters. The remainders of the two keys must then have a common subsequence
long enough to reach the match threshold.

Such keys are therefore joined on a prefix of that subsequence instead of a signature from within
the phrase. This causes no false negatives, regardless of which words are treated as common.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyward.functions.sql_text import derive, names
from tallyward.operators.joins import (
    find_skewed_groups,
    lookup_join,
    repartition_for_compute,
)

# Subsequence prefix length, indexed by the number of skippable characters. Yields at most about
# 200 signatures. With more skips, the prefix is too short to be selective, so an empty one is used.
_SPELLED = (8, 8, 8, 6, 5, 4, 4, 3, 3)

_WORD_POSITIONS_SQL = "sequence(0, size(_words) - 1)"


def _ngram_hashes(block_cols: Sequence[str], position: str) -> tuple[str, str]:
    """Return SQL for the hashes of the unigram and bigram starting at ``position``."""
    hash_args = f"{names(*block_cols)}, get(_words, {position})"
    return (
        f"xxhash64({hash_args})",
        f"xxhash64({hash_args}, nvl(get(_words, {position} + 1), '$'))",
    )


def _with_words(df: DataFrame, side: str) -> DataFrame:
    return derive(df, _words=f"split(key_{side}, ' ')")


def find_common_ngrams(
    bills: DataFrame, block_cols: Sequence[str], threshold: int
) -> list[int]:
    """Return a bounded list of unigram and bigram hashes that are frequent in a block's bills."""
    ngrams = f"flatten(transform({_WORD_POSITIONS_SQL}, at -> array({', '.join(_ngram_hashes(block_cols, 'at'))})))"
    hashed = _with_words(bills, "b").selectExpr(
        "key_b", f"explode(array_distinct({ngrams})) AS word"
    )
    heavy_hitters = find_skewed_groups(hashed, {"word": "word"}, ["key_b"], threshold)
    return [row.word for row in heavy_hitters.collect()]


def with_phrases(
    df: DataFrame, side: str, block_cols: Sequence[str], common_ngrams: Sequence[int]
) -> DataFrame:
    """Add ``phrases``: structs of an ``id`` and the ``first`` and ``last`` position in the key."""
    key = f"key_{side}"
    in_list = ", ".join(f"{ngram}L" for ngram in common_ngrams)
    is_common_word, is_common_bigram = (
        f"{value} IN ({in_list})" for value in _ngram_hashes(block_cols, "at")
    )
    flags = f"transform({_WORD_POSITIONS_SQL}, at -> struct({is_common_word} AS common, {is_common_bigram} AS goes_on))"

    def phrase_continues(position: str) -> str:
        current = f"get(_flags, {position})"
        following = f"get(_flags, {position} + 1)"
        return (
            f"({current}.common AND {current}.goes_on AND {following}.common) IS TRUE"
        )

    def prefix_length_sql(word_count: str) -> str:
        return f"length(array_join(slice(_words, 1, {word_count}), ' '))"

    starts = f"filter({_WORD_POSITIONS_SQL}, at -> _flags[at].common AND NOT {phrase_continues('at - 1')})"
    ends = f"filter({_WORD_POSITIONS_SQL}, at -> _flags[at].common AND NOT {phrase_continues('at')})"
    span = (
        f"struct({prefix_length_sql('start')} + 1 AS first, "
        f"least({prefix_length_sql('stop + 1')} + 1, length({key})) AS last)"
    )
    text = f"substr({key}, s.first, s.last - s.first + 1)"
    phrase = f"struct(xxhash64({text}, s.first = 1, s.last = length({key})) AS id, s.first, s.last)"
    phrases = (
        f"transform(zip_with({starts}, {ends}, (start, stop) -> {span}), s -> {phrase})"
    )
    flagged = derive(_with_words(df, side), _flags=flags)
    return derive(flagged, phrases=phrases).drop("_words", "_flags")


def _with_anchor(signatures: DataFrame, side: str) -> DataFrame:
    """Add ``anchor``, encoding the phrase that overlaps a signature's run most and the offset."""
    offset = f"""CASE
        WHEN p.first = 1 OR p.last = length_{side} THEN 0
        WHEN run_first >= p.first THEN 1 + run_first - p.first
        WHEN run_last <= p.last THEN run_last - p.last - 1
    END"""
    overlap = "least(p.last, run_last) - greatest(p.first, run_first)"
    anchors = f"transform(phrases, p -> struct({overlap} AS overlap, p.id, {offset} AS place))"
    best = f"array_max(filter({anchors}, a -> a.overlap >= 0 AND a.place IS NOT NULL))"
    anchored = derive(derive(signatures, _best=best), anchor="_best.id ^ _best.place")
    return anchored.drop("_best", "phrases", "run_first", "run_last")


def separate_shared_anchors(
    payers: DataFrame, bills: DataFrame, block_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Rehash ``signature`` so that payers and bills with the same anchor no longer join.

    Bills are split into one sub-bucket per anchor. A payer probes every sub-bucket except the one
    for its own non-null anchor.
    """
    payers = _with_anchor(payers, "a")
    bills = _with_anchor(bills, "b")
    join_keys = ["signature", *block_cols]
    sub_buckets = bills.selectExpr(*join_keys, "anchor AS other").distinct()
    # Force a shuffle: Spark estimates this table's size before the explode and would broadcast it.
    probes = lookup_join(
        payers, sub_buckets, join_keys, ["key_a"], "inner", shuffled=True
    )
    probes = probes.filter("other IS NULL OR NOT anchor <=> other")
    return (
        derive(probes, signature="xxhash64(signature, other)").drop("anchor", "other"),
        derive(bills, signature="xxhash64(signature, anchor)").drop("anchor"),
    )


def _explode_remainders(df: DataFrame, side: str) -> DataFrame:
    remainder = f"left(key_{side}, first - 1) || substr(key_{side}, last + 1)"
    exploded = df.selectExpr("* EXCEPT (phrases)", "inline(phrases)")
    return exploded.selectExpr(
        "* EXCEPT (id, first, last)", "id AS _phrase", f"{remainder} AS _rest"
    )


def add_remainder_signatures(
    df: DataFrame,
    other_df: DataFrame,
    side: str,
    block_cols: Sequence[str],
    threshold_pct: int,
) -> DataFrame:
    """Explode each row into signatures of its key with one phrase removed.

    Emits one row per phrase, key length in ``other_df`` with that phrase, and subsequence prefix.
    """
    other_side = "b" if side == "a" else "a"
    join_keys = ["_phrase", *block_cols]
    lengths = (
        _explode_remainders(other_df, other_side)
        .select(*join_keys, f"length_{other_side}")
        .distinct()
    )
    with_lengths = derive(
        repartition_for_compute(
            lookup_join(
                _explode_remainders(df, side),
                lengths,
                join_keys,
                [f"key_{side}"],
                "inner",
            )
        ),
        _matched=f"int({threshold_pct} * (length_a + length_b) div 200) + 1",
    ).filter("_matched <= least(length_a, length_b)")
    max_skips = f"length_{side} - _matched"
    max_prefix_length = (
        f"nvl(get(array{_SPELLED}, greatest(length_a, length_b) - _matched), 0)"
    )
    prefix_length = (
        f"greatest(least(length(_rest) - ({max_skips}), {max_prefix_length}), 0)"
    )
    extensions = (
        f"transform(sequence(part.skipped, {max_skips}), skipped -> "
        "named_struct('text', part.text || substr(_rest, n + skipped, 1), 'skipped', skipped))"
    )
    subsequences = (
        f"aggregate(slice(sequence(1, {max(_SPELLED)}), 1, {prefix_length}), "
        "array(named_struct('text', '', 'skipped', 0)), "
        f"(parts, n) -> flatten(transform(parts, part -> {extensions}))).text"
    )
    exploded = with_lengths.selectExpr(
        "*", f"explode(array_distinct({subsequences})) AS _text"
    )
    signatures = derive(
        exploded, signature="xxhash64(_phrase, length_a, length_b, _text)"
    )
    return signatures.drop(
        "_phrase", "_rest", "_matched", "_text", f"length_{other_side}"
    )
