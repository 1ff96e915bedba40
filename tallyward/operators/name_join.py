"""Blocked similarity join on names.

A payer key ``a`` matches a bill key ``b`` in the same block (a clinic and date) by the first rule
that applies:

* ``equal``: the keys are the same;
* ``ratio``: their similarity ratio is above the threshold;
* ``token``: they start with the same letter and share a word of three or more letters.

The join strategy depends on block size, which is counted first. In a *small* block, of at most
``QUIET_BLOCK_ROWS`` rows, a single join compares each payer with a bounded number of bills. In a
*skewed* block, names are joined only on shared features. Names with the same initial and token, or
the same tokenless key, form a *pool* in which all pairs match, so a pool can be aggregated without
enumerating its pairs. The remaining ratio matches are found by ``key_tiles`` or, above
``TILED_BLOCK_KEYS``, by a signature join, where ``common_phrases`` mitigates the hot signatures
caused by frequent words. All strategies are exact and give the same result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions import similarity
from tallyward.functions.similarity import (
    DEFAULT_THRESHOLD_PCT,
    ratio_exceeds,
    ratio_may_exceed,
)
from tallyward.functions.sql_text import to_aliased_columns, derive
from tallyward.functions.text import TOKEN
from tallyward.operators import common_phrases, key_tiles
from tallyward.operators.joins import (
    Lookup,
    lookup_join,
    salted_inner_join,
    repartition_for_compute,
)
from tallyward.operators.signatures import with_signatures
from tallyward.session import materialize, run_concurrently

# Up to this block size, a few bit operations per pair are cheaper than ~100 signatures per payer.
QUIET_BLOCK_ROWS = 2_000

# Unless both sides exceed this many keys, tiling replicates each key less than signatures would.
TILED_BLOCK_KEYS = 2_500_000

# Keeps only one ordering of each pair, which halves the work per tile.
ASCENDING_KEYS_CONDITION = "key_a < key_b"

# A word is considered common if it appears in more than this many of a block's bill keys.
COMMON_NAME_BILLS = 1_000


def _tokens(key: str) -> str:
    return f"array_distinct(regexp_extract_all({key}, '{TOKEN}', 0))"


def pools_expr(key: str) -> str:
    """Return SQL for a key's pools. Two keys share a pool iff the equal or token rule holds."""
    token_pools = f"transform({_tokens(key)}, token -> left({key}, 1) || token)"
    return f"if({key} RLIKE '{TOKEN}', {token_pools}, array('=' || {key}))"


SHARED_POOLS_EXPR = f"array_intersect({pools_expr('key_a')}, {pools_expr('key_b')})"


def _shares_pool_expr(
    tokens_a: str = _tokens("key_a"), tokens_b: str = _tokens("key_b")
) -> str:
    equal_or_overlapping = f"key_a = key_b OR arrays_overlap({tokens_a}, {tokens_b})"
    return f"(ascii(key_a) = ascii(key_b) AND ({equal_or_overlapping}))"


def explode_pools(df: DataFrame, side: str) -> DataFrame:
    """Explode each row into one row per ``pool`` of its key."""
    return df.selectExpr("*", f"explode({pools_expr(f'key_{side}')}) AS pool")


def _with_length_and_mask(df: DataFrame, side: str) -> DataFrame:
    key = f"key_{side}"
    return df.selectExpr(
        "*",
        f"length({key}) AS length_{side}",
        f"{similarity.letter_mask(key)} AS mask_{side}",
    )


def with_matched_char_count(pairs: DataFrame, condition: str = "true") -> DataFrame:
    """Count ``matched`` characters where ``condition`` holds, sending only those keys to Python."""
    keys = (F.expr(f"if({condition}, {key}, NULL)") for key in ("key_a", "key_b"))
    return pairs.withColumn("matched", similarity.matched_characters(*keys))


def with_match_rule(
    pairs: DataFrame, threshold_pct: int = DEFAULT_THRESHOLD_PCT
) -> DataFrame:
    """Add ``match_rule`` (null if no rule applies) and ``ratio`` to ``key_a``/``key_b`` pairs."""
    rule_expr = f"""CASE
        WHEN key_a = key_b THEN 'equal'
        WHEN {ratio_exceeds(threshold_pct)} THEN 'ratio'
        WHEN {_shares_pool_expr()} THEN 'token'
    END"""
    return derive(
        with_matched_char_count(pairs, "key_a <> key_b"),
        match_rule=rule_expr,
        ratio=similarity.RATIO,
    )


@dataclass(frozen=True)
class Blocks:
    """Join inputs: payers with ``key_a`` and bills with ``key_b``, sharing only block columns."""

    payers: DataFrame
    bills: DataFrame
    block: Sequence[str]
    threshold_pct: int = DEFAULT_THRESHOLD_PCT

    @property
    def pair_columns(self) -> list[str]:
        return list(dict.fromkeys([*self.payers.columns, *self.bills.columns]))

    def split(self) -> tuple[SmallBlocks, SkewedBlocks | None]:
        """Split the rows into small blocks and skewed blocks (``None`` if no block is skewed)."""
        block_keys, sides = self.block, (self.payers, self.bills)
        sizes = (
            self.payers.select(*block_keys)
            .union(self.bills.select(*block_keys))
            .groupBy(*block_keys)
            .count()
        )
        large_blocks = Lookup(sizes.filter(f"count > {QUIET_BLOCK_ROWS}"), block_keys)
        skewed = None
        if not large_blocks.is_empty:
            skewed_sides = (
                large_blocks.join(df, df.columns, "left_semi") for df in sides
            )
            skewed = SkewedBlocks(*skewed_sides, block_keys, self.threshold_pct)
            sides = [large_blocks.join(df, df.columns, "left_anti") for df in sides]
        return (
            SmallBlocks(
                *(repartition_for_compute(df, block_keys) for df in sides),
                block_keys,
                self.threshold_pct,
            ),
            skewed,
        )

    def condense(
        self,
        payer_columns: Sequence[str],
        bill_columns: Sequence[str],
        bill_aggs: Mapping[str, str] | None = None,
    ) -> Self:
        """Deduplicate each side by block and the given columns, optionally aggregating bills.

        Rows with a null block key, such as a missing date, never match and are dropped.
        """
        payers, bills = (
            df.dropna(subset=list(self.block)) for df in (self.payers, self.bills)
        )
        payers = payers.select(*self.block, *payer_columns).distinct()
        if bill_aggs:
            bills = bills.groupBy(*self.block, *bill_columns).agg(
                *to_aliased_columns(bill_aggs)
            )
        else:
            bills = bills.select(*self.block, *bill_columns).distinct()
        return replace(self, payers=payers, bills=bills)

    def confirm(self, candidates: DataFrame) -> DataFrame:
        """Keep candidates above the ratio threshold and add their ``matched`` character count."""
        return with_matched_char_count(candidates).filter(
            ratio_exceeds(self.threshold_pct)
        )


class SmallBlocks(Blocks):
    """Small blocks, co-partitioned by block so that per-block work needs no further shuffle."""

    def screen(self, how: str = "inner") -> DataFrame:
        """Return candidate pairs that share a pool (``pooled``) or may exceed the threshold."""
        payers, bills = (
            _with_length_and_mask(df, side).selectExpr(
                "*",
                f"ascii(key_{side}) AS initial_{side}",
                f"{_tokens(f'key_{side}')} AS tokens_{side}",
            )
            for df, side in ((self.payers, "a"), (self.bills, "b"))
        )
        shares_pool = (
            f"initial_a = initial_b AND {_shares_pool_expr('tokens_a', 'tokens_b')}"
        )
        same_block = " AND ".join(f"{name} = _bill_{name}" for name in self.block)
        pairs = payers.join(
            bills.withColumnsRenamed(
                {name: f"_bill_{name}" for name in self.block}
            ).hint("merge"),
            F.expr(
                f"{same_block} AND ({shares_pool} OR {ratio_may_exceed(self.threshold_pct)})"
            ),
            how,
        )
        return pairs.selectExpr(*self.pair_columns, f"{shares_pool} AS pooled")

    def matches(self) -> DataFrame:
        """Return all matches. ``matched`` is null for pairs that match regardless of threshold."""
        pairs = with_matched_char_count(self.screen(), "NOT pooled")
        return pairs.filter(f"pooled OR {ratio_exceeds(self.threshold_pct)}").drop(
            "pooled"
        )


class SkewedBlocks(Blocks):
    """Blocks of any size. No step shuffles a whole block, pool or signature to a single task."""

    def condense(self, *args) -> SkewedBlocks:
        """Deduplicate as in ``Blocks``, then materialize, since each side is read several times."""
        deduplicated = super().condense(*args)
        payers, bills = run_concurrently(
            self.payers.sparkSession,
            lambda: materialize(deduplicated.payers),
            lambda: materialize(deduplicated.bills),
        )
        return replace(self, payers=payers, bills=bills)

    def signed(self, pooled_too: bool = True) -> tuple[DataFrame, DataFrame]:
        """Explode both sides so that every pair above the threshold shares a ``signature``."""
        block_keys = self.block
        threshold_pct = self.threshold_pct
        sides = {
            "a": _with_length_and_mask(repartition_for_compute(self.payers), "a"),
            "b": _with_length_and_mask(repartition_for_compute(self.bills), "b"),
        }
        common_ngrams = common_phrases.find_common_ngrams(
            self.bills, block_keys, COMMON_NAME_BILLS
        )
        if not common_ngrams:
            run_signatures = (
                with_signatures(df, side, threshold_pct) for side, df in sides.items()
            )
            return tuple(df.drop("run_first", "run_last") for df in run_signatures)

        def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
            return run_concurrently(
                self.bills.sparkSession, *(partial(materialize, df) for df in dfs)
            )

        payers, bills = materialize_all(
            *(
                common_phrases.with_phrases(df, side, block_keys, common_ngrams)
                for side, df in sides.items()
            )
        )
        run_signatures = common_phrases.separate_shared_anchors(
            with_signatures(payers, "a", threshold_pct),
            with_signatures(bills, "b", threshold_pct),
            block_keys,
        )
        if not pooled_too:
            # Keys that start with the same phrase share a pool if the phrase contains a token.
            is_pooled = f"p.first = 1 AND left(key_a, p.last) RLIKE '{TOKEN}'"
            payers = derive(payers, phrases=f"filter(phrases, p -> NOT ({is_pooled}))")
        remainder_signatures = (
            common_phrases.add_remainder_signatures(
                payers, bills, "a", block_keys, threshold_pct
            ),
            common_phrases.add_remainder_signatures(
                bills, payers, "b", block_keys, threshold_pct
            ),
        )
        return tuple(
            materialize_all(
                *map(DataFrame.unionByName, run_signatures, remainder_signatures)
            )
        )

    def _meet(self, payers: DataFrame, bills: DataFrame, wanted: str) -> DataFrame:
        # A single expression fixes the predicate evaluation order, cheapest first.
        condition = f"if({ratio_may_exceed(self.threshold_pct)}, {wanted}, false)"
        pairs = salted_inner_join(payers, bills, ["signature", *self.block], condition)
        return pairs.select(*self.pair_columns).distinct()

    def ratio_candidates(self, wanted: str, pooled_too: bool = True) -> DataFrame:
        """Return pairs that satisfy the ``wanted`` predicate and may exceed the ratio threshold.

        If ``pooled_too`` is false, pairs that share a pool may be omitted.
        """
        block_keys, sides, candidate_dfs = self.block, (self.payers, self.bills), []
        sizes = materialize(key_tiles.count_block_sizes(*sides, block_keys))
        is_oversized = f"least(_payers, _bills) > {TILED_BLOCK_KEYS}"
        oversized_blocks = Lookup(sizes.filter(is_oversized), block_keys)
        if not oversized_blocks.is_empty:
            payers, bills = (
                oversized_blocks.join(df, df.columns, "left_semi") for df in sides
            )
            signature_dfs = replace(self, payers=payers, bills=bills).signed(pooled_too)
            candidate_dfs.append(self._meet(*signature_dfs, wanted))
            if sizes.filter(
                f"_payers > 0 AND _bills > 0 AND NOT {is_oversized}"
            ).isEmpty():
                return candidate_dfs[0]
            sides = [oversized_blocks.join(df, df.columns, "left_anti") for df in sides]
        tile_candidates = key_tiles.find_candidates_by_tile(
            *sides,
            sizes,
            block_keys,
            self.threshold_pct,
            ascending=wanted == ASCENDING_KEYS_CONDITION,
            group_of=None if pooled_too else lambda key: f"{pools_expr(key)}[0]",
        )
        return reduce(
            DataFrame.unionByName, candidate_dfs, tile_candidates.filter(wanted)
        )

    def unpooled_candidates(self) -> DataFrame:
        """Return candidates that share no pool and can therefore match only by ratio."""
        return self.ratio_candidates(f"NOT {_shares_pool_expr()}", pooled_too=False)

    def unpooled_matches(self) -> DataFrame:
        """Return matching pairs that share no pool."""
        return self.confirm(self.unpooled_candidates())

    def pooled_pairs(self, payer_pools: DataFrame, wanted: str = "true") -> DataFrame:
        """Join the given payers to the bills in their pools, emitting each pair once."""
        condition = f"pool = array_min({SHARED_POOLS_EXPR}) AND {wanted}"
        pairs = salted_inner_join(
            payer_pools,
            explode_pools(self.bills, "b"),
            ["pool", *self.block],
            condition,
        )
        return pairs.select(*self.pair_columns)

    def pool_totals(self, side: str, totals: Mapping[str, str]) -> DataFrame:
        """Explode one side by pool and join it to the other side's per-pool aggregates."""
        sides = {
            "a": explode_pools(self.payers, "a"),
            "b": explode_pools(self.bills, "b"),
        }
        side_df = sides.pop(side)
        pool_keys = ["pool", *self.block]
        (other_df,) = sides.values()
        per_pool = other_df.groupBy(*pool_keys).agg(*to_aliased_columns(totals))
        return lookup_join(side_df, per_pool, pool_keys, side_df.columns, "inner")
