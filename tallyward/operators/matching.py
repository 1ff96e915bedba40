"""Fuzzy matching of payment names to bill names within a block, such as a clinic and date.

The match rules are defined in ``name_join``. All functions take entries with an ``entry_id`` and a
normalized ``patient``. Only ``similar_name_pairs`` enumerates every matching pair; the others
avoid full enumeration on skewed blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from tallyward.functions.similarity import (
    DEFAULT_THRESHOLD_PCT,
    RATIO,
    find_first_similar,
)
from tallyward.functions.sql_text import to_aliased_columns, derive
from tallyward.functions.text import match_key
from tallyward.operators.joins import lookup_join
from tallyward.operators.name_join import (
    SHARED_POOLS_EXPR,
    Blocks,
    SkewedBlocks,
    explode_pools,
    with_match_rule,
)
from tallyward.session import materialize

_NAME_COLUMNS = (["payment_name", "key_a"], ["closing_name", "key_b"])
_KEY_COLUMNS = (["key_a"], ["key_b"])
_BILL_STRUCT = "struct(closing_id, closing_name)"
_FIRST_BILL_AGG = {"bill": f"min({_BILL_STRUCT})"}


def _build_blocks(
    payments: DataFrame, bills: DataFrame, block_keys: Sequence[str], threshold_pct: int
) -> Blocks:
    payers = payments.withColumnRenamed("patient", "payment_name")
    bill_names = bills.selectExpr(
        *block_keys, "entry_id AS closing_id", "patient AS closing_name"
    )
    return Blocks(
        payers.withColumn("key_a", match_key("payment_name")),
        bill_names.withColumn("key_b", match_key("closing_name")),
        list(block_keys),
        threshold_pct,
    )


def similar_name_pairs(
    payments: DataFrame,
    bills: DataFrame,
    block_keys: Sequence[str],
    threshold_pct: int = DEFAULT_THRESHOLD_PCT,
) -> DataFrame:
    """Return distinct ``payment_name``/``closing_name`` matches per block, with rule and ratio."""
    small, skewed = _build_blocks(payments, bills, block_keys, threshold_pct).split()
    candidates = small.condense(*_NAME_COLUMNS).screen().drop("pooled")
    if skewed:
        names = skewed.condense(*_NAME_COLUMNS)
        pooled = names.pooled_pairs(explode_pools(names.payers, "a"))
        candidates = candidates.unionByName(pooled).unionByName(
            names.unpooled_candidates()
        )
    return (
        with_match_rule(candidates, threshold_pct)
        .filter("match_rule IS NOT NULL")
        .select(*block_keys, "payment_name", "closing_name", "match_rule", "ratio")
    )


def find_high_ratio_pairs(
    keys_a: DataFrame,
    keys_b: DataFrame,
    block_keys: Sequence[str],
    condition: str,
    threshold_pct: int = DEFAULT_THRESHOLD_PCT,
) -> DataFrame:
    """Return each block's key pairs that satisfy ``condition`` and exceed the ratio threshold.

    Each input has one row per block and key (``key_a`` or ``key_b``), and is read several times.
    """
    small, skewed = Blocks(keys_a, keys_b, list(block_keys), threshold_pct).split()
    candidates = small.screen().filter(condition).drop("pooled")
    if skewed:
        candidates = candidates.unionByName(skewed.ratio_candidates(condition))
    return derive(small.confirm(candidates), ratio=RATIO).drop("matched")


def align_names(
    payments: DataFrame,
    bills: DataFrame,
    block_keys: Sequence[str],
    threshold_pct: int = DEFAULT_THRESHOLD_PCT,
) -> DataFrame:
    """Replace each payment's name with that of the first matching bill in its block.

    The bill with the lowest ``entry_id`` is selected, even if a later one matches exactly. Adds
    that bill's ``closing_id`` and preserves the original name in ``payment_name``. ``payments``
    must not contain duplicate rows.
    """
    small, skewed = _build_blocks(payments, bills, block_keys, threshold_pct).split()
    payment_columns = small.payers.columns
    candidate_expr = (
        f"struct({_BILL_STRUCT} AS bill, if(pooled, NULL, key_b) AS doubtful_key)"
    )
    aligned = (
        small.screen("left")
        .groupBy(*payment_columns)
        .agg(*to_aliased_columns(offers=f"sort_array(collect_list({candidate_expr}))"))
        .withColumn(
            "chosen", find_first_similar("key_a", "offers.doubtful_key", threshold_pct)
        )
        .selectExpr(*payment_columns, "get(offers, chosen).bill AS bill")
    )
    if skewed:
        keys = skewed.condense(*_KEY_COLUMNS, _FIRST_BILL_AGG)
        payer_key = [*block_keys, "key_a"]
        pool_matches = keys.pool_totals("a", {"bill": "min(bill)"}).select(
            *payer_key, "bill"
        )
        matches = pool_matches.union(keys.unpooled_matches().select(*payer_key, "bill"))
        first_bills = matches.groupBy(*payer_key).agg(
            *to_aliased_columns(bill="min(bill)")
        )
        skewed_aligned = lookup_join(
            skewed.payers, first_bills, payer_key, spread_by=["entry_id"]
        )
        aligned = aligned.unionByName(skewed_aligned)
    return aligned.selectExpr(
        "* EXCEPT (key_a, bill)",
        "nvl(bill.closing_name, payment_name) AS patient",
        "bill.closing_id",
    )


def _aggregate_pool_groups(blocks: SkewedBlocks) -> DataFrame:
    payer_key = [*blocks.block, "key_a"]
    aggs = {"names": "sum(names)", "entries": "sum(entries)", "bill": "min(bill)"}
    pool_aggs = to_aliased_columns(
        largest="max(struct(names, pool, entries, bill))", pools="collect_list(pool)"
    )
    per_payer = materialize(
        blocks.pool_totals("a", aggs)
        .groupBy(*payer_key)
        .agg(*pool_aggs)
        .join(derive(blocks.bills, key_a="key_b"), payer_key, "left")
    )
    exact_matches = per_payer.filter("key_b IS NOT NULL").drop("largest", "pools")
    largest_pool_remainder = per_payer.selectExpr(
        *payer_key,
        "largest.bill",
        "largest.names - nvl(names, 0) AS names",
        "largest.entries - nvl(entries, 0) AS entries",
    )
    smaller_pools = per_payer.selectExpr(
        *payer_key,
        "largest.pool AS largest",
        "explode(array_remove(pools, largest.pool)) AS pool",
    )
    pairs = blocks.pooled_pairs(
        smaller_pools, f"NOT array_contains({SHARED_POOLS_EXPR}, largest)"
    )
    return exact_matches.unionByName(pairs).unionByName(
        largest_pool_remainder, allowMissingColumns=True
    )


def find_matching_bill_groups(
    payments: DataFrame,
    bills: DataFrame,
    block_keys: Sequence[str],
    threshold_pct: int = DEFAULT_THRESHOLD_PCT,
) -> DataFrame:
    """Return the bills matching each block's ``key_a`` as disjoint groups that are safe to sum.

    Each group has a count of distinct ``names``, a count of ``entries`` and its first ``bill``. It
    covers either all bills of one ``key_b`` or, when ``key_b`` is null, the remainder of the
    payer's largest pool, so that pool is never enumerated. ``matched`` is null if the group matches
    regardless of the threshold.
    """
    small, skewed = _build_blocks(payments, bills, block_keys, threshold_pct).split()
    aggs = {
        **_FIRST_BILL_AGG,
        "names": "count(DISTINCT closing_name)",
        "entries": "count(*)",
    }
    groups = small.condense(*_KEY_COLUMNS, aggs).matches()
    if skewed:
        keys = skewed.condense(*_KEY_COLUMNS, aggs)
        for skewed_groups in (_aggregate_pool_groups(keys), keys.unpooled_matches()):
            groups = groups.unionByName(skewed_groups, allowMissingColumns=True)
    return groups


def build_name_edges(
    payments: DataFrame,
    bills: DataFrame,
    block_keys: Sequence[str],
    threshold_pct: int = DEFAULT_THRESHOLD_PCT,
) -> DataFrame:
    """Return a reduced edge list with the same connected components as the full match graph.

    Each edge links a ``payment_name`` to a ``closing_name``. Where every payer of one group matches
    every bill of another, each name is linked only to the minimum name on the other side.
    """
    edge_columns = [*block_keys, "payment_name", "closing_name"]
    small, skewed = _build_blocks(payments, bills, block_keys, threshold_pct).split()
    edges = small.condense(*_NAME_COLUMNS).matches().select(*edge_columns)
    if not skewed:
        return edges

    def min_name_per_key(df: DataFrame, side: str, column: str) -> DataFrame:
        return df.groupBy(*block_keys, f"key_{side}").agg(
            *to_aliased_columns({column: f"min({column})"})
        )

    names = skewed.condense(*_NAME_COLUMNS)
    keys = replace(
        names,
        payers=min_name_per_key(names.payers, "a", "payment_name"),
        bills=min_name_per_key(names.bills, "b", "closing_name"),
    )
    key_pairs = materialize(keys.unpooled_matches())
    edges = edges.union(key_pairs.select(*edge_columns))
    for side_df, side, neighbor_column in (
        (names.payers, "a", "closing_name"),
        (names.bills, "b", "payment_name"),
    ):
        pool_edges = names.pool_totals(
            side, {neighbor_column: f"min({neighbor_column})"}
        )
        neighbors = min_name_per_key(key_pairs, side, neighbor_column)
        join_keys = [*block_keys, f"key_{side}"]
        ratio_edges = lookup_join(
            side_df, neighbors, join_keys, side_df.columns, "inner"
        )
        edges = edges.union(pool_edges.select(*edge_columns)).union(
            ratio_edges.select(*edge_columns)
        )
    return edges
