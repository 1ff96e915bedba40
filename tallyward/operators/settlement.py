"""Greedy one-to-one matching of payments to bills, best fit first.

Candidate pairs are accepted in order of match rule, amount difference, bill and payment, unless
either side is already matched. The full candidate set is never enumerated. Instead, each entry is
assigned to *pools* in which every bill matches every payment. A *slot* holds one side's entries for
one pool and amount. A pool's best pair always comes from two slots that are adjacent by amount.

A block whose pools have at most ``TASK_ROWS`` members is settled in one task. A larger block is
processed rule by rule, split into connected components of pools linked by shared entries. A
component that is still too large is range-partitioned by amount. Each task settles the pairs that
no other range can affect, and only the remainder goes into another pass. Amounts that are too
frequent to fit in a range are matched with joins.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tallyward.conventions import MONEY_BALANCE
from tallyward.functions.sql_text import to_aliased_columns, derive, names
from tallyward.functions.text import match_key
from tallyward.operators import grid
from tallyward.operators.components import connected_components
from tallyward.operators.joins import (
    lookup_join,
    salted_inner_join,
    split_by_group_size,
    repartition_for_compute,
)
from tallyward.operators.matching import find_high_ratio_pairs
from tallyward.operators.name_join import pools_expr
from tallyward.operators.ordering import number_within_groups
from tallyward.operators.reconciliation import (
    IS_BILL,
    IS_PAYMENT,
    select_bills,
    select_payments,
)
from tallyward.session import materialize, register_module_by_value

TASK_ROWS = 200_000

_EQUAL, _RATIO, _TOKEN = range(3)
_ENTRY_KEY = ["ledger", "entry_id"]
_MEMBER_COLUMNS = ["rule", "pool", "cents", *_ENTRY_KEY]
_PAIRS_SCHEMA = pa.schema(
    {"channel": pa.string(), "entry_id": pa.int64(), "closing_id": pa.int64()}
)

register_module_by_value(__name__)


def match_greedy_best_fit(
    members: Iterable[tuple], below: int | None = None, above: int | None = None
) -> Iterator[tuple[str, int, int]]:
    """Greedily match one group using a min-heap of candidate pairs from adjacent slots.

    Each member is (rule, pool, cents, ledger, entry_id). A candidate goes stale when one of its
    entries is matched through another pool, and is refreshed when popped. Empty slots are unlinked.

    If the members cover only one range of their group, ``below`` and ``above`` are the nearest
    amounts outside it. A candidate is deferred if an outside entry is close enough to take priority.
    Its own entries are then unresolved too, so the bounds are narrowed to exclude them.
    """
    below = -math.inf if below is None else below
    above = math.inf if above is None else above
    entries_by_slot = defaultdict(list)
    for rule, pool, cents, ledger, entry_id in members:
        entries_by_slot[rule, pool, cents, ledger == "closing"].append(
            (ledger, entry_id)
        )
    slots = sorted(entries_by_slot)
    queues = [sorted(entries_by_slot[slot], reverse=True) for slot in slots]
    next_slot = {index: index + 1 for index in range(len(slots))}
    prev_slot = {index: index - 1 for index in range(len(slots))}
    candidates, matched = [], set()

    def push_candidate(left: int, right: int) -> None:
        if left >= 0 and right < len(slots):
            (*left_pool, low, left_is_bill), (*right_pool, high, right_is_bill) = (
                slots[left],
                slots[right],
            )
            if left_pool == right_pool and left_is_bill != right_is_bill:
                bill_slot, payment_slot = (
                    (left, right) if left_is_bill else (right, left)
                )
                priority = (
                    left_pool[0],
                    high - low,
                    queues[bill_slot][-1],
                    queues[payment_slot][-1],
                )
                heapq.heappush(candidates, (*priority, left, right))

    for index in range(len(slots)):
        push_candidate(index, index + 1)
    while candidates:
        _, _, bill, payment, left, right = heapq.heappop(candidates)
        if not (queues[left] and queues[right]):
            continue
        if bill not in matched and payment not in matched:
            low, high = slots[left][2], slots[right][2]
            near_lower_bound = low - below <= high - low
            near_upper_bound = above - high <= high - low
            if near_lower_bound or near_upper_bound:
                below = max(below, high) if near_lower_bound else below
                above = min(above, low) if near_upper_bound else above
                continue
            matched.update((bill, payment))
            yield *payment, bill[1]
        for queue in (queues[left], queues[right]):
            while queue and queue[-1] in matched:
                queue.pop()
        left = left if queues[left] else prev_slot[left]
        right = right if queues[right] else next_slot[right]
        next_slot[left], prev_slot[right] = right, left
        push_candidate(left, right)


def _settle_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (
        row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))
    )
    pairs = []
    for (_, below, above), group in groupby(rows, itemgetter(0, 1, 2)):
        pairs += match_greedy_best_fit((row[3:] for row in group), below, above)
        if len(pairs) >= 10_000:
            yield pa.record_batch(list(zip(*pairs)), _PAIRS_SCHEMA)
            pairs = []
    if pairs:
        yield pa.record_batch(list(zip(*pairs)), _PAIRS_SCHEMA)


def _settle_in_partitions(members: DataFrame, group: Sequence[str]) -> DataFrame:
    group_expr = f"to_json(struct({names(*group)})) AS group"
    keyed = members.selectExpr(group_expr, "below", "above", *_MEMBER_COLUMNS)
    sorted_members = repartition_for_compute(keyed, ["group"]).sortWithinPartitions(
        "group"
    )
    return sorted_members.mapInArrow(
        _settle_sorted_batches, from_arrow_schema(_PAIRS_SCHEMA)
    )


def _settle_small_groups(
    members: DataFrame, group: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the pairs for groups that fit in one task, and larger groups' members or ``None``."""
    small, large = split_by_group_size(members, group, TASK_ROWS)
    return (
        _settle_in_partitions(
            derive(small, below="bigint(NULL)", above="bigint(NULL)"), group
        ),
        large,
    )


def _settle_ranges(members: DataFrame, group: Sequence[str]) -> tuple[DataFrame, bool]:
    """Return the pairs resolvable within amount ranges, and whether the ranges cover every amount.

    Each amount is assigned to the range of its first member. An amount with more members than the
    range size is therefore last in its range, and is excluded from it.
    """
    range_size = max(TASK_ROWS // 2, 1)
    amount_key = [*group, "cents"]
    range_key = [*group, "part"]
    numbered = materialize(
        number_within_groups(members, group, ["cents", "pool", *_ENTRY_KEY], "place")
    )
    amounts = numbered.groupBy(*amount_key).agg(
        *to_aliased_columns(first="min(place)", last="max(place)")
    )
    amounts = materialize(
        derive(
            amounts,
            part=f"if(last - first < {range_size}, first div {range_size}, NULL)",
        )
    )
    bounds = (
        amounts.dropna(subset="part")
        .groupBy(*range_key)
        .agg(*to_aliased_columns(places="array(min(first) - 1, max(last) + 1)"))
        .selectExpr(*range_key, "posexplode(places) AS (is_upper, place)")
        .join(numbered, [*group, "place"], "left")
        .groupBy(*range_key)
        .agg(
            *to_aliased_columns(
                below="min_by(cents, is_upper)", above="max_by(cents, is_upper)"
            )
        )
    )
    ranges = amounts.join(bounds, range_key).select(
        *amount_key, "part", "below", "above"
    )
    pairs = _settle_in_partitions(
        lookup_join(numbered, ranges, amount_key, _ENTRY_KEY, "inner"), range_key
    )
    return materialize(pairs), amounts.where("part IS NULL").isEmpty()


def _build_ratio_pools(entries: DataFrame, block: Sequence[str]) -> DataFrame:
    """Pool each pair of similar keys under the key with more entries, to avoid replicating it."""
    payment_keys, bill_keys = (
        entries.where(f"side = {side}")
        .groupBy(*block, "key")
        .count()
        .toDF(*block, f"key_{suffix}", f"entries_{suffix}")
        for side, suffix in enumerate("ab")
    )
    pairs = find_high_ratio_pairs(payment_keys, bill_keys, block, "key_a <> key_b")
    pool_id_expr = "if(entries_a > entries_b, 'a' || key_a, 'b' || key_b) AS pool"
    memberships = pairs.selectExpr(
        *block, pool_id_expr, "posexplode(array(key_a, key_b)) AS (side, key)"
    )
    return materialize(memberships.distinct())


def _build_pool_members(entries: DataFrame, block: Sequence[str]) -> DataFrame:
    """Return one row per entry and pool.

    A pair may also share a pool under a later rule, but by then one of its entries is matched.
    """
    entries = materialize(
        entries.withColumn("key", match_key("patient")).selectExpr(
            *block,
            *_ENTRY_KEY,
            "key",
            f"int({IS_BILL}) AS side",
            "bigint(amount * 100) AS cents",
        )
    )
    by_rule = {
        _EQUAL: derive(entries, pool="key"),
        _RATIO: salted_inner_join(
            entries, _build_ratio_pools(entries, block), ["key", "side", *block]
        ),
        _TOKEN: derive(entries, pool=f"explode({pools_expr('key')})"),
    }
    members = (
        derive(df, rule=str(rule)).select(*block, *_MEMBER_COLUMNS)
        for rule, df in by_rule.items()
    )
    return reduce(DataFrame.union, members)


def _drop_paired_members(members: DataFrame, pairs: DataFrame) -> DataFrame:
    payments = pairs.selectExpr("channel AS ledger", "entry_id")
    matched = payments.union(pairs.selectExpr("'closing'", "closing_id"))
    return members.join(matched, _ENTRY_KEY, "left_anti")


def _assign_components(members: DataFrame, block: Sequence[str]) -> DataFrame:
    """Keep pools that have both bills and payments, and assign each its connected ``component``."""
    pool_key = [*block, "pool"]
    pool_sides = members.groupBy(*pool_key).agg(
        *to_aliased_columns(both=f"min({IS_BILL}) < max({IS_BILL})")
    )
    members = materialize(
        lookup_join(
            members, pool_sides.where("`both`"), pool_key, _ENTRY_KEY, "left_semi"
        )
    )
    min_pools = members.groupBy(*_ENTRY_KEY).agg(
        *to_aliased_columns(neighbour="min(pool)")
    )
    edges = members.join(min_pools, _ENTRY_KEY).withColumnRenamed("pool", "node")
    components = connected_components(edges, block).withColumnRenamed("node", "pool")
    with_components = lookup_join(members, components, pool_key, _ENTRY_KEY)
    return materialize(derive(with_components, component="nvl(component, pool)"))


def _min_per_side_aggs(value: str) -> dict[str, str]:
    sides = {"bill": IS_BILL, "payment": IS_PAYMENT}
    return {
        side: f"min(if({condition}, {value}, NULL))"
        for side, condition in sides.items()
    }


def _find_best_candidates(members: DataFrame, block: Sequence[str]) -> DataFrame:
    """Return the slots of each entry's best candidate pair.

    ``turn`` is the entry's position in its own slot, and ``next`` is its second-best fit. Its
    candidates in a pool are the other side's nearest amounts at or below and at or above its own.
    """
    pool_key = [*block, "pool"]
    first_entry_aggs = to_aliased_columns(
        _min_per_side_aggs("struct(cents, struct(ledger, entry_id) AS entry)")
    )
    slots = members.groupBy(*pool_key, "cents").agg(*first_entry_aggs)
    slots = materialize(number_within_groups(slots, pool_key, ["cents"], "row_no"))
    nearest_below, nearest_above = (
        grid.forward_fill(
            grid.paginate(ordered_slots, pool_key, facts={}),
            ["bill", "payment"],
            pool_key,
        )
        for ordered_slots in (slots, derive(slots, row_no="-row_no"))
    )
    ranked = number_within_groups(
        derive(members, side=IS_BILL), [*pool_key, "cents", "side"], _ENTRY_KEY, "turn"
    )
    candidate_expr = """struct(
        struct(abs(other.cents - cents) AS gap, other.entry) AS fit,
        pool,
        if(side, cents, other.cents) AS billed,
        if(side, other.cents, cents) AS paid,
        turn)"""
    return (
        salted_inner_join(
            ranked,
            materialize(nearest_below.union(nearest_above)),
            [*pool_key, "cents"],
        )
        .selectExpr("*", "if(side, payment, bill) AS other")
        .where("other IS NOT NULL")
        .groupBy(*block, *_ENTRY_KEY)
        .agg(*to_aliased_columns(offers=f"sort_array(collect_set({candidate_expr}))"))
        .selectExpr(
            *block,
            *_ENTRY_KEY,
            "inline(slice(offers, 1, 1))",
            "get(offers, 1).fit AS next",
        )
    )


def find_mutual_best_pairs(members: DataFrame, block: Sequence[str]) -> DataFrame:
    """Find pairs guaranteed to match under one rule, using only joins; at least one per group.

    When a bill slot and a payment slot are each other's best candidate, their entries are paired
    in order until either side has a better candidate in another slot.
    """
    slot_pair_key = [*block, "pool", "billed", "paid"]
    candidates = (
        _find_best_candidates(members, block)
        .groupBy(*slot_pair_key, "turn")
        .agg(
            *to_aliased_columns(
                _min_per_side_aggs("struct(struct(ledger, entry_id) AS entry, next)")
            )
        )
    )
    for side, other_side in (("bill", "payment"), ("payment", "bill")):
        fit_expr = f"struct(abs(billed - paid) AS gap, {other_side}.entry)"
        candidates = candidates.where(
            f"{side} IS NOT NULL AND ({fit_expr} <= {side}.next) IS NOT FALSE"
        )
    contiguous = number_within_groups(
        candidates, slot_pair_key, ["turn"], "agreed_before"
    ).where("agreed_before = turn")
    return contiguous.selectExpr(
        "payment.entry.ledger AS channel",
        "payment.entry.entry_id",
        "bill.entry.entry_id AS closing_id",
    )


def _thin_out(members: DataFrame, block: Sequence[str]) -> DataFrame:
    """Partially match groups that are too large for one task, returning at least one pair."""
    pairs, all_in_ranges = _settle_ranges(members, [*block, "component"])
    if all_in_ranges and not pairs.isEmpty():
        return pairs
    return pairs.union(find_mutual_best_pairs(members, block)).distinct()


def _settle_large_blocks(
    members: DataFrame, block: Sequence[str]
) -> Iterator[DataFrame]:
    for rule in (_EQUAL, _RATIO, _TOKEN):
        while not (remaining := members.where(f"rule = {rule}")).isEmpty():
            with_components = _assign_components(remaining, block)
            pairs, large = _settle_small_groups(with_components, [*block, "component"])
            pairs = materialize(
                pairs if large is None else pairs.union(_thin_out(large, block))
            )
            pending_rules_filter = f"rule >= {rule + (large is None)}"
            members = materialize(
                _drop_paired_members(members.where(pending_rules_filter), pairs)
            )
            yield pairs


def settle_one_to_one(entries: DataFrame, block: Sequence[str]) -> DataFrame:
    """Return every payment with its bill's ``closing_id`` and ``difference``, or nulls if unmatched.

    Entries can be paired only if they have positive amounts, the same block and matching names.
    """
    eligible = entries.where("amount > 0").dropna(subset=list(block))
    pairs, large = _settle_small_groups(
        materialize(_build_pool_members(eligible, block)), block
    )
    if large is not None:
        pairs = reduce(DataFrame.union, _settle_large_blocks(large, block), pairs)
    payments = select_payments(entries).selectExpr(
        "ledger AS channel", "entry_id", "amount AS paid"
    )
    bills = select_bills(entries).selectExpr(
        "entry_id AS closing_id", "amount AS billed"
    )
    difference_expr = f"CAST(billed - paid AS {MONEY_BALANCE}) AS difference"
    settled = payments.join(
        pairs.join(bills, "closing_id"), ["channel", "entry_id"], "left"
    )
    return settled.selectExpr("channel", "entry_id", "closing_id", difference_expr)
