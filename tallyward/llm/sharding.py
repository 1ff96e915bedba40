"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Each shard owns many virtual nodes, and a key maps to the first node clockwise from its hash. No
shard may exceed its capacity, so keys whose shard is full overflow clockwise to the next node whose
shard has spare capacity (Mirrokni, Thorup and Zadimoghaddam, 2018).

All keys in an *arc*, the hash range that ends at a node, probe the same shards in the same order.
Overflow is therefore computed from one count per arc, regardless of data size, and a row's rank
within its arc determines its shard and slot. This takes one count and one shuffle. Where a hot key
skews part of the ring, a distributed range sort produces the same ranks.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.sql_text import derive, names, over
from tallyward.llm.frames import literal_table, pack_columns, unpack_columns
from tallyward.operators.ordering import number_within_groups
from tallyward.session import materialize, get_shuffle_partitions

# A ring sector is skewed if its row count exceeds both this and the mean per shuffle partition.
SECTOR_ROWS = 20_000


class VirtualNode(NamedTuple):
    """One of a shard's positions on the hash ring."""

    position: int
    shard: int
    replica: int


class _Placement(NamedTuple):
    """A range of ranks in one arc, mapped to a range of slots in one shard."""

    first_rank: int
    rows: int
    shard: int
    first_slot: int


def build_hash_ring(
    num_shards: int, virtual_nodes: int, seed: int = 0
) -> list[VirtualNode]:
    """Return the virtual nodes in clockwise order. A shard's nodes don't depend on other shards."""

    def hash_node(shard: int, replica: int) -> int:
        digest = hashlib.blake2b(
            f"{seed}:{shard}:{replica}".encode(), digest_size=8
        ).digest()
        return int.from_bytes(digest, signed=True)

    return sorted(
        VirtualNode(hash_node(shard, replica), shard, replica)
        for shard in range(num_shards)
        for replica in range(virtual_nodes)
    )


def shard_capacities(rows: int, num_shards: int, slack: float) -> list[int]:
    """Return each shard's maximum row count. With zero slack, they sum to exactly ``rows``."""
    if slack:
        return [math.ceil((1 + slack) * rows / num_shards)] * num_shards
    return [
        rows // num_shards + (shard < rows % num_shards) for shard in range(num_shards)
    ]


def _arc_index(position: str, ring: Sequence[VirtualNode]) -> str:
    """Build SQL that binary searches for the index of the first node at or after ``position``."""
    positions = ",".join(str(node.position) for node in ring)
    positions_sql = f"cast(split('{positions}', ',') AS array<bigint>)"
    step_sizes = ", ".join(
        str(1 << bit) for bit in reversed(range(len(ring).bit_length()))
    )
    advance_sql = f"if(get({positions_sql}, passed + step - 1) < {position}, passed + step, passed)"
    return f"aggregate(array({step_sizes}), 0, (passed, step) -> {advance_sql}) % {len(ring)}"


def _place_arcs(
    ring: Sequence[VirtualNode],
    arc_counts: Mapping[int, int],
    capacities: Sequence[int],
) -> dict[int, list[_Placement]]:
    """Fill each shard from its own arcs, then assign the overflow clockwise.

    A shard's highest-numbered replicas always overflow first, so that few assignments change when
    rows or shards are added.
    """
    shard_loads = [0] * len(capacities)
    assigned_counts = Counter()
    placements = defaultdict(list)

    def assign_rows(arc: int, shard: int) -> None:
        if rows := min(
            arc_counts[arc] - assigned_counts[arc],
            capacities[shard] - shard_loads[shard],
        ):
            placements[arc].append(
                _Placement(assigned_counts[arc], rows, shard, shard_loads[shard])
            )
            assigned_counts[arc] += rows
            shard_loads[shard] += rows

    arcs = sorted(arc_counts, key=lambda arc: (ring[arc].replica, arc))
    for arc in arcs:
        assign_rows(arc, ring[arc].shard)
    for arc in arcs:
        probe_index = arc
        while assigned_counts[arc] < arc_counts[arc]:
            probe_index = (probe_index + 1) % len(ring)
            assign_rows(arc, ring[probe_index].shard)
    return placements


def _iter_sector_placements(
    counts: Sequence[tuple[int, int, int]],
    ring: Sequence[VirtualNode],
    num_shards: int,
    slack: float,
) -> Iterator[tuple]:
    """Yield each arc's placements once per sector, with ranks relative to that sector's start."""
    arc_counts, sector_offsets = Counter(), {}
    for arc, sector, rows in sorted(counts):
        sector_offsets[arc, sector] = arc_counts[arc]
        arc_counts[arc] += rows
    placements = _place_arcs(
        ring, arc_counts, shard_capacities(arc_counts.total(), num_shards, slack)
    )
    for (arc, sector), offset in sector_offsets.items():
        for first_rank, rows, shard, first_slot in placements[arc]:
            yield arc, sector, first_rank - offset, rows, shard, first_slot, ring[
                arc
            ].shard


def _with_sector_rank(
    hashed_docs: DataFrame, counts: Sequence[tuple[int, int, int]], tiebreaker_sql: str
) -> DataFrame:
    """Add each row's ``rank`` in its arc and sector, ordered by position and ``tiebreaker_sql``."""
    sector_counts = Counter()
    for _, sector, rows in counts:
        sector_counts[sector] += rows
    skew_threshold = max(
        SECTOR_ROWS,
        sector_counts.total() / get_shuffle_partitions(hashed_docs.sparkSession),
    )
    skewed_sectors = [
        sector for sector, rows in sector_counts.items() if rows > skew_threshold
    ]
    is_skewed = F.col("sector").isin(skewed_sectors)
    partition_cols = ["arc", "sector"]

    rank_sql = f"row_number() {over(partition_cols, f'position, {tiebreaker_sql}')} - 1"
    ranked = derive(hashed_docs.filter(~is_skewed), rank=rank_sql)
    if not skewed_sectors:
        return ranked
    # Duplicates are interchangeable, so any unique id breaks ties. Materialize to keep it stable.
    skewed_docs = materialize(
        derive(hashed_docs.filter(is_skewed), copy="monotonically_increasing_id()")
    )
    order_cols = ["position", F.expr(tiebreaker_sql), "copy"]
    return ranked.unionByName(
        number_within_groups(
            skewed_docs, partition_cols, order_cols, "rank", hashed_docs.columns
        )
    )


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``shard``, gapless zero-based ``slot`` within it, and ring ``home_shard``.

    No shard gets more than ``1 + slack`` times the mean row count, rounded up. With zero slack,
    shard sizes differ by at most one. More slack or virtual nodes reduce overflow from home shards.

    Every row is assigned, and empty input gives empty output. Null keys hash like any other value.
    Rows with duplicate keys each get their own slot, in an order determined by their contents.
    Existing columns with the three output names are overwritten. ``docs`` is read more than once,
    so its keys must be deterministic.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "Sharding needs a shard, a virtual node and a slack of at least zero."
        )
    spark = docs.sparkSession
    ring = build_hash_ring(num_shards, virtual_nodes, seed)
    # Split the ring into equal sectors, so that no single task ranks a long arc on a large cluster.
    sector_bits = (4 * get_shuffle_partitions(spark)).bit_length()
    hashed_docs = derive(
        pack_columns(docs, position=f"xxhash64({seed}, {names(key)})"),
        arc=_arc_index("position", ring),
        sector=f"shiftright(position, {64 - sector_bits})",
    )
    counts = hashed_docs.groupBy("arc", "sector").count().collect()
    routing_table = literal_table(
        spark,
        _iter_sector_placements(counts, ring, num_shards, slack),
        "arc int, sector bigint, first_rank bigint, rows bigint, shard int, first_slot bigint, "
        "home_shard int",
    )
    hashable_cols = [
        name
        for name, dtype in docs.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    hash_args_sql = ", ".join(f"original.{names(name)}" for name in hashable_cols)
    sharded_docs = (
        _with_sector_rank(hashed_docs, counts, f"xxhash64({hash_args_sql})")
        .join(F.broadcast(routing_table), ["arc", "sector"])
        .filter("rank >= first_rank AND rank < first_rank + rows")
    )
    slot_sql = "first_slot + rank - first_rank"
    return unpack_columns(
        sharded_docs, {"shard": "shard", "slot": slot_sql, "home_shard": "home_shard"}
    )


def write_shards(
    sharded_docs: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write ``assign_shards`` output as Parquet, under ``shard=<n>/part=<m>`` in a new directory.

    Part m is a single file sorted by slot, starting at ``m * rows_per_file``. This lets a loader
    resume at any slot, and lets tasks write one shard in parallel. An existing ``part`` column is
    overwritten. Empty input produces a directory with no partitions.
    """
    if rows_per_file < 1:
        raise ValueError("A file needs room for a row.")
    partitioned = derive(sharded_docs, part=f"slot div {rows_per_file}").repartition(
        "shard", "part"
    )
    ordered = partitioned.sortWithinPartitions("shard", "part", "slot")
    ordered.write.option("maxRecordsPerFile", 0).partitionBy("shard", "part").parquet(
        path
    )
