"""Connected components of many independent graphs, a few of which may be very large."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyward.functions.sql_text import to_aliased_columns
from tallyward.operators.joins import lookup_join, split_by_group_size
from tallyward.session import materialize, register_module_by_value

TASK_EDGES = 100_000

register_module_by_value(__name__)


def _union_find(edges: pa.Table) -> pa.Table:
    parents: dict[str, str] = {}

    def find_root(node: str) -> str:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for src, dst in zip(edges["node"].to_pylist(), edges["neighbour"].to_pylist()):
        parents[find_root(src)] = find_root(dst)
    nodes = list(parents)
    scope = edges.drop_columns(["node", "neighbour"]).take([0] * len(nodes))
    return scope.append_column("node", pa.array(nodes)).append_column(
        "component", pa.array([find_root(node) for node in nodes])
    )


def _local_components(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    schema = edges.withColumnRenamed("neighbour", "component").schema.toNullable()
    return edges.groupBy(*scope).applyInArrow(_union_find, schema)


def _merge_targets(edges: DataFrame, scope: Sequence[str], seed: int) -> DataFrame:
    """Select each node's merge ``target``: the lowest-hash node among itself and its neighbours."""
    hashed_endpoints = ", ".join(
        f"struct(xxhash64({seed}, {col}) AS draw, {col} AS name)"
        for col in ("node", "neighbour")
    )
    return (
        edges.selectExpr(
            *scope,
            f"least({hashed_endpoints}) AS lowest",
            "array(node, neighbour) AS ends",
        )
        .selectExpr("*", "explode(ends) AS node")
        .groupBy(*scope, "node")
        .agg(*to_aliased_columns(target="min(lowest).name"))
    )


def _relabel_and_reverse_edges(
    edges: DataFrame, targets: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Replace ``node`` with its target and swap endpoints, so a second call relabels the other."""
    joined = lookup_join(edges, targets, [*scope, "node"], spread_by=["neighbour"])
    return joined.selectExpr(*scope, "neighbour AS node", "target AS neighbour")


def connected_components(
    edges: DataFrame, scope: Sequence[str], seed: int = 0
) -> DataFrame:
    """Map each ``node`` linked to another node to its ``component``, identified by one member.

    ``edges`` has the scope columns and the string columns ``node`` and ``neighbour``. A scope's
    graph is solved in a single task once it has at most ``TASK_EDGES`` edges. Larger graphs are
    first reduced by join-based randomised contraction (Boegeholz, Brand and Todor, 2020), which
    takes a logarithmic number of iterations regardless of graph diameter.
    """
    undirected = edges.filter("node <> neighbour").selectExpr(
        *scope,
        "least(node, neighbour) AS node",
        "greatest(node, neighbour) AS neighbour",
    )
    small, large = split_by_group_size(
        materialize(undirected.distinct()), scope, TASK_EDGES
    )
    if large is None:
        return _local_components(small, scope)

    targets = materialize(_merge_targets(large, scope, seed))
    half_relabelled = materialize(
        _relabel_and_reverse_edges(large, targets, scope).distinct()
    )
    contracted_components = connected_components(
        _relabel_and_reverse_edges(half_relabelled, targets, scope), scope, seed + 1
    )
    expanded_components = lookup_join(
        targets,
        contracted_components.withColumnRenamed("node", "target"),
        [*scope, "target"],
        spread_by=["node"],
    ).selectExpr(*scope, "node", "nvl(component, target) AS component")
    return expanded_components.union(_local_components(small, scope))
